"""Size estimates that need no Spark job. Spark's broadcast threshold defines what counts as small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000

# A task that groups and sorts rows needs roughly 30 times their Parquet size in memory.
TASK_INPUT_BYTES = 4 << 20
_MAX_TASKS = 1 << 16


def is_broadcastable(row_count: int) -> bool:
    """Return whether this many narrow rows (a few integers each) can be broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if ``at_most``, an upper bound on the row count including array elements, allows it."""
    return broadcast(rows) if is_broadcastable(at_most) else rows


def coalesce_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Coalesce materialized rows to one partition if they are broadcastable, so grouping them needs no shuffle."""
    return rows.coalesce(1) if is_broadcastable(at_most) else rows


def join_single_partition(
    rows: DataFrame, other: DataFrame, on: Column | str, how: str = "inner"
) -> DataFrame:
    """Join two small tables in a single partition, avoiding the extra Spark job of a broadcast or shuffle."""
    return rows.coalesce(1).join(other.coalesce(1).hint("shuffle_hash"), on, how)


def _get_input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input tables and files of ``rows``."""
    return sum(_get_input_sizes(rows))


def tasks_for(rows: DataFrame) -> int:
    """Return the number of tasks needed to bound the input size per task. Tables of unknown size are ignored."""
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    max_size = max(
        (size for size in _get_input_sizes(rows) if size < unknown_size), default=0
    )
    return min(max_size // TASK_INPUT_BYTES + 1, _MAX_TASKS)


def needs_more_partitions(rows: DataFrame) -> bool:
    """Return whether one task per core, the adaptive execution target, would exceed the per-task input limit."""
    spark = rows.sparkSession
    return tasks_for(rows) > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )


def repartition_if_large(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a large input by non-skewed keys, scaling the partition count with its size."""
    return (
        rows.repartition(tasks_for(rows), *keys)
        if needs_more_partitions(rows)
        else rows
    )


def spread_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on non-skewed keys. If a large input must be shuffled, scale the partition count with its size."""
    larger = max(left, right, key=tasks_for)
    if needs_more_partitions(larger) and (
        how == "full" or not will_auto_broadcast(right)
    ):
        left, right = (
            side.repartition(tasks_for(larger), *keys) for side in (left, right)
        )
    return left.join(right, keys, how)


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether every input table of ``rows`` is within the broadcast threshold."""
    return max(_get_input_sizes(rows)) <= _get_broadcast_threshold(rows)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a materialized table, this is the size of its files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark estimates ``rows`` to be small enough to broadcast automatically."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
