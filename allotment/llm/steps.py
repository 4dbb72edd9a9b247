"""Checkpointing for long jobs. Each step writes a table to the shared checkpoint folder, so it survives executor loss."""

from __future__ import annotations

import contextlib
import contextvars
import threading
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from allotment.sources.scratch import (
    Snapshot,
    write_partitioned_snapshot,
    released_afterwards,
    snapshot,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Disable Parquet compression, dictionary encoding and statistics, which waste time on already compressed values.
_RAW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

# Stack of previous values for each (session, config key) that running steps have overridden.
_conf_stacks: dict[tuple[SparkSession, str], list[str]] = {}
_conf_stacks_lock = threading.Lock()


@contextlib.contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_stacks_lock:
        _conf_stacks.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_stacks_lock:
            spark.conf.set(name, _conf_stacks[spark, name].pop())
            if not _conf_stacks[spark, name]:
                del _conf_stacks[spark, name]


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Limit the Arrow batch size so that neither the JVM nor Python buffers an entire partition of large rows."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, "2m")


def step(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint ``rows`` and delete the upstream shuffle files, so a job only needs disk for its largest step."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return snapshot(rows, **metrics)


def materialize_in_waves(rows: DataFrame, wave: Column) -> Snapshot:
    """Checkpoint already compressed values partitioned by ``wave``, so the next step can shuffle one wave at a time."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return write_partitioned_snapshot(
            rows.withColumn("wave", wave), ["wave"], _RAW_PARQUET_OPTIONS
        )


def rows_of_wave(checkpoint: Snapshot, wave: int) -> DataFrame:
    return checkpoint.rows.filter(col("wave") == wave).drop("wave")


def run_and_materialize(job: Callable[..., DataFrame], *args: object) -> Snapshot:
    """Checkpoint the result of ``job(*args)`` and release its intermediate checkpoints, even if the job fails."""
    outer_context = contextvars.copy_context()
    with released_afterwards():
        return outer_context.run(step, job(*args))


def exclusive_prefix_sum(
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> Column:
    """Sum ``value`` over the preceding rows of each window partition. Each partition must fit in a single task."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value).over(preceding_window))


def with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    **sums: str,
) -> DataFrame:
    """Add the ``exclusive_prefix_sum`` of each named column, for groups of any size.

    The rows are range-partitioned. Each partition is summed locally, then offset by the totals of the preceding ones.
    """
    partitioned_df = step(
        rows.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).rows
    keys = [*partition_by, "_slice"]
    totals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets_df = totals_df.select(
        *keys,
        *(
            exclusive_prefix_sum(name, ["_slice"], partition_by).alias(name)
            for name in sums
        ),
    )
    prefix_sum_cols = {
        name: col(name) + exclusive_prefix_sum(value, order_by, keys)
        for name, value in sums.items()
    }
    return (
        partitioned_df.join(offsets_df, keys)
        .withColumns(prefix_sum_cols)
        .drop("_slice")
    )
