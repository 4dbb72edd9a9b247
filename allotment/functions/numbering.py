"""Consecutive row numbers for tables and groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from allotment.sources.scratch import stored


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, restarting in each ``within`` group.

    Equivalent to ``row_number`` over a window, but the rows are range-partitioned, so a large group is
    distributed across as many tasks as it needs.
    """
    sorted_df = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    with_partition_id = sorted_df.withColumn("_slice", spark_partition_id())
    return number_runs(with_partition_id, ["_slice"], name, within).drop("_slice")


def number_runs(
    rows: DataFrame, run: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to presorted rows without sorting them again.

    A run is the set of rows with the same ``within`` and ``run`` values. Each run must be contiguous within a
    single partition, and the runs of a group are ordered by the ``run`` columns. The cumulative sum is
    computed over one row per run, never over the full data.
    """
    keys = [*within, *run]
    with_row_id = stored(rows.withColumn("_row", monotonically_increasing_id()))
    run_stats = with_row_id.groupBy(*keys).agg(
        count("*").alias("_size"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*within).orderBy(*run))
    offsets = stored(
        run_stats.select(*keys, (cumulative_count - col("_last")).alias("_shift"))
    )
    return with_row_id.join(offsets, keys).select(
        *rows.columns, (col("_row") + col("_shift")).alias(name)
    )
