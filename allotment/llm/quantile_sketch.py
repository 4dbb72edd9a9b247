"""Mergeable quantile sketches stored as DataFrames of bucket counts.

Values are counted in buckets of geometrically increasing width, so quantile estimates have a bounded relative
error (Masson, Rim and Lee, "DDSketch", 2019). Sketches are merged by summing counts, so the result is independent
of merge order. A sketch has at most a few thousand rows regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when, zeroifnull

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build ``*keys, bucket, n`` sketches of non-negative values. Zero maps to the null bucket, which sorts first."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    return df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return ``*keys, n`` and a column per named quantile: the lowest value whose cumulative fraction reaches it."""
    group_window = Window.partitionBy(*keys)
    ranked_df = sketches_df.withColumn(
        "rank",
        F.sum("n").over(group_window.orderBy("bucket")) / F.sum("n").over(group_window),
    )
    bucket_value = zeroifnull(
        2
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), col("bucket"))
        / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(when(col("rank") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
