"""Approximate cardinalities, hot keys and quantiles of requests, using fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from allotment.operators.counts import count_ids, unpivot_ids
from allotment.rules import PAIR_COLUMNS

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
_MERGE_TASKS = 256


def estimate_load_sizes(requests: DataFrame) -> DataFrame:
    """Return each load's exact row count and approximate distinct counts of persons, items and pairs.

    Cumulative distinct counts across loads are included for persons and items.
    """
    # Ids are hashed first because the sketch would skip empty strings.
    sketch_columns = {
        "persons": ["person_id"],
        "item_count": ["item_id"],
        "pairs": PAIR_COLUMNS,
    }
    load_sketches = requests.groupBy("load_no").agg(
        count("*").alias("request_rows"),
        *(
            hll_sketch_agg(xxhash64(*columns), _HLL_BITS).alias(name)
            for name, columns in sketch_columns.items()
        ),
    )
    cumulative_window = Window.orderBy("load_no")
    return load_sketches.select(
        "load_no",
        "request_rows",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_columns),
        hll_sketch_estimate(hll_union_agg("persons").over(cumulative_window)).alias(
            "persons_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("item_count").over(cumulative_window)).alias(
            "items_so_far"
        ),
    )


def find_hot_keys(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``field_name, key_value, estimate`` for ids in at least ``min_share`` of all rows, in a single scan.

    No id below half that share is reported, and the estimation error is less than a quarter of it.
    """
    max_keys = math.ceil(2 / min_share)
    # The sketch overcounts by at most 3.5 * row count / sketch size.
    sketch_size = lit(math.ceil(14 / min_share))
    partial_sketches = (
        unpivot_ids(requests)
        .withColumn("lane", spark_partition_id() % _MERGE_TASKS)
        .groupBy("field_name", "lane")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("key_value"), sketch_size
            ).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("field_name").agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    top_keys = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(max_keys))
    )
    candidates = merged_sketches.select(
        "field_name", "rows", top_keys.alias("key_value", "estimate")
    )
    return candidates.filter(col("estimate") >= col("rows") * (0.75 * min_share)).drop(
        "rows"
    )


def estimate_count_quantiles(
    requests: DataFrame, per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999)
) -> DataFrame:
    """Return approximate quantiles of item demand and person degree as ``measure_name, per_mille, estimate``."""
    measure = (
        when(col("field_name") == "item_id", "demand")
        .otherwise("degree")
        .alias("measure_name")
    )
    estimates = percentile_approx(
        "n", [level / 1000 for level in per_mille], _QUANTILE_ACCURACY
    )
    quantiles = count_ids(requests).groupBy(measure).agg(estimates.alias("estimates"))
    estimates_by_level = map_from_arrays(lit(list(per_mille)), "estimates")
    return quantiles.select(
        "measure_name", explode(estimates_by_level).alias("per_mille", "estimate")
    )
