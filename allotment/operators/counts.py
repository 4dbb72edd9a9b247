"""Request counts per item (demand) and per person (degree).

Both count request rows, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by

from allotment.functions.numbering import add_row_numbers
from allotment.functions.sizes import repartition_if_large
from allotment.functions.skew import find_hot_keys, skew_join
from allotment.rules import PAIR_COLUMNS


def compute_item_demand(requests: DataFrame) -> DataFrame:
    """Return ``item_id, demand`` for every requested item."""
    return requests.groupBy("item_id").agg(count("*").alias("demand"))


def compute_person_degree(requests: DataFrame) -> DataFrame:
    """Return ``person_id, degree`` for every requester."""
    return requests.groupBy("person_id").agg(count("*").alias("degree"))


def attach_demand(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each item's ``demand`` in ``requests`` to ``df``, defaulting to 0 for unrequested items."""
    return skew_join(df, compute_item_demand(requests), "item_id", "left").fillna(
        {"demand": 0}
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on ``key_col``. Duplicate keys do not duplicate rows."""
    return skew_join(df, keys.select(key_col).distinct(), key_col, "left_semi").select(
        *df.columns
    )


def _pair_aggregates() -> list[Column]:
    return [
        count("*").alias("copies"),
        F.min("seq").alias("seq"),
        F.max("seq").alias("last_seq"),
    ]


def aggregate_request_pairs(requests: DataFrame) -> DataFrame:
    """Return one row per person and item, with its row count (``copies``), first ``seq`` and ``last_seq``."""
    return (
        repartition_if_large(requests, *PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(*_pair_aggregates())
    )


def aggregate_pairs_with_degree(
    requests: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``aggregate_request_pairs`` plus each person's ``degree``, separately for each ``by`` group.

    Every row is shuffled once. Non-hot keys are partitioned by person, so one task computes both the pairs and
    the degree. Hot keys are combined map-side and partitioned by pair, and their degree is broadcast.
    ``requests`` is scanned three times, so pass a materialized table rather than an expensive plan.
    """
    person_keys = [*by, "person_id"]
    df = requests.select(*person_keys, "item_id", "seq")
    hot_keys = find_hot_keys(df, person_keys, "degree")
    non_hot_rows = (
        df.join(hot_keys, person_keys, "left")
        .filter(col("degree").isNull())
        .repartition(*person_keys)
    )
    non_hot_pairs = (
        repartition_if_large(non_hot_rows, *person_keys)
        .groupBy(*person_keys, "item_id")
        .agg(*_pair_aggregates())
        .withColumn("degree", F.sum("copies").over(Window.partitionBy(*person_keys)))
    )
    hot_pairs = (
        df.join(hot_keys, person_keys)
        .groupBy(*person_keys, "item_id", "degree")
        .agg(*_pair_aggregates())
    )
    return non_hot_pairs.unionByName(hot_pairs)


def unpivot_ids(requests: DataFrame) -> DataFrame:
    """Unpivot each request into two ``field_name, key_value`` rows: one for its person and one for its item."""
    return requests.unpivot([], list(PAIR_COLUMNS), "field_name", "key_value")


def count_ids(requests: DataFrame) -> DataFrame:
    """Return every person's degree and every item's demand as ``field_name, key_value, n``, in one scan."""
    return (
        unpivot_ids(requests)
        .groupBy("field_name", "key_value")
        .agg(count("*").alias("n"))
    )


def rank_id_counts(requests: DataFrame) -> DataFrame:
    """Return ``count_ids`` with a rank (``place``) within each field: by descending count, then by id."""
    return add_row_numbers(
        count_ids(requests), [desc("n"), "key_value"], "place", within=["field_name"]
    )


def contested_items(requests: DataFrame) -> DataFrame:
    """Return items with more than one request row. ``requesters`` is 1 if they all come from one person."""
    item_stats = (
        aggregate_request_pairs(requests)
        .groupBy("item_id")
        .agg(
            F.sum("copies").alias("demand"),
            count("*").alias("requesters"),
            min_by("person_id", "seq").alias("first_person_id"),
        )
    )
    return item_stats.filter(col("demand") > 1)


def find_contested_requests(requests: DataFrame) -> DataFrame:
    """Return every request for a contested item, with the item's demand and the requester's degree."""
    contested = skew_join(
        requests, compute_item_demand(requests).filter(col("demand") > 1), "item_id"
    )
    with_degree = skew_join(
        contested, compute_person_degree(requests), "person_id", source=requests
    )
    return with_degree.select("seq", *PAIR_COLUMNS, "demand", "degree")


def compute_demand_concentration(requests: DataFrame) -> DataFrame:
    """For each demand value, return the share of items with at least that demand and their share of requests.

    N requests have fewer than sqrt(2N) distinct demand values, so the unpartitioned window stays small.
    """
    histogram = (
        compute_item_demand(requests)
        .groupBy("demand")
        .agg(count("*").alias("item_count"))
    )
    cumulative_window = Window.orderBy(desc("demand"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(weight: Column) -> Column:
        return F.sum(weight).over(cumulative_window) / F.sum(weight).over(total_window)

    return histogram.withColumns(
        {
            "item_share": cumulative_share(col("item_count")),
            "request_share": cumulative_share(col("item_count") * col("demand")),
        }
    )


def list_load_numbers(requests: DataFrame) -> list[int]:
    """Return the sorted distinct ``load_no`` values. Safe to collect, as there is only one per load job."""
    return sorted(
        row.load_no for row in requests.select("load_no").distinct().collect()
    )
