"""Operators on state from previous runs: holdings (``seq, person_id, item_id``) and item weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from allotment.functions.frames import union_all
from allotment.functions.skew import skew_join, top_k
from allotment.operators.allocation import allocate, apply_person_cap, item_winners
from allotment.operators.counts import compute_item_demand
from allotment.operators.offers import filter_open_requests
from allotment.rules import ANCHORED, CAP, PAIR_COLUMNS
from allotment.sources.scratch import stored


def get_latest_weights(weights: DataFrame) -> DataFrame:
    """Return ``item_id, weight_id, weight`` from the latest record for each item."""
    latest_aggs = [
        F.max("weight_id").alias("weight_id"),
        max_by("weight", "weight_id").alias("weight"),
    ]
    return weights.groupBy("item_id").agg(*latest_aggs)


def compute_weight_changes(weights: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the changes from upserting current demand as each item's weight. Unrequested items are unchanged."""
    old_weights = get_latest_weights(weights).withColumnRenamed("weight", "old_weight")
    new_weight = coalesce("demand", "old_weight")
    change_type = (
        when(col("old_weight").isNull(), "inserted")
        .when(new_weight != col("old_weight"), "updated")
        .otherwise("unchanged")
    )
    return old_weights.join(compute_item_demand(requests), "item_id", "full").select(
        "item_id",
        new_weight.alias("weight"),
        "old_weight",
        change_type.alias("change_type"),
        "weight_id",
    )


def select_holdings_within_cap(
    holdings: DataFrame, weights: DataFrame, cap: int = CAP
) -> DataFrame:
    """Return each person's ``cap`` lowest-weight holdings. Null weights sort last; newer rows win ties."""
    weighted_holdings = skew_join(
        holdings, get_latest_weights(weights), "item_id", "left"
    )
    within_cap = top_k(
        weighted_holdings, "person_id", [asc_nulls_last("weight"), desc("seq")], cap
    )
    return within_cap.select("seq", *PAIR_COLUMNS, "weight")


def allocate_remaining_capacity(
    holdings: DataFrame, requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Allocate unheld items up to each person's remaining capacity and return the new sales. Holdings are fixed."""
    held_pairs = holdings.select(*PAIR_COLUMNS).distinct()
    open_requests = stored(
        filter_open_requests(requests.select("seq", *PAIR_COLUMNS), held_pairs, cap)
    )
    capacities = open_requests.select("person_id", "room").distinct()
    ranked = apply_person_cap(item_winners(open_requests, policy), cap).join(
        capacities, "person_id"
    )
    return ranked.filter(col("place") <= col("room")).select(
        "item_id", "person_id", "seq"
    )


def compute_reallocation_changes(
    holdings: DataFrame, requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Reallocate holdings together with new requests and label pairs as ``kept``, ``lost`` or ``gained``.

    Holdings are treated as the earliest requests but get no other priority, so a holder can lose an item.
    """
    combined_requests = union_all(
        source.select(
            struct(lit(source_index).alias("turn"), "seq").alias("seq"), *PAIR_COLUMNS
        )
        for source_index, source in enumerate((holdings, requests))
    )
    before = holdings.select(*PAIR_COLUMNS, lit("lost").alias("alone"))
    after = allocate(combined_requests, cap, policy).select(
        *PAIR_COLUMNS, lit("gained").alias("alone")
    )
    change_type = when(F.min("alone") == F.max("alone"), F.min("alone")).otherwise(
        "kept"
    )
    return (
        before.union(after).groupBy(*PAIR_COLUMNS).agg(change_type.alias("change_type"))
    )


def build_held_item_notices(requests: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return requests for held items, with the first ``holder_id`` and whether the requester holds it (``own_item``)."""
    holders = holdings.groupBy("item_id").agg(
        min_by("person_id", "seq").alias("holder_id")
    )
    notices = mark_held(
        stored(skew_join(requests.select("seq", *PAIR_COLUMNS), holders, "item_id")),
        holdings,
        "own_item",
    )
    return notices.select("seq", *PAIR_COLUMNS, "holder_id", "own_item")


def mark_held(df: DataFrame, holdings: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true where the row's person-item pair is in ``holdings``."""
    held_pairs = holdings.select(*PAIR_COLUMNS, lit(True).alias(flag_col)).distinct()
    return skew_join(df, held_pairs, PAIR_COLUMNS, "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )
