"""Stable matching: allocations in which both items and persons have ranked preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    struct,
    when,
    zeroifnull,
)

from allotment.functions.skew import skew_join, top_k
from allotment.operators.counts import (
    compute_item_demand,
    aggregate_pairs_with_degree,
    aggregate_request_pairs,
)
from allotment.operators.offers import accept_offers, filter_open_requests
from allotment.rules import CAP, PAIR_COLUMNS
from allotment.sources.scratch import Snapshot, snapshot


def deferred_acceptance(
    pairs: Snapshot, item_rank: Column, person_rank: Column, cap: int
) -> DataFrame:
    """Return the open pairs matched by item-proposing deferred acceptance (Gale and Shapley, 1962).

    Each item is offered to its requesters in rank order. A person holds the best offers that fit their remaining
    capacity and rejects the rest. Lower ranks are better, and ranks must not tie. Two optimizations shrink the
    table in every iteration without changing the result: an offer that a person prefers to everything they could
    still get is final, and a person whose capacity is filled with offers is pruned from every item they rank
    worse. A chain of dependent decisions still takes one iteration per link.
    """
    offer_rounds: list[Snapshot] = []
    remaining = pairs
    while True:
        offers = top_k(
            top_k(remaining.rows, "item_id", [item_rank], 1),
            "person_id",
            [person_rank],
            cap + 1,
        )
        top_choices = accept_offers(remaining.rows, [person_rank], cap)
        rank_thresholds = top_choices.groupBy("person_id").agg(
            F.max(person_rank).alias("horizon")
        )
        flagged_offers = offers.join(rank_thresholds, "person_id").withColumn(
            "is_final", person_rank <= col("horizon")
        )
        offer_rounds.append(
            snapshot(
                flagged_offers.drop("horizon"),
                released=count_if(col("place") > col("room")),
            )
        )
        if not offer_rounds[-1].metrics["released"]:
            break
        previous = remaining
        remaining = snapshot(
            _filter_open_pairs(remaining.rows, offer_rounds[-1].rows, person_rank)
        )
        if previous is not pairs:
            previous.discard()
    return (
        Snapshot.union(offer_rounds)
        .filter("is_final")
        .union(offer_rounds[-1].rows.filter(~col("is_final")))
    )


def _filter_open_pairs(
    pairs: DataFrame, offers: DataFrame, person_rank: Column
) -> DataFrame:
    person_stats = offers.groupBy("person_id").agg(
        count_if("is_final").alias("taken"),
        F.max(when(col("place") == col("room"), person_rank)).alias("cutoff"),
    )
    unsold = skew_join(
        pairs, offers.filter("is_final").select("item_id"), "item_id", "left_anti"
    )
    return (
        skew_join(unsold, person_stats, "person_id", "left", source=pairs)
        .filter(col("cutoff").isNull() | (person_rank <= col("cutoff")))
        .withColumn("room", col("room") - zeroifnull("taken"))
        .select(*pairs.columns)
    )


def allocate_first_come(requests: DataFrame, cap: int = CAP) -> DataFrame:
    """Allocate first come, first served. Return ``item_id, person_id, seq`` as if requests were granted sequentially.

    When both sides rank by ``seq``, the stable matching is unique and equals the sequential allocation.
    """
    pairs = snapshot(
        filter_open_requests(
            aggregate_request_pairs(requests).select(*PAIR_COLUMNS, "seq"), None, cap
        )
    )
    return deferred_acceptance(pairs, col("seq"), col("seq"), cap).select(
        "item_id", "person_id", "seq"
    )


def allocate_with_reoffers(requests: DataFrame, cap: int = CAP) -> DataFrame:
    """Apply both preferences of the quick rule to the end: an item that the cap cuts moves on.

    Items prefer low degree, then early requests. Persons prefer low demand, then late requests. The result
    has ``item_id, person_id, seq`` and ``offer_no``, the buyer's place in the item's ranking.
    """
    item_rank = struct("degree", "seq")
    person_rank = struct("demand", bitwise_not("seq").alias("lateness"))
    enriched = skew_join(
        aggregate_pairs_with_degree(requests),
        compute_item_demand(requests),
        "item_id",
        source=requests,
    )
    pairs = snapshot(
        filter_open_requests(
            enriched.select(*PAIR_COLUMNS, "seq", "degree", "demand"), None, cap
        )
    )
    sales = deferred_acceptance(pairs, item_rank, person_rank, cap).select(
        *PAIR_COLUMNS, "seq", "degree"
    )
    requester_ranks = pairs.rows.select("item_id", item_rank.alias("rival_rank"))
    offers_made = skew_join(requester_ranks, sales, "item_id").filter(
        col("rival_rank") <= item_rank
    )
    return offers_made.groupBy("item_id", "person_id", "seq").agg(
        count("*").alias("offer_no")
    )
