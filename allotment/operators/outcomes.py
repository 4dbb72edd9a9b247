"""What the quick rule means for each request, item and person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from allotment.functions.sizes import repartition_if_large, spread_join
from allotment.functions.skew import skew_join, salted_top_k
from allotment.operators.allocation import allocate, apply_person_cap, item_winners
from allotment.operators.counts import aggregate_request_pairs
from allotment.operators.lists import list_sizes
from allotment.rules import ANCHORED, CAP, PAIR_COLUMNS
from allotment.sources.scratch import stored


def compute_item_outcomes(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return ``item_id, winner_id, winner_seq, demand, item_sold`` for every requested item."""
    winners = stored(item_winners(requests, policy))
    joined = spread_join(
        winners,
        apply_person_cap(winners, cap).select("item_id", "place"),
        ["item_id"],
        "left",
    )
    return joined.select(
        "item_id",
        col("person_id").alias("winner_id"),
        col("seq").alias("winner_seq"),
        "demand",
        col("place").isNotNull().alias("item_sold"),
    )


def find_persons_at_cap(outcomes: DataFrame, cap: int = CAP) -> DataFrame:
    """Return the ``person_id`` of everyone who reaches the cap in the output of ``compute_item_outcomes``."""
    win_counts = outcomes.groupBy(col("winner_id").alias("person_id")).count()
    return win_counts.filter(col("count") >= cap).select("person_id")


def find_rejected_requests(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return every rejected request with its ``reason``, the item's winner and whether the item was sold.

    The reason is ``over_cap`` for a winning request dropped by the cap, and ``item_taken`` for all others.
    """
    joined = skew_join(
        requests, compute_item_outcomes(requests, cap, policy), "item_id"
    )
    is_winner = col("seq") == col("winner_seq")
    reason = when(is_winner, "over_cap").otherwise("item_taken").alias("reason")
    return joined.filter(~(is_winner & col("item_sold"))).select(
        "seq", *PAIR_COLUMNS, reason, "winner_id", "item_sold"
    )


def stranded_items(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return the items left unsold by the cap, with the number of their requesters who are still below it."""
    outcomes = stored(compute_item_outcomes(requests, cap, policy))
    unsold_items = outcomes.filter(~col("item_sold")).select(
        "item_id", "winner_id", "demand"
    )
    unsold_requests = skew_join(
        requests.select(*PAIR_COLUMNS), unsold_items, "item_id", bounded=True
    )
    requesters = repartition_if_large(unsold_requests, *PAIR_COLUMNS).distinct()
    at_cap = find_persons_at_cap(outcomes, cap).withColumn("is_full", lit(True))
    below_cap_count = count_if(col("is_full").isNull()).alias("requesters_with_room")
    return (
        skew_join(requesters, at_cap, "person_id", "left", source=requests)
        .groupBy(*unsold_items.columns)
        .agg(below_cap_count)
    )


def build_item_waitlists(
    requests: DataFrame, length: int = 3, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return each item's top ``length`` other requesters below the cap, ranked by fewest purchases, then ``seq``."""
    baskets = (
        allocate(requests, cap, policy)
        .groupBy("person_id")
        .agg(collect_list("item_id").alias("basket"))
    )
    basket = coalesce("basket", array())
    candidates = (
        skew_join(
            aggregate_request_pairs(requests),
            baskets,
            "person_id",
            "left",
            source=requests,
            bounded=True,
        )
        .withColumn("items_bought", size(basket).cast("bigint"))
        .filter((col("items_bought") < cap) & ~array_contains(basket, col("item_id")))
    )
    waitlists = salted_top_k(candidates, "item_id", ["items_bought", "seq"], length)
    return waitlists.select("item_id", "place", "person_id", "items_bought")


def _join_list_sizes_and_wins(requests: DataFrame, winners: DataFrame) -> DataFrame:
    win_counts = winners.groupBy("person_id").agg(count("*").alias("items_won"))
    return spread_join(list_sizes(requests), win_counts, ["person_id"], "left").fillna(
        {"items_won": 0}
    )


def compute_person_outcomes(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return one row per requester with their request counts, number of items won and items bought."""
    winners = stored(item_winners(requests, policy))
    sorted_item_ids = sort_array(collect_list(struct("place", "item_id"))).getField(
        "item_id"
    )
    baskets = (
        apply_person_cap(winners, cap)
        .groupBy("person_id")
        .agg(sorted_item_ids.alias("bought"))
    )
    return (
        _join_list_sizes_and_wins(requests, winners)
        .join(baskets, "person_id", "left")
        .select(
            "person_id",
            col("request_rows").alias("degree"),
            "distinct_items",
            "items_won",
            coalesce("bought", array()).alias("bought"),
        )
    )


def compute_service_by_list_length(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Aggregate outcomes by list length. ``fill_rate`` is items sold divided by the most those persons could buy."""
    person_stats = _join_list_sizes_and_wins(requests, item_winners(requests, policy))
    stats_by_length = person_stats.groupBy(
        col("distinct_items").alias("list_length")
    ).agg(
        count("*").alias("persons"),
        count_if(col("items_won") > 0).alias("persons_served"),
        F.sum(least("items_won", lit(cap))).alias("items_sold"),
    )
    max_sales = col("persons") * least("list_length", lit(cap))
    return stats_by_length.withColumn("fill_rate", col("items_sold") / max_sales)


def compute_stage_counts(
    winners: DataFrame, lines_read: int, cap: int = CAP
) -> DataFrame:
    """Return one row of per-stage totals for a run that selected ``winners`` from ``lines_read`` input lines."""
    person_stats = winners.groupBy("person_id").agg(
        F.sum("demand").alias("requests"),
        count("*").alias("won"),
        count_if(col("demand") > 1).alias("contested"),
    )
    line_count = lit(lines_read).cast("bigint")
    request_count = zeroifnull(F.sum("requests"))
    item_count = zeroifnull(F.sum("won"))
    sold_count = zeroifnull(F.sum(least("won", lit(cap))))
    return person_stats.agg(
        line_count.alias("lines_read"),
        (line_count - request_count).alias("lines_dropped"),
        request_count.alias("requests_loaded"),
        item_count.alias("item_count"),
        zeroifnull(F.sum("contested")).alias("contested_items"),
        (request_count - item_count).alias("removed_item_taken"),
        count_if(col("won") > cap).alias("over_cap_persons"),
        (item_count - sold_count).alias("removed_over_cap"),
        sold_count.alias("items_sold"),
    )
