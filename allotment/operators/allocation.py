"""Greedy allocation: select one winner per item, then apply a per-person cap.

Requests have non-null columns ``seq, person_id, item_id``. ``seq`` is a unique ordering key of any sortable
type. The columns named in ``by`` partition the requests into independent markets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from allotment.functions.numbering import add_row_numbers
from allotment.functions.sizes import (
    needs_more_partitions,
    repartition_if_large,
    spread_join,
    tasks_for,
)
from allotment.functions.skew import salted_top_k
from allotment.operators.counts import aggregate_pairs_with_degree
from allotment.rules import ANCHORED, CAP, LEAST_DEGREE, POLICIES, validate_cap


def allocate(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED, by: Sequence[str] = ()
) -> DataFrame:
    """Allocate items to persons and return ``item_id, person_id, seq`` for every item sold.

    Each item goes to its winner, and each person keeps the ``cap`` lowest-demand items they won. Items
    dropped by the cap stay unsold, so the result is valid but rarely a maximum allocation.
    """
    sales = apply_person_cap(item_winners(requests, policy, by), cap, by)
    return sales.select(*by, "item_id", "person_id", "seq")


def item_winners(
    requests: DataFrame, policy: str = ANCHORED, by: Sequence[str] = ()
) -> DataFrame:
    """Select one requester per item and return ``item_id, person_id, seq, demand, degree``.

    Both policies favour persons with few requests, since they have fewer alternatives.

    - ``anchored``: the last request whose person has a lower degree than the item's first requester wins;
      if there is none, the first request wins.
    - ``least_degree``: the lowest degree wins, with ties broken by earliest request. This tends to
      concentrate items on a few persons, whose excess items are then dropped by the cap.

    ``seq`` comes from the winner's first request for the item, even if a later duplicate won.
    """
    return select_winners_from_pairs(
        aggregate_pairs_with_degree(requests, by), policy, by
    )


def select_winners_from_pairs(
    pairs: DataFrame, policy: str = ANCHORED, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``item_winners`` from rows with the output schema of ``aggregate_pairs_with_degree``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
    return select_winners_by_policy(pairs, by).select(
        *by,
        "item_id",
        f"{policy}.person_id",
        f"{policy}.seq",
        "demand",
        f"{policy}.degree",
    )


def select_winners_by_policy(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each item's ``demand`` and its winner under each policy, as one struct column per policy.

    Among an item's requesters with equal degree, only the earliest and the latest can win. A map-side aggregate
    keeps just those, and N requests have fewer than sqrt(2N) distinct degrees, so the window partition is small
    even for the hottest item. For large inputs, an item's requesters are first salted into one bucket per task
    and each bucket is aggregated separately, so the rows per task do not grow with the input.
    """
    item_keys = [*by, "item_id"]
    group_keys = [*item_keys, "degree"]
    if needs_more_partitions(pairs):
        group_keys.append("_slice")
        pairs = repartition_if_large(
            pairs.withColumn("_slice", pmod(xxhash64("person_id"), tasks_for(pairs))),
            *group_keys,
        )
    candidates = pairs.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"),
        F.min(struct("seq", "person_id")).alias("earliest"),
        F.max(struct("last_seq", "seq", "person_id")).alias("latest"),
    )
    earliest = struct("earliest.person_id", "earliest.seq", "degree")
    latest = struct("latest.person_id", "latest.seq", "degree")
    anchor_degree = min_by("degree", "earliest.seq").over(
        Window.partitionBy(*item_keys)
    )
    last_seq_below_anchor = when(col("degree") < col("anchor"), col("latest.last_seq"))
    return (
        repartition_if_large(candidates, *item_keys)
        .withColumn("anchor", anchor_degree)
        .groupBy(*item_keys)
        .agg(
            F.sum("copies").alias("demand"),
            coalesce(
                max_by(latest, last_seq_below_anchor), min_by(earliest, "earliest.seq")
            ).alias(ANCHORED),
            min_by(earliest, struct("degree", "earliest.seq")).alias(LEAST_DEGREE),
        )
    )


def lowest_demand_order() -> list[Column]:
    """Return the sort order for ranking a person's items: lowest demand first, then latest request."""
    return [asc("demand"), desc("seq")]


def apply_person_cap(
    winners: DataFrame, cap: int = CAP, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``cap`` rows of ``winners`` per person, with their rank in ``place``."""
    validate_cap(cap)
    return salted_top_k(winners, [*by, "person_id"], lowest_demand_order(), cap)


def rank_person_items(winners: DataFrame, cap: int = CAP) -> DataFrame:
    """Rank each person's won items as ``item_rank`` and flag those within the cap as ``kept``."""
    won_items = winners.select("item_id", "person_id", "seq", "demand")
    ranked = add_row_numbers(
        won_items, lowest_demand_order(), "item_rank", within=["person_id"]
    )
    return ranked.withColumn("kept", col("item_rank") <= cap)


def over_cap_persons(winners: DataFrame, cap: int = CAP) -> DataFrame:
    """Return ``person_id, degree, items_won, excess`` for persons who win more than ``cap`` items."""
    win_counts = winners.groupBy("person_id", "degree").agg(
        count("*").alias("items_won")
    )
    return win_counts.withColumn("excess", col("items_won") - cap).filter(
        col("excess") > 0
    )


def exclude_rows(df: DataFrame, removals: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``removals`` on ``seq``. ``removals`` may contain null, unmatched or duplicate keys."""
    return spread_join(
        df, removals.select("seq").distinct(), ["seq"], "left_anti"
    ).select(*df.columns)


def item_losers(requests: DataFrame, policy: str = ANCHORED) -> DataFrame:
    """Return all non-winning requests, including duplicates of a winning request."""
    return exclude_rows(requests, item_winners(requests, policy))
