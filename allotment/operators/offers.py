"""Multi-pass allocation: offer items to persons with remaining capacity until no more can be sold.

The loops operate on *open pairs*: ``person_id, item_id, room`` for unsold items and persons with remaining
capacity ``room``. Every pass prunes the pairs it has resolved, so the table shrinks quickly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from allotment.functions.shrinking import SoftDeleteTable
from allotment.functions.sieve import prefilter_by_keys
from allotment.functions.skew import skew_join, top_k
from allotment.operators.allocation import allocate
from allotment.operators.counts import compute_item_demand, aggregate_request_pairs
from allotment.rules import ANCHORED, CAP, PAIR_COLUMNS, validate_cap
from allotment.sources.scratch import Snapshot, discard, snapshot, stored

log = logging.getLogger(__name__)


class MultiPassResult(NamedTuple):
    """The sales from all passes (tagged with ``pass_no``), the total sale count, and the remaining open pairs."""

    sales: DataFrame
    sold: int
    remaining: Snapshot


def filter_open_requests(
    requests: DataFrame, sales: DataFrame | None, cap: int
) -> DataFrame:
    """Return the requests still open after ``sales``, with each person's remaining capacity in ``room``."""
    validate_cap(cap)
    with_capacity = requests.withColumn("room", lit(cap).cast("bigint"))
    return with_capacity if sales is None else _prune_pairs(with_capacity, sales)


def _prune_pairs(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    unsold = skew_join(pairs, sales.select("item_id"), "item_id", "left_anti")
    sale_counts = sales.groupBy("person_id").agg(count("*").alias("taken"))
    joined = skew_join(unsold, sale_counts, "person_id", "left", source=pairs)
    remaining_capacity = col("room") - zeroifnull("taken")
    return (
        joined.filter(remaining_capacity > 0)
        .withColumn("room", remaining_capacity)
        .select(*pairs.columns)
    )


def accept_offers(
    offers: DataFrame, order_by: Sequence[Column | str], cap: int
) -> DataFrame:
    """Return each person's top offers, ranked by ``order_by``, up to their remaining capacity."""
    return top_k(offers, "person_id", order_by, cap).filter(col("place") <= col("room"))


def while_shrinking(before: int, after: int) -> bool:
    """Return whether open pairs remain and the last pass pruned at least a quarter of them."""
    return 0 < after <= 0.75 * before


def sell_in_passes(
    pairs: Snapshot,
    choose: Callable[[DataFrame], DataFrame],
    go_on: Callable[[int, int], bool] = lambda before, after: after > 0,
    strike: Callable[[DataFrame, DataFrame], DataFrame] = _prune_pairs,
) -> MultiPassResult:
    """Repeatedly apply ``choose``, which selects final sales from the open pairs, until it returns no rows.

    ``go_on`` receives the open pair counts before and after a pass and returns false to stop early.
    ``strike`` returns the pairs that remain open after a pass's sales.
    """
    sales: list[Snapshot] = []
    remaining = pairs
    while True:
        pass_no = lit(len(sales) + 1).cast("bigint")
        sales.append(snapshot(choose(remaining.rows).withColumn("pass_no", pass_no)))
        if not sales[-1].count:
            break
        previous = remaining
        remaining = snapshot(strike(remaining.rows, sales[-1].rows))
        log.info(
            "pass %d made %d sales and left %d pairs open",
            len(sales),
            sales[-1].count,
            remaining.count,
        )
        if previous is not pairs:
            previous.discard()
        if not go_on(previous.count, remaining.count):
            break
    return MultiPassResult(
        Snapshot.union(sales), sum(batch.count for batch in sales), remaining
    )


def refill_unsold(
    allocation: DataFrame, requests: DataFrame, cap: int = CAP
) -> DataFrame:
    """Extend an allocation until no unsold item has a requester with remaining capacity.

    Each pass offers an unsold item to its requester with the most capacity, who accepts the lowest-demand items
    first; ids break ties. Returns ``item_id, person_id, sale_round``, where round 0 is the input allocation.
    """

    def select_sales(pairs: DataFrame) -> DataFrame:
        return accept_offers(
            top_k(pairs, "item_id", [desc("room"), "person_id"], 1),
            ["demand", "item_id"],
            cap,
        )

    initial_sales = stored(allocation.select("item_id", "person_id"))
    open_pairs = filter_open_requests(
        requests.select(*PAIR_COLUMNS), initial_sales, cap
    ).distinct()
    pairs = skew_join(
        open_pairs, compute_item_demand(requests), "item_id", source=requests
    )
    new_sales = sell_in_passes(snapshot(pairs), select_sales).sales.select(
        "item_id", "person_id", "pass_no"
    )
    return initial_sales.withColumn("sale_round", lit(0).cast("bigint")).union(
        new_sales
    )


def allocate_and_refill(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Run ``allocate``, then ``refill_unsold`` for the items dropped by the cap."""
    return refill_unsold(allocate(requests, cap, policy), requests, cap)


def grant_requests(
    requests: DataFrame, existing_sales: DataFrame | None, cap: int = CAP
) -> DataFrame:
    """Grant requests, earliest first, until no more can be granted. ``existing_sales`` are treated as fixed."""

    def select_sales(pairs: DataFrame) -> DataFrame:
        return accept_offers(top_k(pairs, "item_id", ["seq"], 1), ["seq"], cap)

    pairs = filter_open_requests(
        aggregate_request_pairs(requests).select(*PAIR_COLUMNS, "seq"),
        existing_sales,
        cap,
    )
    return sell_in_passes(snapshot(pairs), select_sales).sales.select(
        "item_id", "person_id", "seq"
    )


def peel_safe_sales(requests: DataFrame, cap: int = CAP) -> DataFrame:
    """Find sales that cannot reduce the maximum allocation size and return ``item_id, person_id, peel_round``.

    A person with at most ``cap`` requested items left can take them all without blocking any other sale; the
    lowest id wins if several such persons request an item. Removing those items reduces other persons' counts in
    turn. Items that are never assigned form the core of the graph and have nulls.

    The core is large and there are many passes, so each pass checks only the persons affected by the previous one.
    They are prefiltered without a shuffle. False positives are harmless, as unaffected persons yield no sales.
    """
    validate_cap(cap)
    pairs = SoftDeleteTable(requests.select(*PAIR_COLUMNS).distinct(), "item_id")
    candidates = pairs.rows
    passes: list[Snapshot] = []
    stale_snapshots: list[Snapshot] = []
    while True:
        item_count = count("*").over(Window.partitionBy("person_id"))
        top_items = top_k(candidates, "person_id", ["item_id"], cap + 1).withColumn(
            "length", item_count
        )
        sales = (
            top_items.filter(col("length") <= cap)
            .groupBy("item_id")
            .agg(F.min("person_id").alias("person_id"))
        )
        passes.append(
            snapshot(
                sales.withColumn("peel_round", lit(len(passes) + 1).cast("bigint"))
            )
        )
        discard(*stale_snapshots)
        if not passes[-1].count:
            pairs.discard()
            return with_unsold_items(Snapshot.union(passes), requests)
        affected_persons = snapshot(
            prefilter_by_keys(pairs.rows, passes[-1], "item_id")
            .select("person_id")
            .distinct()
        )
        pairs.strike(passes[-1])
        candidates = pairs.alive(
            prefilter_by_keys(pairs.rows, affected_persons, "person_id")
        )
        stale_snapshots = [affected_persons]


def with_unsold_items(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested item, left-joined to ``sales`` so that unsold items have nulls."""
    return requests.select("item_id").distinct().join(sales, "item_id", "left")
