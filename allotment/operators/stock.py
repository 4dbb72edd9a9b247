"""Maximum allocation with multi-unit items and per-person caps (bipartite b-matching).

Each pair is still sold at most once. As for single-unit items, safe sales and a greedy initial matching come first. The
remainder is reduced to a single-unit market, on which the augmenting path search runs unchanged:

- A multi-unit item becomes one *ticket* per requester, plus a *dummy buyer* who requests all of them and has capacity
  for those that cannot be sold. The dummy buyer starts full, and augmenting paths never reduce a buyer's holdings.
- A high-capacity buyer is split into several *parts*, so that row size does not grow with caps or stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    substring_index,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.functions.numbering import add_row_numbers
from allotment.functions.skew import skew_join, limit_per_group
from allotment.operators.audit import InvalidAllocation
from allotment.operators.chains import ChainSearch
from allotment.operators.counts import aggregate_request_pairs
from allotment.operators.maximum import (
    MAX_STEPS,
    Solution,
    UnprovenMaximum,
    finish_search,
)
from allotment.operators.offers import sell_in_passes, while_shrinking
from allotment.rules import CAP, PAIR_COLUMNS
from allotment.sources.scratch import discard, snapshot, stored

PART_ROOM = 16

# Maps each id column of an open pair to the column that holds its remaining capacity.
_LIMITS = {"item_id": "units", "person_id": "room"}


def build_pairs_with_limits(
    requests: DataFrame, stock: DataFrame, caps: DataFrame, cap: int = CAP
) -> DataFrame:
    """Return ``person_id, item_id, seq, units, cap`` for every requested pair.

    An item's units are the sum of its rows in ``stock``, defaulting to 1. A person's cap is their latest row in
    ``caps``, defaulting to ``cap``. Null values are ignored, and negative results are clamped to 0.
    """
    item_units = stock.groupBy("item_id").agg(F.sum("units").alias("units"))
    latest_caps = (
        caps.dropna(subset="cap")
        .groupBy("person_id")
        .agg(max_by("cap", "cap_id").alias("cap"))
    )
    pairs = skew_join(
        aggregate_request_pairs(requests),
        item_units,
        "item_id",
        "left",
        source=requests,
    )
    with_limits = skew_join(
        pairs, latest_caps, "person_id", "left", source=requests
    ).fillna({"units": 1, "cap": cap})
    return with_limits.select(
        *PAIR_COLUMNS,
        "seq",
        *(greatest(name, lit(0)).alias(name) for name in ("units", "cap")),
    )


def require_within_limits(sales: DataFrame) -> None:
    """Raise ``InvalidAllocation`` if ``sales`` exceed an item's ``units`` or a person's ``cap``."""
    for id_column, limit_column in (("item_id", "units"), ("person_id", "cap")):
        if (
            violation_count := sales.groupBy(id_column, limit_column)
            .count()
            .filter(col("count") > col(limit_column))
            .count()
        ):
            raise InvalidAllocation(
                f"{violation_count} values of {id_column} exceed their {limit_column}"
            )


def _with_pair_counts(pairs: DataFrame) -> DataFrame:
    """Add the open pair count and a numeric surrogate key for each item and person."""
    item_stats = pairs.groupBy("item_id").agg(
        count("*").alias("wanted"), F.min("seq").alias("item_no")
    )
    person_stats = pairs.groupBy("person_id").agg(
        count("*").alias("listed"), F.min("seq").alias("person_no")
    )
    with_item_stats = skew_join(
        pairs.drop("wanted", "listed"), item_stats, "item_id", source=pairs
    )
    return skew_join(with_item_stats, person_stats, "person_id", source=pairs)


def _encode_ids(pairs: DataFrame) -> DataFrame:
    """Add ``wanted`` and ``listed``, and replace ids with numeric surrogate keys, which are far cheaper to shuffle."""
    return (
        _with_pair_counts(pairs)
        .drop(*PAIR_COLUMNS)
        .withColumnsRenamed({"person_no": "person_id", "item_no": "item_id"})
    )


def _prune_pairs(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Subtract ``sales`` from the remaining capacities and drop the pairs that are sold or out of capacity.

    The capacity filters remove most pairs, so the anti join on sold pairs runs last.
    """
    remaining = without_counts = pairs.drop("wanted", "listed")
    for id_column, limit_column in _LIMITS.items():
        with_usage = skew_join(
            remaining, sales.groupBy(id_column).count(), id_column, "left", source=pairs
        )
        remaining = (
            with_usage.withColumn(limit_column, col(limit_column) - zeroifnull("count"))
            .filter(col(limit_column) > 0)
            .drop("count")
        )
    return remaining.join(sales, "seq", "left_anti").select(*without_counts.columns)


def _build_ticket_market(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``buyer, ticket, room, holds, seq`` for the open pairs given ``sales``; dummy buyers have null ``seq``."""
    with_counts = (
        _with_pair_counts(pairs)
        .join(sales.selectExpr("seq", "true AS holds"), "seq", "left")
        .fillna({"holds": False})
    )
    offers = snapshot(
        with_counts.withColumn("ticket", expr("string(if(units = 1, item_no, seq))")),
        most=F.max("wanted"),
    )
    dummy_requests = offers.rows.filter("units > 1 AND units < wanted").selectExpr(
        "concat('s', item_no) AS buyer",
        "ticket",
        "wanted - units AS room",
        "holds AS is_sold",
    )
    unsold = limit_per_group(
        dummy_requests.filter("NOT is_sold"),
        "buyer",
        ["ticket"],
        "room",
        offers.metrics["most"] or 1,
    )
    dummy_rows = dummy_requests.join(
        unsold.selectExpr("ticket", "true AS holds"), "ticket", "left"
    ).fillna({"holds": False})
    person_rows = offers.rows.selectExpr(
        "concat('p', person_no) AS buyer", "ticket", "room", "holds", "seq"
    )
    return union_all([person_rows, dummy_rows.drop("is_sold")])


def _split_buyers(market: DataFrame) -> DataFrame:
    """Split each buyer into parts with capacity of at most ``PART_ROOM``; return ``person_id, item_id, room, holds``.

    A buyer's held tickets fill their first parts. A ticket of part n is also requested by parts 2n and 2n + 1, modulo
    the part count, so an augmenting path gets from any full part to any other in a logarithmic number of steps.
    """
    with_part_counts = market.withColumn("parts", ceil(col("room") / PART_ROOM))
    needs_packing = col("holds") & (col("parts") > 1)
    numbered = add_row_numbers(
        with_part_counts.filter(needs_packing), ["ticket"], "place", ["buyer"]
    )
    primary_part = expr(
        f"coalesce((place - 1) div {PART_ROOM}, pmod(xxhash64(ticket), parts))"
    )
    assigned = union_all(
        [numbered, with_part_counts.filter(~needs_packing)]
    ).withColumn("home", primary_part)
    linked_parts = explode(
        expr("array_distinct(array(home, 2 * home % parts, (2 * home + 1) % parts))")
    )
    return assigned.withColumn("part", linked_parts).selectExpr(
        "concat_ws('/', buyer, part, parts) AS person_id",
        "ticket AS item_id",
        f"least(room - part * {PART_ROOM}, {PART_ROOM}) AS room",
        "holds AND part = home AS holds",
    )


def _maximize_ticket_sales(market: DataFrame, max_steps: int) -> tuple[DataFrame, int]:
    """Return the market with the maximum number of tickets held, and the upper bound that proves it optimal.

    The search's bound is valid for the unsplit market if its trees contain either all parts of a buyer or none.
    Augmenting paths may disconnect a buyer's parts, in which case the buyers are split again and the search repeats.
    """
    buyer = substring_index("person_id", "/", 1)
    part_count = substring_index("person_id", "/", -1).cast("bigint")
    while True:
        split_market = snapshot(_split_buyers(market))
        matching = split_market.rows.filter("holds").select("item_id", "person_id")
        search = finish_search(
            ChainSearch(split_market.rows, matching, split_market.count),
            split_market.rows,
            max_steps,
        )
        max_steps -= search.steps
        matching = search.sales.select(
            buyer.alias("buyer"),
            col("item_id").alias("ticket"),
            lit(True).alias("holds"),
        )
        market = stored(
            market.drop("holds")
            .join(matching, ["buyer", "ticket"], "left")
            .fillna({"holds": False})
        )
        is_bound_valid = (
            search.tree_persons.groupBy(buyer, part_count.alias("parts"))
            .count()
            .filter("count < parts")
            .isEmpty()
        )
        search.discard()
        discard(split_market)
        if is_bound_valid:
            return market, search.upper_bound


def maximize_units(
    pairs: DataFrame, max_steps: int = MAX_STEPS, start: DataFrame | None = None
) -> Solution:
    """Select the largest subset of ``pairs`` that respects all units and caps.

    ``pairs`` is the materialized output of ``build_pairs_with_limits``, and the solution's ``sales`` are rows of it.
    Raises ``UnprovenMaximum`` if the search needs more than ``max_steps``. ``start`` is a warm start: its distinct
    pairs are preferred wherever there is a choice, so that few are reassigned. They need not be feasible.
    """
    sellable = pairs.filter("units > 0 AND cap > 0").selectExpr(
        "seq", *PAIR_COLUMNS, "units", "bigint(cap) AS room"
    )
    warm_start_order = []
    if start is not None:
        sellable = sellable.join(
            start.select(*PAIR_COLUMNS, lit(True).alias("was_sold")),
            list(PAIR_COLUMNS),
            "left",
        )
        warm_start_order = [desc("was_sold")]
    initial_pairs = snapshot(
        _encode_ids(sellable), units=F.max("units"), room=F.max("room")
    )
    max_units, max_capacity = (
        initial_pairs.metrics[limit_column] or 1 for limit_column in _LIMITS.values()
    )

    def select_within_limits(with_counts: DataFrame) -> DataFrame:
        """Apply the item limits, then the person limits, preferring partners with the fewest alternatives."""
        offers = limit_per_group(
            with_counts,
            "item_id",
            [*warm_start_order, expr("listed / room"), "seq"],
            "units",
            max_units,
        )
        return limit_per_group(
            offers,
            "person_id",
            [*warm_start_order, expr("wanted / units"), "seq"],
            "room",
            max_capacity,
        )

    def find_safe_sales(open_pairs: DataFrame) -> DataFrame:
        with_counts = (
            open_pairs
            if open_pairs is initial_pairs.rows
            else _with_pair_counts(open_pairs)
        )
        return select_within_limits(
            with_counts.filter("wanted <= units OR listed <= room")
        )

    safe_result = sell_in_passes(
        initial_pairs, find_safe_sales, while_shrinking, _prune_pairs
    )
    greedy_sales = stored(
        select_within_limits(_with_pair_counts(safe_result.remaining.rows))
    )
    tickets = snapshot(
        _build_ticket_market(safe_result.remaining.rows, greedy_sales),
        shelved=count_if(expr("holds AND seq IS NULL")),
    )
    market, ticket_bound = _maximize_ticket_sales(tickets.rows, max_steps)
    sold = snapshot(
        pairs.join(
            market.filter("holds")
            .select("seq")
            .dropna()
            .union(safe_result.sales.select("seq")),
            "seq",
        )
    )
    upper_bound = safe_result.sold + ticket_bound - tickets.metrics["shelved"]
    if sold.count != upper_bound:
        raise UnprovenMaximum(
            f"{sold.count} units are sold, but the bound is {upper_bound}"
        )
    return Solution(sold.rows, sold.count, upper_bound)


def with_sold_flag(pairs: DataFrame, sales: DataFrame, upper_bound: int) -> DataFrame:
    """Return ``person_id, item_id, sold, units, cap, upper_bound`` for every row of ``build_pairs_with_limits``."""
    flagged = pairs.join(
        sales.select(*PAIR_COLUMNS, lit(True).alias("sold")), list(PAIR_COLUMNS), "left"
    ).fillna({"sold": False})
    return flagged.select(
        *PAIR_COLUMNS,
        "sold",
        "units",
        "cap",
        lit(upper_bound).cast("bigint").alias("upper_bound"),
    )
