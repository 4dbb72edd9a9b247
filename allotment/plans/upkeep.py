"""Maintenance jobs for stored requests, holdings and weights. Each is atomic and idempotent."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from allotment.functions.numbering import add_row_numbers
from allotment.operators.allocation import exclude_rows
from allotment.operators.counts import aggregate_request_pairs
from allotment.operators.holdings import (
    select_holdings_within_cap,
    allocate_remaining_capacity,
    compute_weight_changes,
)
from allotment.rules import ANCHORED, CAP, PAIR_COLUMNS
from allotment.sources.scratch import snapshot, stored
from allotment.sources.store import StoredTable, overwrite_table

log = logging.getLogger(__name__)


class DeletionReport(NamedTuple):
    rows_deleted: int
    rows_remaining: int


def delete_withdrawn(store: StoredTable, withdrawals: DataFrame) -> DeletionReport:
    """Delete the rows whose ``seq`` is in ``withdrawals``; null, unknown and duplicate values are ignored."""
    existing = store.read()
    to_delete = snapshot(
        existing.select("seq").join(
            withdrawals.select("seq").distinct(), "seq", "left_semi"
        )
    )
    report = DeletionReport(to_delete.count, existing.count() - to_delete.count)
    if to_delete.count:
        store.merge(deletes=to_delete.rows)
    log.info("%d requests deleted, %d remain", *report)
    return report


def merge_weights(weights: StoredTable, requests: DataFrame) -> DataFrame:
    """Upsert each requested item's demand as its weight and deduplicate by item; return the changes."""
    existing = weights.read()
    changes = stored(compute_weight_changes(existing, requests))
    inserts = changes.filter(col("change_type") == "inserted").drop("weight_id")
    upserts = changes.filter(col("change_type") == "updated").unionByName(
        _with_new_ids(inserts, weights, "weight_id")
    )
    superseded = existing.join(
        changes.dropna(subset="weight_id"), "weight_id", "left_anti"
    )
    weights.merge(upserts, superseded)
    return changes.drop("weight_id")


def cap_holdings(
    holdings: StoredTable, weights: DataFrame, removals_path: str, cap: int = CAP
) -> DataFrame:
    """Delete holdings that exceed the cap, after recording them at ``removals_path``; return the retained rows."""
    existing = holdings.read()
    retained = stored(select_holdings_within_cap(existing, weights, cap))
    holdings.merge(
        deletes=overwrite_table(
            exclude_rows(existing, retained).select("seq"), removals_path
        )
    )
    return retained


def top_up_holdings(
    holdings: StoredTable,
    requests: DataFrame,
    run_id: str,
    cap: int = CAP,
    policy: str = ANCHORED,
) -> DataFrame:
    """Append sales that fit the remaining capacity, once per ``run_id``; return them with their request's ``seq``."""
    label = f"top-up-{run_id}"
    sales = stored(
        allocate_remaining_capacity(holdings.read(before=label), requests, cap, policy)
    )
    if label not in holdings.labels:
        holdings.append(
            _with_new_ids(sales.select(*PAIR_COLUMNS), holdings, "seq"), label
        )
    return sales


def apply_changes(holdings: StoredTable, changes: DataFrame) -> None:
    """Merge the output of ``compute_reallocation_changes``: delete lost pairs and leave one row per other pair."""
    existing = holdings.read()
    deduplicated = aggregate_request_pairs(existing).select(*PAIR_COLUMNS, "seq")
    joined = stored(changes.join(deduplicated, list(PAIR_COLUMNS), "full"))
    is_retained = ~col("change_type").eqNullSafe("lost")
    inserts = joined.filter(is_retained & col("seq").isNull()).select(*PAIR_COLUMNS)
    holdings.merge(
        _with_new_ids(inserts, holdings, "seq"),
        exclude_rows(existing, joined.filter(is_retained)),
    )


def _with_new_ids(df: DataFrame, table: StoredTable, id_column: str) -> DataFrame:
    """Add sequential ids in ``id_column``, continuing from the table's highest. ``df`` must have one row per item."""
    return add_row_numbers(df, ["item_id"], id_column).withColumn(
        id_column, col(id_column) + table.highest(id_column)
    )
