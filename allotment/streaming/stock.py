"""Streaming job that maximizes units sold as stock is received and written off."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.counts import filter_by_keys
from allotment.operators.maximum import MAX_STEPS
from allotment.operators.stock import (
    maximize_units,
    build_pairs_with_limits,
    require_within_limits,
    with_sold_flag,
)
from allotment.rules import CAP, PAIR_COLUMNS
from allotment.sources.scratch import stored
from allotment.sources.tables import ORDERED_PAIRS_SCHEMA, SALES_SCHEMA
from allotment.streaming.job import StreamJob

log = logging.getLogger(__name__)


class MaxStockAllocator(StreamJob):
    """Maintain a maximum allocation in the ``allocation`` table from a stream of ``item_id, units`` stock movements.

    The ``stock`` table holds each item's balance, which may be negative. ``requests`` and ``caps`` are static and are
    interpreted as in ``build_pairs_with_limits``. A batch skips the solver if no requested item's available units
    change. Otherwise the solver warm-starts from the stored sales, and only added or revoked sales are written. The
    batch fails and leaves the allocation unchanged unless the result is proven optimal within ``max_steps`` and
    satisfies all limits. The ``limits`` table caches the pairs from the last solver run so that ``result`` does not
    have to recompute them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests: DataFrame,
        caps: DataFrame,
        cap: int = CAP,
        max_steps: int = MAX_STEPS,
    ):
        super().__init__(spark, folder)
        self.stock = self._table("stock", "item_id STRING, units BIGINT", ["item_id"])
        self.allocation = self._table("allocation", SALES_SCHEMA, PAIR_COLUMNS)
        self.limits = self._table(
            "limits", f"{ORDERED_PAIRS_SCHEMA}, units BIGINT, cap INT"
        )
        self._requests = requests
        self._caps = caps
        self._cap = cap
        self._max_steps = max_steps

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if label in self.allocation.labels:
            return
        deltas_df = self._adopt(
            batch_df.groupBy("item_id").agg(F.sum("units").alias("moved")).dropna()
        )
        joined_df = deltas_df.join(self.stock.read(before=label), "item_id", "left")
        balances_df = stored(
            joined_df.selectExpr(
                "item_id", "units AS earlier", "zeroifnull(units) + moved AS units"
            )
        )
        self.stock.merge(balances_df, label=label)
        changed_df = balances_df.filter(
            "greatest(units, 0) != greatest(coalesce(earlier, 1), 0)"
        )
        if (
            self.allocation.labels
            and filter_by_keys(self._requests, changed_df, "item_id").isEmpty()
        ):
            self.allocation.merge(label=label)
            log.info(
                "%s changes no sale: %d units sold",
                label,
                self.allocation.read().count(),
            )
        else:
            self._allocate(self.stock.read(), label)

    def _pairs(self, stock_df: DataFrame) -> DataFrame:
        return build_pairs_with_limits(self._requests, stock_df, self._caps, self._cap)

    def _allocate(self, stock_df: DataFrame, label: str) -> None:
        previous_sales_df = self.allocation.read()
        self.limits.replace(self._pairs(stock_df), label)
        solution = maximize_units(
            self.limits.written_as(label), self._max_steps, start=previous_sales_df
        )
        require_within_limits(solution.sales)
        self.allocation.revise(previous_sales_df, solution.sales, label)
        log.info("%s is allocated: %d units sold", label, solution.sold)

    def result(self) -> DataFrame:
        """Return ``person_id, item_id, sold, units, cap, upper_bound`` per requested pair, as of the last completed batch.

        If no batch has completed, first compute an initial allocation with one unit of stock per item.
        """
        pending_labels = (
            label
            for label in self.stock.labels
            if label and label not in self.allocation.labels
        )
        stock_df = self.stock.read(before=next(pending_labels, None))
        if not self.allocation.labels:
            self._allocate(stock_df, "start")
        sales_df = self.allocation.read()
        solved_labels = [
            label
            for label in self.allocation.labels
            if label and label in self.limits.labels
        ]
        # Folders written by older versions have no cached limits until the next solver run.
        pairs_df = (
            self.limits.written_as(solved_labels[-1])
            if solved_labels
            else self._pairs(stock_df)
        )
        return with_sold_flag(pairs_df, sales_df, sales_df.count())
