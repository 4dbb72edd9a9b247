"""A table with soft deletes and compaction, for iterative jobs that reread it and remove keys as they go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from allotment.functions.skew import skew_join
from allotment.sources.scratch import Snapshot, snapshot

# Compact once this fraction of the keys is deleted, which bounds the total rewrite cost to a few times the table size.
_MAX_DELETED_FRACTION = 0.25


class SoftDeleteTable:
    """A materialized table whose ``rows`` may include soft-deleted keys; use ``alive`` to filter them out."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._write(rows)

    def _write(self, rows: DataFrame) -> None:
        self._table = snapshot(rows, keys=approx_count_distinct(self._key))
        self._struck: list[Snapshot] = []
        self.rows = self._table.rows

    def alive(self, df: DataFrame) -> DataFrame:
        if not self._struck:
            return df
        return skew_join(
            df, Snapshot.union(self._struck), self._key, "left_anti", source=self.rows
        )

    def strike(self, keys: Snapshot) -> None:
        """Soft-delete distinct keys. DataFrames previously derived from ``rows`` must not be read afterwards."""
        self._struck.append(keys)
        old_table = self._table
        if (
            sum(deleted.count for deleted in self._struck)
            >= _MAX_DELETED_FRACTION * old_table.metrics["keys"]
        ):
            self._write(self.alive(self.rows))
            old_table.discard()

    def discard(self) -> None:
        self._table.discard()
