"""Track how much of each request file has already been loaded into a stored table.

The ledger lives in the table's directory. For every plain file and archive member, it records the number of lines
loaded and their digest. An entry is written first and only takes effect when the table commits with the same label, so
a crash between the two writes neither drops nor duplicates lines.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when, zeroifnull

from allotment.functions.skew import top_k
from allotment.sources.scratch import Snapshot, snapshot
from allotment.sources.staged_lines import (
    FILE_METADATA_COLUMNS,
    TEXT_KEY_COLUMNS,
    StagedLines,
    text_display_name,
)
from allotment.sources.store import StoredTable
from allotment.sources.text_files import list_files, scan_files

log = logging.getLogger(__name__)

LOAD_PREFIX = "load-"

_SCHEMA = (
    "label STRING, entry_no BIGINT, file_path STRING, member STRING, file_size BIGINT, "
    "file_modification_time TIMESTAMP, lines BIGINT, requests BIGINT, lines_digest BIGINT"
)


class ChangedInput(ValueError):
    """Raised when a file no longer starts with the lines previously loaded from it."""


class NewLines(NamedTuple):
    """Requests parsed from lines not yet loaded. They count as loaded once the table has a commit with this label."""

    requests: DataFrame
    line_count: int
    label: str


def is_load(label: str | None) -> bool:
    return bool(label) and label.startswith(LOAD_PREFIX)


class LoadLedger:
    """The load ledger of one stored table, as of the start of a load."""

    def __init__(self, store: StoredTable):
        self._store = store
        self._table = StoredTable(store.spark, f"{store.path}/loaded_files", _SCHEMA)
        self._loads = list(filter(is_load, store.labels))

    def loaded(self) -> DataFrame:
        """Return the latest committed entry for each source file.

        Unlabeled entries only update file metadata, so they need no matching table commit.
        """
        entries = self._table.read().filter(
            col("label").isNull() | col("label").isin(self._loads)
        )
        return top_k(
            entries.fillna({"member": ""}),
            TEXT_KEY_COLUMNS,
            [desc("entry_no"), desc("file_modification_time")],
            1,
        )

    def scan_unfamiliar(self, path: str) -> DataFrame | None:
        """Scan the files at ``path`` that are new or differ in size or modification time; return None if none do."""
        lines = scan_files(self._store.spark, path)
        if not self._loads:
            return lines
        changed_files = list_files(self._store.spark, path).join(
            self.loaded(), list(FILE_METADATA_COLUMNS), "left_anti"
        )
        # Safe to collect: this is a subset of the paths that Spark has just listed on the driver.
        changed_paths = [row.path for row in changed_files.select("path").collect()]
        return (
            scan_files(self._store.spark, path, changed_paths)
            if changed_paths
            else None
        )

    def claim(
        self, staged: StagedLines, reload_changed: bool = False
    ) -> NewLines | None:
        """Record the staged files in the ledger and return their new requests, continuing from the table's max ``seq``.

        If previously loaded lines were modified or truncated, raise ``ChangedInput`` and record nothing. With
        ``reload_changed``, such a file is reloaded from its first line instead.
        """
        unchanged = self._intact_parts(staged, reload_changed) if self._loads else None
        line_count = staged.line_count - (
            unchanged.metrics["lines"] if unchanged else 0
        )
        label = f"{LOAD_PREFIX}{uuid.uuid4().hex}" if line_count else None
        if staged.line_count:
            entry_columns = {
                "label": lit(label),
                "entry_no": lit(len(self._table.labels)),
            }
            self._table.append(staged.summary().withColumns(entry_columns))
        if not label:
            return None
        return NewLines(
            staged.requests(self._store.highest("seq"), unchanged and unchanged.rows),
            line_count,
            label,
        )

    def _intact_parts(self, staged: StagedLines, reload_changed: bool) -> Snapshot:
        previous = self.loaded().join(staged.texts, TEXT_KEY_COLUMNS, "left_semi")
        current = staged.summary(previous).select(
            *TEXT_KEY_COLUMNS, struct("lines", "lines_digest").alias("now")
        )
        is_unchanged = col("now").eqNullSafe(struct("lines", "lines_digest"))
        comparison = snapshot(
            previous.join(current, TEXT_KEY_COLUMNS, "left"),
            lines=zeroifnull(F.sum(when(is_unchanged, col("lines")))),
            changed=count_if(~is_unchanged),
            example=F.min(when(~is_unchanged, text_display_name())),
        )
        if comparison.metrics["changed"]:
            message = "lines that were loaded have changed in {changed} file(s), such as {example}"
            if not reload_changed:
                raise ChangedInput(message.format_map(comparison.metrics))
            log.warning(
                "%s; loading them again in full", message.format_map(comparison.metrics)
            )
        return comparison.with_rows(comparison.rows.filter(is_unchanged))
