"""Parquet tables with atomic commits, so that a job can be interrupted at any point without corrupting them."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, zeroifnull
from pyspark.sql.types import BooleanType, StructField, StructType

from allotment.functions.frames import union_all
from allotment.functions.skew import top_k
from allotment.sources.filesystem import Location
from allotment.sources.scratch import write_with_metrics

log = logging.getLogger(__name__)

# Compact the table into a single directory after this many commits of one kind, to keep reads fast.
COMPACTION_THRESHOLDS = {"merge": 16, "append": 256}

# Number of full versions to retain. A restarted job may need the version before its own last replace and a compaction.
RETAINED_VERSIONS = 3

# Parquet skips pages using min/max statistics, so a key lookup in a sorted table reads about this many rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 100}

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(replace|append|merge)(?:-([\w.-]+))?")
_MARKER_PREFIX = "_committed-"
_INNER_MARKER = "_COMMITTED"  # legacy commit marker written by version 0.1
_TOMBSTONE_FIELD = StructField("_deleted", BooleanType())

Validator = Callable[[DataFrame], None]

_written_by_this_run: set[str] = set()


class _Commit(NamedTuple):
    kind: str
    label: str | None
    path: str


class StoredTable:
    """A single-writer table stored as numbered Parquet directories, one per commit.

    A commit becomes visible only once its marker file exists, so an interrupted write leaves the table unchanged.
    Labeled commits are idempotent, which makes it safe to retry a job or a micro-batch. A run deletes the directories
    it wrote itself once they are older than the last ``RETAINED_VERSIONS`` full versions; markers are never deleted.

    Args:
        key: the primary key columns. They must not be null, and are only required for tables that use merges.
        ordered_by: a column to sort the files by, so that selective filters on it can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        ordered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._ordered_by = ordered_by
        self._commits: list[_Commit] = []
        self._next_number = 1
        entries = set(Location(spark, path).entries())
        for name in sorted({entry.removeprefix(_MARKER_PREFIX) for entry in entries}):
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(name):
                self._next_number = int(match[1]) + 1
                if (
                    _MARKER_PREFIX + name in entries
                    or Location(spark, f"{path}/{name}/{_INNER_MARKER}").exists()
                ):
                    self._commits.append(_Commit(match[2], match[3], f"{path}/{name}"))

    @property
    def labels(self) -> list[str | None]:
        """The labels of all commits, oldest first."""
        return [commit.label for commit in self._commits]

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows or, if a commit is labeled ``before``, the rows as of just before that commit."""
        commits = self._in_effect(before)
        first_merge = next(
            (i for i, commit in enumerate(commits) if commit.kind == "merge"),
            len(commits),
        )
        base = self._scan(commits[:first_merge])
        delta_commits = commits[first_merge:]
        if not delta_commits:
            return base
        changes = self._scan(delta_commits, _TOMBSTONE_FIELD)
        unchanged = base.join(changes, self._require_key(), "left_anti")
        if len(delta_commits) > 1:
            changes = top_k(
                changes.select("*", "_metadata.file_path"),
                self._key,
                [desc("file_path")],
                1,
            )
        return self._conform(unchanged).union(
            self._conform(changes.filter(isnull(_TOMBSTONE_FIELD.name)))
        )

    def parquet_folders(self) -> list[str]:
        """Return plain Parquet directories holding the current rows, for external tools. Merges are compacted first."""
        if any(commit.kind == "merge" for commit in self._in_effect()):
            self.replace(self.read())
        return [commit.path for commit in self._in_effect()]

    def superseded_folders(self) -> list[str]:
        """Return the directories that are no longer read. The caller must delete those written by earlier runs."""
        replace_indices = [
            i for i, commit in enumerate(self._commits) if commit.kind == "replace"
        ]
        cutoff = (
            replace_indices[-RETAINED_VERSIONS]
            if len(replace_indices) >= RETAINED_VERSIONS
            else 0
        )
        return [commit.path for commit in self._commits[:cutoff]]

    def written_as(self, label: str) -> DataFrame:
        """Return the rows written by the ``append`` or ``replace`` commit with this label."""
        return self._scan([self._commits[self.labels.index(label)]])

    def highest(self, column: str) -> int:
        """Return the maximum value of an ID column, or 0 if the table is empty."""
        return (
            self.read().agg(zeroifnull(F.max(column))).first()[0]
            if self._commits
            else 0
        )

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self._commit("append", self._conform(rows), label)

    def replace(
        self, rows: DataFrame, label: str | None = None, check: Validator | None = None
    ) -> int:
        """Overwrite the table with ``rows``, unless ``check`` raises on them, and return the number of rows written."""
        return self._commit("replace", self._conform(rows), label, check)

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``, writing only the affected rows.

        Keys must be unique in ``upserts`` and must not appear in both arguments.
        """
        key = self._require_key()
        changes = [self._scan([]) if upserts is None else self._conform(upserts)]
        if deletes is not None:
            key_columns = (col(name).cast(self._schema[name].dataType) for name in key)
            changes.append(
                deletes.select(*key_columns, lit(True).alias(_TOMBSTONE_FIELD.name))
            )
        self._commit("merge", union_all(changes), label)

    def revise(self, old: DataFrame, new: DataFrame, label: str | None = None) -> None:
        """Replace ``old``, a subset of the table, with ``new`` by merging only the rows that differ."""
        old, new = self._conform(old), self._conform(new)
        self.merge(
            new.join(old, new.columns, "left_anti"),
            old.join(new, self._require_key(), "left_anti"),
            label,
        )

    def _require_key(self) -> list[str]:
        if not self._key:
            raise ValueError(
                f"the table at {self.path} needs a key to be merged into, or read after a merge"
            )
        return self._key

    def _in_effect(self, before: str | None = None) -> list[_Commit]:
        commits = (
            self._commits[: self.labels.index(before)]
            if before and before in self.labels
            else self._commits
        )
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == "replace"),
                default=0,
            ) :
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self._schema
            )
        )

    def _scan(
        self, commits: Sequence[_Commit], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*self._schema, *extra_fields])
        if not commits:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str | None,
        check: Validator | None = None,
    ) -> int:
        if label and label in self.labels:
            return 0
        name = f"{self._next_number:010d}-{kind}" + (f"-{label}" if label else "")
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        self._next_number += 1
        commit = _Commit(kind, label, f"{self.path}/{name}")
        if self._ordered_by:
            rows = (
                rows.orderBy(self._ordered_by)
                if kind == "replace"
                else rows.sortWithinPartitions(self._ordered_by)
            )
        row_count = write_with_metrics(
            rows, commit.path, _SMALL_PAGE_OPTIONS if self._ordered_by else None
        )["count"]
        _written_by_this_run.add(commit.path)
        if check:
            check(self._scan([commit]))
        Location(self.spark, f"{self.path}/{_MARKER_PREFIX}{name}").touch()
        self._commits.append(commit)
        for expired_path in _written_by_this_run.intersection(
            self.superseded_folders()
        ):
            Location(self.spark, expired_path).remove()
            _written_by_this_run.remove(expired_path)
        commit_counts = Counter(
            active_commit.kind for active_commit in self._in_effect()
        )
        if any(
            commit_counts[commit_kind] >= threshold
            for commit_kind, threshold in COMPACTION_THRESHOLDS.items()
        ):
            self.replace(self.read())
        return row_count


def overwrite_table(
    rows: DataFrame, path: str, check: Validator | None = None
) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``rows`` and return the rows read back from it."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    row_count = table.replace(rows, check=check)
    log.info("stored %d rows in %s", row_count, *table.parquet_folders())
    return table.read()
