"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Iterative algorithms write each step here. This truncates the lineage, survives executor loss, and gives the optimizer
accurate size statistics, so it only broadcasts tables that really are small. Each application has its own scratch
directory, which is deleted when the application exits.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from allotment.sources.filesystem import Location

_scratch_dirs: dict[str, str] = {}
_cleanup_stack: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "to_release", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured, except in local mode, which falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="allotment-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the scratch directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_dirs:
        scratch_dir = f"{checkpoint_dir.rstrip('/')}/allotment-{uuid.uuid4().hex}"
        Location(spark, scratch_dir).make_temporary_folder()
        _scratch_dirs[checkpoint_dir] = scratch_dir
    return f"{_scratch_dirs[checkpoint_dir]}/{purpose}-{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame,
    path: str,
    options: Mapping[str, Any] | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write a new Parquet directory and return the row ``count`` and any ``metrics`` observed during the write."""
    observation = Observation()
    aggregates = [
        column.alias(name)
        for name, column in {"count": F.count("*"), **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.options(**options or {}).parquet(path)
    return observation.get


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in the scratch directory, with the metrics observed while writing it."""

    rows: DataFrame
    metrics: Mapping[str, Any]
    _path: str

    @property
    def count(self) -> int:
        return self.metrics["count"]

    def with_rows(self, view: DataFrame) -> Snapshot:
        """Return a copy that exposes a projected or filtered view of the rows; ``count`` is then an upper bound."""
        return replace(self, rows=view)

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot from another session of the same application."""
        return spark.read.schema(self.rows.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the snapshot's files early. ``rows`` must not be read afterwards."""
        Location(self.rows.sparkSession, self._path).remove()

    def discard_part(self, column: str, value: int) -> None:
        """Delete one partition written by ``write_partitioned_snapshot``. Only the others may be read afterwards."""
        Location(self.rows.sparkSession, f"{self._path}/{column}={value:d}").remove()

    @staticmethod
    def union(snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read one or more snapshots with the same schema in a single scan."""
        first_df = snapshots[0].rows
        return first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(snap._path for snap in snapshots)
        )


def _new_snapshot_path(spark: SparkSession) -> str:
    path = scratch_path(spark, "step")
    if stack := _cleanup_stack.get():
        stack.callback(Location(spark, path).remove)
    return path


def snapshot(
    rows: DataFrame, options: Mapping[str, Any] | None = None, **metrics: Column
) -> Snapshot:
    """Materialize ``rows`` in the scratch directory, using the given Parquet write options."""
    path = _new_snapshot_path(rows.sparkSession)
    observed_metrics = write_with_metrics(rows, path, options, **metrics)
    return Snapshot(
        rows.sparkSession.read.schema(rows.schema).parquet(path), observed_metrics, path
    )


def write_partitioned_snapshot(
    rows: DataFrame, by: Sequence[str], options: Mapping[str, Any]
) -> Snapshot:
    """Write a snapshot partitioned on the ``by`` columns, using the given Parquet options. No metrics are collected."""
    path = _new_snapshot_path(rows.sparkSession)
    rows.write.partitionBy(*by).options(**options).parquet(path)
    return Snapshot(rows.sparkSession.read.schema(rows.schema).parquet(path), {}, path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and read them back, so that several downstream steps can reuse the result."""
    return snapshot(rows).rows


def discard(*snapshots: Snapshot) -> None:
    """Delete snapshots that are no longer needed."""
    for snap in snapshots:
        snap.discard()


@contextlib.contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete all snapshots created inside the block on exit, so that a long-running job does not fill the disk."""
    with contextlib.ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def snapshot_with_cleanup(compute: Callable[[], DataFrame]) -> Snapshot:
    """Snapshot the result of ``compute``, then delete any intermediate snapshots it created."""
    outer_context = copy_context()
    with released_afterwards():
        return outer_context.run(snapshot, compute())
