"""Helpers for running Python in Spark tasks, for the few cases that built-in functions cannot handle."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from allotment.sources.filesystem import Location
from allotment.sources.scratch import scratch_path

Columns = Mapping[str, object]
ProgressCallback = Callable[[int], object]

_shipped_apps: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors, which may not have it installed, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_apps or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    target = Location(spark, scratch_path(spark, "library") + ".zip")
    target.write(buffer.getvalue())
    sc.addPyFile(target.uri())
    _shipped_apps.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to lists or arrays."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()  # the worker is reused, and its next task may need non-Arrow memory

    return df.mapInArrow(process_partition, schema)


class _ProgressAccumulator(AccumulatorParam):
    """Sums counts and reports the total whenever it crosses a multiple of ``interval``."""

    def __init__(self, report: ProgressCallback | None = None, interval: int = 1):
        self._report = report
        self._every = interval

    def __reduce__(self) -> tuple:
        return _ProgressAccumulator, ()  # executor-side copies count but do not report

    def zero(self, value: int) -> int:
        return 0

    def addInPlace(self, total: int, increment: int) -> int:
        if self._report and (total + increment) // self._every > total // self._every:
            self._report(total + increment)
        return total + increment


def with_progress(df: DataFrame, report: ProgressCallback, interval: int) -> DataFrame:
    """Return the same rows with progress reporting. The result should be written only once.

    As tasks finish, ``report`` is called with the cumulative row count, at most once per ``interval`` rows.
    Each call blocks Spark's scheduler, so ``report`` must be fast and must not use Spark.
    """
    _ship_library(df.sparkSession)
    row_counter = df.sparkSession.sparkContext.accumulator(
        0, _ProgressAccumulator(report, interval)
    )

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
