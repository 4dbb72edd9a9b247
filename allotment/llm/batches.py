"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from allotment.functions.tasks import Columns, map_partitions

SLICE_BYTES = 2 << 20

Groups = Iterator[tuple[int, Iterator[dict]]]


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes in ``column``. Individual values are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each of the ``slices`` of a DataFrame with a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, slices(batches, size)), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each row of a DataFrame with a ``text`` column to the tuples that ``func(**row)`` yields."""
    column_names = StructType.fromDDL(schema).names

    def process_batch(batch: pa.RecordBatch) -> Columns:
        results = [result for row in batch.to_pylist() for result in func(**row)]
        return {
            name: [result[i] for result in results]
            for i, name in enumerate(column_names)
        }

    return map_texts(df, process_batch, schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[Groups], Iterable[Columns]],
    schema: str,
    shuffle: Callable[[DataFrame, str], DataFrame] = lambda df, key: df.repartition(
        key
    ),
) -> DataFrame:
    """Shuffle by ``key`` and apply ``func`` to each partition's (key, rows) groups, sorted by ``order_by``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        return func(
            itertools.groupby(
                (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(key)
            )
        )

    return map_partitions(
        shuffle(df, key).sortWithinPartitions(key, *order_by), process_partition, schema
    )


def get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """Return the ``text`` column of a batch as raw bytes."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def from_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into binary strings of the given lengths, without copying."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_bytes(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their lengths."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
