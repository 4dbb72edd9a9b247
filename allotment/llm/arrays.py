"""Fast NumPy helpers for gathering, sorting and serializing numeric arrays within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def gather(
    values: np.ndarray,
    indices: np.ndarray,
    axis: int = 0,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Apply ``take`` to indices known to be in bounds. Its default mode is more than twice as slow."""
    return values.take(indices, axis, out, "wrap")


def clip_upper(values: np.ndarray, limit: int) -> np.ndarray:
    """Clip values to ``limit``. ``minimum`` is several times faster on two arrays than on an array and a scalar."""
    limits = np.empty(values.shape, values.dtype)
    limits.fill(limit)
    return np.minimum(values, limits, out=limits)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the index of each value in a permutation."""
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integers in ascending order and return them with their original indices."""
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 63:
        order = np.argsort(values)
        return gather(values, order), order
    # Sorting with the indices packed into the low bits is several times faster than ``argsort``.
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def dense_ranks(order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return each value's 0-based dense rank, given the sort order and the run-start mask of the sorted values."""
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
    return np.subtract(ranks, 1, dtype=np.int64)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a non-negative 64-bit integer array, and the inverse indices."""
    sorted_values, order = sort_with_indices(values)
    is_run_start = run_start_mask(sorted_values)
    return sorted_values.compress(is_run_start), dense_ranks(order, is_run_start)


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split 32-bit integers into four byte planes. Grouping bytes of equal significance improves compression."""
    values = values.astype(np.uint32, copy=False)
    return np.stack([(values >> shift).astype(np.uint8) for shift in range(0, 32, 8)])


def from_byte_planes(planes: Sequence[np.ndarray]) -> np.ndarray:
    values = planes[3].astype(np.uint32)
    for plane in planes[2::-1]:
        values <<= 8
        values |= plane
    return values
