"""Sort and hash nibble strings within a task.

Sorting 64-bit integers in NumPy is many times faster than hashing or comparing strings, so each string's leading
nibbles are packed into an integer key. Only longer strings are processed in full. A nibble is the low four bits of a
byte, and any higher bits must be determined by those four.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from allotment.llm.arrays import run_start_mask, gather, dense_ranks, sort_with_indices
from allotment.llm.batches import to_bytes
from allotment.llm.words import HASH_MULTIPLIER

# Layout of a 63-bit key: the bits reserved for the string length, and the maximum number of nibbles in the rest.
_SIZE_BITS, _MAX_WIDTH = 4, 14


class _NibbleWindowReader:
    """Reads windows of nibbles at arbitrary offsets as integer keys."""

    def __init__(self, nibbles: np.ndarray):
        self._half = len(nibbles) // 2 + 9
        values = np.zeros(2 * self._half + 1, np.uint8)
        np.bitwise_and(nibbles, 15, out=values[: len(nibbles)])
        # Pack two nibbles per byte, first for even offsets and then for odd offsets.
        pairs = np.concatenate([values[:-1], values[1:]]).view("<u2")
        pairs *= 0x1001
        pairs >>= 8
        self._windows = np.ndarray(
            len(pairs) - 7, ">u8", pairs.astype(np.uint8), strides=(1,)
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Return keys of up to ``width`` nibbles, zero-padded and followed by the length, capped at ``width + 1``."""
        capped_lengths = np.minimum(lengths, width + 1)
        keys = (
            self._windows[(starts >> 1) + (starts & 1) * self._half] >> (64 - 4 * width)
        ).view(np.int64)
        keys &= gather(
            -1 << 4 * np.maximum(width - np.arange(width + 2), 0), capped_lengths
        )
        keys <<= _SIZE_BITS
        return keys | capped_lengths


def hash_strings(strings: pa.LargeBinaryArray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    nibbles, lengths = to_bytes(strings)
    hashes = (
        _NibbleWindowReader(nibbles)
        .read(np.cumsum(lengths) - lengths, lengths, _MAX_WIDTH)
        .view(np.uint64)
    )
    hashes ^= np.uint64(xxh3_64_intdigest(b"", seed))
    for shift in (32, 29, 32):
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> shift
    long_indices = np.flatnonzero(lengths > _MAX_WIDTH)
    full_hashes = map(
        xxh3_64_intdigest,
        strings.take(long_indices).to_numpy(zero_copy_only=False),
        itertools.repeat(seed),
    )
    hashes[long_indices] = np.fromiter(full_hashes, np.uint64, len(long_indices))
    return hashes


def factorize_strings(
    strings: pa.LargeBinaryArray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct (small group ID, string) pair, in sorted pair order, and each pair's dense rank."""
    nibbles, lengths = to_bytes(strings)
    reader = _NibbleWindowReader(nibbles)
    starts = np.cumsum(lengths) - lengths

    def sort_by_prefix(
        indices: np.ndarray | slice, bucket_ids: np.ndarray, depth: int
    ) -> tuple:
        width = (63 - _SIZE_BITS - int(bucket_ids.max()).bit_length()) // 4
        keys = reader.read(starts[indices] + depth, lengths[indices] - depth, width)
        keys, order = sort_with_indices(keys | bucket_ids << (4 * width + _SIZE_BITS))
        is_run_start = run_start_mask(keys)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            (keys & 15) > width
        )
        return order, is_run_start, np.flatnonzero(is_tied), depth + width

    order, is_run_start, tied, depth = sort_by_prefix(slice(None), group_ids, 0)
    if len(tied):
        tie_order, is_run_start[tied], still_tied, _ = sort_by_prefix(
            order[tied], np.cumsum(is_run_start[tied]), depth
        )
        order[tied], tied = order[tied[tie_order]], tied[still_tied]
    if len(tied):
        full_ranks = (
            pc.rank(strings.take(order[tied]), tiebreaker="dense")
            .to_numpy()
            .view(np.int64)
        )
        keys, tie_order = sort_with_indices(
            np.cumsum(is_run_start[tied]) * (len(tied) + 1) + full_ranks
        )
        order[tied], is_run_start[tied] = order[tied[tie_order]], run_start_mask(keys)
    return order.compress(is_run_start), dense_ranks(order, is_run_start)
