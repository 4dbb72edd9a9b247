"""Lossless compression of the log-odds responses that shards return to text blocks.

Each nibble of a phrase has four one-byte log-odds. The phrases in a request are sorted, so most share a log-odds
prefix with the previous phrase and are front-coded. Log-odds repeat where a phrase has no competing phrase, so the
suffixes are run-length encoded as the changed values plus a bitmap of their positions.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from allotment.llm.arrays import run_start_mask, gather
from allotment.llm.batches import concat_ranges

_MAX_SHARED_NIBBLES = 12

# Responses are processed in chunks of about this many phrases, so that the arrays fit in the CPU cache.
_RUN_PHRASES = 1 << 14

# A response starts with the sizes of its first two sections: the shared prefix lengths and the bitmap.
_HEADER = struct.Struct("<II")


def _runs(ends: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield the response slice and phrase slice of each chunk, given the end phrase index of each response."""
    bounds = np.append(0, ends)
    for start, end in itertools.pairwise(
        [*np.flatnonzero(run_start_mask(ends // _RUN_PHRASES)), len(ends)]
    ):
        yield slice(start, end), slice(bounds[start], bounds[end])


def _shared_prefix_lengths(
    odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Count the leading nibbles each phrase shares with the previous one. Zero log-odds are cheaper in the bitmap."""
    prefix_lens = np.zeros(len(lengths), np.uint8)
    max_lens = np.minimum(lengths, np.append(0, lengths[:-1]))
    max_lens[splits] = 0
    active = np.flatnonzero(max_lens)
    prev_starts = np.append(0, starts[:-1])
    for depth in range(_MAX_SHARED_NIBBLES):
        current = gather(odds[depth:], gather(starts, active))
        is_shared = (current == gather(odds[depth:], gather(prev_starts, active))) & (
            current != 0
        )
        prefix_lens[active] = is_shared + np.uint8(depth)
        if not len(
            active := active.compress(
                is_shared & (gather(max_lens, active) > depth + 1)
            )
        ):
            break
    return prefix_lens


def encode_responses(
    odds: np.ndarray,
    lengths: np.ndarray,
    splits: np.ndarray,
    starts: np.ndarray | None = None,
) -> list[bytes]:
    """Encode the 32-bit ``odds`` of phrases with these lengths, starting a new response at each index in ``splits``.

    Phrases are assumed to be contiguous in ``odds`` unless ``starts`` gives their offsets.
    """
    # Front coding leaves few repeats, so spend minimal time searching for matches.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    compress = zstandard.ZstdCompressor(compression_params=params).compress

    def pack(response_prefix_lens: np.ndarray, suffixes: np.ndarray) -> bytes:
        is_new = run_start_mask(suffixes)
        parts = (
            response_prefix_lens,
            np.packbits(np.append(is_new, True)),
            gather(suffixes, np.flatnonzero(is_new)),
        )
        sections = list(map(compress, parts))
        return b"".join([_HEADER.pack(*map(len, sections[:2])), *sections])

    responses = []
    ends = np.append(splits, len(lengths))
    starts = np.cumsum(lengths) - lengths if starts is None else starts
    for chunk, phrases in _runs(ends):
        offsets = starts[phrases]
        sizes = lengths[phrases]
        bounds = ends[chunk][:-1] - phrases.start
        shared = _shared_prefix_lengths(odds, offsets, sizes, bounds)
        suffixes = gather(odds, concat_ranges(offsets + shared, sizes - shared)).view(
            np.uint8
        )
        responses += map(
            pack,
            np.split(shared, bounds),
            np.split(suffixes, 4 * np.cumsum(sizes - shared)[bounds - 1]),
        )
    return responses


def _fill_shared_prefixes(
    odds: np.ndarray, starts: np.ndarray, prefix_lens: np.ndarray
) -> None:
    active, depth = np.flatnonzero(prefix_lens), 0
    while len(active):
        # Consecutive phrases that share a nibble all copy it from the phrase preceding the run.
        previous = active - 1
        source_starts = np.maximum.accumulate(
            gather(starts, previous) * (gather(prefix_lens, previous) <= depth)
        )
        odds[depth:][gather(starts, active)] = gather(odds[depth:], source_starts)
        depth += 1
        active = active.compress(gather(prefix_lens, active) > depth)


def _run_length_decode(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Repeat each byte from its bound to the next, using a prefix XOR of the deltas, eight bytes at a time."""
    decoded = np.zeros(bounds[-1] // 8 * 8 + 8, np.uint8)
    deltas = values.copy()
    deltas[1:] ^= values[:-1]
    decoded[bounds[:-1]] = deltas
    words = decoded.view("<u8")
    for shift in (8, 16, 32):
        words ^= words << shift
    words[1:] ^= np.bitwise_xor.accumulate(words[:-1] >> 56) * 0x0101010101010101
    return decoded[: bounds[-1]]


def decode_responses(responses: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
    """Decode responses into concatenated 32-bit log-odds, given the lengths of all their phrases."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack(response: bytes) -> tuple[np.ndarray, np.ndarray]:
        (lens_size, bitmap_size), body = (
            _HEADER.unpack_from(response),
            memoryview(response)[_HEADER.size :],
        )
        sections = (
            body[:lens_size],
            body[lens_size : lens_size + bitmap_size],
            body[lens_size + bitmap_size :],
        )
        response_prefix_lens, bitmap, values = (
            np.frombuffer(decompress(section), np.uint8) for section in sections
        )
        return response_prefix_lens, _run_length_decode(
            values, np.flatnonzero(np.unpackbits(bitmap).view(bool))
        )

    prefix_lens, suffixes = zip(*map(unpack, responses))
    offsets = np.append(0, np.cumsum(lengths))
    odds = np.empty(offsets[-1], np.uint32)
    for chunk, phrases in _runs(np.cumsum(list(map(len, prefix_lens)))):
        out = odds[offsets[phrases.start] : offsets[phrases.stop]]
        starts = offsets[phrases] - offsets[phrases.start]
        shared = np.concatenate(prefix_lens[chunk])
        out[concat_ranges(starts + shared, lengths[phrases] - shared)] = np.concatenate(
            suffixes[chunk]
        ).view(np.uint32)
        _fill_shared_prefixes(out, starts, shared)
    return odds
