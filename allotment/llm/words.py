"""Word splitting and shingling for a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

# 2**64 divided by the golden ratio (Fibonacci hashing): an odd multiplier that mixes its input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words_with_sentinel(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as an end-of-text sentinel."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def shingles(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Return an iterator over all shingles of ``size`` consecutive words."""
    return zip(*(words[offset:] for offset in range(size)))


class HashedWords:
    """The concatenated 64-bit word hashes of several texts.

    Attributes:
        owner, position: for each word, the index of its text and its position within that text.
    """

    def __init__(self, texts: Iterable[Sequence[bytes]]):
        hashes_by_text = [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            for words in texts
        ]
        self._hashes = np.concatenate(hashes_by_text)
        self._counts = np.array([len(hashes) for hashes in hashes_by_text])
        self.owner = np.repeat(np.arange(len(hashes_by_text)), self._counts)
        self.position = (
            np.arange(len(self.owner))
            - (np.cumsum(self._counts) - self._counts)[self.owner]
        )

    def starts(self, size: int) -> np.ndarray:
        """Return the start indices of the ``size``-word shingles that lie within a single text."""
        return np.flatnonzero(self.position + size <= self._counts[self.owner])

    def runs(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word. Only the entries at ``starts(size)`` are valid."""
        shingle_hashes = self._hashes.copy()
        for offset in range(1, size):
            shingle_hashes *= HASH_MULTIPLIER
            shingle_hashes[:-offset] += self._hashes[offset:]
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
        return shingle_hashes * HASH_MULTIPLIER
