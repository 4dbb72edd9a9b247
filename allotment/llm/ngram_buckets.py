"""Compute the CRC-32 of every word n-gram in a batch of texts without materializing the n-grams.

The batch's distinct words, each wrapped in delimiters, are compiled into an Aho-Corasick automaton (1975). Each word
stores its CRC and length as a payload, so it is hashed only once, and a scan emits the payloads in text order. CRCs are
linear: the CRC of two concatenated strings can be derived from their CRCs and the length of the second. Adjacent
payloads can therefore be combined into the CRCs of all longer n-grams.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
import zlib
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np

# The automaton is freed recursively, so longer words are excluded from it and hashed at each occurrence.
LONGEST_ENTRY = 255

# Approximate amount of text per automaton, which bounds its memory use regardless of text length.
DICTIONARY_BYTES = 2 << 20

# Words consist of ASCII letters, digits and any non-ASCII bytes. All other bytes are normalized to spaces.
_IN_WORDS = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_NORMALIZED = bytes(
    byte if byte in _IN_WORDS else ord(" ") for byte in range(0x100)
).lower()

_LONG_WORD = re.compile(rb" ([^ ]{%d,})" % (LONGEST_ENTRY + 1))


def _shift_crc(crc: int, length: int) -> int:
    """Return the contribution of a string's CRC to the CRC of that string followed by ``length`` more bytes."""
    zeros = bytes(length)
    return zlib.crc32(zeros, crc) ^ zlib.crc32(zeros)


@functools.cache
def _build_shift_tables() -> np.ndarray:
    """Build ``_shift_crc`` lookup tables for each of a CRC's four bytes, indexed by ``256 * length + byte``."""
    one_byte_shift = np.array([_shift_crc(byte, 1) for byte in range(256)], np.uint32)
    tables = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(LONGEST_ENTRY):
        tables.append(tables[-1] >> 8 ^ one_byte_shift[tables[-1] & 0xFF])
    return np.hstack(tables)


def combine_crcs(
    left_crcs: np.ndarray, right_crcs: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRCs of concatenated string pairs from their individual CRCs."""
    table_offsets = np.minimum(right_lengths, LONGEST_ENTRY) << 8
    shifted = np.zeros_like(left_crcs)
    for i, table in enumerate(_build_shift_tables()):
        shifted ^= table.take(table_offsets | left_crcs >> 8 * i & 0xFF)
    for i in np.flatnonzero(right_lengths > LONGEST_ENTRY):
        shifted[i] = _shift_crc(int(left_crcs[i]), int(right_lengths[i]))
    return shifted ^ right_crcs


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def _scan(chunk: bytes) -> np.ndarray:
    """Return an (end offset, payload) row for each word of a normalized text that starts and ends with a space."""
    words = set(chunk.split())
    automaton = ahocorasick.Automaton()
    for word in words:
        if len(word) <= LONGEST_ENTRY:
            automaton.add_word(
                f" {word.decode('latin-1')} ", _pack_length_and_crc(word)
            )
    automaton.make_automaton()
    matches = automaton.iter(chunk.decode("latin-1")) if len(automaton) else ()
    if len(automaton) < len(words):
        matches = sorted(
            [
                *matches,
                *(
                    (match.end(), _pack_length_and_crc(match[1]))
                    for match in _LONG_WORD.finditer(chunk)
                ),
            ]
        )
    return np.fromiter(itertools.chain.from_iterable(matches), np.int64).reshape(-1, 2)


def _scan_in_chunks(text: bytes) -> Iterator[np.ndarray]:
    start = 0
    while start < len(text) - 1:
        end = text.index(b" ", min(start + DICTIONARY_BYTES, len(text) - 1))
        yield _scan(text[start : end + 1]) + (start, 0)
        start = end


def compute_ngram_crcs(
    texts: Sequence[bytes], longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the CRCs of all n-grams of 1 to ``longest`` words, in text order, and the n-gram count of each text.

    ASCII letters are lowercased, and the words of an n-gram are joined by a single space.
    """
    ends, payloads = np.concatenate(
        list(_scan_in_chunks(b" ".join([b"", *texts, b""]).translate(_NORMALIZED)))
    ).T
    crcs = payloads.astype(np.uint32)
    lengths = (payloads >> 32).astype(np.uint32)
    cumulative_words = np.searchsorted(
        ends, np.cumsum([len(text) + 1 for text in texts]), "right"
    )
    word_counts = np.diff(cumulative_words, prepend=0)
    remaining_words = np.repeat(cumulative_words, word_counts) - np.arange(len(crcs))

    ngram_crcs = np.empty((len(crcs), longest), np.uint32)
    ngram_crcs[:, 0] = current_crcs = crcs
    for offset in range(1, longest):
        crcs_with_space = combine_crcs(
            current_crcs[:-1], np.uint32(zlib.crc32(b" ")), np.uint32(1)
        )
        current_crcs = combine_crcs(crcs_with_space, crcs[offset:], lengths[offset:])
        ngram_crcs[: len(current_crcs), offset] = current_crcs
    offsets = np.arange(longest)
    return ngram_crcs[remaining_words[:, None] > offsets], np.maximum(
        word_counts[:, None] - offsets, 0
    ).sum(axis=1)
