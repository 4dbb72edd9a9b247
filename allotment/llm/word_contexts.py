"""Exact counts for word-based contexts, whose cardinality keeps growing with the corpus.

A phrase is a 64-bit key followed by nibbles, and each nibble's context is everything before it in the phrase. Phrases
with different keys therefore share no context and can be counted independently, and one short phrase represents all
the contexts of a word. Everything in this module operates on arrays within a single task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from allotment.llm.answer_coding import encode_responses, decode_responses
from allotment.llm.arrays import (
    to_byte_planes,
    run_start_mask,
    unique_with_inverse,
    from_byte_planes,
    gather,
    invert_permutation,
)
from allotment.llm.batches import from_bytes, to_bytes
from allotment.llm.context_mixing import EncodedTexts, WordOdds, bit_log_odds
from allotment.llm.nibble_sorting import factorize_strings, hash_strings

_KEY_BYTES = 8
_MAX_COUNT = (1 << 32) - 1

# Counts below _FEW use a log-odds lookup table. In single-value contexts, log-odds saturate at a count of _CERTAIN.
_FEW, _CERTAIN = 1 << 7, 1 << 16

# Prefix length in nibbles. To limit skew, unigrams and words that follow a hot word are split here, and the prefix is
# hashed into the suffix's key. No key then holds the whole vocabulary: each has at most a few thousand prefixes, and
# the suffixes are spread over as many keys.
_HEAD = 3

# Log-odds are gathered for this many words at a time, so the working arrays fit in the CPU cache.
_RUN_WORDS = 1 << 13

# Maps each key to a small partition id, which selects the request that its phrases go into.
Partitioner = Callable[[np.ndarray], np.ndarray]


def compute_word_keys(words: Sequence[bytes], code: np.ndarray) -> np.ndarray:
    """Return the keys of the phrases that follow the given words or the start of a text."""
    texts = EncodedTexts([b" ".join([*words, b"."])], code)
    return np.unique(hash_strings(texts.words, 0)[texts.word_of[:-1]])


class _PartitionedPhrases:
    """Phrases partitioned by key into requests. Each phrase is a key plus an index into ``sequences`` of nibbles."""

    def __init__(
        self,
        keys: np.ndarray,
        sequences: pa.Array,
        sequence_ids: np.ndarray,
        partitioner: Partitioner,
    ):
        partition_ids = partitioner(keys)
        self._order = np.argsort(partition_ids, kind="stable")
        self._sizes = np.bincount(partition_ids)
        self._keys, self._spellings, self._spelled = (
            keys,
            sequences,
            gather(sequence_ids, self._order),
        )

    def questions(self, counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield the partition id and serialized request for each non-empty partition."""
        keys, (nibbles, lengths) = gather(self._keys, self._order), to_bytes(
            self._spellings.take(self._spelled)
        )
        starts = np.cumsum(self._sizes) - self._sizes
        offsets = np.append(0, np.cumsum(lengths))
        is_run_start = run_start_mask(keys)
        is_run_start[starts] = True
        planes = np.concatenate(
            [to_byte_planes(lengths), to_byte_planes(gather(counts, self._order))]
        )
        compressor = zstandard.ZstdCompressor(1)
        for partition_id in np.flatnonzero(self._sizes).tolist():
            span = slice(
                starts[partition_id], starts[partition_id] + self._sizes[partition_id]
            )
            parts = [
                np.uint32(self._sizes[partition_id]),
                *planes[:, span],
                is_run_start[span],
                keys[span].compress(is_run_start[span]),
            ]
            parts.append(nibbles[offsets[span.start] : offsets[span.stop]])
            yield partition_id, compressor.compress(b"".join(parts))

    def answered(
        self, responses: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode responses, given in request order; return the log-odds, the phrase lengths and the phrase order."""
        lengths = gather(to_bytes(self._spellings)[1], self._spelled)
        return decode_responses(responses, lengths), lengths, self._order


class Phrases:
    """The distinct phrases in a batch of texts, for the unigram (current word) and bigram (plus previous) contexts.

    Args:
        hot_keys: ``compute_word_keys`` of words with too many successors for one task. These do not affect results.
    """

    def __init__(
        self, texts: EncodedTexts, hot_keys: np.ndarray, partitioner: Partitioner
    ):
        # Sorting by nibbles maximizes the log-odds that each phrase shares with the previous one.
        sort_order, ranks = factorize_strings(
            texts.words, np.zeros(len(texts.words), np.int64)
        )
        words = texts.words.take(sort_order)
        word_ids = gather(ranks, texts.word_of)
        id_bits = len(words).bit_length()
        id_mask = (1 << id_bits) - 1
        bigrams, bigram_ids = unique_with_inverse(
            np.roll(word_ids, 1) << id_bits | word_ids
        )
        # Unigrams come first and are treated as following an extra hot word with key 0.
        self._uses = (word_ids, bigram_ids + len(words))
        self._gaps = texts.gaps
        previous_ids = np.append(np.full(len(words), len(words)), bigrams >> id_bits)
        sequence_ids = np.append(np.arange(len(words)), bigrams & id_mask)
        word_keys = np.append(hash_strings(words, 0), np.uint64(0))
        is_hot = pc.is_in(word_keys[:-1], pa.array(hot_keys)).to_numpy(
            zero_copy_only=False
        )
        self._cut = np.flatnonzero(gather(np.append(is_hot, True), previous_ids))

        prefixes = pc.binary_slice(words, 0, _HEAD).dictionary_encode()
        prefixes, prefix_ids = (
            prefixes.dictionary,
            prefixes.indices.to_numpy().astype(np.int64)[sequence_ids[self._cut]],
        )
        prefix_phrases, self._head_of = unique_with_inverse(
            previous_ids[self._cut] << id_bits | prefix_ids
        )
        keys = gather(word_keys, previous_ids)
        self._first_head = len(previous_ids)
        keys[self._cut] += hash_strings(prefixes, 1)[prefix_ids]
        sequence_ids[self._cut] += len(words)
        self._dealt = _PartitionedPhrases(
            np.append(keys, word_keys[prefix_phrases >> id_bits]),
            pa.concat_arrays(
                [words, pc.binary_replace_slice(words, 0, _HEAD, b""), prefixes]
            ),
            np.append(sequence_ids, 2 * len(words) + (prefix_phrases & id_mask)),
            partitioner,
        )

    def questions(self, counted: bool) -> Iterator[tuple[int, bytes]]:
        """Return ``(partition id, request)`` pairs for the phrases. Occurrence counts are zero unless ``counted``."""
        counts = np.bincount(np.concatenate(self._uses))
        for phrase_ids in self._uses:
            np.subtract.at(counts, phrase_ids[self._gaps], 1)
        prefix_counts = np.bincount(self._head_of, counts[self._cut])
        return self._dealt.questions(
            np.concatenate([counts, prefix_counts], dtype=np.uint32, casting="unsafe")
            * counted
        )

    def odds(self, responses: Sequence[bytes]) -> WordOdds:
        """Decode responses, in request order, into a function that writes both contexts' log-odds for a word range."""
        odds, lengths, order = self._dealt.answered(responses)
        starts = np.empty(len(order), np.int64)
        starts[order] = np.cumsum(lengths) - lengths
        # Two offsets per word: where its prefix's log-odds start, and where they would if adjacent to its suffix's.
        base_offsets = starts[: self._first_head].repeat(2).reshape(-1, 2)
        base_offsets[:, 0][self._cut] = starts[self._first_head :][self._head_of]
        base_offsets[:, 1][self._cut] -= _HEAD

        def fill_word_odds(words: slice, ends: np.ndarray, out: np.ndarray) -> None:
            bounds = np.append(0, ends)
            for start in range(0, len(ends), _RUN_WORDS):
                chunk_bounds = bounds[start : start + _RUN_WORDS + 1]
                segment_bounds = chunk_bounds.repeat(2)[:-1]
                word_starts = chunk_bounds[:-1].repeat(2)
                segment_bounds[1::2] = np.minimum(
                    chunk_bounds[:-1] + _HEAD, chunk_bounds[1:]
                )
                sizes = np.diff(segment_bounds)
                nibble_positions = np.arange(chunk_bounds[0], chunk_bounds[-1])
                for phrase_ids, row in zip(
                    self._uses, out[:, chunk_bounds[0] : chunk_bounds[-1]]
                ):
                    indices = (
                        gather(
                            base_offsets, phrase_ids[words][start : start + _RUN_WORDS]
                        ).ravel()
                        - word_starts
                    ).repeat(sizes)
                    gather(odds, np.add(indices, nibble_positions, indices), out=row)

        return fill_word_odds


def _unpack_request(question: bytes) -> tuple[np.ndarray, ...]:
    content = np.frombuffer(question, np.uint8, offset=4)
    n_phrases = int(np.frombuffer(question, np.uint32, 1)[0])
    is_run_start = content[8 * n_phrases : 9 * n_phrases]
    rest = content[9 * n_phrases :]
    key_bytes = _KEY_BYTES * np.count_nonzero(is_run_start)
    return (
        content[: 8 * n_phrases].reshape(8, n_phrases),
        is_run_start,
        rest[:key_bytes],
        rest[key_bytes:],
    )


def _pack_odds_pair(
    bit_counts: np.ndarray, opposite_counts: np.ndarray | int
) -> np.ndarray:
    """Pack the full-count and leave-one-out ``bit_log_odds`` into the low byte of each half of a uint64."""
    full, leave_one_out = (
        bit_log_odds(bit_counts, opposite_counts, flag).view(np.uint8).astype(np.uint64)
        for flag in (False, True)
    )
    return full | leave_one_out << 32


@functools.cache
def _build_odds_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build ``_pack_odds_pair`` tables for all four bits in a single-value context, and for one bit with low counts."""
    return _pack_odds_pair(np.arange(_CERTAIN + 1), 0) * 0x01010101, _pack_odds_pair(
        *np.divmod(np.arange(_FEW**2), _FEW)
    )


def _compute_multi_value_odds(
    context_ids: np.ndarray, values: np.ndarray, value_counts: np.ndarray
) -> np.ndarray:
    """Compute ``_pack_odds_pair`` for each value's four bits from its count. ``context_ids`` must ascend from 0."""
    cells = 16 * context_ids + values
    odds = np.zeros(len(values), np.uint64)
    totals = np.zeros(
        16 * (context_ids[-1] + 1),
        np.promote_types(np.min_scalar_type(value_counts.sum()), np.uint32),
    )
    np.add.at(totals, cells, value_counts.astype(totals.dtype))
    for _ in range(4):
        bit_counts = gather(totals, cells)
        opposite_counts = gather(totals, cells ^ 1)
        bit_odds = gather(
            _build_odds_tables()[1],
            ((bit_counts * _FEW + opposite_counts) & (_FEW**2 - 1)).astype(np.intp),
        )
        table_misses = np.flatnonzero((bit_counts | opposite_counts) >= _FEW)
        bit_odds[table_misses] = _pack_odds_pair(
            bit_counts[table_misses].astype(np.int64), opposite_counts[table_misses]
        )
        odds <<= 8
        odds |= bit_odds
        totals = totals[::2] + totals[1::2]
        cells = cells >> 1
    return odds


def _compute_phrase_odds(
    keys: np.ndarray, sequences: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Return the full-count log-odds of every nibble of the distinct phrases, followed by the leave-one-out log-odds.

    The phrases must be sorted so that those sharing a context are adjacent.
    """

    def lookup_single_value_odds(value_counts: np.ndarray) -> np.ndarray:
        return _build_odds_tables()[0].take(value_counts, mode="clip")

    def find_non_singletons(is_group_start: np.ndarray) -> np.ndarray:
        return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))

    nibbles, lengths = to_bytes(sequences)
    # These defaults are correct once a phrase has diverged from all others. The loop overwrites the nibbles up to there.
    odds = lookup_single_value_odds(counts).repeat(lengths)
    positions, is_context_start = np.cumsum(lengths) - lengths, run_start_mask(keys)
    while len(shared := find_non_singletons(is_context_start)):
        positions, counts, is_context_start = (
            gather(column, shared) for column in (positions, counts, is_context_start)
        )
        values = gather(nibbles, positions)
        is_cell_start = is_context_start | run_start_mask(values)
        cell_starts = np.flatnonzero(is_cell_start)
        cell_counts = np.diff(
            gather(np.cumsum(counts) - counts, cell_starts), append=counts.sum()
        )
        cell_odds = lookup_single_value_odds(cell_counts)
        is_first_cell = gather(is_context_start, cell_starts)
        if len(multi_value := find_non_singletons(is_first_cell)):
            cell_odds[multi_value] = _compute_multi_value_odds(
                np.cumsum(is_first_cell[multi_value]) - 1,
                values[cell_starts[multi_value]] & 15,
                cell_counts[multi_value],
            )
        odds[positions] = gather(cell_odds, np.cumsum(is_cell_start) - 1)
        positions, is_context_start = positions + 1, is_cell_start
    halves = np.empty((2, len(odds)), np.uint32)
    halves[0], halves[1] = odds, odds.view(np.uint32)[1::2]
    return halves.ravel()


class MergedPhraseCounts:
    """The deduplicated phrases of several requests, with their counts summed.

    A phrase requested with a non-zero count gets leave-one-out log-odds; any other gets full-count log-odds.
    """

    def __init__(self, requests: Sequence[bytes]):
        parts = list(
            zip(
                *map(
                    _unpack_request,
                    map(zstandard.ZstdDecompressor().decompress, requests),
                )
            )
        )
        planes, is_run_start, keys, nibbles = (
            np.concatenate(part, axis=-1) for part in parts
        )
        lengths = from_byte_planes(planes[:4])
        counts = from_byte_planes(planes[4:])
        keys = pa.array(keys.view(np.uint64)).dictionary_encode()
        sequences = from_bytes(nibbles, lengths)
        key_ids = gather(
            keys.indices.to_numpy().astype(np.int64),
            np.cumsum(is_run_start, dtype=np.int64) - 1,
        )
        distinct_indices, phrase_ids = factorize_strings(sequences, key_ids)
        self._keys = keys.dictionary.to_numpy()[key_ids[distinct_indices]]
        self._spellings = sequences.take(distinct_indices)
        self._counts = np.bincount(phrase_ids, counts).astype(np.int64)
        self._wanted = phrase_ids + len(distinct_indices) * (counts > 0)
        self._ends = np.cumsum([len(request_mask) for request_mask in parts[1]])

    def answers(self) -> list[bytes]:
        """Return the response to each request, assuming no other instance holds phrases with these keys."""
        odds = _compute_phrase_odds(self._keys, self._spellings, self._counts)
        return self._split(odds, np.tile(to_bytes(self._spellings)[1], 2), self._wanted)

    def pass_on(self, partitioner: Partitioner) -> Iterator[tuple[int, bytes]]:
        """Return ``(partition id, request)`` pairs that forward all merged phrases to the next stage."""
        partitioned, counts, _ = self._onward(partitioner)
        return partitioned.questions(counts)

    def pass_back(
        self, partitioner: Partitioner, responses: Sequence[bytes]
    ) -> list[bytes]:
        """Build the response to each original request from the responses to the forwarded requests."""
        partitioned, _, forwarded_indices = self._onward(partitioner)
        odds, lengths, order = partitioned.answered(responses)
        return self._split(odds, lengths, invert_permutation(order)[forwarded_indices])

    def _onward(
        self, partitioner: Partitioner
    ) -> tuple[_PartitionedPhrases, np.ndarray, np.ndarray]:
        requested_ids, inverse = np.unique(self._wanted, return_inverse=True)
        is_counted, phrase_ids = np.divmod(requested_ids, len(self._keys))
        # Split counts that would overflow the request's 32-bit field across several copies of the phrase.
        extra_copies, remainders = np.divmod(
            self._counts[phrase_ids] * is_counted, _MAX_COUNT
        )
        last_indices = np.cumsum(extra_copies + 1) - 1
        phrase_ids = phrase_ids.repeat(extra_copies + 1)
        counts = np.full(len(phrase_ids), _MAX_COUNT)
        counts[last_indices] = remainders
        return (
            _PartitionedPhrases(
                self._keys[phrase_ids], self._spellings, phrase_ids, partitioner
            ),
            counts,
            (last_indices - extra_copies)[inverse],
        )

    def _split(
        self, odds: np.ndarray, lengths: np.ndarray, requested_ids: np.ndarray
    ) -> list[bytes]:
        starts = np.cumsum(lengths) - lengths
        return encode_responses(
            odds,
            gather(lengths, requested_ids),
            self._ends[:-1],
            gather(starts, requested_ids),
        )
