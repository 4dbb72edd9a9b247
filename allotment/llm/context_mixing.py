"""Bitwise prediction of text by online logistic mixing of hashed contexts, on arrays inside a task.

The scheme is that of Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Bytes are
spelled in nibbles, common ones in a single nibble, which nearly halves the bits to predict. Every context of a nibble
has its own counts of the 16 values, and these counts give each of its four bits its log-odds. A mixer adds these
up with weights that a gate selects, and a last stage rescales the sum according to its size. Both keep learning as a
text is read.

Log-odds are stored in favour of the bit that occurred, so that one lookup serves a whole nibble. Mixer and last stage
are odd functions, so the probabilities of a bit's two values still add up to 1.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from allotment.llm.arrays import clip_upper, run_start_mask, gather
from allotment.llm.batches import from_bytes, to_bytes
from allotment.llm.word_blocks import Tokens

# The contexts are the last 3 and 5 nibbles, the word so far, and that with the previous word. The first two are spelled
# in 16 values and a word's end, so tables have a slot for every one that can occur. The last two have no bound, and are
# counted by ``word_contexts``.
_ORDERS, _SYMBOLS, _CONTEXTS = (3, 5), 17, 4
_TABLE_STARTS = np.cumsum([0, *(16 * _SYMBOLS**order for order in _ORDERS)]).tolist()
CELLS = _TABLE_STARTS[-1]

_PRIOR_COUNT = 0.2
_STEPS_PER_NAT = 10

# A gate for each depth in a word, and a gain for each size of the mixed log-odds.
_GATES, _GAINS = 12, 12

# A step moves a parameter by this rate times its mean gradient, damped while it has had few uses in the step.
_WEIGHT_RATE, _GAIN_RATE, _DAMPING = 0.3, 1.0, 400

# Work goes in runs of about this many nibbles, whose arrays stay in the processor's cache.
_RUN = 1 << 12

# Log-odds take 16 bytes a nibble, so they are laid out for whole texts of about this many nibbles at a time.
_PART_NIBBLES = 1 << 19

_END, _LEAD_IN = b"\n", 8
_ENDS_WORD, _UNUSED = 0x10, 0xFF

# For a range of the words and where each ends among its nibbles, writes their log-odds in the two word contexts.
WordOdds = Callable[[slice, np.ndarray, np.ndarray], None]


def build_nibble_code(byte_counts: np.ndarray) -> np.ndarray:
    """A prefix code in which the 12 commonest bytes take one nibble, the next 48 two and the others three."""
    code = np.full((256, 4), _UNUSED, np.uint8)
    for rank, byte in enumerate(np.argsort(-byte_counts, kind="stable")):
        nibbles = (
            [rank]
            if rank < 12
            else divmod(12 * 15 + rank, 16) if rank < 60 else [15, *divmod(byte, 16)]
        )
        code[byte, : len(nibbles)] = nibbles
        code[byte, len(nibbles) - 1] |= _ENDS_WORD * (byte in (ord(" "), ord(_END)))
    return code.view(np.uint32).ravel()


def bit_log_odds(
    seen: np.ndarray, other: np.ndarray | int, leave_one_out: np.ndarray | bool
) -> np.ndarray:
    """As one byte, the log-odds of a bit's value from how often it and the other value were seen."""
    ratio = (np.maximum(seen - leave_one_out, 0) + _PRIOR_COUNT) / (
        other + _PRIOR_COUNT
    )
    return np.clip(np.rint(np.log(ratio) * _STEPS_PER_NAT), -127, 127).astype(np.int8)


def nibble_log_odds(counts: np.ndarray, leave_one_out: bool) -> np.ndarray:
    """For each cell of whole slots, the log-odds of its nibble's four bits as one byte each.

    With ``leave_one_out``, they are what the counts would say had the nibble been seen once less. A counted text then
    looks like a new one, which is what the mixer must be tuned on.
    """
    by_value = counts.reshape(-1, 16).astype(np.float64)
    odds = np.empty((len(by_value), 16, 4), np.int8)
    for bit in reversed(range(4)):
        halves = by_value.reshape(len(odds), -1, 2)
        steps = bit_log_odds(halves, halves[:, :, ::-1], leave_one_out).reshape(
            len(odds), -1
        )
        odds[:, :, bit] = np.repeat(steps, 8 >> bit, axis=1)
        by_value = halves[:, :, 0] + halves[:, :, 1]
    return odds.reshape(-1).view(np.uint32)


class SparseContextTables:
    """The tables of the short contexts, holding only the ``slots`` that were counted. All others have even odds."""

    def __init__(self, slots: np.ndarray, odds: np.ndarray):
        self._odds = np.append(np.zeros(16, np.uint32), odds)
        self._starts = np.zeros(CELLS // 16, np.uint32)
        self._starts[slots] = np.arange(16, len(self._odds), 16)
        # The first table is small enough to be laid out in full, which saves it a lookup.
        self._first = self._odds.reshape(-1, 16)[
            self._starts[: _TABLE_STARTS[1] // 16] // 16
        ].ravel()

    def take(
        self, short: np.ndarray, long: np.ndarray, values: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the log-odds of some values, in these slots of the two tables, to the first two rows of ``out``."""
        gather(self._first, short << 4 | values, out=out[0])
        gather(self._odds, gather(self._starts, long) | values, out=out[1])


class EncodedTexts:
    """Texts as the model reads them: A-Z in lower case, words joined by one space, and an end mark.

    Attributes:
        n_bytes: the length of each text in that form.
        starts, lengths: where each text lies among the nibbles of all.
        words, word_of: the nibbles of the distinct words, and the place among them of each word in turn.
        gaps: which words in turn belong to the gap before a text.
    """

    def __init__(self, texts: Tokens | Sequence[bytes], code: np.ndarray):
        tokens = texts if isinstance(texts, Tokens) else Tokens.of(texts)
        (spaced, sizes), bounds = to_bytes(tokens.words), tokens.bounds
        # The end mark takes the place of the space after the last word, which is the empty word if there is no other.
        lasts = tokens.word_of[bounds[1:] - 2]
        endings, ending_of = np.unique(lasts, return_inverse=True)
        plain = spaced[1:].tobytes() + to_bytes(tokens.words.take(endings))[
            0
        ].tobytes().replace(b" ", _END)
        coded = (
            gather(code, np.frombuffer(plain, np.uint8))
            .tobytes()
            .translate(None, bytes([_UNUSED]))
        )
        nibbles = np.frombuffer(bytes([_ENDS_WORD]) + coded, np.uint8)
        word_lengths = np.diff(np.flatnonzero(nibbles >= _ENDS_WORD), prepend=-1)
        self.words = from_bytes(nibbles, word_lengths)
        self.n_bytes = np.add.reduceat(gather(sizes, tokens.word_of), bounds[:-1]) - (
            lasts > 0
        )

        word_of = np.delete(tokens.word_of, bounds[1:][lasts > 0] - 1)
        bounds[1:] -= np.cumsum(lasts > 0)
        word_of[bounds[1:] - 1] = len(sizes) + ending_of
        # Empty words before each text keep its contexts clear of the text before.
        self.word_of = np.insert(word_of, bounds[:-1].repeat(_LEAD_IN), 0)
        bounds += _LEAD_IN * np.arange(len(bounds))
        self.gaps = (bounds[:-1, None] + np.arange(_LEAD_IN)).ravel()
        self._word_ends = np.cumsum(gather(word_lengths, self.word_of))
        self.starts = self._word_ends[bounds[:-1] + _LEAD_IN - 1]
        self.lengths = self._word_ends[bounds[1:] - 1] - self.starts

    @functools.cached_property
    def _nibbles(self) -> np.ndarray:
        return to_bytes(self.words.take(self.word_of))[0]

    def count_into(self, counts: np.ndarray) -> None:
        """Add every nibble of the texts to the counts of its contexts in the tables."""
        cells = np.zeros(len(self._nibbles), np.uint32)
        for run, _, long, values in _iter_context_slots(self._nibbles):
            np.bitwise_or(long << 4, values, cells[run])
        cells[self.starts[:, None] - np.arange(1, _LEAD_IN + 1)] = 0
        cells.sort()
        firsts = np.flatnonzero(run_start_mask(cells))[1:]  # after those of the gaps
        used = cells[firsts]
        uses = np.diff(firsts, append=len(cells)).astype(counts.dtype)
        counts[used] += uses
        np.add.at(counts, used % _TABLE_STARTS[1], uses)

    def look_up(
        self, tables: SparseContextTables, word_odds: WordOdds
    ) -> Iterator[MixerBatch]:
        """The texts a few at a time, with their log-odds."""
        filled = np.cumsum(self.lengths) // _PART_NIBBLES
        bounds = np.append(self.starts - _LEAD_IN, len(self._nibbles))
        word_bounds = np.searchsorted(self._word_ends, bounds, "right")
        for first, end in itertools.pairwise(
            [*np.flatnonzero(np.diff(filled, prepend=-1)), len(filled)]
        ):
            nibbles = self._nibbles[bounds[first] : bounds[end]]
            words = slice(word_bounds[first], word_bounds[end])
            odds = np.empty((_CONTEXTS, len(nibbles)), np.uint32)
            word_odds(
                words, self._word_ends[words] - bounds[first], odds[len(_ORDERS) :]
            )
            for run, short, long, values in _iter_context_slots(nibbles):
                tables.take(short, long, values, odds[:, run])
            yield MixerBatch(
                self.starts[first:end] - bounds[first],
                self.lengths[first:end],
                odds.T,
                _compute_gates(nibbles),
            )


def _compute_gates(nibbles: np.ndarray) -> np.ndarray:
    """How deep in its word each nibble is. Each pass doubles the depth up to which that is known."""
    gates = np.append(False, nibbles[:-1] < _ENDS_WORD).view(np.uint8)
    known = 1
    while reach := min(known, _GATES - 1 - known):
        gates[reach:] = np.maximum(
            gates[reach:],
            (gates[:-reach] + reach) * (gates[reach:] >= reach).view(np.uint8),
        )
        known += reach
    return gates


def _iter_context_slots(
    nibbles: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Run by run: the run, its nibbles' slots in the tables of the last 3 and the last 5, and their values."""
    for start in range(_LEAD_IN, len(nibbles), 8 * _RUN):
        run = slice(start, min(start + 8 * _RUN, len(nibbles)))
        symbols = clip_upper(nibbles[start - 5 : run.stop - 1], _ENDS_WORD).astype(
            np.uint16
        )
        twos = symbols[1:] + symbols[:-1] * _SYMBOLS
        short = (symbols[4:] + twos[2:-1] * _SYMBOLS).astype(np.uint32)
        long = (twos[:-3] + 1).astype(np.uint32)
        long *= _TABLE_STARTS[1] // 16
        long += short
        yield run, short, long, (nibbles[run] & 15).astype(np.uint32)


class MixerBatch(NamedTuple):
    """Where some texts lie, and for each nibble its gate and, context by context, the log-odds of its four bits."""

    starts: np.ndarray
    lengths: np.ndarray
    odds: np.ndarray
    gates: np.ndarray

    def runs(
        self, nibbles: int = _RUN
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of about so many nibbles: the numbers of some texts, how many come from each, log-odds and gates.

        Every text is cut at the same offsets, into stretches that grow as less is left to learn, and its stretches
        come in order. So what is learned from a text does not depend on the texts beside it.
        """
        offset = 0
        open_texts = np.arange(len(self.lengths))
        by_context = self.odds.T
        while len(open_texts := open_texts[self.lengths[open_texts] > offset]):
            size = min(max(offset // 2, 128), _RUN)
            starts = self.starts[open_texts] + offset
            lengths = np.minimum(self.lengths[open_texts] - offset, size)
            stretches = list(map(slice, starts.tolist(), (starts + lengths).tolist()))
            for first in range(
                0, len(open_texts), together := math.ceil(nibbles / size)
            ):
                run = slice(first, first + together)
                odds = np.concatenate(
                    [by_context[:, stretch] for stretch in stretches[run]], axis=1
                )
                gates = np.concatenate(
                    [self.gates[stretch] for stretch in stretches[run]]
                )
                yield open_texts[run], lengths[run], odds.T, gates
            offset += size


def _to_mixer_inputs(odds: np.ndarray) -> np.ndarray:
    """The log-odds of some nibbles as floats: context, bit, nibble."""
    numbers = np.ascontiguousarray(odds.view(np.uint32).T)
    count = len(odds)
    inputs = np.empty((_CONTEXTS, 4, count), np.int8)
    # Each bit has the lowest bytes of numbers that start a byte further on. That is faster than to take every fourth.
    inputs[:, :, :-1] = np.ndarray(
        (_CONTEXTS, 4, count - 1), "<u4", numbers, strides=(4 * count, 1, 4)
    )
    inputs[:, :, -1] = numbers[:, -1:].view(np.int8)
    return inputs.astype(np.float32)


def _sizes(doubled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The place of each bit's gain among those of all mixers, from twice its mixed log-odds."""
    sizes = doubled.astype(np.int16)
    sizes = clip_upper(np.abs(sizes, sizes), _GAINS - 1)
    if len(lengths) > 1:
        count = _GAINS * len(lengths)
        sizes = sizes + np.arange(
            0, count, _GAINS, np.int16 if count < 1 << 15 else np.intp
        ).repeat(lengths)
    return sizes.astype(np.intp)


def _update_weights(
    weights: np.ndarray,
    gains: np.ndarray,
    lengths: np.ndarray,
    odds: np.ndarray,
    gates: np.ndarray,
) -> np.ndarray:
    """Move the weights (context, mixer and gate) and gains (mixer, size) by what each mixer makes of its nibbles.

    The result is one over the probability that each bit had before.
    """
    inputs, gates = _to_mixer_inputs(odds), gates.astype(np.intp)
    if len(lengths) > 1:
        gates += np.arange(0, weights.shape[1], _GATES).repeat(lengths)
    # Arrays are written over once they have served, so that few enough are in use to stay in the processor's cache.
    gated = gather(weights / (_STEPS_PER_NAT / 2), gates, 1)
    doubled = np.einsum("cbn,cn->bn", inputs, gated)
    sizes = _sizes(doubled, lengths)
    against = gather(gains.ravel() / -2, sizes, out=gated)
    against *= doubled
    np.exp(against.clip(-20, 20, against), against)
    total_odds = 1 + against
    error = np.divide(against, total_odds, against)

    doubled *= error
    slopes = np.bincount(sizes.ravel(), doubled.ravel(), gains.size).reshape(-1, _GAINS)
    gains += _GAIN_RATE / 2 * slopes / (lengths[:, None] + _DAMPING)
    del sizes
    each = np.einsum("cbn,bn->cn", inputs, error, out=doubled)
    uses = np.bincount(gates, minlength=weights.shape[1])
    slopes = [np.bincount(gates, row, len(uses)) for row in each]
    weights += _WEIGHT_RATE / _STEPS_PER_NAT / (uses + _DAMPING) * slopes
    return total_odds


@dataclass
class Mixers:
    """The weights (context, mixer, gate) and the gains (mixer, size) of one or more independent mixers."""

    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def untrained(cls) -> Mixers:
        weights = np.full((_CONTEXTS, 1, _GATES), 1 / _CONTEXTS, np.float32)
        return cls(weights, np.ones((1, _GAINS), np.float32))

    def copies(self, count: int) -> Mixers:
        return Mixers(
            self.weights.repeat(count, axis=1), self.gains.repeat(count, axis=0)
        )

    def read(
        self,
        readers: np.ndarray,
        lengths: np.ndarray,
        odds: np.ndarray,
        gates: np.ndarray,
    ) -> np.ndarray:
        """Have some of the mixers each read so many nibbles and learn from them; return the bits that it cost each."""
        weights = self.weights.take(readers, axis=1)
        gains = self.gains.take(readers, axis=0)
        total_odds = _update_weights(
            weights.reshape(_CONTEXTS, -1), gains, lengths, odds, gates
        )
        self.weights[:, readers], self.gains[readers] = weights, gains
        return np.add.reduceat(
            np.log2(total_odds.prod(axis=0)),
            np.cumsum(lengths) - lengths,
            dtype=np.float64,
        )


def train_mixer(mixer: Mixers, parts: Iterable[MixerBatch]) -> None:
    """Let one mixer learn from all texts. It reads them part by part, lest it end on the longest ones alone."""
    for part in parts:
        for _, _, odds, gates in part.runs():
            _update_weights(
                mixer.weights[:, 0], mixer.gains, np.array([len(gates)]), odds, gates
            )


def compute_code_lengths(mixer: Mixers, parts: Iterable[MixerBatch]) -> np.ndarray:
    """The bits that each text costs a fresh copy of the mixer."""

    def of_part(part: MixerBatch) -> np.ndarray:
        bits = np.zeros(len(part.lengths))
        mixers = mixer.copies(len(bits))
        for numbers, *run in part.runs(
            4 * _RUN
        ):  # these mixers are independent, so longer runs only save calls
            bits[numbers] += mixers.read(numbers, *run)
        return bits

    return np.concatenate(list(map(of_part, parts)))
