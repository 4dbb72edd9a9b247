"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. The lanes advance in lockstep, each with its own coder, and update one
shared model, so each step is a few vectorized NumPy operations. Integer-only arithmetic makes the output identical
on every machine. No state is shared between blocks.

Layout (little-endian): a 16-bit digit count for each lane, followed by each lane's 32-bit digits.
"""

from __future__ import annotations

import numpy as np

MAX_VOCABULARY = 1 << 19

_IDS_PER_LANE = 512
_ORDER0_BITS = 20
_WEIGHT_BITS = 10
_ORDER2_BITS = 18
_TOTAL_BITS = _ORDER0_BITS + _WEIGHT_BITS

# Each context table entry packs, from low bits to high: the predicted id, its confidence, and a logical timestamp.
_ID_BITS, _TRUST_BITS = 20, 3
_MAX_CONFIDENCE = (1 << _TRUST_BITS) - 1
_NUM_MIXING_CONTEXTS = 2 << 2 * _TRUST_BITS

_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FULL_RANGE = (1 << 63) - 1
_NARROW_RANGE = 1 << 31


class _AdaptiveModel:
    """Models the distribution of the next id in each lane as a weighted mixture of three predictors.

    Order 0 uses the id frequencies observed so far. Orders 1 and 2 each predict the id that usually follows the
    previous one or two ids. The weights are the hit rates observed in the same mixing context, which consists of the
    confidence of both predictions and whether they agree.
    """

    def __init__(self, n_lanes: int, vocabulary: int):
        self._vocabulary = vocabulary
        self._counts = np.zeros(vocabulary, np.int64)
        self._outcomes = np.ones(_NUM_MIXING_CONTEXTS * 4, np.int64)
        self._cells = np.zeros(vocabulary + (1 << _ORDER2_BITS), np.int64)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._clock = np.arange(1, n_lanes + 1) << (_ID_BITS + _TRUST_BITS)
        self._steps = 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Recompute the frequencies and mixing weights from the counts. This is too expensive to run at every step."""
        smoothed_counts = 16 * self._counts + 1
        self._frequency = (
            1
            + smoothed_counts
            * ((1 << _ORDER0_BITS) - self._vocabulary)
            // smoothed_counts.sum()
        )
        self._cumulative = np.cumsum(self._frequency) - self._frequency
        self._id_at: np.ndarray | None = None
        neither, order1_only, order2_only, both = self._outcomes.reshape(-1, 4).T
        hits = np.stack([2 * order1_only + both, 2 * order2_only + both])
        self._weights = (hits << _WEIGHT_BITS - 1) // (
            neither + order1_only + order2_only + both + 4
        )

    def _predict(self) -> None:
        entries = self._cells.take(self._contexts)
        self._guess = entries & (1 << _ID_BITS) - 1
        self._trust = entries >> _ID_BITS & _MAX_CONFIDENCE
        self._situation = (self._trust[0] << _TRUST_BITS | self._trust[1]) << 1 | (
            self._guess[0] == self._guess[1]
        )
        self._guess_width = self._weights.take(self._situation, axis=1)
        self._order0_weight = (
            (1 << _WEIGHT_BITS) - self._guess_width[0] - self._guess_width[1]
        )
        self._guess_width <<= _ORDER0_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each lane's id in the cumulative distribution."""
        mass_below = self._guess_width * (self._guess < ids)
        mass_at_id = self._guess_width * (self._guess == ids)
        start = (
            self._order0_weight * self._cumulative.take(ids)
            + mass_below[0]
            + mass_below[1]
        )
        return (
            start,
            self._order0_weight * self._frequency.take(ids)
            + mass_at_id[0]
            + mass_at_id[1],
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each point, by removing order-1/2 mass and doing an order-0 lookup."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._vocabulary, dtype=np.int32), self._frequency
            )
        starts = self._order0_weight * self._cumulative.take(self._guess)
        is_ascending = self._guess[0] <= self._guess[1]
        starts[0] += self._guess_width[1] * ~is_ascending
        starts[1] += self._guess_width[0] * is_ascending
        mass_below = np.minimum(np.maximum(points - starts, 0), self._guess_width)
        return self._id_at.take(
            (points - mass_below[0] - mass_below[1]) // self._order0_weight, mode="clip"
        ).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id and predict the next. Predictions at zero confidence are replaced."""
        is_hit = self._guess == ids
        np.add.at(self._counts, ids, 1)
        np.add.at(self._outcomes, 4 * self._situation + is_hit[0] + 2 * is_hit[1], 1)
        confidence = np.minimum(
            np.maximum(self._trust + 3 * is_hit - 1, 0), _MAX_CONFIDENCE
        )
        prediction = self._guess + (self._trust == 0) * (ids - self._guess)
        # Lanes may share a context. The timestamp in the high bits makes last-write-wins deterministic across machines.
        np.maximum.at(
            self._cells,
            self._contexts.ravel(),
            (self._clock | confidence << _ID_BITS | prediction).ravel(),
        )
        self._clock += len(ids) << (_ID_BITS + _TRUST_BITS)

        bigram_hash = (self._contexts[0] * 0x9E3779B1 + ids * 0x85EBCA6B) >> 13 & (
            1 << _ORDER2_BITS
        ) - 1
        self._contexts[0], self._contexts[1] = ids, self._vocabulary + bigram_hash
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._refresh()
        self._predict()


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress a non-empty array of token ids, all less than ``vocabulary``."""
    if not ids.max() < vocabulary <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must be below the size of the vocabulary, which is at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _get_lane_shape(len(ids))
    model = _AdaptiveModel(n_lanes, vocabulary)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    # A lane's code is the sum of its ``low`` values, each shifted one more digit right. Carries propagate at the end.
    lows = np.zeros((n_steps + 2) * n_lanes, np.int64)
    cursor = np.arange(n_lanes)
    for step_ids in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    ):
        step_ids = step_ids.astype(np.int64)
        start, width = model.interval(step_ids)
        scale = range_size >> _TOTAL_BITS
        low += scale * start
        range_size = scale * width
        lows[cursor] = low
        needs_renorm = range_size < _NARROW_RANGE
        cursor += n_lanes * needs_renorm
        low *= ~needs_renorm
        range_size <<= _DIGIT_BITS * needs_renorm
        model.learn(step_ids)

    lengths = cursor // n_lanes + 2
    lows = lows.reshape(-1, n_lanes)[: lengths.max()]
    digits = lows >> _DIGIT_BITS
    digits[1:] += lows[:-1] & _DIGIT_MASK
    for pos in range(len(digits) - 1, 0, -1):
        digits[pos - 1] += digits[pos] >> _DIGIT_BITS
    used_mask = np.arange(len(digits)) < lengths[:, None]
    return lengths.astype("<u2").tobytes() + digits.astype("<u4").T[used_mask].tobytes()


def decode(encoded: bytes, n_ids: int, vocabulary: int) -> np.ndarray:
    """Invert ``encode``. Corrupt input gives wrong ids or raises ``ValueError``, so callers must verify a checksum."""
    n_lanes, n_steps = _get_lane_shape(n_ids)
    lengths = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    digits = np.frombuffer(encoded, "<u4", offset=2 * n_lanes)
    if lengths.min() < 2 or lengths.sum() != len(digits):
        raise ValueError("the block's lane table does not fit its size")
    model = _AdaptiveModel(n_lanes, vocabulary)
    cursor = np.cumsum(lengths) - lengths + 2
    offset = digits[cursor - 2].astype(np.int64) << _DIGIT_BITS | digits[cursor - 1]
    range_size = np.full(n_lanes, _FULL_RANGE)
    decoded = np.empty((n_steps, n_lanes), "<u4")
    for step_index in range(n_steps):
        scale = range_size >> _TOTAL_BITS
        decoded[step_index] = step_ids = model.locate(offset // scale)
        start, width = model.interval(step_ids)
        range_size = scale * width
        needs_renorm = range_size < _NARROW_RANGE
        shift = _DIGIT_BITS * needs_renorm
        offset = (offset - scale * start) << shift | digits.take(
            cursor, mode="clip"
        ) * needs_renorm
        range_size <<= shift
        cursor += needs_renorm
        model.learn(step_ids)
    return decoded.T.ravel()[:n_ids]
