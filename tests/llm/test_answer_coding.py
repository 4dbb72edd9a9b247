"""Test that log-odds encoding is lossless and that shared prefixes add negligible size."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from allotment.llm.answer_coding import encode_responses, decode_responses

PHRASES = st.lists(
    st.sampled_from([0, 7, 0x12121212, 0xFF00FF01]), max_size=20
) | st.just([7] * 30)


def flatten_phrases(phrases: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [log_odds for phrase in phrases for log_odds in phrase], np.uint32
    ), np.array(list(map(len, phrases)))


def packed(queries: list[list[list[int]]]) -> list[bytes]:
    phrases = [phrase for query in queries for phrase in query]
    return encode_responses(
        *flatten_phrases(phrases), np.cumsum(list(map(len, queries)))[:-1]
    )


@settings(deadline=None)
@given(st.lists(st.lists(PHRASES, min_size=1), min_size=1, max_size=5))
def test_responses_round_trip_when_reordered(queries):
    log_odds, lengths = flatten_phrases(
        [phrase for query in reversed(queries) for phrase in query]
    )
    assert np.array_equal(decode_responses(packed(queries)[::-1], lengths), log_odds)


def test_shared_prefix_is_stored_once():
    rng = np.random.default_rng(0)
    prefix = rng.integers(1, 1 << 32, 8).tolist()
    suffixes = rng.integers(1, 1 << 32, (1_000, 1)).tolist()
    without_prefix, with_prefix = packed(
        [suffixes, [prefix + suffix for suffix in suffixes]]
    )
    assert len(with_prefix) < len(without_prefix) + 60
