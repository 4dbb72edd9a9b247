"""Tests for the conversation prefix trie against a brute-force reference. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, split

from allotment.llm.parentheses import BalancedParentheses
from allotment.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.compare import run_concurrently, collect_sorted_tuples
from tests.inputs import frame
from tests.llm.plain_trie import build_trie_rows, group_turns_by_conversation

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

EDGE_CASE_ROWS = [
    *[
        (-7, None, None, None),
        (-7, None, "", ""),
        (-7, 0, "user", "b"),
        (-7, 0, "user", "a"),
        (-7, 0, "user", "a"),
    ],
    *[(2**62, 1, "user", "🍇é" * 1_000_000), (2**62 + 1, 5, "user", "🍇é" * 1_000_000)],
    *[(9_000, 0, "ab", "c"), (9_001, 0, "a", "bc"), (None, 0, "user", "nobody's")],
]

# (max turns per row, max bytes per shard). The small limits force splits throughout the trie.
LAYOUTS = [(512, 8 << 20), (512, 1), (2, 200), (1, 1)]


def generate_chat_rows() -> list[tuple]:
    """Generate conversations from few distinct turns so they share long prefixes; about a third are identical."""
    rng, rows = random.Random(3), []
    for conv_id in rng.sample(range(8_999), 300):
        is_common = rng.random() < 1 / 3
        texts = (
            ["hi", "yes"]
            if is_common
            else rng.choices(["hi", "yes", ""], [6, 3, 1], k=rng.randint(1, 9))
        )
        rows += [
            (conv_id, 3 * n, "user" if n % 2 else "bot", text)
            for n, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    return rows + EDGE_CASE_ROWS


@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 40)), min_size=1, max_size=30)
)
def test_balanced_parentheses_match_stack_reference(runs):
    bits: list[bool] = []
    for n_open, n_close in [*runs, (1, 10_000)]:
        bits += [True] * n_open
        bits += [False] * min(n_close, 2 * sum(bits) - len(bits))
    stack, close_positions, parents = [], {}, {}
    for pos, is_open in enumerate(bits):
        if is_open:
            parents |= {pos: stack[-1]} if stack else {}
            stack.append(pos)
        else:
            close_positions[stack.pop()] = pos

    tree = BalancedParentheses(np.array(bits))
    open_positions = np.flatnonzero(bits)
    parens = "".join(")("[bit] for bit in bits)
    assert tree.find_close(open_positions).tolist() == [
        close_positions[pos] for pos in open_positions
    ]
    assert tree.find_close(np.array(list(parents), int), 1).tolist() == [
        close_positions[pos] for pos in parents.values()
    ]
    leaf_counts = [
        parens[pos : close_positions[pos] + 1].count("()") for pos in open_positions
    ]
    assert (
        tree.count_leaves(open_positions, tree.find_close(open_positions)).tolist()
        == leaf_counts
    )


@pytest.fixture(scope="module")
def tries(spark):
    conflicting_columns = dict.fromkeys(
        "place size count path start node high content".split(), lit("other")
    )
    turns_df = (
        frame(spark, generate_chat_rows(), SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    conv_ids_df = frame(spark, [(-9,), (-9,), (-7,), (None,)], "conv_id BIGINT")

    def collect_trie(layout):
        return collect_sorted_tuples(
            with_end_digests(
                build_prefix_trie(turns_df, conv_ids_df, None, *layout)
            ).drop("node")
        )

    return run_concurrently(collect_trie, LAYOUTS)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_trie_matches_brute_force_for_every_layout(tries, layout):
    assert tries[layout].result() == build_trie_rows(
        group_turns_by_conversation(generate_chat_rows()) | {-9: []}
    )


def test_saved_tokens_use_custom_size_expression(spark):
    rows = [
        (1, 0, "user", "good day"),
        (2, 0, "user", "good day"),
        (2, 1, "bot", "hello"),
        (3, 0, "user", "good day"),
    ]
    trie = build_prefix_trie(frame(spark, rows, SCHEMA), size=size(split("text", " ")))
    assert collect_sorted_tuples(trie.nodes, "depth", "n_convs", "saved_tokens") == [
        (0, 3, 4),
        (1, 3, 4),
        (2, 1, 0),
    ]
    assert collect_sorted_tuples(
        trie.ends.join(trie.nodes.select("node", "depth"), "node").drop("node")
    ) == [(1, 1), (2, 2), (3, 1)]


def test_empty_input_produces_no_nodes(spark):
    assert with_end_digests(build_prefix_trie(frame(spark, [], SCHEMA))).isEmpty()
