"""Tests for source mixing: token targets against a reference budget redistribution, and schedule uniformity."""

from collections import Counter

import pytest

from allotment.llm.mixing import mix_sources
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import Doc, TextGenerator, make_edge_case_df, words

BLOCK_SIZE = 16

# Document counts by source, in code point order. U+FF5E sorts before the emoji, unlike in UTF-16.
DOCS_PER_SOURCE = {
    "": 3,
    "Big": 1,
    "blank": 0,
    "hot": 150,
    "é": 20,
    "～": 9,
    "🍇": 30,
    None: 12,
}


def corpus() -> list[Doc]:
    gen = TextGenerator(7)
    rows = [
        (gen.text(gen.random.randint(1, 90)), source)
        for source, n in DOCS_PER_SOURCE.items()
        for _ in range(n)
    ]
    rows += [(None, "blank"), (" ", "hot"), (gen.text(3_000), "hot")]
    return [
        Doc(doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(rows, -5)
    ]


DOCS = corpus()
TOKENS_PER_SOURCE = {
    source: sum(len(words(doc.text)) for doc in DOCS if doc.source == source)
    for source in DOCS_PER_SOURCE
}


def expected_token_targets(weights: dict, budget: float) -> dict:
    targets, weights = dict.fromkeys(DOCS_PER_SOURCE, 0.0), dict(weights)
    while weights:
        targets |= {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source in weights
            if targets[source] > 3 * TOKENS_PER_SOURCE[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            targets[source] = 3 * TOKENS_PER_SOURCE[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(usage_df, targets):
    sampled_tokens = Counter()
    for doc, row in zip(DOCS, collect_sorted_tuples(usage_df), strict=True):
        assert row[:4] == (
            doc.doc_id,
            len(words(doc.text)),
            TOKENS_PER_SOURCE[doc.source],
            pytest.approx(targets[doc.source]),
        )
        assert row[4] <= 3 * row[1]
        sampled_tokens[doc.source] += row[4]
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5001
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        make_edge_case_df(spark, DOCS), (1, 2, 3), block_words=BLOCK_SIZE
    )


def test_redistributes_excess_budget_and_meets_targets(mixture):
    targets = expected_token_targets(
        {source: 1 + n % 3 for n, source in enumerate(DOCS_PER_SOURCE)},
        sum(TOKENS_PER_SOURCE.values()),
    )
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in TOKENS_PER_SOURCE.items())
        < len(DOCS_PER_SOURCE)
    )
    assert_meets_targets(mixture.usage(), targets)


def test_named_weights_with_infeasible_budget(spark):
    weights = {"é": 1, None: 5}
    usage_df = mix_sources(make_edge_case_df(spark, DOCS), weights, share=2).usage()
    assert_meets_targets(
        usage_df, expected_token_targets(weights, 2 * sum(TOKENS_PER_SOURCE.values()))
    )


def test_schedule_interleaves_sources_evenly_in_fixed_size_blocks(mixture):
    slot_sizes = Counter()
    source_by_slot = {}
    words_used = Counter()
    for (
        slot,
        offset,
        source,
        doc_id,
        epoch,
        first_word,
        n_words,
    ) in collect_sorted_tuples(mixture.schedule):
        assert (
            offset == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        assert (
            first_word == words_used[doc_id, epoch]
            and not words_used[doc_id, epoch + 1]
        )
        slot_sizes[slot] += n_words
        words_used[doc_id, epoch] += n_words
    block_counts = Counter(source_by_slot.values())
    seen = Counter()
    for slot, source in source_by_slot.items():
        seen[source] += 1
        assert slot_sizes[slot] == BLOCK_SIZE or seen[source] == block_counts[source]
        assert all(
            abs(seen[other] - seen.total() * n / block_counts.total()) < 4
            for other, n in block_counts.items()
        )


def test_schedule_is_independent_of_row_order_and_partitioning(
    spark, set_conf, mixture
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rerun = mix_sources(
        make_edge_case_df(spark, DOCS[::-1]), (1, 2, 3), block_words=BLOCK_SIZE
    )
    assert collect_sorted_tuples(rerun.schedule) == collect_sorted_tuples(
        mixture.schedule
    )


def test_whole_document_repeat_counts_match_usage(spark, mixture):
    docs_df = make_edge_case_df(spark, DOCS)
    mixed_df = mixture.whole_documents(docs_df)
    repeat_counts = Counter(collect_sorted_tuples(mixed_df, "doc_id", "text"))
    assert mixed_df.columns == docs_df.columns
    for doc, (_, size, _, _, sampled_tokens) in zip(
        DOCS, collect_sorted_tuples(mixture.usage())
    ):
        assert abs(repeat_counts[doc[:2]] * size - sampled_tokens) <= size / 2
