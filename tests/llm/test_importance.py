"""Tests for importance resampling against a brute-force reference that builds and hashes every n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from allotment.llm import ngram_buckets
from allotment.llm.importance import (
    HashedNgrams,
    rank_by_importance,
    importance_resample,
)
from tests.compare import collect_sorted_tuples
from tests.inputs import frame
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_edge_case_df,
    make_docs,
)


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_hashes(text: str | None, max_n: int = 3) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        words[i : i + n]
        for i in range(len(words))
        for n in range(1, min(max_n, len(words) - i) + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) for ngram in ngrams]


def reference_ranks(
    docs, target_texts, percent: int, ngrams: HashedNgrams
) -> list[tuple]:
    size = ngrams.buckets
    buckets = {
        doc.doc_id: [
            crc % size for crc in reference_ngram_hashes(doc.text, ngrams.longest)
        ]
        for doc in docs
    }
    source = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target = Counter(
        crc % size
        for text in target_texts
        for crc in reference_ngram_hashes(text, ngrams.longest)
    )
    n_source = source.total() + size
    n_target = target.total() + size
    log_ratio = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * n_source / ((source[b] + 1) * n_target))
        )
        for b in source
    }
    weight = {
        doc_id: sum(map(log_ratio.get, doc_buckets))
        for doc_id, doc_buckets in buckets.items()
    }

    def score(doc_id: int) -> int:
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        return weight[doc_id] + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )

    candidates = sorted(
        (-score(doc.doc_id), doc.doc_id)
        for doc in docs
        if len(reference_tokenize(doc.text)) >= 20
    )
    rank = {
        doc_id: n
        for n, (_, doc_id) in enumerate(
            candidates[: percent * len(candidates) // 100], 1
        )
    }
    return [
        (doc_id, len(buckets[doc_id]), weight[doc_id], score(doc_id), rank.get(doc_id))
        for doc_id in sorted(buckets)
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "Ab",
        "b",
        "É",
        "9",
        " ",
        "_",
        "\n",
        "\x00",
        "\x85",
        "\xa0",
        "x" * 255,
        "y" * 300,
    ]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1),
    st.integers(1, 5),
    st.sampled_from([1, 7, 10**6]),
)
def test_combined_crcs_match_crcs_of_joined_words(texts, max_n, dictionary_bytes):
    with mock.patch.object(ngram_buckets, "DICTIONARY_BYTES", dictionary_bytes):
        crcs, counts = ngram_buckets.compute_ngram_crcs(
            [text.encode() for text in texts], max_n
        )
    assert counts.tolist() == [
        len(reference_ngram_hashes(text, max_n)) for text in texts
    ]
    assert crcs.tolist() == [
        crc for text in texts for crc in reference_ngram_hashes(text, max_n)
    ]


@pytest.mark.parametrize(
    "ngrams", [HashedNgrams(), HashedNgrams(buckets=70_001, longest=2)]
)
def test_weights_and_ranks_match_reference(spark, ngrams):
    gen = TextGenerator(13)
    long_texts = [gen.text(500_000), "z" * 3_000_000]
    docs = make_docs(
        [
            *EDGE_CASE_TEXTS,
            *long_texts,
            *(gen.text(size) for size in range(15, 115)),
            *[gen.text(30)] * 3,
        ]
    )
    target_texts = [None, "", *[gen.text(60)] * 2, gen.text(40)]
    target_df = frame(
        spark, [(text, 1) for text in target_texts], "text STRING, doc_id INT"
    )
    ranks_df = rank_by_importance(
        make_edge_case_df(spark, docs), target_df, share=0.29, ngrams=ngrams
    )
    assert collect_sorted_tuples(ranks_df) == reference_ranks(
        docs, target_texts, 29, ngrams
    )


def test_resampling_favors_target_distribution_and_preserves_columns(spark):
    background_gen = TextGenerator(1)
    target_gen = TextGenerator(2)
    docs = make_docs(
        [
            *(target_gen.text(200) for _ in range(10)),
            *(background_gen.text(200) for _ in range(90)),
        ]
    )
    target_df = frame(spark, [(target_gen.text(5_000),)], "text STRING")
    sampled_df = importance_resample(
        make_edge_case_df(spark, docs), target_df, share=0.1
    )
    assert collect_sorted_tuples(sampled_df) == sorted(
        (*doc, *["other"] * len(CONFLICTING_COLUMNS)) for doc in docs[:10]
    )


def test_handles_empty_source_or_target(spark):
    docs = make_docs(["one two", None, TextGenerator(1).text(25)])
    empty_df = make_edge_case_df(spark, [])
    assert rank_by_importance(empty_df, make_edge_case_df(spark, docs)).isEmpty()
    ranks_df = rank_by_importance(make_edge_case_df(spark, docs), empty_df, share=1)
    assert collect_sorted_tuples(ranks_df) == reference_ranks(
        docs, [], 100, HashedNgrams()
    )
