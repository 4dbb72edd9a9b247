"""Tests for relative Lempel-Ziv substring deduplication against a reference that stores every window."""

import pytest

from allotment.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_edge_case_df,
    make_docs,
    words,
)


def removed_positions(docs, window):
    seen, removed = set(), {}
    for doc in sorted(docs):
        doc_words, removed[doc.doc_id] = words(doc.text), set()
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen:
                removed[doc.doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def corpus():
    generator = TextGenerator(5)
    passage = generator.words(120)
    long_text = generator.text(5_000)
    texts = [
        long_text,
        long_text.replace(" ", "\n "),
        generator.edited(long_text, 60),
        f"{generator.text(25)} " * 6,
    ]
    for length in (18, 19, 20, 21, 39, 40, 64, 100) * 4:
        start = generator.random.randrange(len(passage) - length)
        texts.append(
            " ".join(
                generator.words(length % 7)
                + passage[start : start + length]
                + generator.words(length % 5)
            )
        )
    # With a two-word vocabulary, every anchor is a hot key and most repeats span factor boundaries.
    texts += [
        " ".join(generator.random.choices("ab", [5, 1], k=150)) for _ in range(40)
    ]
    return make_docs(texts + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize("window, broadcast_limit", [(20, "10m"), (20, -1), (3, "10m")])
def test_removes_exactly_the_duplicate_windows(
    spark, set_conf, window, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    docs = corpus()
    expected = removed_positions(docs, window)
    rows = sorted(
        remove_repeated_passages(make_edge_case_df(spark, docs), window).collect()
    )
    for doc, row in zip(sorted(docs), rows, strict=True):
        doc_words, removed = words(doc.text), expected[doc.doc_id]
        assert row[:3] == (doc.doc_id, len(doc_words), len(removed))
        assert [pos for span in row.spans for pos in range(*span)] == sorted(removed)
        assert row.text == " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed
        )
