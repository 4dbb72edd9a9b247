"""Tests that multi-megabyte synthetic texts are processed without truncation."""

import pytest

from allotment.llm import queries
from tests.compare import run_concurrently
from tests.inputs import frame
from tests.llm.corpora import SCHEMA, Doc, TextGenerator

NUM_WORDS = 400_000

# Per query: a column and its expected values for a long text, a copy with a benchmark item appended, and a short text.
EXPECTED = {
    queries.language_model_scores: ("n_tokens", [NUM_WORDS + 1, NUM_WORDS + 31, 51]),
    queries.benchmark_contamination: ("contaminated", [False, True, False]),
    queries.repeated_passages: ("n_removed", [0, NUM_WORDS, 0]),
    queries.quality_verdicts: ("n_words", [NUM_WORDS, NUM_WORDS + 30, 50]),
    queries.source_mix: ("size", [NUM_WORDS, NUM_WORDS + 30, 50]),
    queries.near_copy_classes: ("class_id", [1, 1, 3]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("long"))
    gen = TextGenerator(8)
    text = gen.text(NUM_WORDS)
    benchmark_item = gen.text(30)
    assert len(text) > 2 << 20
    docs = [Doc(1, text), Doc(2, f"{text} {benchmark_item}"), Doc(3, gen.text(50))]
    frame(spark, docs, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, [(1, benchmark_item)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return run_concurrently(
        lambda query: query(spark, data_dir).toArrow().sort_by("doc_id"), EXPECTED
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_long_text_is_not_truncated(results, query):
    column, expected = EXPECTED[query]
    assert results[query].result()[column].to_pylist() == expected
