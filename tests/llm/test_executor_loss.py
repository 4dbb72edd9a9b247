"""Test that cross-document operators return the same rows when shuffle output is lost mid-job."""

import pytest

from allotment.llm import queries
from allotment.llm.prefix_trie import build_prefix_trie, with_end_digests
from allotment.llm.steps import step
from tests.compare import collect_sorted_tuples


def conversation_trie(spark, folder):
    return with_end_digests(
        build_prefix_trie(
            queries.read(spark, folder, "conversations"), shard_bytes=2_000
        )
    )


QUERIES = [
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.source_mix,
    queries.token_file_index,
    queries.near_copy_classes,
    queries.personal_data_spans,
    queries.benchmark_like_sample,
    conversation_trie,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_unchanged_after_shuffle_loss(spark, sample_folder, request, query):
    expected = collect_sorted_tuples(query(spark, sample_folder))
    request.getfixturevalue("losing_shuffle_output")
    assert collect_sorted_tuples(step(query(spark, sample_folder)).rows) == expected


def test_quality_scores_within_tolerance_after_shuffle_loss(
    spark, sample_folder, request
):
    def compute_scores():
        return dict(
            collect_sorted_tuples(
                step(queries.quality_scores(spark, sample_folder)).rows,
                "doc_id",
                "score",
            )
        )

    expected = compute_scores()
    request.getfixturevalue("losing_shuffle_output")
    assert compute_scores() == pytest.approx(expected, abs=1e-6)
