"""Tests that results and row counts stay exact when shuffle output is lost mid-job."""

import pytest

from allotment.queries import demand, lines, outcomes
from allotment.sources.scratch import snapshot
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (lines.sequence_requests, lines.SEQUENCE_REQUESTS_SQL),
        (demand.contested_requests, demand.CONTESTED_REQUESTS_SQL),
        (outcomes.rejected_requests, outcomes.REJECTED_REQUESTS_SQL),
    ],
    ids=["row numbers", "salted joins", "the quick rule"],
)
def test_rows_and_count_are_exact_after_shuffle_output_loss(
    spark, odd_folder, losing_shuffle_output, query, statement
):
    result = snapshot(query(spark, odd_folder))
    assert_matches_sql(result.rows, statement, odd_folder)
    assert result.count == result.rows.count()
