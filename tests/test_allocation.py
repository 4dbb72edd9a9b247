"""Tests for the quick-rule allocation heuristic on hand-traced cases and random markets."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from allotment import InvalidAllocation, allocate, require_feasible, violations
from allotment.operators.outcomes import find_rejected_requests
from allotment.rules import POLICIES
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.inputs import (
    EDGE_CASE_IDS,
    Request,
    frame,
    parse_shorthand,
    generate_small_markets,
)

# (ordered requests, positions granted by the anchored policy, positions granted by the least-degree policy)
CASES = {
    "the lower degree wins": ("a1 a2 b1", [2, 3], [2, 3]),
    "the first row wins a tie": ("a1 b1", [1], [1]),
    "the last row below the first wins": (
        "a1 b1 c1 a2 a3 c4",
        [3, 4, 5, 6],
        [2, 4, 5, 6],
    ),
    "a repeat raises the degree": ("a1 a1 b1 c2 c2", [3, 4], [3, 4]),
    "a winning repeat keeps the first row": ("a1 a2 a3 b1 b1", [2, 3, 4], [2, 3, 4]),
    "the cap keeps the latest on a tie": ("a1 a2 a3 a4 a5", [3, 4, 5], [3, 4, 5]),
    "a cut item is not offered again": (
        "a1 a2 a3 a4 b4 b5 b6 b7 c5 d6",
        [1, 2, 3, 8, 9, 10],
        [1, 2, 3, 8, 9, 10],
    ),
}


@pytest.fixture(scope="module")
def granted(spark):
    rows = [
        (name, *row[:3])
        for name, (shorthand, *_) in CASES.items()
        for row in parse_shorthand(shorthand)
    ]
    requests_df = frame(
        spark, rows, "market STRING, seq BIGINT, person_id STRING, item_id STRING"
    )
    return {
        policy: brute_force.group_by_key(
            collect_sorted_tuples(
                allocate(requests_df, policy=policy, by=["market"]), "market", "seq"
            )
        )
        for policy in POLICIES
    }


@pytest.mark.parametrize("case", CASES)
def test_allocation_matches_hand_traced_case(granted, case):
    assert [granted[policy][case] for policy in POLICIES] == list(CASES[case][1:])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(st.sampled_from(EDGE_CASE_IDS[:6]), st.sampled_from(EDGE_CASE_IDS)),
        min_size=10,
        max_size=60,
    ),
    cap=st.integers(1, 4),
    policy=st.sampled_from(POLICIES),
    partitions=st.integers(1, 5),
)
def test_allocation_matches_brute_force_for_any_cap_policy_and_partitioning(
    spark, pairs, cap, policy, partitions
):
    rows = [
        Request(-seq, *pair) for seq, pair in enumerate(pairs)
    ] + generate_small_markets(seed=len(pairs), count=50)
    sales_df = allocate(frame(spark, rows).repartition(partitions), cap, policy)
    assert collect_sorted_tuples(sales_df, "seq", "person_id", "item_id") == [
        r[:3] for r in brute_force.allocate_quick_rule(rows, cap, policy)
    ]


def test_every_request_is_granted_or_rejected_without_violations(spark):
    requests_df = frame(spark, generate_small_markets(seed=2, count=100))
    sales_df = allocate(requests_df)
    assert collect_sorted_tuples(
        sales_df.select("seq").union(find_rejected_requests(requests_df).select("seq"))
    ) == collect_sorted_tuples(requests_df, "seq")
    assert collect_sorted_tuples(violations(sales_df, requests_df)) == []


@pytest.mark.parametrize("sales", ["a1 b1", "a1 a1", "a1 a2 a3 a4"])
def test_rejects_infeasible_allocation(spark, sales):
    with pytest.raises(InvalidAllocation):
        require_feasible(frame(spark, parse_shorthand(sales)))


@pytest.mark.parametrize("options", [{"cap": 0}, {"policy": "lottery"}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        allocate(frame(spark, parse_shorthand("a1")), **options)
