"""Test components, segments, sketches and predictions against exact counts and holdout accuracy."""

import math
import random
from collections import Counter

import pytest

from allotment.operators import graph, sketches
from allotment.queries import demand
from allotment.sources.scratch import discard
from allotment.sources.tables import SALES_SCHEMA
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.inputs import Request, frame, read_requests


@pytest.fixture(scope="module")
def sample_requests(sample_folder):
    return read_requests(sample_folder)


def expected_components(requests):
    expected = []
    for component in brute_force.find_components(requests):
        persons, items = {("person", r.person_id) for r in component}, {
            ("item", r.item_id) for r in component
        }
        expected += [
            (*node, min(component).seq, len(persons), len(items))
            for node in persons | items
        ]
    return sorted(expected)


def test_connected_components_on_long_path_graph(spark):
    rows = [Request(n, f"p{n // 2}", f"w{(n + 1) // 2}") for n in range(2000)]
    assert collect_sorted_tuples(
        graph.find_request_components(frame(spark, rows))
    ) == expected_components(rows)


def test_cycle_arcs_match_transitive_closure(spark):
    rng = random.Random(2)
    arcs = {
        (a, b) for a in range(120) for b in rng.sample(range(max(a - 3, 0), a + 5), 2)
    }
    arcs = {(a, b) for a, b in arcs if a != b and a // 15 == b // 15}
    closure = set(arcs)
    for via in range(120):
        closure |= {
            (a, d) for a, b in closure if b == via for c, d in closure if c == via
        }
    cycle_arcs_df = graph.find_cycle_arcs(
        frame(spark, arcs, "origin BIGINT, node BIGINT")
    )
    assert collect_sorted_tuples(cycle_arcs_df) == sorted(
        (a, b) for a, b in arcs if (b, a) in closure
    )


def assert_hot_keys(hot_keys_df, requests):
    counts = Counter(
        (field, getattr(row, field))
        for row in requests
        for field in ("person_id", "item_id")
    )
    estimates = {row[:2]: row[2] for row in collect_sorted_tuples(hot_keys_df)}
    tolerance = len(requests) / 2000
    assert {
        key for key, count in counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    assert all(
        counts[key] >= tolerance >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )


def test_finds_hot_keys_when_sketch_exceeds_capacity(spark):
    items = [f"w{n}" for n in range(100_000)] + [
        f"hot{n}" for n in range(40, 160) for _ in range(n)
    ]
    random.Random(6).shuffle(items)
    rows = [
        Request(seq, "" if seq % 3 else f"p{seq}", item)
        for seq, item in enumerate(items)
    ]
    assert_hot_keys(sketches.find_hot_keys(frame(spark, rows).coalesce(2)), rows)
