"""Test multi-pass allocations against sequential reference implementations."""

import pytest

from allotment.functions import sieve
from allotment.operators import offers, stable
from allotment.queries import allocation
from allotment.sources.scratch import snapshot
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.inputs import frame, parse_shorthand, generate_small_markets


def test_refill_reallocates_item_dropped_by_cap(spark):
    sales_df = offers.allocate_and_refill(
        frame(spark, parse_shorthand("a1 a2 a3 a4 b4 b5 b6 b7 c5 d6"))
    )
    assert collect_sorted_tuples(sales_df.filter("sale_round > 0")) == [("w4", "b", 1)]


def test_allocations_match_reference_with_custom_caps(spark):
    rows = generate_small_markets(seed=3, count=150)
    requests_df = frame(spark, rows)
    assert collect_sorted_tuples(
        stable.allocate_first_come(requests_df, cap=1)
    ) == brute_force.allocate_first_come(rows, cap=1)
    assert collect_sorted_tuples(
        stable.allocate_with_reoffers(requests_df, cap=2)
    ) == brute_force.allocate_with_reoffers(rows, cap=2)
    assert collect_sorted_tuples(
        offers.allocate_and_refill(requests_df, cap=4)
    ) == brute_force.allocate_and_refill(rows, cap=4)


def test_prefilter_preserves_matches_and_partitioning_with_few_false_positives(
    spark, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "string(id div 2) AS name"
    )
    filtered_df = sieve.prefilter_by_keys(
        df, snapshot(df.filter("id % 40 = 0")), "name"
    )
    partition_by_id = dict(
        collect_sorted_tuples(filtered_df.selectExpr("id", "spark_partition_id()"))
    )
    assert (
        partition_by_id.keys() >= {n for n in range(20_000) if n % 40 < 2}
        and len(partition_by_id) < 1_200
    )
    assert all(
        partition == row_id // 5_000 for row_id, partition in partition_by_id.items()
    )


def test_peeling_is_exact_despite_prefilter_false_positives(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(sieve, "MAX_BROADCAST_ROWS", 1)
    rows = generate_small_markets(seed=3, count=60)
    assert collect_sorted_tuples(
        offers.peel_safe_sales(frame(spark, rows))
    ) == brute_force.peel(rows)
