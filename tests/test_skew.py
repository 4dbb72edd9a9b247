"""Test data skew handling by inspecting partition sizes and executed plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id

from allotment import allocate
from allotment.functions import sizes, skew
from allotment.functions.numbering import add_row_numbers
from allotment.operators import outcomes
from allotment.operators.allocation import item_losers, item_winners
from allotment.operators.counts import compute_item_demand, aggregate_pairs_with_degree
from allotment.rules import POLICIES
from allotment.sources.scratch import stored
from allotment.sources.tables import read_table
from tests.compare import collect_sorted_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed requests in which one person has a third of the rows and one item has another third."""
    return stored(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id AS seq",
            "if(id % 3 = 0, 'kiosk', concat('p', id div 9)) AS person_id",
            "if(id % 3 = 1, 'hit', concat('w', id % 20011)) AS item_id",
        )
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def large_data(set_conf):
    """Disable auto-broadcast joins and AQE to simulate large tables and leave skew handling to the library."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )


def max_partition_share(df) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_value", ["hit", None])
def test_skew_join_distributes_hot_key_that_skews_plain_join(
    lopsided, large_data, set_conf, hot_value
):
    set_conf({"spark.sql.shuffle.partitions": 64, "spark.sql.files.minPartitionNum": 8})
    items_df = lopsided.select("item_id").replace("hit", hot_value)
    demand_df = compute_item_demand(lopsided)
    prevent_join_elimination = col("demand").isNull() | (col("demand") > 0)
    assert (
        max_partition_share(
            items_df.join(demand_df, "item_id", "left").filter(prevent_join_elimination)
        )
        > 1 / 3
    )
    assert (
        max_partition_share(
            skew.skew_join(items_df, demand_df, "item_id", "left").filter(
                prevent_join_elimination
            )
        )
        < 1 / 10
    )


def test_skew_join_distributes_hot_key_from_single_partition(
    lopsided, large_data, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": 64})
    joined_df = skew.skew_join(
        lopsided.repartition(8, "item_id"), compute_item_demand(lopsided), "item_id"
    )
    assert max_partition_share(joined_df) < 1 / 10


def test_tiled_join_distributes_key_skewed_on_both_sides(
    lopsided, large_data, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": 32})
    left_df = lopsided.filter("seq < 900").select("item_id", "seq")
    right_df = lopsided.filter("seq BETWEEN 600 AND 1200").selectExpr(
        "item_id", "seq AS other"
    )
    joined_df = skew.tiled_join(left_df, right_df, "item_id", tile_rows=10)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "item_id")
    )
    assert max_partition_share(joined_df) < 1 / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["item_id"], ["person_id", "item_id"]])
def test_salted_join_matches_plain_join(lopsided, large_data, how, keys):
    df = lopsided.withColumn(
        "person_id", expr("elt(int(seq % 4) + 1, 'kiosk', 'till', NULL, person_id)")
    )
    lookup_df = df.filter("seq % 5 = 0 AND person_id <> 'till'").groupBy(*keys).count()
    assert collect_sorted_tuples(
        skew.skew_join(df, lookup_df, keys, how)
    ) == collect_sorted_tuples(df.join(lookup_df, keys, how))


def test_allocate_stays_in_jvm_and_limits_groups_before_shuffle(
    spark, odd_folder, capsys
):
    plan = get_final_plan(allocate(read_table(spark, odd_folder, "requests")), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "requested_at" not in plan and "load_no" not in plan


def test_hot_person_key_is_distributed_across_partitions(lopsided, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pairs_df = (
        aggregate_pairs_with_degree(lopsided)
        .withColumn("task", spark_partition_id())
        .filter("person_id = 'kiosk'")
    )
    partition_counts = collect_sorted_tuples(pairs_df.groupBy("task", "degree").count())
    assert len(partition_counts) == 8 and {
        degree for _, degree, _ in partition_counts
    } == {20_000}


@pytest.mark.parametrize("policy", POLICIES)
def test_item_winners_partition_count_scales_with_input(lopsided, monkeypatch, policy):
    expected = collect_sorted_tuples(item_winners(lopsided, policy))
    monkeypatch.setattr(
        sizes, "TASK_INPUT_BYTES", sizes.get_input_bytes(lopsided) // 40
    )
    assert (
        max_partition_share(
            aggregate_pairs_with_degree(lopsided).filter("person_id != 'kiosk'")
        )
        < 1 / 25
    )
    assert max_partition_share(winners_df := item_winners(lopsided, policy)) < 1 / 25
    assert collect_sorted_tuples(winners_df) == expected


def test_degrees_are_exact_when_hot_keys_exceed_broadcast_limit(lopsided, monkeypatch):
    expected = collect_sorted_tuples(aggregate_pairs_with_degree(lopsided))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 50)
    assert skew.find_hot_keys(lopsided, "person_id", "degree").count() == 50
    assert collect_sorted_tuples(aggregate_pairs_with_degree(lopsided)) == expected


@pytest.mark.parametrize("within", [[], ["person_id"]])
def test_distributed_row_numbers_match_window_row_number(lopsided, set_conf, within):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    order_by = [desc("item_id"), "seq"]
    expected_df = lopsided.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert collect_sorted_tuples(
        add_row_numbers(lopsided, order_by, "n", within)
    ) == collect_sorted_tuples(expected_df)


@pytest.fixture
def in_many_tasks(lopsided, large_data, monkeypatch):
    """Return a function that runs a transform with ``lopsided`` sized as 40 tasks and asserts the result is unchanged."""

    def run_transform(transform):
        expected = collect_sorted_tuples(transform(lopsided))
        monkeypatch.setattr(
            sizes, "TASK_INPUT_BYTES", sizes.get_input_bytes(lopsided) // 40
        )
        assert collect_sorted_tuples(result_df := transform(lopsided)) == expected
        return result_df

    return run_transform


def test_cap_enforcement_partition_count_scales_with_input(in_many_tasks):
    sales_df = in_many_tasks(
        lambda df: allocate(df.withColumn("load_no", col("seq") % 2), by=["load_no"])
    )
    assert max_partition_share(sales_df) < 1 / 25


def test_item_losers_partition_count_scales_with_input(in_many_tasks):
    assert max_partition_share(in_many_tasks(item_losers)) < 1 / 25


def test_waitlists_partition_count_scales_with_input(in_many_tasks):
    waitlists_df = in_many_tasks(
        lambda df: outcomes.build_item_waitlists(df, cap=100)
    )  # Keep 'kiosk' under the cap
    assert max_partition_share(waitlists_df) < 1 / 25


def test_list_sizes_and_wins_join_partition_count_scales_with_input(in_many_tasks):
    persons_df = in_many_tasks(
        lambda df: outcomes._join_list_sizes_and_wins(df, item_winners(df))
    )
    assert (
        max_partition_share(persons_df.filter("items_won <= distinct_items")) < 1 / 25
    )


def test_stranded_items_partition_count_scales_with_input(lopsided, in_many_tasks):
    in_many_tasks(outcomes.stranded_items)
    assert (
        max_partition_share(
            outcomes.compute_item_outcomes(lopsided).filter("item_sold")
        )
        < 1 / 12
    )
