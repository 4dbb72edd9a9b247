"""Test batch job outputs, idempotency and recovery from interruptions."""

import os

import pytest

from allotment import StoredTable, allocate_files
from allotment.operators.holdings import compute_reallocation_changes
from allotment.plans import files, inspection, upkeep
from allotment.plans.allocate import store_allocation_per_load
from allotment.sources.tables import (
    ALLOCATION_SCHEMA,
    DEMAND_SCHEMA,
    PRIMARY_KEYS,
    SCHEMAS,
)
from tests.compare import stopped_at_commit, collect_sorted_tuples
from tests.inputs import Request, frame, parse_shorthand, generate_small_markets

MARKETS = generate_small_markets(seed=8, count=60)


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that reopens a stored table as a new process would, overwriting it if rows are given."""

    def open_table(name, rows=None):
        stored_table = StoredTable(
            spark, str(tmp_path / name), SCHEMAS[name], PRIMARY_KEYS[name]
        )
        if rows is not None:
            stored_table.replace(frame(spark, rows, SCHEMAS[name]))
        return stored_table

    return open_table


def write_request_file(tmp_path, shorthand: str, filename: str = "requests.tsv") -> str:
    lines = [f"{row.person_id}\t{row.item_id}\n" for row in parse_shorthand(shorthand)]
    (tmp_path / filename).write_text("".join([*lines, "a line without a tab\n"]))
    return str(tmp_path / filename)


def test_allocate_files_end_to_end(spark, tmp_path):
    input_path = write_request_file(tmp_path, "a1 a2 a3 a4 b4 b5 b6 b7 c5 d6")
    result_path = tmp_path / "result.txt"
    metrics = allocate_files(
        spark, input_path, str(result_path), str(tmp_path), single_file=True
    )
    assert result_path.read_text() == "6\na\tw1\na\tw2\na\tw3\nb\tw7\nc\tw5\nd\tw6\n"
    assert metrics == {
        "lines_read": 11,
        "lines_dropped": 1,
        "requests_loaded": 10,
        "item_count": 7,
        "contested_items": 3,
        "removed_item_taken": 3,
        "over_cap_persons": 1,
        "removed_over_cap": 1,
        "items_sold": 6,
    }
    assert (
        StoredTable(spark, f"{tmp_path}/requests", SCHEMAS["holdings"]).read().count()
        == 10
    )
    assert (
        dict(
            collect_sorted_tuples(
                StoredTable(spark, f"{tmp_path}/demand", DEMAND_SCHEMA).read()
            )
        )["w4"]
        == 2
    )


def test_restarted_load_ingests_each_line_exactly_once(table, tmp_path):
    input_path = write_request_file(tmp_path, "b1 b1")
    table("holdings", parse_shorthand("a1", first_seq=40))
    for commit_number in (1, 2):
        with stopped_at_commit(commit_number):
            files.load_request_files(input_path, table("holdings"))
    assert files.load_request_files(input_path, table("holdings")) == (2, 1)
    assert files.load_request_files(input_path, table("holdings")) == (0, 0)
    assert files.load_request_files(
        write_request_file(tmp_path, "c2", "more.tsv"), table("holdings")
    ) == (1, 1)
    assert collect_sorted_tuples(table("holdings").read()) == [
        row[:3] for row in parse_shorthand("a1 b1 b1 c2", first_seq=40)
    ]


def test_incremental_load_skips_already_ingested_files(table, tmp_path):
    (input_dir := tmp_path / "in box").mkdir()
    first_file = write_request_file(input_dir, "a1 a2", "a [1].tsv")
    assert files.load_request_files(str(input_dir), table("holdings")) == (2, 1)
    os.utime(first_file, (0, 1_000_000))
    write_request_file(input_dir, "b1", "b.tsv")
    assert files.load_request_files(str(input_dir), table("holdings")) == (1, 1)
    write_request_file(input_dir, "c3 c4", "b.tsv")
    assert files.load_request_files(
        str(input_dir), table("holdings"), reload_changed=True
    ) == (2, 1)
    assert files.load_request_files(first_file, table("holdings")) == (0, 0)
    assert collect_sorted_tuples(table("holdings").read()) == [
        row[:3] for row in parse_shorthand("a1 a2 b1 c3 c4")
    ]


def test_handles_file_arriving_between_load_and_allocation(spark, table, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    table("holdings", parse_shorthand("a1"))

    def run_job():
        return files.reallocate_with_files(
            str(input_dir),
            f"{tmp_path}/result",
            table("holdings"),
            f"{tmp_path}/demand",
        )

    write_request_file(input_dir, "b2", "b.tsv")
    with stopped_at_commit(3):
        run_job()
    write_request_file(input_dir, "c3", "c.tsv")
    assert collect_sorted_tuples(run_job()) == [
        ("w1", "a", True),
        ("w2", "b", False),
        ("w3", "c", False),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/demand", DEMAND_SCHEMA).read()
    ) == [("w1", 1), ("w2", 1), ("w3", 1)]


def test_logs_counts_before_late_failure(spark, tmp_path, caplog):
    caplog.set_level("INFO", "allotment")
    with stopped_at_commit(3):
        allocate_files(
            spark,
            write_request_file(tmp_path, "a1 b1 b2"),
            f"{tmp_path}/result",
            str(tmp_path),
        )
    assert (
        "3 requests stored, 1 dropped" in caplog.text
        and "2 items, 1 contested: 1 requests lost" in caplog.text
    )


def test_reallocation_can_reassign_held_item(spark, table, tmp_path):
    input_path = write_request_file(tmp_path, "b1")
    result_path = tmp_path / "result.txt"
    demand_path = f"{tmp_path}/demand"
    table("holdings", parse_shorthand("a1 a2"))

    def run_job():
        return files.reallocate_with_files(
            input_path,
            str(result_path),
            table("holdings"),
            demand_path,
            single_file=True,
        )

    with stopped_at_commit(3):
        run_job()
    for _ in range(2):
        assert collect_sorted_tuples(run_job()) == [
            ("w1", "b", False),
            ("w2", "a", True),
        ]
    assert result_path.read_text() == "2\na\tw2\nb\tw1\n"
    assert collect_sorted_tuples(table("holdings").read()) == [
        (2, "a", "w2"),
        (3, "b", "w1"),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, demand_path, DEMAND_SCHEMA).read()
    ) == [("w1", 2), ("w2", 1)]


def test_rerunning_load_overwrites_only_its_own_result(spark, tmp_path):
    store_allocation_per_load(
        frame(spark, [Request(1, "a", "w1", 1), Request(2, "b", "w1", 2)]),
        str(tmp_path),
    )
    result_df = store_allocation_per_load(
        frame(spark, [Request(3, "c", "w2", 2)]), str(tmp_path)
    )
    assert collect_sorted_tuples(result_df) == [(1, "w1", "a", 1), (2, "w2", "c", 3)]


def test_delete_withdrawn_is_idempotent(spark, table):
    withdrawals_df = frame(spark, [(2,), (2,), (None,), (99,)], "seq BIGINT")
    table("requests", parse_shorthand("a1 a1 b1"))
    with stopped_at_commit(1):
        upkeep.delete_withdrawn(table("requests"), withdrawals_df)
    assert upkeep.delete_withdrawn(table("requests"), withdrawals_df) == (1, 2)
    assert upkeep.delete_withdrawn(table("requests"), withdrawals_df) == (0, 2)
    assert collect_sorted_tuples(table("requests").read(), "seq") == [(1,), (3,)]


def test_merged_weights_have_one_row_per_item(spark, table):
    table(
        "item_weights",
        [(1, "w1", 9), (5, "w1", 7), (2, "w2", 1), (3, "w8", 4), (4, "w8", 6)],
    )
    for _ in range(2):
        upkeep.merge_weights(
            table("item_weights"), frame(spark, parse_shorthand("a1 b1 a2 a3"))
        )
        assert collect_sorted_tuples(table("item_weights").read()) == [
            (2, "w2", 1),
            (4, "w8", 6),
            (5, "w1", 2),
            (6, "w3", 1),
        ]


def test_cap_holdings_deletes_and_records_excess_rows(spark, table, tmp_path):
    weights_df = frame(
        spark,
        [(1, "w1", 1), (2, "w2", 5), (3, "w3", 5), (4, "w4", 5)],
        SCHEMAS["item_weights"],
    )
    table("holdings", parse_shorthand("a1 a2 a3 a4 a5 b1"))
    for expected_removals in ([(2,), (5,)], []):
        upkeep.cap_holdings(table("holdings"), weights_df, f"{tmp_path}/removals")
        assert (
            collect_sorted_tuples(
                StoredTable(spark, f"{tmp_path}/removals", "seq BIGINT").read()
            )
            == expected_removals
        )
        assert collect_sorted_tuples(table("holdings").read(), "seq") == [
            (1,),
            (3,),
            (4,),
            (6,),
        ]


def test_top_up_holdings_is_idempotent_and_append_only(spark, table):
    table("holdings", parse_shorthand("a1 a2 a2"))
    for _ in range(2):
        sales_df = upkeep.top_up_holdings(
            table("holdings"), frame(spark, parse_shorthand("b1 a3 a4 b5")), "week"
        )
        assert collect_sorted_tuples(sales_df) == [("w4", "a", 3), ("w5", "b", 4)]
        assert collect_sorted_tuples(table("holdings").read()) == [
            row[:3] for row in parse_shorthand("a1 a2 a2 a4 b5")
        ]


def test_apply_changes_is_idempotent(spark, table):
    holdings = table("holdings", parse_shorthand("a1 a2 a2"))
    changes = compute_reallocation_changes(
        holdings.read(), frame(spark, parse_shorthand("b1"))
    )
    for _ in range(2):
        upkeep.apply_changes(table("holdings"), changes)
        assert collect_sorted_tuples(table("holdings").read()) == [
            (2, "a", "w2"),
            (4, "b", "w1"),
        ]


def test_repaired_draft_passes_audit(spark, tmp_path):
    requests_df = frame(spark, parse_shorthand("a1 a2 a3 a4 b4 b5 b6 b7 c5 d6"))
    pairs = [row[1:3] for row in parse_shorthand("a1 a2 a3 a4 b5 c5 c1")] + [
        ("d", None)
    ] * 2
    draft_df = frame(spark, pairs, SCHEMAS["draft_allocation"])
    violation_counts = inspection.audit_draft(draft_df, requests_df).per_rule
    assert violation_counts == {
        "missing_id": 1,
        "sold_twice": 2,
        "over_cap": 1,
        "not_requested": 1,
    }

    inspection.repair_draft(draft_df, requests_df, str(tmp_path))
    repaired_df = StoredTable(spark, f"{tmp_path}/allocation", ALLOCATION_SCHEMA).read()
    assert collect_sorted_tuples(repaired_df, "seq") == [(1,), (2,), (3,), (6,)]
    assert list(inspection.audit_draft(repaired_df, requests_df).per_rule.values()) == [
        0,
        0,
        0,
        0,
    ]
    assert (
        collect_sorted_tuples(
            StoredTable(
                spark, f"{tmp_path}/quarantine", SCHEMAS["draft_allocation"]
            ).read()
        )
        == pairs[-2:]
    )
