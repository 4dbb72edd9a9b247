"""Test stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from allotment import InvalidAllocation, StoredTable, require_feasible
from allotment.sources import scratch, store
from allotment.sources.tables import SALES_SCHEMA
from tests.compare import stopped_at_commit, collect_sorted_tuples
from tests.inputs import frame, parse_shorthand


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SALES_SCHEMA, key=["item_id"])


@pytest.fixture
def sales(spark):
    return lambda shorthand: frame(spark, parse_shorthand(shorthand))


def content(df) -> str:
    return " ".join(person + item[1:] for item, person in collect_sorted_tuples(df))


@pytest.mark.parametrize("max_pending", [2, 16])
def test_commits_apply_in_order_with_or_without_compaction(
    reopen, sales, monkeypatch, max_pending
):
    monkeypatch.setitem(store.COMPACTION_THRESHOLDS, "merge", max_pending)
    table = reopen()
    table.append(sales("a1 b2"))
    table.merge(sales("c1 c3"), deletes=sales("b2"))
    table.merge(sales("d2"), deletes=sales("c3 c3 x9"))
    table.merge(sales("e1"), label="third")
    table.append(sales("f3"))
    assert content(reopen().read()) == "e1 d2 f3"
    assert content(reopen().read(before="third")) == "c1 d2"


def test_labeled_append_is_idempotent(reopen, sales):
    assert reopen().append(sales("a1"), "first") == 1
    assert reopen().append(sales("a1"), "first") == 0
    assert content(reopen().read()) == "a1"


def test_compaction_preserves_rows_and_labels(reopen, sales, monkeypatch):
    monkeypatch.setitem(store.COMPACTION_THRESHOLDS, "append", 2)
    for label in ("a1", "b2", "a1"):
        reopen().append(sales(label), label)
    assert reopen().labels == ["a1", "b2", None]
    assert (content(reopen().read()), content(reopen().written_as("b2"))) == (
        "a1 b2",
        "b2",
    )


def test_retention_prunes_old_versions_and_preserves_labels(
    spark, reopen, sales, monkeypatch, tmp_path
):
    monkeypatch.setitem(store.COMPACTION_THRESHOLDS, "merge", 2)
    for i in range(11):
        reopen().merge(sales(f"a{i % 2}"), label=f"m{i}")
    assert len(list(tmp_path.glob("0*-replace"))) == store.RETAINED_VERSIONS
    assert list(filter(None, reopen().labels)) == [f"m{i}" for i in range(11)]
    assert (
        content(reopen().read(before="m9"))
        == content(spark.read.parquet(*reopen().parquet_folders()))
        == "a0 a1"
    )


def test_version_from_previous_run_is_read_but_never_deleted(reopen, sales, tmp_path):
    previous_version_dir = tmp_path / "0000000001-replace"
    sales("a1").write.parquet(str(previous_version_dir))
    (previous_version_dir / "_COMMITTED").touch()
    for _ in range(store.RETAINED_VERSIONS):
        reopen().replace(reopen().read())
    assert content(reopen().read()) == "a1"
    assert (
        reopen().superseded_folders() == [str(previous_version_dir)]
        and previous_version_dir.exists()
    )


def test_reading_merged_table_requires_primary_key(spark, reopen, sales):
    reopen().merge(deletes=sales("a1"))
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, reopen().path, SALES_SCHEMA).read()


def test_interrupted_or_rejected_write_leaves_table_unchanged(reopen, sales):
    reopen().replace(sales("a1"))
    with stopped_at_commit(1):
        reopen().replace(sales("b2"), "second")
    with pytest.raises(InvalidAllocation):
        reopen().replace(sales("b2 c2"), check=require_feasible)
    assert content(reopen().read()) == "a1"
    reopen().replace(sales("b2"), "second")
    assert content(reopen().read()) == "b2"


def test_rejects_path_traversal_in_label(reopen, sales):
    with pytest.raises(ValueError):
        reopen().append(sales("a1"), "../elsewhere")


def test_snapshots_persist_in_checkpoint_dir_until_released(spark, sales):
    def get_data_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    retained_dir = get_data_dir(scratch.stored(sales("a1")))
    with scratch.released_afterwards():
        released_dir = get_data_dir(scratch.stored(sales("a1")))
    assert retained_dir.is_relative_to(urlsplit(scratch.get_checkpoint_dir(spark)).path)
    assert retained_dir.exists() and not released_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
