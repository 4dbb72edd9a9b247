"""End-to-end CLI tests, from request files to an audited result."""

import json

import pytest

from allotment.cli import main
from tests.inputs import parse_shorthand


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns (exit status, totals); ``@`` expands to the directory containing ``in.tsv``."""
    rows = parse_shorthand("a4 a1 a2 a3 b1 b5 b6 b7 c5 d4 d8 d9 d10")
    (tmp_path / "in.tsv").write_text(
        "".join(f"{row.person_id}\t{row.item_id}\n" for row in rows)
    )

    def run_command(command):
        status = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return status, json.loads(capsys.readouterr().out or "{}")

    return run_command


def test_allocate_and_maximize_results_pass_audit(run, tmp_path):
    assert (
        run("allocate @in.tsv @results/quick.txt --single-file")[1]["items_sold"] == 9
    )
    assert run("maximize @in.tsv @results/best")[1]["items_sold"] == 10
    assert run("audit @in.tsv @results @report") == (0, {"count": 2, "invalid": 0})
    assert run("audit @in.tsv @results @strict --cap 2") == (
        1,
        {"count": 2, "invalid": 2},
    )


def test_load_and_reallocate_with_persistent_store(run):
    assert run("load @in.tsv @store") == (0, {"lines_stored": 13, "lines_dropped": 0})
    assert run("reallocate @in.tsv @store @result --cap 1") == (
        0,
        {"items_sold": 4, "held_before": 0},
    )


def test_watch_processes_new_files(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "empty.tsv").touch()
    assert run("watch @inbox @store @result") == (0, {"items_sold": 0})
    (tmp_path / "inbox" / "week.tsv").write_text((tmp_path / "in.tsv").read_text())
    assert run("watch @inbox @store @result") == (0, {"items_sold": 9})


def test_runs_built_in_query(run, sample_folder):
    assert run(f"query approx_demand_quantiles {sample_folder} @report") == (
        0,
        {"count": 12},
    )


def test_missing_input_fails_without_writing_result(run, tmp_path):
    assert run("allocate @missing.tsv @result") == (1, {})
    assert not (tmp_path / "result").exists()


def test_rewritten_file_requires_reload_changed_flag(run, tmp_path):
    run("load @in.tsv @store")
    (tmp_path / "in.tsv").write_text("e\tw1\n")
    assert run("load @in.tsv @store") == (1, {})
    assert run("load @in.tsv @store --reload-changed") == (
        0,
        {"lines_stored": 1, "lines_dropped": 0},
    )
