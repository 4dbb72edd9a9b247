"""End-to-end jobs that ingest request files, allocate and write the result file."""

from __future__ import annotations

import functools
import itertools
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from allotment.functions.sizes import get_input_bytes
from allotment.functions.tasks import ProgressCallback, with_progress
from allotment.operators.allocation import allocate, apply_person_cap, item_winners
from allotment.operators.audit import require_feasible
from allotment.operators.holdings import mark_held
from allotment.operators.outcomes import compute_stage_counts
from allotment.plans.allocate import store_demand
from allotment.plans.maximum import store_maximum
from allotment.rules import ANCHORED, CAP, PAIR_COLUMNS
from allotment.sources.load_ledger import LoadLedger, is_load
from allotment.sources.result_file import validate_result_path, write_result
from allotment.sources.scratch import released_afterwards, snapshot
from allotment.sources.staged_lines import StagedLines
from allotment.sources.store import StoredTable, overwrite_table
from allotment.sources.tables import TRACED_REQUESTS_SCHEMA
from allotment.sources.text_files import ParsedFiles, read_requests

log = logging.getLogger(__name__)

# Approximate number of requests between progress reports during a load.
REPORT_EVERY = 100_000

# To report progress, a load is written in chunks. Chunk size is at least one line per this many bytes of total input,
# which keeps the number of chunks small.
_BYTES_PER_PIECE_LINE = 10_000


class LoadReport(NamedTuple):
    lines_stored: int
    lines_dropped: int


def _store_requests(parsed: ParsedFiles, path: str) -> tuple[DataFrame, LoadReport]:
    table = StoredTable(parsed.requests.sparkSession, path, parsed.requests.schema)
    stored_count = table.replace(parsed.requests)
    log.info(
        "read %d lines: %d requests stored, %d dropped",
        parsed.lines_read,
        stored_count,
        parsed.lines_read - stored_count,
    )
    return table.read(), LoadReport(stored_count, parsed.lines_read - stored_count)


def allocate_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tables: str,
    *,
    cap: int = CAP,
    policy: str = ANCHORED,
    single_file: bool = False,
) -> dict[str, int]:
    """Read request files, allocate by the quick rule and write the result. Return the totals of each stage.

    The tables ``requests``, ``demand`` and ``allocation`` in the folder ``tables`` are replaced on the way. Each
    stage logs its counts as it ends, so a run that fails later has shown them.
    """
    validate_result_path(spark, output_path, single_file)
    parsed = read_requests(spark, input_path)
    requests, load_report = _store_requests(parsed, f"{tables}/requests")

    winners = snapshot(
        item_winners(requests, policy), contested=count_if(col("demand") > 1)
    )
    contested_count = winners.metrics["contested"]
    lost_count = load_report.lines_stored - winners.count
    log.info(
        "chose winners for %d items, %d contested: %d requests lost",
        winners.count,
        contested_count,
        lost_count,
    )
    overwrite_table(winners.rows.select("item_id", "demand"), f"{tables}/demand")

    sales = apply_person_cap(winners.rows, cap).select("item_id", "person_id", "seq")
    allocation = overwrite_table(
        sales,
        f"{tables}/allocation",
        check=functools.partial(require_feasible, cap=cap),
    )
    totals = compute_stage_counts(winners.rows, parsed.lines_read, cap).first().asDict()
    log.info(
        "capped %(over_cap_persons)d persons: %(removed_over_cap)d items cut, %(items_sold)d sold",
        totals,
    )
    write_result(allocation, output_path, single_file)
    return totals


def maximize_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tables: str,
    *,
    cap: int = CAP,
    single_file: bool = False,
) -> dict[str, int]:
    """Read request files, sell as many items as possible and write the result. Return the run's totals.

    The search checkpoints its progress in the ``tables`` directory, so an interrupted run resumes from there.
    """
    validate_result_path(spark, output_path, single_file)
    parsed = read_requests(spark, input_path)
    requests, load_report = _store_requests(parsed, f"{tables}/requests")
    solution = store_maximum(requests, f"{tables}/maximum", cap)
    write_result(solution.sales, output_path, single_file)
    return {
        "lines_read": parsed.lines_read,
        "lines_dropped": load_report.lines_dropped,
        "requests_loaded": load_report.lines_stored,
        "items_sold": solution.sold,
        "upper_bound": solution.upper_bound,
    }


def load_request_files(
    input_path: str,
    store: StoredTable,
    *,
    reload_changed: bool = False,
    progress: ProgressCallback | None = None,
) -> LoadReport:
    """Append the requests from files and zip archives to ``store``, continuing from its highest ``seq``.

    A load is atomic and incremental: it reads each file at most once and ingests only lines not yet loaded, so a file
    that has grown adds only its new lines. Non-text input raises ``UnreadableInput``. Only the columns of
    ``TRACED_REQUESTS_SCHEMA`` that exist in the store are written.

    Args:
        reload_changed: treat a file whose loaded lines have changed as a new file instead of raising ``ChangedInput``.
        progress: called during the load with the number of requests written so far; see ``with_progress``.
    """
    ledger = LoadLedger(store)
    report = LoadReport(0, 0)
    with released_afterwards():
        if (lines := ledger.scan_unfamiliar(input_path)) is not None:
            chunk_size = (
                max(REPORT_EVERY, get_input_bytes(lines) // _BYTES_PER_PIECE_LINE)
                if progress
                else 0
            )
            if new_load := ledger.claim(
                StagedLines(
                    lines, *PAIR_COLUMNS, "line_hash", rows_per_file=chunk_size
                ),
                reload_changed,
            ):
                requests = (
                    with_progress(new_load.requests, progress, REPORT_EVERY)
                    if progress
                    else new_load.requests
                )
                lines_stored = store.append(requests, new_load.label)
                report = LoadReport(lines_stored, new_load.line_count - lines_stored)
    log.info("loaded %s: %d lines stored, %d dropped", input_path, *report)
    return report


def _log_progress(count: int) -> None:
    log.info("%d requests loaded so far", count)


def load_request_archives(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    *,
    reload_changed: bool = False,
    progress: ProgressCallback | None = _log_progress,
) -> LoadReport:
    """Run ``load_request_files`` on a store that records each request's lineage: source archive, file and line."""
    store = StoredTable(spark, store_path, TRACED_REQUESTS_SCHEMA, key=["seq"])
    return load_request_files(
        input_path, store, reload_changed=reload_changed, progress=progress
    )


def reallocate_with_files(
    input_path: str,
    output_path: str,
    store: StoredTable,
    demand_path: str,
    *,
    cap: int = CAP,
    policy: str = ANCHORED,
    single_file: bool = False,
    reload_changed: bool = False,
) -> DataFrame:
    """Append request files to the rows from earlier runs in ``store``, reallocate everything and write the result.

    Only sold pairs stay in the store, and an earlier buyer can lose an item. ``load_request_files`` ingests the files,
    so no line counts towards demand and degree in two runs, even if its file has grown. Rerunning the job completes
    an interrupted run. Returns ``item_id, person_id, held_before`` for every sale.
    """
    validate_result_path(store.spark, output_path, single_file)
    load_request_files(input_path, store, reload_changed=reload_changed)
    label = f"allocate-{sum(map(is_load, store.labels))}"
    if label not in store.labels:
        requests = store.read()
        store_demand(requests, demand_path)
        sold = allocate(requests, cap, policy)
        if set(requests.columns) > set(sold.columns):
            sold = requests.join(sold, "seq", "left_semi")
        store.replace(sold, label, functools.partial(require_feasible, cap=cap))
    write_result(store.read(), output_path, single_file)
    earlier_labels = filter(None, reversed(store.labels[: store.labels.index(label)]))
    *_, run_start_label = label, *itertools.takewhile(is_load, earlier_labels)
    sales = mark_held(store.read(), store.read(before=run_start_label), "held_before")
    return sales.select("item_id", "person_id", "held_before")
