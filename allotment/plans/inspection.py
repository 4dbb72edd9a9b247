"""Data quality jobs that audit external input, report violations and quarantine invalid records."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.functions.skew import skew_join
from allotment.operators.audit import (
    RULES,
    audit_results,
    find_incomplete_rows,
    compute_repair_verdicts,
    require_feasible,
    violations,
)
from allotment.rules import CAP, PAIR_COLUMNS
from allotment.sources.lines import parse_id_columns, find_malformed_lines
from allotment.sources.scratch import Snapshot, discard, snapshot, stored
from allotment.sources.staged_lines import UnreadableInput, detect_line_fault
from allotment.sources.store import overwrite_table
from allotment.sources.text_files import read_documents, scan_documents

log = logging.getLogger(__name__)


class AuditReport(NamedTuple):
    violations: DataFrame
    per_rule: dict[str, int]


def audit_draft(draft: DataFrame, requests: DataFrame, cap: int = CAP) -> AuditReport:
    """Return every sales rule violation in a draft allocation, and the violation count per rule."""
    count_exprs = {rule: count_if(col("rule_name") == rule) for rule in RULES}
    violation_snapshot = snapshot(violations(draft, requests, cap), **count_exprs)
    per_rule = {rule: violation_snapshot.metrics[rule] for rule in RULES}
    log.info("violations per rule: %s", per_rule)
    return AuditReport(violation_snapshot.rows, per_rule)


def repair_draft(
    draft: DataFrame, requests: DataFrame, tables_dir: str, cap: int = CAP
) -> DataFrame:
    """Write a draft's valid rows to ``allocation`` and its incomplete rows to ``quarantine``; return all verdicts."""
    overwrite_table(find_incomplete_rows(draft), f"{tables_dir}/quarantine")
    verdicts = stored(compute_repair_verdicts(draft, requests, cap))
    valid_rows = verdicts.filter(col("verdict") == "kept").select(
        "item_id", "person_id", "seq"
    )
    overwrite_table(
        valid_rows,
        f"{tables_dir}/allocation",
        check=functools.partial(require_feasible, cap=cap),
    )
    return verdicts


def audit_result_folder(folder: str, requests: DataFrame, cap: int = CAP) -> DataFrame:
    """Audit each result in ``folder``, either a file or a directory of part files; return one row per ``name``."""
    return audit_results(read_documents(requests.sparkSession, folder), requests, cap)


def _snapshot_stage(description: str, df: DataFrame, *count_columns: str) -> Snapshot:
    """Materialize a stage's output and immediately log the sum of each of ``count_columns``."""
    stage = snapshot(df, **{name: zeroifnull(F.sum(name)) for name in count_columns})
    log.info(
        "%s: %s",
        description,
        ", ".join(f"{stage.metrics[name]} {name}" for name in count_columns),
    )
    return stage


def audit_request_files(source: str | Sequence[str], requests: DataFrame) -> DataFrame:
    """Report what each file in a directory or list of paths would add to ``requests``, one row per ``name``.

    Files are compared in name order. Each of the ``lines_read`` counts in the first matching category: ``malformed``;
    ``resent``, if its pair is in an earlier file; ``repeated``, if it is earlier in the same file; ``already_stored``;
    or ``fresh``. ``resent_from`` is the file in which most of the resent lines first appeared, with ties going to the
    earliest. A zip archive counts as one file. The audit fails if a file is missing or is not entirely UTF-8 text.
    """
    file_names, lines = scan_documents(requests.sparkSession, source)
    line_count = col("lines_read")
    is_resent = col("name") != col("origin")

    parsed = lines.withColumns(parse_id_columns() | {"fault": detect_line_fault()})
    pair_counts = parsed.groupBy("name", *PAIR_COLUMNS, "fault").agg(
        count("*").alias("lines_read")
    )
    malformed_count = when(col("person_id").isNull(), line_count)
    read_stage = _snapshot_stage(
        "read the files",
        pair_counts.withColumn("malformed", malformed_count),
        "lines_read",
        "malformed",
    )
    if (
        first_fault := read_stage.rows.filter("fault IS NOT NULL")
        .select("name", "fault")
        .first()
    ):
        raise UnreadableInput(" ".join(first_fault))

    origins = read_stage.rows.groupBy(*PAIR_COLUMNS).agg(F.min("name").alias("origin"))
    with_duplicate_counts = skew_join(
        read_stage.rows, origins, PAIR_COLUMNS, "left"
    ).withColumns(
        {
            "resent": when(is_resent, line_count),
            "repeated": when(~is_resent, line_count - 1),
        }
    )
    duplicates_stage = _snapshot_stage(
        "compared them with each other", with_duplicate_counts, "resent", "repeated"
    )

    stored_pairs = requests.select(*PAIR_COLUMNS).distinct().withColumn("known", lit(1))
    is_stored = when(~is_resent, zeroifnull("known"))
    classified = skew_join(
        duplicates_stage.rows, stored_pairs, PAIR_COLUMNS, "left"
    ).withColumns({"already_stored": is_stored, "fresh": 1 - is_stored})
    count_columns = (
        "lines_read",
        "malformed",
        "resent",
        "repeated",
        "already_stored",
        "fresh",
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    by_origin = _snapshot_stage(
        "compared them with the store",
        classified.groupBy("name", "origin").agg(*sum_exprs),
        *count_columns[-2:],
    )
    discard(read_stage, duplicates_stage)

    top_origin = min_by(
        "origin", when(col("resent") > 0, struct(-col("resent"), "origin"))
    )
    return (
        union_all([by_origin.rows, file_names])
        .groupBy("name")
        .agg(*sum_exprs, top_origin.alias("resent_from"))
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the malformed lines, each with its source location and reason."""
    return overwrite_table(find_malformed_lines(lines), path)
