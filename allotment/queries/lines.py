"""Queries that parse request lines and write the result file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.functions.numbering import add_row_numbers
from allotment.operators import outcomes
from allotment.operators.allocation import item_winners
from allotment.plans.inspection import quarantine_lines
from allotment.queries import sql
from allotment.rules import PAIR_COLUMNS
from allotment.sources.lines import lines_to_requests, parse_lines
from allotment.sources.result_file import write_result
from allotment.sources.scratch import scratch_path, stored
from allotment.sources.tables import read_table
from allotment.sources.text_files import read_lines


def parse_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed request lines into trimmed person and item IDs."""
    return parse_lines(read_table(spark, folder, "request_lines"))


PARSE_REQUEST_LINES_SQL = (
    f"SELECT file_no, line_no, person_id, item_id FROM {sql.parsed_sql()}"
)


def sequence_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed requests with a 1-based ``seq``, ordered by file and line number."""
    return add_row_numbers(
        parse_request_lines(spark, folder), ["file_no", "line_no"], "seq"
    ).select("seq", *PAIR_COLUMNS)


SEQUENCE_REQUESTS_SQL = f"SELECT seq, person_id, item_id FROM {sql.parsed_sql()}"


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return malformed lines with their source position and rejection reason."""
    return quarantine_lines(
        read_table(spark, folder, "request_lines"), scratch_path(spark, "quarantine")
    )


QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT file_no, line_no, line_text, len(tokens) AS token_count,
       CASE len(tokens) WHEN 0 THEN 'empty' WHEN 1 THEN 'too_few' ELSE 'too_many' END AS reason
FROM {sql.tokenized_sql("request_lines")} WHERE len(tokens) <> 2
"""


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts at each pipeline stage, from lines read to items sold."""
    lines = read_table(spark, folder, "request_lines")
    return outcomes.compute_stage_counts(
        item_winners(stored(lines_to_requests(lines))), lines.count()
    )


STAGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM request_lines) AS lines_read,
       (SELECT count(*) FROM ({QUARANTINE_MALFORMED_LINES_SQL})) AS lines_dropped,
       (SELECT count(*) FROM {sql.parsed_sql()}) AS requests_loaded,
       count(*) AS item_count,
       count(*) FILTER (demand > 1) AS contested_items,
       coalesce(sum(demand - 1), 0)::BIGINT AS removed_item_taken,
       count(*) FILTER (item_rank = 4) AS over_cap_persons,
       count(*) FILTER (item_rank > 3) AS removed_over_cap,
       count(*) FILTER (item_rank <= 3) AS items_sold
FROM {sql.winners_sql(sql.parsed_sql())}
"""


def write_result_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export the holdings to a result file, then read it back and return its lines."""
    path = scratch_path(spark, "result")
    write_result(read_table(spark, folder, "holdings"), path)
    return read_lines(spark, path)


WRITE_RESULT_FILE_SQL = sql.result_file_sql("holdings")
