"""DuckDB SQL fragments for the default allocation rule and line format, shared by each query's reference SQL."""

from __future__ import annotations

from allotment.rules import ANCHORED, LEAST_DEGREE

_WINNER_ORDER = {
    ANCHORED: "CASE WHEN degree < anchor THEN seq END DESC NULLS LAST, seq",
    LEAST_DEGREE: "degree, seq",
}


def winners_sql(
    source: str = "requests", policy: str = ANCHORED, market: str = "0"
) -> str:
    """Build a subquery of ``market, item_id, person_id, seq, demand, degree, item_rank`` with one row per item."""
    return f"""(
    WITH counted AS (
        SELECT market, seq, person_id, item_id,
               count(*) OVER (PARTITION BY market, item_id) AS demand,
               count(*) OVER (PARTITION BY market, person_id) AS degree,
               min(seq) OVER (PARTITION BY market, item_id, person_id) AS pair_seq
        FROM (SELECT {market} AS market, seq, person_id, item_id FROM {source})
    ), anchors AS (
        SELECT *, first_value(degree) OVER (PARTITION BY market, item_id ORDER BY seq) AS anchor FROM counted
    ), chosen AS (
        SELECT * FROM anchors
        QUALIFY row_number() OVER (PARTITION BY market, item_id ORDER BY {_WINNER_ORDER[policy]}) = 1
    )
    SELECT market, item_id, person_id, pair_seq AS seq, demand, degree,
           row_number() OVER (PARTITION BY market, person_id ORDER BY demand, pair_seq DESC) AS item_rank
    FROM chosen)"""


def sales_sql(source: str = "requests", policy: str = ANCHORED) -> str:
    """Build a subquery of ``item_id, person_id, seq`` with one row per item sold."""
    return f"(SELECT item_id, person_id, seq FROM {winners_sql(source, policy)} WHERE item_rank <= 3)"


def tokenized_sql(source: str) -> str:
    """Build a subquery that adds a ``tokens`` column to the lines in ``source``."""
    return f"(SELECT *, list_filter(string_split(line_text, chr(9)), lambda t: t <> '') AS tokens FROM {source})"


def parsed_sql(source: str = "request_lines") -> str:
    """Build a subquery of ``file_no, line_no, seq, person_id, item_id`` for the well-formed lines in ``source``."""
    return rf"""(
    SELECT file_no, line_no, row_number() OVER (ORDER BY file_no, line_no) AS seq,
           regexp_replace(tokens[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS person_id,
           regexp_replace(tokens[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item_id
    FROM {tokenized_sql(source)} WHERE len(tokens) = 2)"""


def result_file_sql(source: str) -> str:
    """Build a query that formats the pairs in ``source`` as result file rows of ``line_no, line_text``."""
    return f"""
    WITH sold AS (SELECT person_id, item_id FROM {source})
    SELECT 1::BIGINT AS line_no, count(*)::VARCHAR AS line_text FROM sold
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY person_id, item_id), person_id || chr(9) || item_id FROM sold"""


WINNERS = winners_sql()
SALES = sales_sql()
PAIRS = "(SELECT person_id, item_id, min(seq) AS seq FROM requests GROUP BY ALL)"
DEMAND = "(SELECT item_id, count(*) AS demand FROM requests GROUP BY ALL)"
ID_COUNTS = """(
    SELECT 'person_id' AS field_name, person_id AS key_value, count(*) AS n FROM requests GROUP BY person_id
    UNION ALL
    SELECT 'item_id', item_id, count(*) FROM requests GROUP BY item_id)"""
