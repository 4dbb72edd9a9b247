"""Parse request lines: tab-separated person and item IDs, with no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, struct, when

from allotment.functions.text import strip_padding, tokens
from allotment.rules import PAIR_COLUMNS


def parse_id_columns() -> dict[str, Column]:
    """Return expressions that parse ``person_id`` and ``item_id`` from ``line_text``; both are null if malformed."""
    fields = tokens("line_text")
    return {
        name: when(size(fields) == 2, strip_padding(get(fields, index)))
        for index, name in enumerate(PAIR_COLUMNS)
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``person_id, item_id``, keeping the other columns and dropping malformed lines.

    A valid line has exactly two tokens. Tokens are counted before trimming, so a token containing only spaces
    still counts and becomes an empty ID.
    """
    return (
        lines.filter(size(tokens("line_text")) == 2)
        .withColumns(parse_id_columns())
        .drop("line_text")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_lines`` drops, with ``token_count`` and ``reason`` columns added."""
    token_count = col("token_count")
    reason = (
        when(token_count == 0, "empty")
        .when(token_count == 1, "too_few")
        .otherwise("too_many")
    )
    lines_with_counts = lines.withColumn(
        "token_count", size(tokens("line_text")).cast("bigint")
    )
    return lines_with_counts.filter(token_count != 2).withColumn("reason", reason)


def lines_to_requests(lines: DataFrame) -> DataFrame:
    """Convert ``file_no, line_no, line_text`` rows to requests, using the ``(file_no, line_no)`` struct as ``seq``."""
    return parse_lines(lines).select(
        struct("file_no", "line_no").alias("seq"), *PAIR_COLUMNS
    )
