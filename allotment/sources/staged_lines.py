"""Stage request lines so that they are read and parsed once, then validated, summarized and numbered.

A *source file* (``TEXT_KEY_COLUMNS``) is a plain file or an archive member, and a *split* (``SPLIT_KEY_COLUMNS``) is
the part of it read by one task. Each task counts the lines and requests in its splits. Running totals over one row per
split then give every line its position, so the lines themselves are never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from allotment.functions.sizes import broadcast_if_small
from allotment.rules import PAIR_COLUMNS
from allotment.sources.lines import parse_id_columns
from allotment.sources.scratch import snapshot

# Metadata that is available without reading the file's content.
FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")

# For plain files, ``member`` is the empty string.
TEXT_KEY_COLUMNS = ["file_path", "member"]
SPLIT_KEY_COLUMNS = [*TEXT_KEY_COLUMNS, "file_block_start"]

# Signatures of binary formats that can pass as valid UTF-8: zip, rar, ar, tar, ELF, PDF, SQLite, and UTF-16 (LE or BE).
_BINARY_SIGNATURE_PATTERN = (
    r"(?s)^(?:PK\x03\x04|PK\x05\x06|Rar!\x1a\x07|!<arch>\z|.{257}ustar[\x00 ]|\x7fELF|%PDF-\d\.\d\z|SQLite format 3\x00"
    r"|(?:.\x00){3,}\z|(?:\x00.){3,}\x00?\z)"
)


class UnreadableInput(ValueError):
    """Raised when an input is a corrupt or unsupported archive, or is not UTF-8 text."""


def file_name() -> Column:
    """Return ``file_path`` with its URI percent-encoding decoded."""
    return url_decode(replace("file_path", lit("+"), lit("%2B")))


def text_display_name() -> Column:
    """Return the source file's name for use in log and error messages."""
    return concat_ws(" in ", nullif("member", lit("")), file_name())


def detect_line_fault() -> Column:
    """Return the error message for a scanned line that makes its file unreadable, or null if there is no error."""
    return coalesce("fault", when(~is_valid_utf8("line_text"), "is not UTF-8 text"))


def _running_total(count: Column | str) -> Column:
    """Return a running total over all splits in file name order. Members sort as if extracted next to their archive."""
    extracted_path = concat(
        regexp_extract(file_name(), "(?s).*/", 0), nullif("member", lit(""))
    )
    return F.sum(count).over(
        Window.orderBy(coalesce(extracted_path, file_name()), *SPLIT_KEY_COLUMNS)
    )


class StagedLines:
    """The parsed and materialized output of ``scan_files``. Raises ``UnreadableInput`` unless all input is valid text.

    Args:
        columns: the columns to stage: both IDs for ``requests``, ``line_hash`` for ``summary``, or ``line_text``.
        rows_per_file: the maximum rows per staged file, so that downstream steps run in smaller tasks; 0 for no limit.
    """

    def __init__(self, lines: DataFrame, *columns: str, rows_per_file: int = 0):
        looks_binary = (col("file_block_start") == 0) & col("line_text").rlike(
            _BINARY_SIGNATURE_PATTERN
        )
        parsed = lines.withColumns(
            parse_id_columns()
            | {"fault": detect_line_fault(), "looks_binary": looks_binary}
        )
        # monotonically_increasing_id only increments when evaluated, so the request counter skips malformed lines.
        counters = {
            "line": monotonically_increasing_id(),
            "request": when(
                col("person_id").isNotNull(), monotonically_increasing_id()
            ),
        }
        group_keys = list(
            dict.fromkeys([*SPLIT_KEY_COLUMNS, *FILE_METADATA_COLUMNS, "fault"])
        )
        indexed = parsed.withColumns(counters | {"line_hash": xxhash64("line_text")})
        projected = indexed.select(*group_keys, "looks_binary", *counters, *columns)
        self._lines = snapshot(projected, {"maxRecordsPerFile": rows_per_file}).rows

        splits = self._lines.groupBy(*group_keys).agg(
            *(F.count(name).alias(f"{name}s") for name in counters),
            *(F.max(name).alias(f"last_{name}") for name in counters),
            min_by("looks_binary", "line").alias("is_binary"),
        )
        file_window = Window.partitionBy(*TEXT_KEY_COLUMNS).orderBy("file_block_start")
        running_totals = {
            f"{name}s_so_far": F.sum(f"{name}s").over(file_window) for name in counters
        }
        error_message = coalesce(
            "fault",
            when(col("is_binary"), "is an unknown archive or another binary file"),
        )
        self._runs = snapshot(
            splits.coalesce(1).withColumns(running_totals),
            lines=zeroifnull(F.sum("lines")),
            fault=F.min(concat(text_display_name(), lit(" "), error_message)),
        )
        if self._runs.metrics["fault"]:
            raise UnreadableInput(self._runs.metrics["fault"])
        self.texts = self._runs.rows.select(*TEXT_KEY_COLUMNS).distinct()
        self.line_count: int = self._runs.metrics["lines"]

    def _lines_of(self, splits: DataFrame, *columns: Column | str) -> DataFrame:
        return self._lines.join(
            broadcast_if_small(
                splits.select(*SPLIT_KEY_COLUMNS, *columns), self._runs.count
            ),
            SPLIT_KEY_COLUMNS,
        )

    def lines(self) -> DataFrame:
        """Return ``line_no, line_text``, numbered consecutively from 1 across all source files."""
        offset = (_running_total("lines") - col("last_line")).alias("shift")
        return self._lines_of(self._runs.rows.coalesce(1), offset).selectExpr(
            "line + shift AS line_no", "line_text"
        )

    def summary(self, line_limits: DataFrame | None = None) -> DataFrame:
        """Return each source file's metadata, ``lines`` and ``requests`` counts, and order-sensitive ``lines_digest``.

        If ``line_limits`` is given, summarize only the files it lists, and only the first ``lines`` lines of each.
        """
        splits = self._runs.rows
        if line_limits is not None:
            splits = splits.join(
                line_limits.select(*TEXT_KEY_COLUMNS, col("lines").alias("wanted")),
                TEXT_KEY_COLUMNS,
            )
        lines = self._lines_of(
            splits,
            "last_line",
            "lines_so_far",
            *([] if line_limits is None else ["wanted"]),
        )
        line_number = expr("lines_so_far - (last_line - line)")
        return (
            (
                lines
                if line_limits is None
                else lines.filter(line_number <= col("wanted"))
            )
            .groupBy(*dict.fromkeys([*TEXT_KEY_COLUMNS, *FILE_METADATA_COLUMNS]))
            .agg(
                F.count("*").alias("lines"),
                F.count("request").alias("requests"),
                bit_xor(xxhash64(line_number, "line_hash")).alias("lines_digest"),
            )
        )

    def requests(
        self, after_seq: int = 0, skip_counts: DataFrame | None = None
    ) -> DataFrame:
        """Return ``seq, person_id, item_id, archive_name, file_name, line_place`` for each request.

        ``seq`` is contiguous from ``after_seq + 1``. ``file_name`` is the path of a plain file or the name of an archive
        member. For each source file in ``skip_counts``, the ``requests`` column gives how many leading requests to skip.
        """
        splits = self._runs.rows
        new_count = col("requests")
        if skip_counts is not None:
            splits = splits.join(
                skip_counts.select(*TEXT_KEY_COLUMNS, col("requests").alias("old")),
                TEXT_KEY_COLUMNS,
                "left",
            )
            new_count = expr(
                "greatest(least(requests, requests_so_far - zeroifnull(old)), 0)"
            )
        is_archive_member = col("member") != ""
        lines = self._lines_of(
            splits.coalesce(1),
            "last_line",
            "last_request",
            "lines_so_far",
            new_count.alias("new"),
            (_running_total(new_count) + after_seq).alias("last_seq"),
            when(is_archive_member, file_name()).alias("archive_name"),
            when(is_archive_member, col("member"))
            .otherwise(file_name())
            .alias("file_name"),
        )
        return lines.filter("last_request - request < new").selectExpr(
            "last_seq - (last_request - request) AS seq",
            *PAIR_COLUMNS,
            "archive_name",
            "file_name",
            "lines_so_far - (last_line - line) AS line_place",
        )
