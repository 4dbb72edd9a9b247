"""Stateless streaming jobs that process each input line or request independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.operators.holdings import build_held_item_notices
from allotment.rules import PAIR_COLUMNS
from allotment.sources.lines import find_malformed_lines, parse_lines
from allotment.sources.tables import LINES_SCHEMA, ORDERED_PAIRS_SCHEMA
from allotment.streaming.job import StreamJob


class RequestLoader(StreamJob):
    """Parse a stream of ``file_no, line_no, line_text`` into ``requests``, routing malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.requests = self._table(
            "requests",
            "file_no BIGINT, line_no BIGINT, person_id STRING, item_id STRING",
        )
        self.quarantine = self._table(
            "quarantine", f"{LINES_SCHEMA}, token_count BIGINT, reason STRING"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.requests.append(parse_lines(batch_df), label)
        self.quarantine.append(find_malformed_lines(batch_df), label)

    def result(self) -> DataFrame:
        return self.requests.read()


class HeldItemNotices(StreamJob):
    """Append a notice for every request whose item is already in the static ``holdings`` table."""

    def __init__(self, spark: SparkSession, folder: str, holdings: DataFrame):
        super().__init__(spark, folder)
        self.notices = self._table(
            "notices", f"{ORDERED_PAIRS_SCHEMA}, holder_id STRING, own_item BOOLEAN"
        )
        self._holdings = holdings

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.notices.append(
            build_held_item_notices(
                self._adopt(batch_df.select("seq", *PAIR_COLUMNS)), self._holdings
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.notices.read()
