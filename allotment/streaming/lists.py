"""Streaming jobs that maintain per-person materialized views of requests. Late rows can update earlier results."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from allotment.operators.lists import beyond_list_limit
from allotment.operators.sittings import SESSION_GAP, sessionize_requests
from allotment.rules import LIST_LIMIT, PAIR_COLUMNS
from allotment.sources.scratch import stored
from allotment.sources.tables import ORDERED_PAIRS_SCHEMA
from allotment.streaming.history import TouchedIds
from allotment.streaming.job import StreamJob


class PersonView(StreamJob):
    """A materialized view of each person's requests, recomputed only for the persons in each micro-batch.

    History is stored in a table because per-key streaming state would send all rows of a shared account to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_schema: str,
        view_schema: str,
        key: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.requests = self._table("requests", history_schema, ordered_by="person_id")
        self.view = self._table("view", view_schema, key, ordered_by="person_id")

    @abstractmethod
    def compute(self, requests: DataFrame) -> DataFrame:
        """Compute the view rows for a set of persons from their full request history."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.requests.append(batch_df, label)
        new_requests_df = self.requests.written_as(label)
        affected_persons = TouchedIds(new_requests_df, "person_id")
        history_df = stored(
            affected_persons.rows_in(self.requests.read(before=label))
        ).union(new_requests_df)
        stale_df = stored(affected_persons.rows_in(self.view.read(before=label)))
        self.view.revise(stale_df, stored(self.compute(history_df)), label)

    def result(self) -> DataFrame:
        return self.view.read()


class ListLimitFlags(PersonView):
    """Maintain ``person_id, item_id, seq, list_place`` for the items that exceed a person's list limit."""

    def __init__(self, spark: SparkSession, folder: str, limit: int = LIST_LIMIT):
        schema = "person_id STRING, item_id STRING, seq BIGINT, list_place BIGINT"
        super().__init__(spark, folder, ORDERED_PAIRS_SCHEMA, schema, PAIR_COLUMNS)
        self._limit = limit

    def compute(self, requests: DataFrame) -> DataFrame:
        return beyond_list_limit(requests, self._limit)


class RequestSessions(PersonView):
    """Maintain each person's sessions. A late row can extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        schema = "person_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, request_rows BIGINT, item_ids ARRAY<STRING>"
        super().__init__(
            spark,
            folder,
            f"{ORDERED_PAIRS_SCHEMA}, requested_at TIMESTAMP",
            schema,
            ["person_id", "started_at"],
        )
        self._gap = gap

    def compute(self, requests: DataFrame) -> DataFrame:
        return sessionize_requests(requests, self._gap)
