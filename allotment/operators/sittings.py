"""Sessionization: group each person's requests into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    pmod,
    sort_array,
    struct,
    unix_micros,
    when,
)

from allotment.functions.skew import skew_join

SESSION_GAP = timedelta(minutes=30)


def sessionize_requests(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return ``person_id, started_at, ended_at, request_rows, item_ids`` for each session.

    Inactivity longer than ``gap`` ends a session. Rows with a null timestamp are dropped. ``item_ids`` holds the
    distinct items in order of their first ``seq``. Rows in the same time bucket of length ``gap`` always share a
    session, so the window runs over a person's buckets, of which even a shared account has only a few dozen a day.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucket_start = unix_micros("requested_at") - pmod(
        unix_micros("requested_at"), gap_micros
    )
    bucketed = requests.filter(col("requested_at").isNotNull()).withColumn(
        "slot", bucket_start
    )
    person_window = Window.partitionBy("person_id").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(person_window)
    )
    session_starts = (
        bucketed.groupBy("person_id", "slot")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .withColumn(
            "opens_at",
            when(idle_micros.isNull() | (idle_micros > gap_micros), col("first_at")),
        )
        .select(
            "person_id",
            "slot",
            F.max("opens_at").over(person_window).alias("started_at"),
        )
    )
    session_items = (
        skew_join(bucketed, session_starts, ["person_id", "slot"])
        .groupBy("person_id", "started_at", "item_id")
        .agg(
            F.max("requested_at").alias("last_at"),
            count("*").alias("copies"),
            F.min("seq").alias("seq"),
        )
    )
    return session_items.groupBy("person_id", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("copies").alias("request_rows"),
        sort_array(collect_list(struct("seq", "item_id")))
        .getField("item_id")
        .alias("item_ids"),
    )
