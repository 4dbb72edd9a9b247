"""Streaming demand aggregations. No watermark is set, because late rows must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    unix_seconds,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.rules import PAIR_COLUMNS
from allotment.sources.store import StoredTable
from allotment.sources.tables import DEMAND_SCHEMA
from allotment.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400

_DEDUP_SALT_BUCKETS = 256


def _deduplicate_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of the given columns.

    Streaming deduplication has no map-side combine, so a salted first pass reduces the skew from hot keys.
    """
    salt = pmod(F.hash(spark_partition_id(), *stream_df.columns), _DEDUP_SALT_BUCKETS)
    return (
        stream_df.select(*columns, salt.alias("slice"))
        .distinct()
        .drop("slice")
        .distinct()
    )


def _upsert(table: StoredTable, batch_df: DataFrame, label: str) -> None:
    if label in table.labels:
        # Spark only updates its state store when a batch is evaluated, so an already committed batch must still run.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.merge(batch_df, label=label)


class ItemDemand(StreamJob):
    """Maintain ``item_id, demand, contested, first_person_id``, upserting only the items in each micro-batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.demand = self._table(
            "demand",
            f"{DEMAND_SCHEMA}, contested BOOLEAN, first_person_id STRING",
            ["item_id"],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (requests,) = streams
        return requests.groupBy("item_id").agg(
            count("*").alias("demand"),
            min_by("person_id", "seq").alias("first_person_id"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        _upsert(self.demand, batch_df.withColumn("contested", col("demand") > 1), label)

    def result(self) -> DataFrame:
        return self.demand.read()


class DailyDemand(StreamJob):
    """Maintain ``request_day, item_id, demand, requesters``, grouped by the UTC date of ``requested_at``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self._table(
            "days",
            f"request_day DATE, {DEMAND_SCHEMA}, requesters BIGINT",
            ["request_day", "item_id"],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (requests,) = streams
        utc_date = date_from_unix_date(
            floor(unix_seconds("requested_at") / _SECONDS_PER_DAY).cast("int")
        )
        dated_df = requests.filter(col("requested_at").isNotNull()).select(
            utc_date.alias("request_day"), *PAIR_COLUMNS, "seq"
        )
        # Streaming does not support distinct aggregations, so deduplicate first and count the remaining rows.
        distinct_df = _deduplicate_stream(
            dated_df, "request_day", *PAIR_COLUMNS
        ).withColumn("is_new", lit(True))
        events_df = (
            dated_df.drop("seq").withColumn("is_new", lit(False)).union(distinct_df)
        )
        return events_df.groupBy("request_day", "item_id").agg(
            count_if(~col("is_new")).alias("demand"),
            count_if("is_new").alias("requesters"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        _upsert(self.days, batch_df, label)

    def result(self) -> DataFrame:
        return self.days.read()


class NetDemand(StreamJob):
    """Maintain ``item_id, demand, withdrawn, net_demand`` from the request and withdrawal streams.

    The stream-stream join on ``seq`` buffers rows in the state store, so either side may arrive first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.demand = self._table(
            "demand",
            f"{DEMAND_SCHEMA}, withdrawn BIGINT, net_demand BIGINT",
            ["item_id"],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        requests, withdrawals = streams
        withdrawn_df = requests.select("seq", "item_id").join(
            _deduplicate_stream(withdrawals.dropna(subset="seq"), "seq"), "seq"
        )
        requested_df = requests.select("item_id", lit(1).alias("demand"))
        return union_all(
            [requested_df, withdrawn_df.select("item_id", lit(1).alias("withdrawn"))]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name) for name in ("demand", "withdrawn")
        ]
        deltas_df = self._adopt(batch_df.groupBy("item_id").agg(*sum_exprs))
        previous_df = self.demand.read(before=label).join(
            deltas_df, "item_id", "left_semi"
        )
        totals_df = (
            union_all([previous_df, deltas_df]).groupBy("item_id").agg(*sum_exprs)
        )
        self.demand.merge(
            totals_df.withColumn("net_demand", col("demand") - col("withdrawn")),
            label=label,
        )

    def result(self) -> DataFrame:
        return self.demand.read()
