"""Derive requests from order tables, treating customers as people and parts as items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from allotment.functions.skew import skew_join

_LINE_KEY_COLUMNS = ("l_orderkey", "l_linenumber", "l_partkey")


def orders_to_requests(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return one request per distinct (order, line number, part), sequenced by that key. Null keys are dropped."""
    line_items = lineitem.select(*_LINE_KEY_COLUMNS).dropna().distinct()
    order_customers = orders.select(
        col("o_orderkey").alias("l_orderkey"), "o_custkey"
    ).dropna()
    return skew_join(line_items, order_customers, "l_orderkey", source=lineitem).select(
        struct(*_LINE_KEY_COLUMNS).alias("seq"),
        concat(lit("p"), col("o_custkey").cast("string")).alias("person_id"),
        concat(lit("w"), col("l_partkey").cast("string")).alias("item_id"),
    )
