"""Queries for request counts and their distribution across items and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.operators import counts, sketches
from allotment.plans.allocate import store_demand
from allotment.queries import sql
from allotment.sources.scratch import scratch_path
from allotment.sources.tables import read_table


def item_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return the request count per item."""
    return store_demand(
        read_table(spark, folder, "requests"), scratch_path(spark, "demand")
    )


ITEM_DEMAND_SQL = f"SELECT * FROM {sql.DEMAND}"


def person_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request count per person."""
    return counts.compute_person_degree(read_table(spark, folder, "requests"))


PERSON_DEGREE_SQL = "SELECT person_id, count(*) AS degree FROM requests GROUP BY ALL"


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rank persons and items separately by descending request count."""
    return counts.rank_id_counts(read_table(spark, folder, "requests"))


COUNT_BY_KEY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY n DESC, key_value) AS place FROM {sql.ID_COUNTS}
"""


def contested_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with multiple requests, counting distinct requesters to tell contention from duplicates."""
    return counts.contested_items(read_table(spark, folder, "requests"))


CONTESTED_ITEMS_SQL = """
SELECT item_id, count(*) AS demand, count(DISTINCT person_id) AS requesters,
       arg_min(person_id, seq) AS first_person_id
FROM requests GROUP BY item_id HAVING count(*) > 1
"""


def contested_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests for contested items, with the ``demand`` and ``degree`` used to resolve them."""
    return counts.find_contested_requests(read_table(spark, folder, "requests"))


CONTESTED_REQUESTS_SQL = """
SELECT seq, person_id, item_id,
       count(*) OVER (PARTITION BY item_id) AS demand, count(*) OVER (PARTITION BY person_id) AS degree
FROM requests QUALIFY demand > 1
"""


def attach_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each holding with its item's demand in the current requests."""
    holdings = read_table(spark, folder, "holdings")
    return counts.attach_demand(holdings, read_table(spark, folder, "requests")).select(
        *holdings.columns, "demand"
    )


ATTACH_DEMAND_SQL = f"""
SELECT seq, person_id, item_id, coalesce(demand, 0) AS demand FROM holdings LEFT JOIN {sql.DEMAND} USING (item_id)
"""


def demand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure demand skew as cumulative shares of items and requests, highest demand first."""
    return counts.compute_demand_concentration(read_table(spark, folder, "requests"))


DEMAND_CONCENTRATION_SQL = f"""
SELECT demand, item_count,
       sum(item_count) OVER from_top / sum(item_count) OVER () AS item_share,
       sum(demand * item_count) OVER from_top / sum(demand * item_count) OVER () AS request_share
FROM (SELECT demand, count(*) AS item_count FROM {sql.DEMAND} GROUP BY demand)
WINDOW from_top AS (ORDER BY demand DESC)
"""


def approx_load_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of persons, items and pairs, per load and cumulatively."""
    return sketches.estimate_load_sizes(read_table(spark, folder, "requests"))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: items and persons that account for at least 0.1% of all requests."""
    return sketches.find_hot_keys(read_table(spark, folder, "requests"))


def approx_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of demand per item and degree per person."""
    return sketches.estimate_count_quantiles(read_table(spark, folder, "requests"))
