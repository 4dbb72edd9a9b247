"""Queries for each stage of the default allocation rule and for alternative allocation strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.functions.numbering import add_row_numbers
from allotment.operators import allocation, offers, stable
from allotment.operators.counts import filter_by_keys
from allotment.plans import allocate, staged
from allotment.queries import sql
from allotment.queries.copies import create_scratch_copy
from allotment.rules import LEAST_DEGREE, PAIR_COLUMNS
from allotment.sources.orders import orders_to_requests
from allotment.sources.scratch import scratch_path, stored
from allotment.sources.store import StoredTable
from allotment.sources.tables import SCHEMAS, read_table


def allocate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate all requests by the quick rule, check the result and store it."""
    return allocate.store_allocation(
        read_table(spark, folder, "requests"), scratch_path(spark, "allocation")
    )


ALLOCATE_REQUESTS_SQL = f"SELECT * FROM {sql.SALES}"


def sort_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales with a ``place`` row number in result file order: by person, then item."""
    sales = allocation.allocate(read_table(spark, folder, "requests")).select(
        *PAIR_COLUMNS
    )
    return add_row_numbers(sales, PAIR_COLUMNS, "place")


SORT_ALLOCATION_SQL = f"""
SELECT person_id, item_id, row_number() OVER (ORDER BY person_id, item_id) AS place FROM {sql.SALES}
"""


def item_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winning requester for each item, before the per-person cap is applied."""
    return allocation.item_winners(read_table(spark, folder, "requests"))


ITEM_WINNERS_SQL = f"SELECT item_id, person_id, seq, demand, degree FROM {sql.WINNERS}"


def item_losers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose item was won by another request."""
    return allocation.item_losers(
        read_table(spark, folder, "requests").select("seq", *PAIR_COLUMNS)
    )


ITEM_LOSERS_SQL = (
    f"SELECT seq, person_id, item_id FROM requests ANTI JOIN {sql.WINNERS} USING (seq)"
)


def over_cap_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persons who win more items than the cap allows."""
    return allocation.over_cap_persons(item_winners(spark, folder))


OVER_CAP_PERSONS_SQL = f"""
SELECT person_id, degree, count(*) AS items_won, count(*) - 3 AS excess
FROM {sql.WINNERS} GROUP BY ALL HAVING count(*) > 3
"""


def over_cap_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return all requests from persons whose wins exceed the cap."""
    requests = read_table(spark, folder, "requests").select("seq", *PAIR_COLUMNS)
    return filter_by_keys(requests, over_cap_persons(spark, folder), "person_id")


OVER_CAP_REQUESTS_SQL = f"""
SELECT seq, person_id, item_id FROM requests SEMI JOIN ({OVER_CAP_PERSONS_SQL}) USING (person_id)
"""


def rank_person_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each person's won items by ascending demand and flag those within the cap as ``kept``."""
    return allocation.rank_person_items(stored(item_winners(spark, folder)))


RANK_PERSON_ITEMS_SQL = f"SELECT item_id, person_id, seq, demand, item_rank, item_rank <= 3 AS kept FROM {sql.WINNERS}"


def allocate_least_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each item to the requester with the fewest requests."""
    return allocation.allocate(
        read_table(spark, folder, "requests"), policy=LEAST_DEGREE
    )


ALLOCATE_LEAST_DEGREE_SQL = f"SELECT * FROM {sql.sales_sql(policy=LEAST_DEGREE)}"


def allocate_enforced_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate after deduplicating requests and limiting each person to their first ten items."""
    return allocate.allocate_enforced_lists(read_table(spark, folder, "requests"))


ALLOCATE_ENFORCED_LISTS_SQL = f"""
WITH lawful AS (SELECT * FROM {sql.PAIRS} QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq) <= 10)
SELECT * FROM {sql.sales_sql("lawful")}
"""


def allocate_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each load independently and persist one result per load."""
    return allocate.store_allocation_per_load(
        read_table(spark, folder, "requests"), scratch_path(spark, "loads")
    )


ALLOCATE_PER_LOAD_SQL = f"""
SELECT market AS load_no, item_id, person_id, seq FROM {sql.winners_sql(market="load_no")} WHERE item_rank <= 3
"""


def allocate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate parts to customers using requests derived from the order tables."""
    requests = orders_to_requests(
        read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem")
    )
    return allocation.allocate(stored(requests)).drop("seq")


ALLOCATE_ORDER_LINES_SQL = f"""
WITH order_lines AS (
    SELECT row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_partkey) AS seq,
           'p' || o_custkey AS person_id, 'w' || l_partkey AS item_id
    FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_partkey FROM lineitem) JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT item_id, person_id FROM {sql.sales_sql("order_lines")}
"""


def resume_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Prune a copy of the request store in two runs; the second resumes from persisted state only."""
    store = create_scratch_copy(spark, folder, "requests")
    stages_path = scratch_path(spark, "stages")
    staged.StagedAllocation(store, stages_path, "prune").run(until="item_taken")
    resumed = staged.StagedAllocation(
        StoredTable(spark, store.path, SCHEMAS["requests"]), stages_path, "prune"
    )
    resumed.run()
    return resumed.rows()


RESUME_ALLOCATION_SQL = (
    f"SELECT item_id, person_id, seq, demand FROM {sql.WINNERS} WHERE item_rank <= 3"
)


def replay_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate loads sequentially, seeding each run with the previous run's buyers."""
    return staged.replay_loads(
        read_table(spark, folder, "requests"), scratch_path(spark, "store")
    ).sales


def refill_unsold(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate, then offer the items dropped by the cap to requesters with remaining capacity."""
    return offers.allocate_and_refill(read_table(spark, folder, "requests"))


def allocate_first_come(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate first come, first served, as a baseline for the other policies."""
    return stable.allocate_first_come(read_table(spark, folder, "requests"))


def allocate_with_reoffers(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate, re-offering each item dropped by the cap to its next requester."""
    return stable.allocate_with_reoffers(read_table(spark, folder, "requests"))
