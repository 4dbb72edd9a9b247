"""Reports on what the quick rule decides, and on what would change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.operators import outcomes, scenarios
from allotment.plans.allocate import store_rejections
from allotment.queries import sql
from allotment.rules import LEAST_DEGREE
from allotment.sources.scratch import scratch_path
from allotment.sources.tables import read_table

_PURCHASE_COUNTS_SQL = (
    f"(SELECT person_id, count(*) AS bought FROM {sql.SALES} GROUP BY ALL)"
)
_LIST_SIZES_SQL = "(SELECT person_id, count(*) AS degree, count(DISTINCT item_id) AS items FROM requests GROUP BY ALL)"


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return each rejected request with its rejection reason."""
    return store_rejections(
        read_table(spark, folder, "requests"), scratch_path(spark, "rejections")
    )


REJECTED_REQUESTS_SQL = f"""
SELECT r.seq, r.person_id, item_id, CASE WHEN r.seq = w.seq THEN 'over_cap' ELSE 'item_taken' END AS reason,
       w.person_id AS winner_id, item_rank <= 3 AS item_sold
FROM requests r JOIN {sql.WINNERS} w USING (item_id)
WHERE r.seq <> w.seq OR item_rank > 3
"""


def stranded_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items left unsold by the cap, each with its count of requesters who have remaining capacity."""
    return outcomes.stranded_items(read_table(spark, folder, "requests"))


STRANDED_ITEMS_SQL = f"""
SELECT item_id, w.person_id AS winner_id, demand,
       count(*) FILTER (coalesce(bought, 0) < 3) AS requesters_with_room
FROM {sql.PAIRS} p LEFT JOIN {_PURCHASE_COUNTS_SQL} USING (person_id) JOIN {sql.WINNERS} w USING (item_id)
WHERE item_rank > 3 GROUP BY ALL
"""


def item_waitlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three waitlisted persons for each item."""
    return outcomes.build_item_waitlists(read_table(spark, folder, "requests"))


ITEM_WAITLISTS_SQL = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY coalesce(bought, 0), seq) AS place,
       person_id, coalesce(bought, 0) AS items_bought
FROM {sql.PAIRS} ANTI JOIN {sql.SALES} USING (person_id, item_id) LEFT JOIN {_PURCHASE_COUNTS_SQL} USING (person_id)
WHERE coalesce(bought, 0) < 3 QUALIFY place <= 3
"""


def person_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the items each person requested, won and may buy."""
    return outcomes.compute_person_outcomes(read_table(spark, folder, "requests"))


PERSON_OUTCOMES_SQL = f"""
SELECT person_id, l.degree, items AS distinct_items, count(item_id) AS items_won,
       coalesce(list(item_id ORDER BY item_rank) FILTER (item_rank <= 3), []) AS bought
FROM {_LIST_SIZES_SQL} l LEFT JOIN {sql.WINNERS} USING (person_id) GROUP BY ALL
"""


def service_by_list_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons served, items sold and fill rate, grouped by request list length."""
    return outcomes.compute_service_by_list_length(
        read_table(spark, folder, "requests")
    )


SERVICE_BY_LIST_LENGTH_SQL = f"""
SELECT items AS list_length, count(*) AS persons, count(bought) AS persons_served,
       coalesce(sum(bought), 0)::BIGINT AS items_sold,
       coalesce(sum(bought), 0) / (count(*) * least(3, items)) AS fill_rate
FROM {_LIST_SIZES_SQL} LEFT JOIN {_PURCHASE_COUNTS_SQL} USING (person_id) GROUP BY items
"""


def policy_cap_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both winner selection policies for caps from 1 to 10."""
    return scenarios.policy_cap_sweep(read_table(spark, folder, "requests"))


POLICY_CAP_SWEEP_SQL = f"""
WITH wins AS (
    SELECT 'anchored' AS policy, count(*) AS won FROM {sql.WINNERS} GROUP BY person_id
    UNION ALL
    SELECT 'least_degree', count(*) FROM {sql.winners_sql(policy=LEAST_DEGREE)} GROUP BY person_id
), grid AS (
    SELECT policy, unnest(range(1, 11))::INT AS cap FROM (VALUES ('anchored'), ('least_degree')) AS p(policy)
)
SELECT policy, cap, sum(least(coalesce(won, 0), cap))::BIGINT AS items_sold,
       sum(greatest(coalesce(won, 0) - cap, 0))::BIGINT AS items_unsold,
       count(won) AS persons_served, count(*) FILTER (won > cap) AS over_cap_persons
FROM grid LEFT JOIN wins USING (policy) GROUP BY ALL
"""


def order_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items whose buyer changes when the input order is reversed."""
    return scenarios.order_sensitivity(read_table(spark, folder, "requests"))


ORDER_SENSITIVITY_SQL = f"""
WITH backwards AS (SELECT -seq AS seq, person_id, item_id FROM requests)
SELECT item_id, f.person_id AS buyer_forward, b.person_id AS buyer_reversed, demand
FROM {sql.DEMAND} LEFT JOIN {sql.SALES} f USING (item_id) LEFT JOIN {sql.sales_sql("backwards")} b USING (item_id)
WHERE f.person_id IS DISTINCT FROM b.person_id
"""


def withdrawal_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items whose buyer changes when withdrawn requests are excluded."""
    return scenarios.withdrawal_changes(
        read_table(spark, folder, "requests"), read_table(spark, folder, "withdrawals")
    )


WITHDRAWAL_CHANGES_SQL = f"""
WITH remaining AS (SELECT * FROM requests ANTI JOIN withdrawals USING (seq))
SELECT item_id, b.person_id AS buyer_before, a.person_id AS buyer_after
FROM {sql.SALES} b FULL JOIN {sql.sales_sql("remaining")} a USING (item_id)
WHERE b.person_id IS DISTINCT FROM a.person_id
"""
