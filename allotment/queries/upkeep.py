"""Table maintenance queries, each run against a scratch copy of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.operators.holdings import compute_reallocation_changes
from allotment.plans import upkeep
from allotment.queries import sql
from allotment.queries.copies import create_scratch_copy
from allotment.sources.scratch import scratch_path, stored
from allotment.sources.tables import read_table

_LATEST_WEIGHTS_SQL = "(SELECT item_id, arg_max(weight, weight_id) AS stored FROM item_weights GROUP BY ALL)"


def delete_withdrawn_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Delete withdrawn requests from the request store and return the remaining rows."""
    store = create_scratch_copy(spark, folder, "requests")
    upkeep.delete_withdrawn(store, read_table(spark, folder, "withdrawals"))
    return store.read()


DELETE_WITHDRAWN_REQUESTS_SQL = (
    "SELECT * FROM requests ANTI JOIN withdrawals USING (seq)"
)


def merge_item_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert current demand into the stored weights and return each item's old and new weight."""
    return upkeep.merge_weights(
        create_scratch_copy(spark, folder, "item_weights"),
        read_table(spark, folder, "requests"),
    )


MERGE_ITEM_WEIGHTS_SQL = f"""
SELECT item_id, coalesce(demand, stored) AS weight, stored AS old_weight,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN demand <> stored THEN 'updated' ELSE 'unchanged' END
           AS change_type
FROM {_LATEST_WEIGHTS_SQL} FULL JOIN {sql.DEMAND} USING (item_id)
"""


def cap_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Limit each person's holdings to their three lowest-weight (least requested) items."""
    holdings = create_scratch_copy(spark, folder, "holdings")
    weights = read_table(spark, folder, "item_weights")
    return upkeep.cap_holdings(holdings, weights, scratch_path(spark, "removals"))


CAP_HOLDINGS_SQL = f"""
SELECT seq, person_id, item_id, stored AS weight FROM holdings LEFT JOIN {_LATEST_WEIGHTS_SQL} USING (item_id)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY stored NULLS LAST, seq DESC) <= 3
"""


def top_up_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate requests incrementally, leaving existing holdings unchanged, and return the new sales."""
    holdings = create_scratch_copy(spark, folder, "holdings")
    return upkeep.top_up_holdings(
        holdings, read_table(spark, folder, "requests"), run_id="requests"
    )


TOP_UP_HOLDINGS_SQL = f"""
WITH held AS (
    SELECT person_id, count(DISTINCT item_id) AS items FROM holdings GROUP BY ALL
), remaining AS (
    SELECT * FROM requests ANTI JOIN holdings USING (item_id) LEFT JOIN held USING (person_id)
    WHERE coalesce(items, 0) < 3
)
SELECT item_id, person_id, seq FROM {sql.winners_sql("remaining")} LEFT JOIN held USING (person_id)
WHERE item_rank <= 3 - coalesce(items, 0)
"""


def merge_reallocation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate holdings and requests together, merge the changes into the holdings and return the change set."""
    holdings = create_scratch_copy(spark, folder, "holdings")
    changes = stored(
        compute_reallocation_changes(
            holdings.read(), read_table(spark, folder, "requests")
        )
    )
    upkeep.apply_changes(holdings, changes)
    return changes


MERGE_REALLOCATION_CHANGES_SQL = f"""
WITH combined AS (
    SELECT row_number() OVER (ORDER BY turn, seq) AS seq, person_id, item_id
    FROM (SELECT 0 AS turn, * FROM holdings UNION ALL SELECT 1, seq, person_id, item_id FROM requests)
)
SELECT person_id, item_id,
       CASE WHEN seq IS NULL THEN 'lost' WHEN held THEN 'kept' ELSE 'gained' END AS change_type
FROM {sql.sales_sql("combined")}
FULL JOIN (SELECT DISTINCT person_id, item_id, true AS held FROM holdings) USING (person_id, item_id)
"""
