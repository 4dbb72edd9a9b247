"""Queries that validate and repair a manually maintained draft allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.plans import inspection
from allotment.queries import sql
from allotment.sources.scratch import scratch_path
from allotment.sources.tables import read_table

_COMPLETE_DRAFT_SQL = "(SELECT * FROM draft_allocation WHERE person_id IS NOT NULL AND item_id IS NOT NULL)"


def audit_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales rule violations in the draft."""
    draft = read_table(spark, folder, "draft_allocation")
    requests = read_table(spark, folder, "requests")
    return inspection.audit_draft(draft, requests).violations


AUDIT_ALLOCATION_SQL = f"""
SELECT 'missing_id' AS rule_name, person_id, item_id, count(*) AS row_count
FROM draft_allocation WHERE person_id IS NULL OR item_id IS NULL GROUP BY person_id, item_id
UNION ALL
SELECT 'sold_twice', NULL, item_id, count(*) FROM {_COMPLETE_DRAFT_SQL} GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'over_cap', person_id, NULL, count(*) FROM {_COMPLETE_DRAFT_SQL} GROUP BY person_id HAVING count(*) > 3
UNION ALL
SELECT 'not_requested', person_id, item_id, count(*)
FROM {_COMPLETE_DRAFT_SQL} ANTI JOIN requests USING (person_id, item_id) GROUP BY person_id, item_id
"""


def repair_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the draft's valid pairs and report the rejection reason for each remaining pair."""
    draft = read_table(spark, folder, "draft_allocation")
    requests = read_table(spark, folder, "requests")
    return inspection.repair_draft(draft, requests, scratch_path(spark, "repair"))


REPAIR_ALLOCATION_SQL = f"""
WITH drafted AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY item_id) AS earliest
    FROM (SELECT DISTINCT * FROM {_COMPLETE_DRAFT_SQL})
    LEFT JOIN {sql.PAIRS} USING (person_id, item_id) LEFT JOIN {sql.DEMAND} USING (item_id)
)
SELECT person_id, item_id, seq,
       CASE WHEN seq IS NULL THEN 'not_requested'
            WHEN NOT earliest THEN 'item_taken'
            WHEN row_number() OVER (PARTITION BY person_id, earliest ORDER BY demand, seq DESC) > 3
                THEN 'over_cap'
            ELSE 'kept' END AS verdict
FROM drafted
"""
