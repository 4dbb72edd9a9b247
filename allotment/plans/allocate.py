"""Jobs that allocate a table of requests and write the results."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame

from allotment.operators.allocation import allocate
from allotment.operators.audit import require_feasible
from allotment.operators.counts import compute_item_demand
from allotment.operators.lists import enforce_lists
from allotment.operators.outcomes import find_rejected_requests
from allotment.rules import ANCHORED, CAP, LIST_LIMIT
from allotment.sources.store import overwrite_table

log = logging.getLogger(__name__)


def store_allocation(
    requests: DataFrame, path: str, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Allocate by the quick rule. The result replaces the table at ``path`` only if it keeps the sales rules."""
    return overwrite_table(
        allocate(requests, cap, policy),
        path,
        check=functools.partial(require_feasible, cap=cap),
    )


def store_demand(requests: DataFrame, path: str) -> DataFrame:
    """Recompute item demand and overwrite the table at ``path``."""
    return overwrite_table(compute_item_demand(requests), path)


def store_rejections(
    requests: DataFrame, path: str, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Overwrite the table at ``path`` with every rejected request and its reason."""
    return overwrite_table(find_rejected_requests(requests, cap, policy), path)


def store_allocation_per_load(
    requests: DataFrame, path: str, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Allocate each load independently and write the results to ``path``, partitioned by ``load_no``.

    Only the partitions of the loads in ``requests`` are overwritten. Returns the results of all stored loads.
    """
    sales = allocate(requests, cap, policy, by=["load_no"])
    sales.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("load_no").parquet(path)
    return (
        requests.sparkSession.read.schema(sales.schema)
        .parquet(path)
        .select(*sales.columns)
    )


def allocate_enforced_lists(
    requests: DataFrame, limit: int = LIST_LIMIT, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Deduplicate requests, truncate each person's list to ``limit`` items, log the dropped counts and allocate."""
    enforced = enforce_lists(requests, limit)
    log.info(
        "dropped %d repeats and %d items beyond the limit",
        enforced.dropped_repeats,
        enforced.dropped_beyond_limit,
    )
    return allocate(enforced.requests, cap, policy)
