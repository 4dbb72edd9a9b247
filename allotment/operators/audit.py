"""Validate allocations and result files against the sales rules, and repair invalid drafts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.functions.skew import top_k
from allotment.operators.allocation import apply_person_cap
from allotment.operators.counts import (
    count_ids,
    compute_item_demand,
    aggregate_request_pairs,
)
from allotment.rules import CAP, PAIR_COLUMNS
from allotment.sources.lines import parse_lines
from allotment.sources.scratch import stored

RULES = ("missing_id", "sold_twice", "over_cap", "not_requested")

_FILE_FAULTS = (
    "bad_lines",
    "items_sold_twice",
    "persons_over_cap",
    "unrequested",
    "out_of_order",
)
_COUNT_LINE = r"\A[0-9]{1,18}\z"
LINES_PER_BLOCK = 4_096


class InvalidAllocation(Exception):
    """Raised when an allocation sells an item more than once or exceeds the per-person cap."""


def require_feasible(allocation: DataFrame, cap: int = CAP) -> None:
    """Raise ``InvalidAllocation`` if an item is sold twice or a person buys more than ``cap``."""
    is_item = col("field_name") == "item_id"
    violation_counts = [
        count_if(is_item & (col("n") > 1)),
        count_if(~is_item & (col("n") > cap)),
    ]
    num_oversold, num_over_cap = count_ids(allocation).agg(*violation_counts).first()
    if num_oversold or num_over_cap:
        raise InvalidAllocation(
            f"{num_oversold} items are sold twice and {num_over_cap} persons buy more than {cap}"
        )


def find_incomplete_rows(draft: DataFrame) -> DataFrame:
    """Return the rows with a null ``person_id`` or ``item_id``."""
    return draft.filter(col("person_id").isNull() | col("item_id").isNull())


def _find_unrequested_pairs(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    return pairs.join(
        requests.select(*PAIR_COLUMNS).distinct(), list(PAIR_COLUMNS), "left_anti"
    )


def violations(draft: DataFrame, requests: DataFrame, cap: int = CAP) -> DataFrame:
    """Return ``rule_name, person_id, item_id, row_count`` for every violation of ``RULES``.

    Duplicate rows are counted, so a duplicated pair is ``sold_twice``. Rows with a null id are only ``missing_id``.
    """
    row_count = count("*").alias("row_count")
    complete_rows = draft.dropna(subset=PAIR_COLUMNS)
    violations_by_rule = {
        "missing_id": find_incomplete_rows(draft).groupBy(*PAIR_COLUMNS).agg(row_count),
        "sold_twice": complete_rows.groupBy("item_id")
        .agg(row_count)
        .filter(col("row_count") > 1),
        "over_cap": complete_rows.groupBy("person_id")
        .agg(row_count)
        .filter(col("row_count") > cap),
        "not_requested": _find_unrequested_pairs(
            complete_rows.groupBy(*PAIR_COLUMNS).agg(row_count), requests
        ),
    }
    all_violations = union_all(
        df.withColumn("rule_name", lit(rule)) for rule, df in violations_by_rule.items()
    )
    return all_violations.select("rule_name", *PAIR_COLUMNS, "row_count")


def compute_repair_verdicts(
    draft: DataFrame, requests: DataFrame, cap: int = CAP
) -> DataFrame:
    """Return ``person_id, item_id, seq, verdict`` for each distinct, non-null draft pair.

    A pair is rejected if it was ``not_requested``, if the item was drafted for an earlier request
    (``item_taken``), or if it is not among the person's ``cap`` lowest-demand remaining items (``over_cap``).
    The ``kept`` pairs form a valid allocation.
    """
    draft_pairs = draft.select(*PAIR_COLUMNS).dropna().distinct()
    pairs = stored(
        draft_pairs.join(
            aggregate_request_pairs(requests), list(PAIR_COLUMNS), "left"
        ).select(*PAIR_COLUMNS, "seq")
    )
    earliest_per_item = top_k(
        pairs.filter(col("seq").isNotNull()), "item_id", ["seq"], 1
    )
    within_cap = apply_person_cap(
        earliest_per_item.join(compute_item_demand(requests), "item_id"), cap
    )
    stages = union_all(
        df.select(*PAIR_COLUMNS, "seq") for df in (pairs, earliest_per_item, within_cap)
    )
    verdict = (
        when(col("seq").isNull(), "not_requested")
        .when(count("*") == 1, "item_taken")
        .when(count("*") == 2, "over_cap")
        .otherwise("kept")
    )
    return stages.groupBy(*PAIR_COLUMNS, "seq").agg(verdict.alias("verdict"))


def audit_results(
    lines: DataFrame, requests: DataFrame, cap: int = CAP, file: str = "name"
) -> DataFrame:
    """Validate result files, given as ``<file>, line_no, line_text``, and return one row of error counts per file.

    A file is valid if its first line states the number of pair lines and all error counts are 0.
    """
    is_count_header = (col("line_no") == 1) & col("line_text").rlike(_COUNT_LINE)
    pair_lines = stored(parse_lines(lines))
    pair_counts = pair_lines.groupBy(file, *PAIR_COLUMNS).agg(
        count("*").alias("unrequested")
    )

    def flag_keys_over_limit(key_col: str, limit: int, output_col: str) -> DataFrame:
        counts = pair_lines.groupBy(file, key_col).count()
        return counts.filter(col("count") > limit).select(
            file, lit(1).alias(output_col)
        )

    metrics = union_all(
        [
            lines.select(
                file,
                when(is_count_header, col("line_text").try_cast("bigint")).alias(
                    "declared_count"
                ),
                when(~is_count_header, 1).alias("ordinary_lines"),
            ),
            _check_sort_order_by_block(pair_lines, file),
            flag_keys_over_limit("item_id", 1, "items_sold_twice"),
            flag_keys_over_limit("person_id", cap, "persons_over_cap"),
            _find_unrequested_pairs(pair_counts, requests).select(file, "unrequested"),
        ]
    )
    sum_cols = [
        name for name in metrics.columns if name not in (file, "declared_count")
    ]
    totals = metrics.groupBy(file).agg(
        F.max("declared_count").alias("declared_count"),
        *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
    )
    has_no_errors = functools.reduce(
        lambda a, b: a & b, (col(name) == 0 for name in _FILE_FAULTS)
    )
    is_valid = col("declared_count").eqNullSafe(col("pair_lines")) & has_no_errors
    return totals.withColumn(
        "bad_lines", col("ordinary_lines") - col("pair_lines")
    ).select(
        file, "declared_count", "pair_lines", *_FILE_FAULTS, is_valid.alias("is_valid")
    )


def _check_sort_order_by_block(pair_lines: DataFrame, file: str) -> DataFrame:
    """Count total and out-of-order pair lines per block, so that no single task processes a whole file."""
    block_window = Window.partitionBy(file, "block").orderBy("line_no")
    block_stats = (
        pair_lines.withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
        .withColumn(
            "steps_back", col("person_id") < lag("person_id").over(block_window)
        )
        .groupBy(file, "block")
        .agg(
            count("*").alias("pair_lines"),
            count_if("steps_back").alias("inside"),
            min_by("person_id", "line_no").alias("first_person"),
            max_by("person_id", "line_no").alias("last_person"),
        )
    )
    is_boundary_unsorted = col("first_person") < lag("last_person").over(
        Window.partitionBy(file).orderBy("block")
    )
    out_of_order = col("inside") + when(is_boundary_unsorted, 1).otherwise(0)
    return block_stats.select(file, "pair_lines", out_of_order.alias("out_of_order"))
