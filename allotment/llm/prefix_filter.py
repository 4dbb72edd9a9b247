"""Exact prefix filtering to separate documents that share only boilerplate (Bayardo, Ma and Srikant, 2007).

Shingles are ordered by ascending document frequency. Two documents with similarity t share at least a fraction t of
each one's shingles, so their rarest shared shingle lies in the first 1 - t of both, and in an even shorter prefix of the
smaller one. Boilerplate shingles are frequent, so they appear in a prefix only if the document contains little else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, explode, row_number, size

from allotment.functions.skew import skew_join
from allotment.llm.steps import step
from allotment.sources.scratch import discard


def assign_prefix_leaders(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id, leader`` for materialized ``doc_id, shingles``. Documents with similarity >= ``threshold`` share a leader."""

    def is_in_prefix(min_overlap: float) -> Column:
        """Check whether this shingle and the more frequent ones make up at least ``min_overlap`` of the document. Rounding favours inclusion."""
        return col("from_end") >= col("size") * (min_overlap - 1e-9)

    doc_shingles = shingle_sets.select(
        "doc_id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = step(doc_shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = skew_join(doc_shingles, shared_shingles.rows, "shingle").withColumn(
        "from_end", row_number().over(frequency_window)
    )
    in_short_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("is_early")
    prefixes = step(
        ranked.filter(is_in_prefix(threshold)).select(
            "doc_id", "shingle", in_short_prefix
        )
    )

    is_blocking_key = ((count("*") > 1) & bool_or("is_early")).alias("is_meeting")
    by_shingle = prefixes.rows.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), is_blocking_key
    )
    blocking_keys = step(by_shingle.filter("is_meeting"))
    leaders = step(
        skew_join(prefixes.rows, blocking_keys.rows, "shingle")
        .select("doc_id", "leader")
        .distinct()
    ).rows
    discard(shared_shingles, prefixes, blocking_keys)
    return leaders
