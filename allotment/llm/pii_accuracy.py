"""Evaluate the precision and recall of a PII model on annotated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, inline, lit, try_divide

from allotment.llm.corpus import deduplicate_by_id
from allotment.llm.pii import SpanModel, redact_personal_data

_SPAN_KEY_COLUMNS = ["doc_id", "kind", "start", "end"]


def evaluate_spans(labelled_df: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``kind, n_true, n_found, n_right, precision, recall`` for texts annotated as for ``SpanModel.fit``.

    A predicted span is correct only if its kind, start and end all match. A metric with a zero denominator is null.
    Null ``spans`` are treated as empty, rows are deduplicated with ``deduplicate_by_id``, and kinds that are neither
    annotated nor predicted are omitted.
    """

    def explode_spans(docs_df: DataFrame, flag_col: str) -> DataFrame:
        return (
            docs_df.select("doc_id", inline("spans"))
            .select(*_SPAN_KEY_COLUMNS, lit(True).alias(flag_col))
            .distinct()
        )

    labelled_df = deduplicate_by_id(labelled_df)
    predicted_df = explode_spans(redact_personal_data(labelled_df, model), "is_found")
    counts_df = (
        explode_spans(labelled_df, "is_true")
        .join(predicted_df, _SPAN_KEY_COLUMNS, "full")
        .groupBy("kind")
        .agg(
            count("is_true").alias("n_true"),
            count("is_found").alias("n_found"),
            count_if(col("is_true") & col("is_found")).alias("n_right"),
        )
    )
    metrics = {
        "precision": try_divide("n_right", "n_found"),
        "recall": try_divide("n_right", "n_true"),
    }
    return counts_df.withColumns(metrics)
