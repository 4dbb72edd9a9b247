"""Detect and redact PII: email and IP addresses, secrets, and card, phone, social security and account numbers.

Standard formats are always redacted. Other candidates are scored by boosted trees on their format and context, and are
redacted if their calibrated probability reaches the threshold for their kind. The trees are evaluated as a SQL
expression, so no Python UDFs run over the corpus.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    exists,
    exp,
    expr,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from allotment.llm.boosted_trees import (
    BoostedTrees,
    find_best_threshold,
    fit_platt_scaling,
    sigmoid,
)
from allotment.llm.corpus import select_unique_texts
from allotment.llm.pii_candidates import (
    EXTRA_PII_KINDS,
    PII_KINDS,
    find_pii_candidates,
    features,
)
from allotment.llm.pii_examples import generate_synthetic_examples
from allotment.llm.steps import step

MAX_EXAMPLES = 12_000

# One in this many labelled texts is held out from training for calibration and threshold tuning.
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, Platt scaling parameters, and a decision threshold for each kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        miss_cost: float = 1.0,
    ) -> SpanModel:
        """Train on ``doc_id, text, spans``, where ``spans`` lists the ground-truth ``kind, start, end`` of a text.

        A candidate is a positive example only if its kind, start and end all match a ground-truth span.

        Args:
            max_examples: the maximum number of candidates collected to the driver for training, sampled by hash.
            miss_cost: the cost of a false negative (missed span) relative to a false positive (needless redaction).
        """

        def matches_candidate(span: Column) -> Column:
            return (
                (span["kind"] == col("kind"))
                & (span["start"] == col("start"))
                & (span["end"] == col("end"))
            )

        labelled_df = step(labelled_df).rows
        candidates_df = find_pii_candidates(select_unique_texts(labelled_df)).filter(
            ~col("strict")
        )
        annotated_df = candidates_df.join(
            labelled_df.select("doc_id", "spans"), "doc_id"
        )
        sample_df = annotated_df.orderBy(
            xxhash64("doc_id", "kind", "start", "end")
        ).limit(max_examples)
        label = coalesce(exists("spans", matches_candidate), lit(False)).cast("int")
        fold = pmod(xxhash64("doc_id"), _CALIBRATION_FOLDS)
        examples = np.array(
            sample_df.select(fold, label, *features().values()).collect()
        )
        if not len(examples):
            raise ValueError("the labelled texts hold no candidates to learn from")
        is_holdout, labels, feature_matrix = (
            examples[:, 0] == 0,
            examples[:, 1],
            examples[:, 2:],
        )

        trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
        feature_matrix, labels = feature_matrix[is_holdout], labels[is_holdout]
        slope, offset = fit_platt_scaling(
            margins := trees.margins(feature_matrix), labels
        )
        probabilities = sigmoid(slope * margins + offset)
        kind_masks = {
            kind: feature_matrix[:, list(features()).index(f"is_{kind}")] == 1
            for kind in PII_KINDS + EXTRA_PII_KINDS
        }
        thresholds = {
            kind: find_best_threshold(probabilities[mask], labels[mask], miss_cost)
            for kind, mask in kind_masks.items()
        }
        return cls(trees, slope, offset, thresholds)

    def select(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``doc_id, kind, strict, start, end, probability`` for the candidates to redact."""
        feature_cols = features()
        log_odds = (
            self.slope * expr(self.trees.as_sql(list(feature_cols))) + self.offset
        )
        probability = (
            when(col("strict"), 1.0)
            .otherwise(1 / (1 + exp(-log_odds)))
            .alias("probability")
        )
        scored_df = candidates_df.withColumns(feature_cols).select(
            "doc_id", "kind", "strict", "start", "end", probability
        )
        threshold = coalesce(
            *(
                when(col("kind") == kind, value)
                for kind, value in self.thresholds.items()
            )
        )
        # Materialize before filtering, or the optimizer inlines each feature expression into every branch that uses it.
        return step(scored_df).rows.filter(col("probability") >= threshold)


def _drop_nested_spans(spans_df: DataFrame) -> DataFrame:
    """Drop non-strict spans nested in another span, and add ``covered``, the maximum end of the preceding spans."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", *map(desc, ("end", "strict", "probability")), "kind"
    )
    max_previous_end = zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return spans_df.withColumn("covered", max_previous_end).filter(
        "strict OR end > covered"
    )


def _redact_text(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for its first span's kind, such as ``[EMAIL]``.

    Substrings are taken in UTF-32, because in UTF-8 each one would rescan the text from the start.
    """

    def redact_through_last_span(utf32_text: Column) -> Column:
        def render_segment(span: Column) -> Column:
            gap_bytes = substring(
                utf32_text,
                4 * span["covered"] + 1,
                4 * (span["start"] - span["covered"]),
            )
            gap = decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
            return when(
                span["start"] >= span["covered"],
                format_string("%s[%s]", gap, upper(span["kind"])),
            )

        return array_join(transform(spans, render_segment), "")

    # Wrap the text in a single-element array so that it is encoded once rather than once per span.
    redacted_prefix = transform(
        array(encode(text, "UTF-32")), redact_through_last_span
    )[0]
    return when(
        spans.isNotNull(),
        concat(redacted_prefix, substr(text, array_max(spans["end"]) + 1)),
    )


def redact_personal_data(
    docs_df: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Return ``doc_id, spans, text`` with each document's PII spans and redacted text.

    ``spans`` lists ``start, end, kind, strict, probability`` sorted by start. Offsets are in code points, with the end
    exclusive. All strict spans are included, even if they overlap. If no ``model`` is given, one is trained on the
    output of ``generate_synthetic_examples``.

    A null text is treated as empty and has no spans. Texts are scanned in full, in time linear in their length and span
    count. Rows are deduplicated with ``deduplicate_by_id``, and empty input yields no rows.
    """
    model = model or SpanModel.fit(
        generate_synthetic_examples(docs_df.sparkSession, MAX_EXAMPLES)
    )
    texts_df = select_unique_texts(docs_df)
    span = struct("start", "end", "kind", "strict", "probability", "covered")
    spans_df = _drop_nested_spans(model.select(find_pii_candidates(texts_df)))
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("found")
    )
    return texts_df.join(doc_spans_df, "doc_id", "left").select(
        "doc_id",
        coalesce(
            transform("found", lambda span: span.dropFields("covered")), array()
        ).alias("spans"),
        coalesce(_redact_text(col("text"), col("found")), "text").alias("text"),
    )
