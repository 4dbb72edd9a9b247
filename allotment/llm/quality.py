"""Document quality filters with adaptive thresholds per language and source.

Typical word length and uppercase ratio vary by language and source, so fixed thresholds are too strict for some groups
and too lenient for others. Instead, each signal gets a quantile sketch per group, and a document is rejected if it falls
far outside its group's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a clean group.

Only built-in SQL functions are used. The texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from allotment.functions.skew import skew_join
from allotment.llm import quantile_sketch
from allotment.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    filter_by_ids,
    text_or_empty,
    split_words,
)
from allotment.llm.steps import step

# Fixed base rules: a minimum word count and a maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOL_PATTERN = "[#*$%&|<>]"

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Cap the sampling noise allowance for short texts at this fraction of the gap between the upper quartile and the maximum possible ratio.
_MAX_CHANCE_RATIO = 0.75


class QualitySignal(NamedTuple):
    """The ratio ``count / per``, with sample size ``units``. ``most`` is a SQL expression for the upper bound of ``count``, if any."""

    count: str
    per: str
    units: str = "n_words"
    most: str | None = None
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words"),
    "capitals": QualitySignal("n_capitals", "word_chars", most="word_chars"),
    "non_letters": QualitySignal("n_non_letters", "word_chars", most="word_chars"),
    "duplicate_lines": QualitySignal(
        "n_dup_lines", "n_lines", units="n_lines", most="n_lines - 1"
    ),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)


def _find_repeated_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate n-grams, given an array sorted by n-gram."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = _let(
            _let(sort_array(indexed_ngrams), _find_repeated_starts),
            _count_covered_words,
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered)

    def build_ngram(start: Column) -> Column:
        # Avoid ``slice``: inside a lambda it copies the whole array on every call.
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return coalesce(
        when(size(words) > REPEAT_WINDOW, _let(ngrams, count_words_in_duplicates)),
        lit(0),
    )


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, group``, the counts used by all rules, and ``base_failed``. A group is a (language, source) pair."""
    text = text_or_empty()
    doc_counts = docs.select(
        "doc_id",
        struct(
            *(col(name).cast("string").alias(name) for name in ("lang", "source"))
        ).alias("group"),
        _let(split_words(text), _word_counts).alias("words"),
        _let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _line_counts,
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        length(regexp_replace(text, r"[\p{L}\s\p{M}]+", "")).alias("n_non_letters"),
    ).select(
        "doc_id",
        "group",
        "words.*",
        "lines.*",
        "n_symbols",
        "n_capitals",
        "n_non_letters",
    )
    doc_counts = doc_counts.withColumns(
        {name: col(name).cast("bigint") for name in doc_counts.columns[2:]}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return doc_counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(doc_counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``group, signal``, including ``n_words``, from documents that pass the base rules."""
    signal_columns = {
        "n_words": col("n_words").cast("double"),
        **{name: signal.value() for name, signal in QUALITY_SIGNALS.items()},
    }
    wide_df = doc_counts.filter(~col("base_failed")).select(
        "group", *(value.alias(name) for name, value in signal_columns.items())
    )
    return quantile_sketch.sketch(
        wide_df.unpivot("group", None, "signal", "value"), ["group", "signal"], "value"
    )


def _shrink_to_prior(observed: Column, prior: Column, prior_documents: float) -> Column:
    """Shrink the observed quartiles towards the prior, whose weight decays smoothly as ``n`` exceeds ``prior_documents``.

    While both have weight, the range widens in proportion to the gap between their medians, since either may be correct.
    """
    weight = 1 - exp(-((observed["n"] / prior_documents) ** 2))
    q1, median, q3 = (
        weight * observed[name] + (1 - weight) * prior[name]
        for name in ("low", "middle", "high")
    )
    uncertainty = weight * (1 - weight) * F.abs(observed["middle"] - prior["middle"])
    return struct(
        (q1 - uncertainty).alias("low"),
        median.alias("middle"),
        (q3 + uncertainty).alias("high"),
    )


def compute_group_quartiles(sketches: DataFrame, prior_documents: float) -> DataFrame:
    """Return ``group, norms``, where ``norms`` maps each signal to its ``low``, ``middle`` and ``high`` quartiles.

    Group quartiles are shrunk towards those of the language's merged sketches, which are in turn shrunk towards the corpus quartiles.
    """
    # Wrap the language in a struct to make the join key null-safe.
    language = struct("group.lang")

    def compute_quartiles(output_col: str, *keys: str) -> DataFrame:
        merged = quantile_sketch.merge(
            sketches.withColumn("language", language), [*keys, "signal"]
        )
        estimates = quantile_sketch.estimate_quantiles(
            merged, [*keys, "signal"], low=0.25, middle=0.5, high=0.75
        )
        return step(
            estimates.select(
                *keys, "signal", struct("n", "low", "middle", "high").alias(output_col)
            )
        ).rows

    group_quartiles = compute_quartiles("own", "group", "language")
    all_levels = skew_join(
        group_quartiles,
        compute_quartiles("of_language", "language"),
        ["language", "signal"],
    )
    all_levels = skew_join(
        all_levels,
        compute_quartiles("overall"),
        "signal",
        at_most=len(QUALITY_SIGNALS) + 1,
    )
    all_levels = all_levels.withColumn(
        "prior", _shrink_to_prior(col("of_language"), col("overall"), prior_documents)
    )
    map_entry = struct(
        "signal", _shrink_to_prior(col("own"), col("prior"), prior_documents)
    )
    return all_levels.groupBy("group").agg(
        map_from_entries(collect_list(map_entry)).alias("norms")
    )


def _is_outlier(name: str, signal: QualitySignal, fence: float) -> Column:
    quartiles = col("norms")[name]
    # Ratios over few words have higher variance, so widen the fence for documents shorter than their group's median.
    length_factor = sqrt(
        greatest(try_divide(col("norms")["n_words"]["middle"], "n_words"), lit(1.0))
    )
    q3 = quartiles["high"]
    iqr = quartiles["high"] - quartiles["low"]
    sample_size = col(signal.units)
    # Counts have sampling noise even when the IQR is zero. Model it as the Poisson error of (expected count + 1).
    sampling_noise = _NORMAL_IQR * try_divide(sqrt(q3 * sample_size + 1), sample_size)
    margin = fence * (length_factor * iqr + sampling_noise)
    is_too_high = signal.value() > q3 + margin
    if signal.most:
        headroom = try_divide(expr(signal.most), signal.per) - q3
        base_margin = fence * (iqr + 2 * quantile_sketch.RELATIVE_ERROR * q3)
        is_too_high |= signal.value() > q3 + greatest(
            _MAX_CHANCE_RATIO * headroom, base_margin
        )
    return (
        is_too_high | (signal.value() < quartiles["low"] - margin)
        if signal.two_sided
        else is_too_high
    )


def evaluate_quality(
    docs: DataFrame, fence: float = 4.0, prior_documents: float = 40
) -> DataFrame:
    """Evaluate each ``doc_id, text, lang, source`` document, returning its counts, ``base_failed``, ``kept`` and ``outliers``.

    ``outliers`` is a comma-separated list of the signals more than ``fence`` IQRs outside the quartiles of the document's
    group. The IQR is widened by the sampling noise expected for the text's length. A document is kept if it passes the
    base rules and has no outliers. Quartiles from small samples are unreliable, so groups much smaller than
    ``prior_documents`` fall back on their language's quartiles, while much larger groups use their own.

    A null language or source is treated as a regular value. A null or empty text has zero counts and fails the base rules.
    Texts are never truncated. Documents are deduplicated with ``deduplicate_by_id``, and empty input produces no rows.
    """
    doc_counts = step(measure(deduplicate_by_id(docs))).rows
    group_quartiles = step(
        compute_group_quartiles(step(sketch_signals(doc_counts)).rows, prior_documents)
    ).rows
    outliers = concat_ws(
        ",",
        *(
            when(_is_outlier(name, signal, fence), name)
            for name, signal in QUALITY_SIGNALS.items()
        ),
    )
    return skew_join(doc_counts, group_quartiles, "group", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & (outliers == "")).alias("kept"),
        outliers.alias("outliers"),
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all their columns."""
    return filter_by_ids(
        deduplicate_by_id(docs), evaluate_quality(docs, **kwargs).filter("kept")
    )
