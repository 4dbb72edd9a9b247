"""Mix sources to target weights, interleaved so that the weights hold throughout the schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. A van der Corput
sequence, mapped through the sources' cumulative shares, assigns a source to each slot of the schedule, and a source's
n-th slot gets its n-th block. In any window of the schedule, a source then deviates from its share by a number of
blocks that grows only with the logarithm of the window length; random sampling would deviate by its square root.

Only built-in SQL functions are used. Ranks and prefix sums are range-partitioned, so source sizes may be highly skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from allotment.functions.numbering import add_row_numbers
from allotment.functions.skew import skew_join
from allotment.llm.corpus import deduplicate_by_id, text_or_empty, split_words
from allotment.llm.steps import step, with_prefix_sums

Weights = Mapping[str | None, float] | Sequence[float]

# Bin size, in points, used to turn the range join between points and source intervals into an equi-join.
_CELL_POINTS = 1024


@dataclass(frozen=True)
class Mixture:
    """Sampling plan for a mixture of sources.

    Attributes:
        documents: ``doc_id, source, size, source_size, target``; sizes and targets are in words.
        schedule: ``slot, offset, source, doc_id, epoch, first_word, n_words``. These document segments, ordered by
            ``slot, offset``, form the mixture. Slot numbers have gaps, and ``epoch`` counts repeats from 0.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken``, where ``taken`` is the words sampled per document."""
        sampled_words_df = self.schedule.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.documents.join(sampled_words_df, "doc_id", "left")
        return usage_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def whole_documents(self, docs_df: DataFrame) -> DataFrame:
        """Repeat each row of ``docs_df`` once per use, rounding the one use truncated by each source's target."""
        uses_df = (
            self.usage()
            .filter("taken > 0")
            .select("doc_id", expr("int(round(taken / size))").alias("uses"))
        )
        packed_df = (
            deduplicate_by_id(docs_df)
            .select("doc_id", struct("*").alias("row"))
            .join(uses_df, "doc_id")
        )
        return packed_df.select(inline(array_repeat("row", "uses")))

    def reading_order(self) -> DataFrame:
        """Return ``position, doc_id, epoch``: the 1-based schedule order of the rows from ``whole_documents``."""
        first_position = F.min(struct("slot", "offset")).alias("first")
        uses_df = self.schedule.groupBy("doc_id", "epoch").agg(
            first_position, F.sum("n_words").alias("taken")
        )
        included = step(
            uses_df.join(self.documents, "doc_id")
            .filter("2 * taken >= size")
            .select("doc_id", "epoch", "first")
        )
        return add_row_numbers(included.rows, ["first"], "position").select(
            "position", "doc_id", "epoch"
        )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("source_no") - 1) % len(weights)).cast("int"),
    )


def _compute_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` and its ``quota``, the target rounded to whole words.

    Uses water-filling: a target is the weight times a common level, limited to the source's cap. Sources reach their
    caps in order of cap / weight. Assuming that only the sources before a given one are capped never overestimates the
    level and is exact for one source, so the maximum of these candidate levels is the true level.
    """
    cap = col("source_size") * max_epochs
    active_df = sources_df.filter("weight > 0").select(
        "key", "weight", cap.alias("cap")
    )
    weighted = step(
        active_df.withColumn("full", expr("cap / weight")),
        weight=zeroifnull(F.sum("weight")),
    )
    cumulative_df = with_prefix_sums(
        weighted.rows, ["full", "key"], capped="cap", capped_weight="weight"
    )
    candidate_level = try_divide(
        budget - col("capped"), weighted.metrics["weight"] - col("capped_weight")
    )
    level = cumulative_df.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(cap.cast("double"), level * col("weight"))
    return sources_df.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )


def _assign_slots(sources_df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each source's blocks to schedule slots, returning ``key, block, slot``.

    Scaled by 2**k, the first 2**k points of the sequence are the bit-reversed slot numbers, a permutation of the
    integers below 2**k. Each source therefore gets exactly as many slots as it has blocks; other slots stay empty.
    """
    n_bits = max(n_blocks - 1, 1).bit_length()
    point = expr(
        " | ".join(
            f"((id >> {bit} & 1) << {n_bits - 1 - bit})" for bit in range(n_bits)
        )
    )
    points_df = sources_df.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    points_df = points_df.filter(col("point") < n_blocks).withColumn(
        "cell", expr(f"point div {_CELL_POINTS}")
    )

    intervals_df = with_prefix_sums(
        sources_df.filter("blocks > 0").select("key", "blocks"), ["key"], start="blocks"
    )
    cells = expr(
        f"sequence(start div {_CELL_POINTS}, (start + blocks - 1) div {_CELL_POINTS})"
    )
    joined_df = points_df.join(intervals_df.withColumn("cell", explode(cells)), "cell")
    slots_df = step(
        joined_df.filter("point >= start AND point < start + blocks").select(
            "key", "slot"
        )
    ).rows
    return add_row_numbers(slots_df, ["slot"], "rank", ["key"]).select(
        "key", (col("rank") - 1).alias("block"), "slot"
    )


def _build_blocks(docs_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``key, block``. Documents are reshuffled for every epoch."""
    epochs = explode(expr("sequence(0, int((quota - 1) div source_size))"))
    uses_df = docs_df.filter("size > 0 AND quota > 0").withColumn("epoch", epochs)
    shuffle_key = xxhash64(lit(seed), "epoch", "doc_id").alias("draw")
    shuffled_df = uses_df.select(
        "key", "source", "doc_id", "size", "quota", "epoch", shuffle_key
    )
    offsets_df = with_prefix_sums(
        shuffled_df, ["epoch", "draw", "doc_id"], ["key"], start="size"
    )
    sampled_df = offsets_df.filter("start < quota").withColumn(
        "end", expr("least(start + size, quota)")
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    segments_df = sampled_df.withColumn("block", explode(blocks))
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    return segments_df.withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - col("start"),
            "n_words": least("end", block_start + block_words) - segment_start,
        }
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``doc_id, text, source`` rows in which every source meets its target word count exactly.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never sampled, and a long
    text may span multiple blocks. Rows are deduplicated with ``deduplicate_by_id``, and empty input yields an empty
    mixture. The plan is deterministic for the given rows and seed.

    Args:
        weights: weights by source name; unlisted sources get 0. A sequence is instead assigned round-robin to the
            sources in code point order, nulls last.
        share: the size of the mixture as a multiple of the corpus word count.
        max_epochs: maximum uses per document. A source's resulting shortfall is redistributed to the others by weight.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        min(weight_values, default=-1) < 0
        or share < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "give weights and a share that are not negative, and at least one epoch and word per block"
        )
    source = col("source").cast("string")
    key = coalesce(
        concat(lit("0"), source), lit("1")
    )  # Non-null join key that sorts the null source last
    size = F.size(split_words(text_or_empty())).cast("bigint")
    sizes_df = deduplicate_by_id(docs_df).select(
        "doc_id", key.alias("key"), source.alias("source"), size.alias("size")
    )
    sizes = step(sizes_df, words=zeroifnull(F.sum("size")))

    totals_df = sizes.rows.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = add_row_numbers(totals_df, ["key"], "source_no").withColumn(
        "weight", _source_weight(weights)
    )
    targets_df = _compute_targets(
        weighted_df, share * sizes.metrics["words"], max_epochs
    )
    sources = step(
        targets_df.select(
            "key",
            "source_size",
            "target",
            "quota",
            ceil(col("quota") / block_words).alias("blocks"),
        ),
        blocks=zeroifnull(F.sum("blocks")),
    )
    doc_targets_df = skew_join(sizes.rows, sources.rows, "key")
    slots_df = _assign_slots(sources.rows, sources.metrics["blocks"])
    schedule_df = _build_blocks(doc_targets_df, block_words, seed).join(
        slots_df, ["key", "block"]
    )
    return Mixture(
        doc_targets_df.select("doc_id", "source", "size", "source_size", "target"),
        schedule_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
    )
