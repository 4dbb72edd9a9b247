"""Remove passages that occur earlier in the corpus, using relative Lempel-Ziv parsing.

A window is a fixed number of consecutive words. It is a duplicate if the same words start earlier, either in a
document with a lower id or at a lower position in the same document. The corpus serves as its own reference.

1. Each window has an anchor (minimizer): the shorter n-gram within it that has the lowest hash. Equal windows therefore
   have equal anchors. An index maps each anchor to the reference block containing its first occurrence.
2. Each document is joined to the blocks its anchors point to and greedily factorized against them from left to right,
   by comparing the actual words. A factor at least one window long is a duplicate span.
3. A window that extends beyond the factor containing its anchor differs from the text at the anchor's first
   occurrence, as do all its other occurrences. These few boundary windows only need to be compared with each other.

There are no false negatives, and anchor hash collisions only produce more boundary windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns
from allotment.llm.batches import map_rows, map_texts, get_text_bytes
from allotment.llm.corpus import bloom_inner_join, select_unique_texts
from allotment.llm.steps import step
from allotment.llm.words import HashedWords
from allotment.sources.scratch import Snapshot, discard

WINDOW_WORDS = 20

# A shorter anchor length produces fewer anchors but more chance matches.
_ANCHOR_WORDS = 8

# Words per reference block, excluding an overlap of one window on each side.
_BLOCK_WORDS = 64


def _extract_anchors(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``anchor, doc_id, at, lead, windows``. Each anchor serves ``windows`` windows from ``at - lead`` on."""
    anchor_size = min(_ANCHOR_WORDS, window_size)

    def find_anchors(batch: pa.RecordBatch) -> Columns:
        words = HashedWords(text.split() for text in get_text_bytes(batch))
        ngram_hashes = words.runs(anchor_size)
        window_starts = words.starts(window_size)
        # Pack the position into the low 32 bits so the minimum also gives its location, with ties going to the leftmost.
        packed_hashes = ngram_hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_minima = packed_hashes.copy()
        for offset in range(1, window_size - anchor_size + 1):
            np.minimum(
                window_minima[:-offset],
                packed_hashes[offset:],
                out=window_minima[:-offset],
            )
        window_anchors = window_minima[window_starts].astype(np.uint32).astype(np.int64)
        first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        anchor_indices = window_anchors[first_windows]
        return {
            "anchor": ngram_hashes[anchor_indices].view(np.int64),
            "doc_id": batch["doc_id"].take(words.owner[anchor_indices]),
            "at": words.position[anchor_indices],
            "lead": anchor_indices - window_starts[first_windows],
            "windows": np.diff(first_windows, append=len(window_anchors)),
        }

    return map_texts(
        texts_df,
        find_anchors,
        "anchor BIGINT, doc_id BIGINT, at INT, lead INT, windows INT",
    )


def _find_later_occurrences(
    occurrences_df: DataFrame, key_col: str, position_col: str
) -> DataFrame:
    """Return the checkpointed rows whose key occurs earlier, with its first location as ``first_doc, first_place``."""
    location = struct(
        col("doc_id").alias("first_doc"), col(position_col).alias("first_place")
    )
    counts_df = occurrences_df.groupBy(key_col).agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    index_df = step(counts_df.filter("n > 1").select(key_col, "first.*")).rows
    is_later = (col("doc_id") != col("first_doc")) | (
        col(position_col) != col("first_place")
    )
    return skew_join(occurrences_df, index_df, key_col).filter(is_later)


def _find_candidate_blocks(texts_df: DataFrame, window_size: int) -> Snapshot:
    """Return ``doc_id, first_doc, block, seeds``: each document's candidate reference blocks and alignment seeds."""
    anchors = step(_extract_anchors(texts_df, window_size))
    block = expr(f"int(first_place div {_BLOCK_WORDS})").alias("block")
    seeds = collect_list(struct("at", "lead", "windows", "first_place")).alias("seeds")
    candidates = step(
        _find_later_occurrences(anchors.rows, "anchor", "at")
        .groupBy("doc_id", "first_doc", block)
        .agg(seeds)
    )
    anchors.discard()
    return candidates


def _block_start(block: int, window_size: int) -> int:
    return max(block * _BLOCK_WORDS - window_size, 0)


def _build_reference_blocks(
    texts_df: DataFrame, candidates_df: DataFrame, window_size: int
) -> DataFrame:
    """Return ``first_doc, block, words`` for each block that is a candidate for at least one document."""

    def extract_blocks(doc_id: int, text: bytes, blocks: list[int]) -> Iterator[tuple]:
        words = text.split()
        for block in blocks:
            yield doc_id, block, b" ".join(
                words[
                    _block_start(block, window_size) : (block + 1) * _BLOCK_WORDS
                    + window_size
                ]
            )

    required_blocks_df = candidates_df.groupBy(col("first_doc").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    return map_rows(
        bloom_inner_join(texts_df, step(required_blocks_df).rows),
        extract_blocks,
        "first_doc BIGINT, block INT, words BINARY",
    )


def _extend_match(
    words: Sequence[bytes], pos: int, block: Sequence[bytes], block_pos: int
) -> tuple[int, int]:
    """Return the longest range around ``pos`` in which ``words`` matches ``block`` aligned at ``block_pos``."""
    shift = block_pos - pos
    start = pos
    end = pos
    max_end = min(len(words), len(block) - shift)
    while end < max_end and words[end] == block[end + shift]:
        end += 1
    while start > max(0, -shift) and words[start - 1] == block[start - 1 + shift]:
        start -= 1
    return start, end


def _factorize(
    words: Sequence[bytes], references: list[dict], window_size: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``start, end, digest`` for long factors (whose digest is ``None``) and for boundary windows."""
    seeds = []
    for reference in references:
        block = reference["words"].split()
        offset = _block_start(reference["block"], window_size)
        for seed in reference["seeds"]:
            seeds.append(
                (
                    seed["at"],
                    seed["lead"],
                    seed["windows"],
                    seed["first_place"] - offset,
                    block,
                )
            )
    covered = range(
        0
    )  # Start positions of the windows inside the most recent long factor
    for pos, lead, n_windows, block_pos, block in sorted(seeds):
        window_starts = range(pos - lead, pos - lead + n_windows)
        if window_starts[0] in covered and window_starts[-1] in covered:
            continue
        prev_covered = covered
        start, end = _extend_match(words, pos, block, block_pos)
        if end - start >= window_size:
            covered = range(start, end - window_size + 1)
            yield start, end, None
        for start in window_starts:
            if start not in covered and start not in prev_covered:
                yield start, start + window_size, xxh3_128_digest(
                    b" ".join(words[start : start + window_size])
                )


def _find_duplicate_spans(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id, found`` for documents with duplicates. ``found`` holds sorted word ranges, which may overlap."""

    def factorize_document(
        doc_id: int, text: bytes, references: list[dict]
    ) -> Iterator[tuple]:
        return (
            (doc_id, *span)
            for span in _factorize(text.split(), references, window_size)
        )

    candidates = _find_candidate_blocks(texts_df, window_size)
    blocks = step(_build_reference_blocks(texts_df, candidates.rows, window_size))
    joined_df = skew_join(candidates.rows, blocks.rows, ["first_doc", "block"])
    references_df = joined_df.groupBy("doc_id").agg(
        collect_list(struct("block", "words", "seeds")).alias("references")
    )
    schema = "doc_id BIGINT, start INT, end INT, digest BINARY"
    parsed = step(
        map_rows(texts_df.join(references_df, "doc_id"), factorize_document, schema)
    )

    factors_df = parsed.rows.filter("digest IS NULL")
    boundaries_df = _find_later_occurrences(
        parsed.rows.filter("digest IS NOT NULL"), "digest", "start"
    ).select(factors_df.columns)
    sorted_spans = sort_array(collect_list(array("start", "end"))).alias("found")
    spans_df = step(
        factors_df.union(boundaries_df).groupBy("doc_id").agg(sorted_spans)
    ).rows
    discard(candidates, blocks, parsed)
    return spans_df


def _remove_spans(
    doc_id: int, text: bytes, found: list[list[int]] | None
) -> Iterator[tuple]:
    words = text.split()
    kept_words = []
    merged_spans = []
    cursor = 0
    for start, end in found or ():
        if not merged_spans or start > cursor:
            kept_words += words[cursor:start]
            merged_spans.append({"start": start})
        merged_spans[-1]["end"] = cursor = max(cursor, end)
    kept_words += words[cursor:]
    yield doc_id, len(words), len(words) - len(kept_words), merged_spans, b" ".join(
        kept_words
    )


def remove_repeated_passages(
    docs_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove all words covered by a duplicate window, returning ``doc_id, n_words, n_removed, spans, text``.

    ``spans`` holds the removed ranges of word positions (end exclusive), and ``text`` is the remaining words joined by
    single spaces. Duplicates are detected on the original input, so later copies of a passage never cause its first
    occurrence to be removed.

    Null text is treated as empty, and no words are removed from texts shorter than one window. Ids are deduplicated
    with ``deduplicate_by_id``, and empty input gives an empty result. To handle skew, anchors and blocks shared by many
    documents are pre-aggregated and use a salted join. Long texts are not truncated.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one word, got {window_size}")
    texts_df = select_unique_texts(docs_df).withColumn(
        "text", col("text").cast("binary")
    )
    with_spans_df = texts_df.join(
        _find_duplicate_spans(texts_df, window_size), "doc_id", "left"
    )
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, text STRING"
    return map_rows(with_spans_df, _remove_spans, schema)
