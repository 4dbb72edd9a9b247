"""Find benchmark items inside documents using size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so no single signature length suits all pairs.
Items and documents are therefore partitioned by size, and the signature length is chosen per pair of partitions (based
on Zhu et al., "LSH Ensemble", 2016).

A signature splits one hash function's range into 2**k bins and keeps the minimum shingle hash in each. Signatures are
nested: a shingle's ``level`` is the smallest k at which it is the minimum of its bin, so one sort yields every length.
An item and a document form a candidate pair if their signatures match in any bin. Candidates are then verified against
their exact shingles.

An item shorter than a shingle is treated as a single shingle and matched against all n-grams of the same length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc_nulls_last,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns
from allotment.llm.batches import map_rows, map_texts
from allotment.llm.corpus import (
    BLOOM_FILTER_ROWS,
    build_bloom_filter,
    bloom_inner_join,
    deduplicate_by_id,
    select_unique_texts,
    bloom_anti_join,
)
from allotment.llm.steps import step
from allotment.llm.words import SHINGLE_WORDS, HashedWords, shingles
from allotment.sources.scratch import discard

MIN_CONTAINMENT = 0.8

# Upper bound on the probability that the signatures miss an item contained in a document.
FALSE_NEGATIVE_RATE = 1e-7

# A shingle that appears in more items than this is treated as boilerplate, such as a common question prefix.
_COMMON_SHINGLE_ITEMS = 8

_ITEMS_PER_ROW = 1_000

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase words without ASCII punctuation, so that reformatted items still match."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _compute_prefix_levels(hashes: np.ndarray) -> np.ndarray:
    """Given sorted distinct hashes, return the number of leading bits that distinguish each from all smaller ones."""
    _, xor_bit_lengths = np.frexp(
        ((hashes[1:] ^ hashes[:-1]) >> np.uint64(11)).astype(np.float64)
    )
    return np.concatenate([[0], 54 - xor_bit_lengths])


def _compute_signatures(
    texts: DataFrame,
    key: str,
    shingle_words: int,
    bloom_filter: np.ndarray | None = None,
    short_lengths: Sequence[int] = (),
) -> DataFrame:
    """Return ``<key>, size, shingle, level, words`` for each text's distinct shingles that pass ``bloom_filter``, if set.

    A text shorter than a shingle is emitted as a single shingle, and every text also emits its n-grams for each of
    ``short_lengths``. These have level 0, so they are part of every signature.
    """
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def passes_filter(hashes: np.ndarray) -> np.ndarray:
        if bloom_broadcast.value is None:
            return np.ones(len(hashes), bool)
        signed = hashes.view(np.int64)
        return (
            bloom_broadcast.value.take(signed >> 6 & BLOOM_FILTER_ROWS - 1)
            >> (signed & 63)
            & 1
        ).astype(bool)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        words = HashedWords(map(_normalize_words, batch["text"].to_pylist()))
        starts = words.starts(shingle_words)
        hashes = words.runs(shingle_words)[starts]
        text_indices = words.owner[starts]
        bounds = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        ids = batch[key].to_numpy()
        results = [np.empty((5, 0), np.int64)]
        for text_index in np.unique(text_indices[passes_filter(hashes)]):
            text_hashes = np.unique(hashes[bounds[text_index] : bounds[text_index + 1]])
            columns = np.broadcast_arrays(
                ids[text_index],
                len(text_hashes),
                text_hashes.view(np.int64),
                _compute_prefix_levels(text_hashes),
                shingle_words,
            )
            results.append(np.stack(columns)[:, passes_filter(text_hashes)])
        n_words = np.bincount(words.owner)
        for length in {*short_lengths, *n_words[n_words < shingle_words].tolist()} - {
            0
        }:
            starts = words.starts(length)
            hashes = words.runs(length)[starts]
            text_indices = words.owner[starts]
            mask = passes_filter(hashes) & (
                (length in short_lengths) | (n_words[text_indices] == length)
            )
            text_ids, ngram_hashes = np.unique(
                np.stack([ids[text_indices[mask]], hashes[mask].view(np.int64)]), axis=1
            )
            results.append(
                np.stack(np.broadcast_arrays(text_ids, 1, ngram_hashes, 0, length))
            )
        return dict(
            zip(
                (key, "size", "shingle", "level", "words"),
                np.concatenate(results, axis=1),
            )
        )

    return map_texts(
        texts,
        compute_batch_signatures,
        f"{key} BIGINT, size BIGINT, shingle BIGINT, level INT, words INT",
    )


def _max_bin_load(overlap: int) -> float:
    """Return the maximum number of shingles per bin that keeps misses within ``FALSE_NEGATIVE_RATE``.

    A pair is missed when none of its ``overlap`` shared shingles is the minimum of its bin.
    """
    load = float(overlap)
    while overlap * math.log1p(math.expm1(-load) / load) > math.log(
        FALSE_NEGATIVE_RATE
    ):
        load /= 2
    return load


def _size_partition(size: Column | str) -> Column:
    """Return the upper bound of the power-of-two size partition that contains ``size``."""
    return F.pow(lit(2), ceil(log2(size)))


def _build_item_index(signatures: DataFrame, threshold: float) -> DataFrame:
    """Build the inverted index ``shingle, item_id, item_level, item_partition, load``.

    Boilerplate shingles would make an item a candidate for too many documents, so they are dropped as long as half of
    the overlap required by the threshold remains. The remaining overlap determines the item's maximum bin ``load``.
    """
    shingle_counts = signatures.groupBy("shingle").agg(count("*").alias("items"))
    common_shingles = step(
        shingle_counts.filter(col("items") > _COMMON_SHINGLE_ITEMS)
    ).rows
    item_window = Window.partitionBy("item_id")
    min_overlap = greatest(floor(threshold * col("size")), lit(1))
    ranked = skew_join(signatures, common_shingles, "shingle", "left").withColumns(
        {
            "place": row_number().over(
                item_window.orderBy(desc_nulls_last("items"), xxhash64("shingle"))
            ),
            "left_out": least(count("items").over(item_window), floor(min_overlap / 2)),
        }
    )
    max_loads = lit([_max_bin_load(1 << power) for power in range(32)])
    return ranked.filter("place > left_out").select(
        "shingle",
        "item_id",
        col("level").alias("item_level"),
        _size_partition("size").alias("item_partition"),
        get(max_loads, floor(log2(min_overlap - col("left_out"))).cast("int")).alias(
            "load"
        ),
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return materialized ``doc_id, item_id`` pairs whose signatures match in a bin at their partitions' signature length."""
    item_signatures = step(_compute_signatures(items, "item_id", shingle_words))
    index = step(_build_item_index(item_signatures.rows, threshold))
    bloom_filter = np.zeros(BLOOM_FILTER_ROWS, np.int64)
    bloom_rows = build_bloom_filter(index.rows, col("shingle")).toArrow()
    bloom_filter[bloom_rows["bitmap_row"].to_numpy()] = bloom_rows["bits"].to_numpy()

    short_length_rows = (
        item_signatures.rows.select("words")
        .filter(col("words") < shingle_words)
        .distinct()
        .collect()
    )
    doc_signatures = step(
        _compute_signatures(
            texts,
            "doc_id",
            shingle_words,
            bloom_filter,
            [row.words for row in short_length_rows],
        )
    )
    n_bins = (_size_partition("size") + col("item_partition")) / col("load")
    in_both_signatures = greatest("level", "item_level") <= ceil(log2(n_bins))
    matches = skew_join(doc_signatures.rows, index.rows, "shingle").filter(
        in_both_signatures
    )
    candidates = step(matches.select("doc_id", "item_id").distinct()).rows
    discard(item_signatures, index, doc_signatures)
    return candidates


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` where a document has at least ``threshold`` of an item's distinct shingles.

    ``benchmark`` has columns ``item_id, text`` and can be any size; only a fixed-size Bloom filter is broadcast.
    Matching ignores case and ASCII punctuation. An item shorter than a shingle must appear in full. Texts without
    words and empty tables produce no matches. Long texts are never truncated. Both inputs are deduplicated with
    ``deduplicate_by_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")

    def verify_candidates(doc_id: int, text: str, items: list[dict]) -> Iterator[tuple]:
        doc_words = _normalize_words(text)
        doc_shingles_by_length = {}
        for item in items:
            item_words = _normalize_words(item["text"])
            if (
                length := min(len(item_words), shingle_words)
            ) not in doc_shingles_by_length:
                doc_shingles_by_length[length] = set(shingles(doc_words, length))
            item_shingles = set(shingles(item_words, length))
            if (
                containment := len(item_shingles & doc_shingles_by_length[length])
                / len(item_shingles)
            ) >= threshold:
                yield doc_id, item["item_id"], containment

    texts = select_unique_texts(docs)
    items = select_unique_texts(benchmark, "item_id")
    candidates = skew_join(
        _find_candidate_pairs(texts, items, threshold, shingle_words), items, "item_id"
    )
    # Salt the candidates so that a document containing an entire benchmark is verified across several rows.
    n_salt_buckets = ceil(
        count("*").over(Window.partitionBy("doc_id")) / _ITEMS_PER_ROW
    )
    salted = candidates.withColumn("row", pmod(xxhash64("item_id"), n_salt_buckets))
    item_lists = (
        salted.groupBy("doc_id", "row")
        .agg(collect_list(struct("item_id", "text")).alias("items"))
        .drop("row")
    )
    return map_rows(
        bloom_inner_join(texts, step(item_lists).rows),
        verify_candidates,
        "doc_id BIGINT, item_id BIGINT, containment DOUBLE",
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, containment`` per document, using ``find_contained_items``.

    The last two columns describe the item with the highest containment, with ties broken by lowest id. For clean
    documents they are null and 0.
    """
    doc_matches = (
        find_contained_items(docs, benchmark, **kwargs)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    joined = (
        select_unique_texts(docs)
        .select("doc_id")
        .join(step(doc_matches).rows, "doc_id", "left")
    )
    return joined.fillna(0, ["n_items", "containment"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "containment"
    )


def count_hits_per_item(matches: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``item_id, text, n_documents`` for every benchmark item, given the output of ``find_contained_items``."""
    hits = matches.groupBy("item_id").agg(count("*").alias("n_documents"))
    return (
        select_unique_texts(benchmark, "item_id")
        .join(hits, "item_id", "left")
        .fillna({"n_documents": 0})
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    review: Callable[[DataFrame], DataFrame] | None = None,
    **kwargs,
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns.

    An item that is a common phrase can match a large number of documents. To guard against this, the optional
    ``review`` callback receives the output of ``count_hits_per_item`` before anything is dropped, and returns the rows
    for the items that should count as contamination.
    """
    matches = step(find_contained_items(docs, benchmark, **kwargs)).rows
    if review:
        confirmed_items = review(
            step(count_hits_per_item(matches, benchmark)).rows
        ).select("item_id")
        matches = skew_join(matches, confirmed_items, "item_id", "left_semi")
    packed = deduplicate_by_id(docs).select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    return bloom_anti_join(
        packed, step(matches.select("doc_id").distinct()).rows
    ).select("row.*")
