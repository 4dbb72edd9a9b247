"""Link and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into one text. An LSH forest then assigns the texts to candidate groups, each
identified by a leader, within which the actual shingles are compared. Boilerplate can inflate a group with dissimilar
texts, so members of oversized groups are regrouped by an exact prefix filter. Groups that are still large are split
into tiles of bounded size, and each tile pair is compared independently. A comparison emits one row per text rather
than per link, so large clusters of near duplicates do not produce quadratic output.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from allotment.functions.sizes import get_shuffle_partitions
from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.batches import map_texts, slices, get_text_bytes
from allotment.llm.corpus import (
    bloom_inner_join,
    deduplicate_by_id,
    filter_by_ids,
    select_unique_texts,
    bloom_anti_join,
)
from allotment.llm.lsh_forest import LshForest
from allotment.llm.prefix_filter import assign_prefix_leaders
from allotment.llm.steps import step
from allotment.llm.words import SHINGLE_WORDS, HashedWords, shingles
from allotment.operators.graph import connected_components

MIN_SIMILARITY = 0.8

# Target shingles per tile, and a fixed overhead added per text so that the number of pairs per tile is bounded too.
_TILE_SHINGLES, _SHINGLES_PER_TEXT = 200_000, 300

# Each text is shuffled once per tile in its group. Above this many tiles, the prefix filter is cheaper.
_OVERSIZED_GROUP_TILES = 2

# No filter can separate true near duplicates, so skip it if members appear linked to at least this much of their group.
_LINKED_FRACTION = 0.125

_LINK_COLUMNS = ("doc_id", "links", "root")


def _padded_words(text: bytes, shingle_words: int) -> list[bytes]:
    """Split a text into words, padding with empty words so that it has at least one shingle."""
    words = text.split()
    return words + [b""] * (shingle_words - len(words))


def _compute_sketches(
    texts: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Return ``doc_id, digest, size, labels``. Texts with the same word sequence have the same digest."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        word_lists = [
            _padded_words(text, shingle_words) for text in get_text_bytes(batch)
        ]
        words = HashedWords(word_lists)
        starts = words.starts(shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "digest": [
                xxh3_128_digest(b" ".join(word_list)) for word_list in word_lists
            ],
            "size": np.bincount(words.owner[starts]),
            "labels": list(
                forest.labels(words.runs(shingle_words)[starts], words.owner[starts])
            ),
        }

    return map_texts(
        texts,
        sketch_batch,
        "doc_id BIGINT, digest BINARY, size BIGINT, labels ARRAY<BIGINT>",
    )


def _group_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return ``doc_id, size, text_id, copies``, where ``text_id`` is the lowest id with the same digest."""
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), count("*").alias("copies")
    )
    joined = skew_join(
        digests, step(digest_groups.filter("copies > 1")).rows, "digest", "left"
    ).fillna(1, ["copies"])
    return joined.withColumn("text_id", coalesce("text_id", "doc_id")).drop("digest")


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id, shingles`` with the distinct shingle hashes of each text."""

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        words = HashedWords(
            _padded_words(text, shingle_words) for text in get_text_bytes(batch)
        )
        starts = words.starts(shingle_words)
        hashes = words.runs(shingle_words)[starts].view(np.int64)
        hashes_by_text = np.split(
            hashes, np.flatnonzero(np.diff(words.owner[starts])) + 1
        )
        return {
            "doc_id": batch["doc_id"],
            "shingles": list(map(np.unique, hashes_by_text)),
        }

    return map_texts(texts, hash_shingles, "doc_id BIGINT, shingles ARRAY<BIGINT>")


def _split_oversized_groups(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``members`` with the texts in oversized groups regrouped by the prefix filter.

    Boilerplate also creates small groups, so a group is regrouped too if most of its members belong to an oversized
    one. The filter finds all links among its input texts, so an original group is kept only if it has a member that
    was not regrouped.
    """
    memberships = members.select(
        "doc_id", "size", "partners", explode("leaders").alias("leader")
    )
    num_tiles = least(
        F.sum(col("size") + _SHINGLES_PER_TEXT) / _TILE_SHINGLES, count("*")
    )
    is_oversized = (num_tiles > _OVERSIZED_GROUP_TILES) & (
        avg("partners") < _LINKED_FRACTION * count("*")
    )
    oversized = step(
        memberships.groupBy("leader")
        .agg(is_oversized.alias("is_crowd"))
        .filter("is_crowd")
    )
    if not oversized.count:
        return members

    def get_member_ids(groups: DataFrame) -> DataFrame:
        return step(
            skew_join(memberships, groups, "leader", "left_semi")
            .select("doc_id")
            .distinct()
        ).rows

    flagged = memberships.join(
        get_member_ids(oversized.rows).withColumn("in_crowd", lit(True)),
        "doc_id",
        "left",
    )
    flagged_fractions = flagged.groupBy("leader").agg(
        (count("in_crowd") / count("*")).alias("share")
    )
    ids_to_regroup = get_member_ids(flagged_fractions.filter("share > 0.5"))
    shingle_sets = step(
        _build_shingle_sets(bloom_inner_join(texts, ids_to_regroup), shingle_words)
    )
    regrouped = assign_prefix_leaders(shingle_sets.rows, threshold)
    shingle_sets.discard()
    retained_groups = step(
        memberships.join(ids_to_regroup, "doc_id", "left_anti")
        .select("leader")
        .distinct()
    ).rows
    assignments = (
        skew_join(memberships, retained_groups, "leader", "left_semi")
        .select("doc_id", "leader")
        .union(regrouped)
    )
    leaders = assignments.groupBy("doc_id").agg(collect_set("leader").alias("leaders"))
    return step(members.drop("leaders").join(leaders, "doc_id")).rows


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``doc_id, leader, tile, meets``. Each tile is compared with the first ``meets`` tiles of its group.

    Two texts may share several groups, but their link is counted only in the one with the lowest leader. Members that
    share a group's lowest other leader (``rival``) therefore go into the late tiles, which are not compared with each
    other. As a result, a large cluster of near duplicates is compared in only one of its groups.
    """
    min_leader = array_min("leaders").alias("lowest")
    memberships = members.select(
        "doc_id", "size", min_leader, explode("leaders").alias("leader")
    )
    min_other_leaders = step(
        memberships.filter("lowest < leader")
        .groupBy("leader")
        .agg(F.min("lowest").alias("rival"))
    ).rows
    memberships = skew_join(
        memberships, min_other_leaders, "leader", "left"
    ).withColumn("is_late", expr("lowest <=> rival"))

    def count_tiles(condition: Column) -> Column:
        load = zeroifnull(F.sum(when(condition, col("size") + _SHINGLES_PER_TEXT)))
        return least(ceil(load / _TILE_SHINGLES), count_if(condition))

    is_late = col("is_late")
    tile_counts = memberships.groupBy("leader").agg(
        count_tiles(~is_late).alias("early"), count_tiles(is_late).alias("late")
    )
    return skew_join(
        memberships, step(tile_counts.filter("early > 0")).rows, "leader"
    ).selectExpr(
        "doc_id",
        "leader",
        "if(is_late, early + pmod(xxhash64(doc_id), late), pmod(xxhash64(doc_id), early)) AS tile",
        "if(is_late, early, early + late) AS meets",
    )


def _build_tile_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each text once per tile pair it is compared in, sorted so that each pair's rows are contiguous."""
    doc_tiles = (
        _assign_tiles(members)
        .groupBy("doc_id")
        .agg(collect_list(struct("leader", "tile", "meets")).alias("places"))
    )
    tiled_texts = bloom_inner_join(
        texts, step(members.join(doc_tiles, "doc_id")).rows
    ).select("*", inline("places"))
    tile, other_tile = col("tile"), col("other")
    replicated = tiled_texts.withColumn(
        "other", explode(sequence(lit(0), col("meets") - 1))
    ).select(
        "leader",
        least(tile, other_tile).alias("low"),
        greatest(tile, other_tile).alias("high"),
        tile.alias("tile"),
        "doc_id",
        "copies",
        "leaders",
        col("text").cast("binary"),
    )
    # An explicit partition count stops AQE from coalescing partitions by byte size, a poor proxy for the work here.
    repartitioned = replicated.repartition(
        get_shuffle_partitions(texts.sparkSession), "leader", "low", "high"
    )
    return repartitioned.sortWithinPartitions("leader", "low", "high", "tile")


def _to_bitsets(sets: Iterable[Iterable[Hashable]]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per distinct element across all sets."""
    bit_index = defaultdict(itertools.count().__next__)
    indices_by_set = [
        np.fromiter(map(bit_index.__getitem__, elements), np.int64) for elements in sets
    ]
    bitsets = np.empty((len(indices_by_set), len(bit_index) // 64 + 1), np.uint64)
    for row, indices in zip(bitsets, indices_by_set):
        mask = np.zeros(64 * len(row), bool)
        mask[indices] = True
        row[:] = np.packbits(mask).view(np.uint64)
    return bitsets


def _find_links(
    members: list[dict], threshold: float, shingle_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the id, number of linked documents and local component root of each linked text in a tile pair."""
    leader, low, high = itemgetter("leader", "low", "high")(members[0])
    bitsets = _to_bitsets(
        shingles(_padded_words(member["text"], shingle_words), shingle_words)
        for member in members
    )
    sizes = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
    lower_leaders = _to_bitsets(
        [other for other in member["leaders"] if other < leader] for member in members
    )
    copies = np.array([member["copies"] for member in members])
    link_counts = np.zeros_like(copies)
    roots = np.array([member["doc_id"] for member in members])

    low_tile_size = sum(member["tile"] == low for member in members)
    for i in range(low_tile_size):
        candidates = np.arange(i + 1 if low == high else low_tile_size, len(members))
        candidates = candidates[
            ~(lower_leaders[candidates] & lower_leaders[i]).any(axis=1)
        ]
        if not len(candidates):
            continue
        nonzero = np.flatnonzero(bitsets[i])
        overlap = np.bitwise_count(
            bitsets[candidates[:, None], nonzero] & bitsets[i, nonzero]
        ).sum(axis=1, dtype=np.int64)
        matches = candidates[
            overlap / (sizes[i] + sizes[candidates] - overlap) >= threshold
        ]
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        for root in set(roots[matches].tolist()) - {roots[i]}:
            roots[roots == root] = roots[i]
    return (
        (members[i]["doc_id"], link_counts[i], roots[i])
        for i in np.flatnonzero(link_counts)
    )


def _verify_tile_pairs(
    tile_pairs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        pairs = itertools.groupby(rows, itemgetter("leader", "low", "high"))
        links = (
            link
            for _, members in pairs
            for link in _find_links(list(members), threshold, shingle_words)
        )
        while chunk := list(itertools.islice(links, 10_000)):
            yield dict(zip(_LINK_COLUMNS, np.array(chunk).T))

    return map_partitions(
        tile_pairs,
        verify_partition,
        ", ".join(f"{name} BIGINT" for name in _LINK_COLUMNS),
    )


def _cluster_links(links: DataFrame) -> DataFrame:
    """Group linked texts into connected components and return ``text_id, class_id, links``."""
    edges = step(
        links.filter("doc_id != root").selectExpr("doc_id AS a", "root AS b").distinct()
    )
    components = connected_components(edges.rows)
    cluster_ids = step(
        components.groupBy("leader").agg(F.min("node").alias("class_id"))
    ).rows
    link_counts = links.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    clustered = skew_join(components, cluster_ids, "leader").join(link_counts, "node")
    return clustered.selectExpr("node AS text_id", "class_id", "links")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 0.9999,
    trees: int = 40,
) -> DataFrame:
    """Cluster near duplicates in ``doc_id, text`` and return ``doc_id, class_id, n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    ``n_links`` is the number of documents linked to this one, including exact duplicates, and ``class_id`` is the
    lowest id in its connected component.

    Words must match exactly. A text shorter than a shingle is treated as one shingle, so it links only to its exact
    duplicates. All null and empty texts are duplicates of each other. Texts are never truncated. Ids are deduplicated
    as in ``deduplicate_by_id``, and empty input gives an empty result.

    Args:
        recall: the probability of finding all of a text's links when their similarity is exactly at the threshold.
            There are no false positives.
    """
    texts = select_unique_texts(docs)
    forest = LshForest(threshold, recall, trees)
    sketches = step(_compute_sketches(texts, forest, shingle_words))
    documents = step(_group_exact_duplicates(sketches.rows.drop("labels"))).rows
    labelled = bloom_anti_join(
        sketches.rows.select("doc_id", "labels"), documents.filter("doc_id != text_id")
    )
    members = step(
        forest.neighbourhoods(labelled).join(documents.drop("text_id"), "doc_id")
    ).rows
    sketches.discard()
    members = _split_oversized_groups(members, texts, threshold, shingle_words)

    links = step(
        _verify_tile_pairs(_build_tile_pairs(members, texts), threshold, shingle_words)
    ).rows
    return skew_join(
        documents, step(_cluster_links(links)).rows, "text_id", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "text_id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the lowest id in each cluster from ``cluster_near_duplicates``, with all its columns."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        cluster_near_duplicates(docs, **options).filter("doc_id = class_id"),
    )
