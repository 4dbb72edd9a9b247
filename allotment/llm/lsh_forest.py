"""MinHash LSH forest for finding similar documents (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each document has one label per tree: a sequence of MinHash symbols packed into an integer. Sorting a tree by label
flattens its prefix trie, so the documents under a node are contiguous. Documents with similarity s share a node at
depth d with probability s**d in each tree, so a shorter prefix yields more true matches and more false positives. Every
document starts at the longest prefix that can meet the target recall. Only documents with many neighbours, which are
more likely to miss at least one, move on to shorter prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    get,
    posexplode,
    shiftright,
    sort_array,
    zeroifnull,
)
from xxhash import xxh32_intdigest

from allotment.functions.frames import union_all
from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.corpus import bloom_inner_join
from allotment.llm.steps import step
from allotment.sources.scratch import Snapshot, discard

_DEPTH, _SYMBOL_BITS = 7, 9

# Apply all MinHash functions to this many shingles at a time, so that the batch stays in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 15


def _filter_collision_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Keep sorted rows whose prefix matches an adjacent row's, plus batch boundary rows, which may match elsewhere."""
    for batch in batches:
        prefixes = batch["prefix"].to_numpy()
        same_prefix = np.concatenate([[True], prefixes[1:] == prefixes[:-1], [True]])
        candidates = batch.filter(same_prefix[1:] | same_prefix[:-1])
        yield dict(zip(candidates.schema.names, candidates.columns))


def _find_shared_nodes(labels_df: DataFrame, depth: int) -> Snapshot:
    """Return ``doc_id, leader, members`` per document and shared node, where ``leader`` is the node's lowest ID."""
    entries_df = labels_df.select("doc_id", posexplode("labels").alias("tree", "label"))
    sorted_df = entries_df.orderBy(
        "tree", "label", "doc_id"
    )  # Range partitioning splits even heavily skewed nodes
    prefix = shiftright("label", (_DEPTH - depth) * _SYMBOL_BITS).alias("prefix")
    schema = "doc_id BIGINT, tree INT, prefix BIGINT"
    candidates = step(
        map_partitions(
            sorted_df.select("doc_id", "tree", prefix),
            _filter_collision_candidates,
            schema,
        )
    )
    counts_df = candidates.rows.groupBy("tree", "prefix").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    nodes = step(counts_df.filter("members > 1"))
    collisions = step(
        skew_join(candidates.rows, nodes.rows, ["tree", "prefix"]).select(
            "doc_id", "leader", "members"
        )
    )
    discard(candidates, nodes)
    return collisions


@dataclass(frozen=True)
class LshForest:
    """LSH forest that finds all of a document's neighbours at similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    trees: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.partners_covered(1) >= 1
        ):
            raise ValueError(f"{self} cannot reach its recall")

    def partners_covered(self, depth: int) -> float:
        """Return the maximum number of neighbours per document for which this prefix length meets the target recall."""
        miss_probability = (1 - self.threshold**depth) ** self.trees
        return (
            (1 - self.recall) / miss_probability if miss_probability else float("inf")
        )

    def labels(self, shingle_hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Compute one row of labels per document from the shingle hashes and their ascending document indices."""
        multipliers = [
            np.uint32(xxh32_intdigest(b"", seed) | 1)
            for seed in range(_DEPTH * self.trees)
        ]
        values = (shingle_hashes >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(multipliers), doc_indices[-1] + 1), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            batch_docs, doc_starts = np.unique(doc_indices[batch], return_index=True)
            batch_minima = [
                np.minimum.reduceat(values[batch] * multiplier, doc_starts)
                for multiplier in multipliers
            ]
            min_hashes[:, batch_docs] = np.minimum(
                min_hashes[:, batch_docs], batch_minima
            )
        symbols = (min_hashes * np.uint32(0x9E3779B1) >> 32 - _SYMBOL_BITS).astype(
            np.int64
        )
        return (
            symbols.T.reshape(-1, self.trees, _DEPTH)
            << _SYMBOL_BITS * np.arange(_DEPTH)
        ).sum(axis=2)

    def neighbourhoods(self, labels_df: DataFrame) -> DataFrame:
        """Return ``doc_id, leaders, partners`` for the materialized ``doc_id, labels`` rows that collide with others.

        Neighbours share a leader. ``partners`` estimates a document's neighbour count from the upper quartile of its
        node sizes. Boilerplate inflates a node in only a few trees, so it does not trigger shorter prefixes.
        """
        max_depth = max(
            depth for depth in range(1, _DEPTH + 1) if self.partners_covered(depth) >= 1
        )
        collisions = [_find_shared_nodes(labels_df, max_depth)]
        node_sizes = sort_array(collect_list("members"), asc=False)
        neighbour_estimate = zeroifnull(get(node_sizes, self.trees // 4) - 1).alias(
            "partners"
        )
        for depth in range(max_depth, 1, -1):
            estimates_df = collisions[-1].rows.groupBy("doc_id").agg(neighbour_estimate)
            pending = step(
                estimates_df.filter(
                    col("partners") > self.partners_covered(depth)
                ).select("doc_id")
            )
            if not pending.count:
                break
            labels_df = step(bloom_inner_join(labels_df, pending.rows)).rows
            collisions.append(_find_shared_nodes(labels_df, depth - 1))
        entries_df = union_all(
            [
                collisions[0].rows,
                *(snapshot.rows.drop("members") for snapshot in collisions[1:]),
            ]
        )
        result_df = step(
            entries_df.groupBy("doc_id").agg(
                collect_set("leader").alias("leaders"), neighbour_estimate
            )
        ).rows
        discard(*collisions)
        return result_df
