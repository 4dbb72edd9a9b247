"""Build a trie of conversation turns to measure how much text could be saved by sharing common prefixes.

Each conversation is encoded as a path of fingerprints. The distinct paths are sorted and split into shards, so each
shard is a contiguous preorder range of the trie, regardless of skew. A shard is encoded as balanced parentheses: a
closing parenthesis delimits a subtree, rank queries count its leaves, and prefix sums give its member count and savings.
Only nodes on a shard's first and last path, its *spines*, can have members in other shards, so only those are merged.

A turn's fingerprint is a 128-bit hash of its position, role and text. A node's ID is the XOR of the fingerprints on the
path from the root to that node.

To bound row size, a row holds at most one *band* (a chunk of consecutive turns) of a conversation. Each subsequent band
is a separate path that starts with its *stem*: the node it is attached to.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.functions.numbering import add_row_numbers
from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.batches import from_bytes, concat_ranges, slices, to_bytes
from allotment.llm.corpus import text_or_empty
from allotment.llm.parentheses import BalancedParentheses
from allotment.llm.steps import step
from allotment.sources.scratch import discard

BAND_TURNS = 512
SHARD_BYTES = 8 << 20

# A path is a sequence of these records: one for its stem, followed by one per turn.
_RECORD_DTYPE = np.dtype([("print", ">u8", 2), ("size", ">u8")])
_FINGERPRINT_COLUMNS = ("high", "low")

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_SCHEMA = "node BINARY, parent BINARY, is_stem BOOLEAN, " + ", ".join(
    f"{name} BIGINT"
    for name in ("shard", "conv_id", "depth", "parent_conv_id", "size", *_TOTAL_COLUMNS)
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        nodes: ``node``, a 16-byte ID; ``conv_id``, the smallest member ID; ``depth``; ``parent_conv_id``, null for the
            root; ``n_convs``; ``n_children``; ``n_leaves`` in its subtree; and ``saved_tokens``, the sum over its
            subtree of each node's last turn size times ``n_convs - 1``. A subtree includes its root.
        ends: ``conv_id, node``: the terminal node of each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def _pack_as_binary(*columns: Column | str) -> Column:
    return unhex(concat(*(lpad(F.hex(column), 16, "0") for column in columns)))


def _fingerprint_turns(conversations: DataFrame, size: Column | None) -> DataFrame:
    """Return ``conv_id, place, high, low, size`` for each turn. Text is shuffled only for turns tied on ``turn``."""
    role = text_or_empty("role")
    text = text_or_empty()
    size = length(text) if size is None else zeroifnull(size)
    turns = conversations.select(
        col("conv_id").cast("bigint"),
        struct("turn").alias("turn"),
        struct(role, text).alias("content"),
        size.cast("bigint").alias("size"),
    ).filter("conv_id IS NOT NULL")
    ties = step(turns.groupBy("conv_id", "turn").count().filter("count > 1"))
    hashed = skew_join(
        turns, ties.rows, ["conv_id", "turn"], "left", at_most=ties.count
    ).select(
        "conv_id",
        "turn",
        when(col("count") > 1, col("content")).alias("tie"),
        *(
            xxhash64(lit(name), "content", "size").alias(name)
            for name in _FINGERPRINT_COLUMNS
        ),
        "size",
    )
    unordered = step(hashed)
    numbered = add_row_numbers(
        unordered.rows, ["turn", "tie", "size"], "place", ["conv_id"]
    )
    discard(ties, unordered)
    return numbered.select(
        "conv_id",
        "place",
        *(xxhash64(name, "place").alias(name) for name in _FINGERPRINT_COLUMNS),
        "size",
    )


def _split_into_bands(turns: DataFrame, ids: DataFrame, band_turns: int) -> DataFrame:
    """Return ``conv_id, start, path, end`` per band. ``start`` is the stem's depth; ``end`` is the terminal node, set only on the last band."""
    banded = turns.withColumn(
        "start", expr(f"(place - 1) div {band_turns} * {band_turns}")
    )
    fingerprint_aggs = [bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS]
    full_bands = (
        banded.groupBy("conv_id", "start")
        .agg(count("*").alias("turns"), *fingerprint_aggs)
        .filter(f"turns = {band_turns}")
    )
    running_window = Window.partitionBy("conv_id").orderBy("start")
    stems = full_bands.select(
        "conv_id",
        (col("start") + band_turns).alias("start"),
        *(
            bit_xor(name).over(running_window).alias(name)
            for name in _FINGERPRINT_COLUMNS
        ),
    )
    records = union_all([banded, stems, ids]).fillna(0)
    sorted_records = sort_array(
        collect_list(
            struct(
                "place", _pack_as_binary(*_FINGERPRINT_COLUMNS, "size").alias("record")
            )
        )
    )
    bands = records.groupBy("conv_id", "start").agg(
        sorted_records["record"].alias("records"), *fingerprint_aggs
    )
    return bands.select(
        "conv_id",
        "start",
        unhex(array_join(transform("records", lambda record: F.hex(record)), "")).alias(
            "path"
        ),
        when(
            F.size("records") <= band_turns, _pack_as_binary(*_FINGERPRINT_COLUMNS)
        ).alias("end"),
    )


def _to_node_ids(fingerprints: np.ndarray) -> pa.Array:
    return from_bytes(
        fingerprints.astype(">u8").view(np.uint8).ravel(),
        np.full(len(fingerprints), 16),
    )


def _shared_prefix_lengths(
    fingerprints: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length, in records, of each path's longest common prefix with the previous path."""
    prefix_lengths = np.minimum(lengths, np.append(0, lengths[:-1]))
    path_idx = np.repeat(np.arange(len(lengths)), prefix_lengths)
    record_idx = concat_ranges(starts, prefix_lengths)
    is_mismatch = (
        fingerprints[record_idx] != fingerprints[record_idx - lengths[path_idx - 1]]
    ).any(axis=1)
    np.minimum.at(
        prefix_lengths,
        path_idx[is_mismatch],
        (record_idx - starts[path_idx])[is_mismatch],
    )
    return prefix_lengths


def _build_shard_nodes(shard: pa.RecordBatch) -> Columns:
    """Build the trie nodes for a shard of sorted, distinct paths, with partial totals from this shard only.

    ``shard`` is set only for spine nodes, and ``parent`` only for children of spine nodes.
    """
    path_bytes, byte_lengths = to_bytes(shard["path"].cast(pa.large_binary()))
    records = path_bytes.view(_RECORD_DTYPE)
    lengths = byte_lengths // _RECORD_DTYPE.itemsize
    fingerprints = records["print"].astype(np.uint64)
    starts = np.cumsum(lengths) - lengths

    # Each path opens a parenthesis per node not shared with the previous path, and closes one per node not shared with the next.
    prefix_lengths = _shared_prefix_lengths(fingerprints, starts, lengths)
    n_opened = lengths - prefix_lengths
    n_closed = lengths - np.append(prefix_lengths[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_opened, n_closed]).ravel(),
    )
    tree = BalancedParentheses(bits)
    open_positions = np.flatnonzero(bits)
    close_positions = tree.find_close(open_positions)
    depths = tree.depth(open_positions)
    subtree_ends = tree.rank(close_positions)
    n_nodes = len(open_positions)
    path_idx = np.repeat(np.arange(len(lengths)), n_opened)
    record_idx = concat_ranges(starts + prefix_lengths, n_opened)

    def scatter_to_terminal_nodes(name: str) -> np.ndarray:
        values = np.zeros(n_nodes, np.int64)
        values[np.cumsum(n_opened) - 1] = shard[name].to_numpy()
        return values

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[subtree_ends] - prefix_sums[:-1]

    node_by_close_position = np.zeros(len(bits), np.intp)
    parent_idx = np.arange(n_nodes)
    is_stem = depths == 0
    node_by_close_position[close_positions] = np.arange(n_nodes)
    parent_idx[~is_stem] = node_by_close_position[
        tree.find_close(open_positions[~is_stem], levels_up=1)
    ]

    path_ranges = np.column_stack([path_idx, path_idx[subtree_ends - 1] + 1]).ravel()
    min_conv_ids = np.minimum.reduceat(
        np.append(shard["conv_id"].to_numpy(), 0), path_ranges
    )[::2]
    member_counts = sum_subtrees(scatter_to_terminal_nodes("n_convs"))
    sizes = records["size"][record_idx].astype(np.int64)
    prefix_xor = np.bitwise_xor.accumulate(fingerprints)
    node_hashes = prefix_xor[record_idx] ^ (prefix_xor ^ fingerprints)[starts[path_idx]]
    on_spine = (path_idx == 0) | (subtree_ends == n_nodes)
    return {
        "shard": pa.array(np.full(n_nodes, shard["order"][0].as_py()), mask=~on_spine),
        "node": _to_node_ids(node_hashes),
        "parent": _to_node_ids(node_hashes).take(
            pa.array(parent_idx, mask=is_stem | ~on_spine[parent_idx])
        ),
        "conv_id": min_conv_ids,
        "depth": shard["start"].to_numpy()[path_idx] + depths,
        "parent_conv_id": pa.array(min_conv_ids[parent_idx], mask=is_stem),
        "is_stem": is_stem,
        "size": sizes,
        "n_convs": member_counts,
        "n_children": np.bincount(parent_idx[~is_stem], minlength=n_nodes)
        + scatter_to_terminal_nodes("n_children"),
        "n_leaves": tree.count_leaves(open_positions, close_positions)
        + sum_subtrees(scatter_to_terminal_nodes("n_leaves")),
        "saved_tokens": sum_subtrees(
            (member_counts - 1) * sizes + scatter_to_terminal_nodes("saved_tokens")
        ),
    }


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Merge the partial totals of each spine node across shards.

    The nodes that a shard shares with earlier shards form a single chain from its root. The shard has counted each of
    them as a new child and has excluded one member from its savings again. Also, if such a node has its first child in
    this shard, an earlier shard has counted it as a leaf. Bottom-up running sums along the chain correct all three errors.
    """
    node_key = ["node", "is_stem"]
    shard_with_children = when(col("n_children") > 0, col("shard"))
    first_shards = spines.groupBy(*node_key).agg(
        F.min("shard").alias("first"),
        F.min(shard_with_children).alias("first_branching"),
    )
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))
    corrections = (
        skew_join(spines, first_shards, node_key)
        .filter("shard > first")
        .select(
            *node_key,
            "depth",
            when(row_number().over(bottom_up_window) > 1, -1).alias("n_children"),
            (
                -count_if(col("shard") == col("first_branching")).over(bottom_up_window)
            ).alias("n_leaves"),
            F.sum("size").over(bottom_up_window).alias("saved_tokens"),
        )
    )
    min_aggs = (F.min(name).alias(name) for name in ("conv_id", "parent"))
    return (
        union_all([spines, corrections])
        .groupBy(*node_key, "depth")
        .agg(*min_aggs, *_sum_totals())
    )


def _sum_totals() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS]


def _build_forest(bands: DataFrame, shard_bytes: int) -> DataFrame:
    """Build the nodes of the trie rooted at each stem. Any totals already on a band are added to its terminal node."""
    with_totals = bands.withColumns(
        {
            name: lit(int(name == "n_convs"))
            for name in _TOTAL_COLUMNS
            if name not in bands.columns
        }
    )
    paths = with_totals.groupBy("path", "start").agg(
        F.min("conv_id").alias("conv_id"), *_sum_totals()
    )
    sorted_paths = paths.orderBy("path").withColumn(
        "order", monotonically_increasing_id()
    )
    nodes = map_partitions(
        sorted_paths,
        lambda batches: map(_build_shard_nodes, slices(batches, shard_bytes, "path")),
        _SHARD_SCHEMA,
    )
    shard_nodes = step(nodes)
    spines = step(_merge_spines(shard_nodes.rows.filter("shard IS NOT NULL")))
    parents = spines.rows.selectExpr("node AS parent", "conv_id AS smallest").distinct()
    nodes = union_all([shard_nodes.rows.filter("shard IS NULL"), spines.rows])
    with_parents = skew_join(nodes, parents, "parent", "left", at_most=spines.count)
    return with_parents.withColumn(
        "parent_conv_id", coalesce("smallest", "parent_conv_id")
    )


def _add_subtree_totals(
    bands: DataFrame, band_turns: int, shard_bytes: int
) -> DataFrame:
    """Add descendant totals to each band. A stem's trie is attributed to its smallest member to avoid double counting."""
    continuation_bands = bands.filter("start > 0")
    stems = (
        _build_forest(continuation_bands, shard_bytes)
        .filter("is_stem")
        .withColumnRenamed("depth", "start")
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    descendant_totals = (
        continuation_bands.select("conv_id", "start")
        .join(stems, ["conv_id", "start"], "left")
        .select(
            "conv_id",
            (col("start") - band_turns).alias("start"),
            "n_children",
            F.sum(col("n_leaves") - 1).over(bottom_up_window).alias("n_leaves"),
            F.sum("saved_tokens").over(bottom_up_window).alias("saved_tokens"),
        )
    )
    return bands.join(step(descendant_totals).rows, ["conv_id", "start"], "left")


def build_prefix_trie(
    conversations: DataFrame,
    ids: DataFrame | None = None,
    size: Column | None = None,
    band_turns: int = BAND_TURNS,
    shard_bytes: int = SHARD_BYTES,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, a duplicate row counts as an additional turn, and rows with a null ``conv_id`` are dropped. Texts and
    conversations are never truncated. Empty input produces no nodes, not even a root. Other columns are ignored.

    Args:
        ids: the ``conv_id`` of additional conversations to include, which may have no turns.
        size: a turn's token count, as an expression over its role and text. Defaults to the text length in code points.
        band_turns, shard_bytes: limits on the turns per row and the bytes a task encodes at once. Neither affects the result.
    """
    turns = _fingerprint_turns(conversations, size)
    id_sources = [turns.filter("place = 1"), *([] if ids is None else [ids])]
    all_conv_ids = (
        union_all(df.select(col("conv_id").cast("bigint")) for df in id_sources)
        .dropna()
        .distinct()
    )
    bands = step(
        _split_into_bands(turns, all_conv_ids, band_turns), deepest=F.max("start")
    )
    bands_with_totals = (
        _add_subtree_totals(bands.rows, band_turns, shard_bytes)
        if bands.metrics["deepest"]
        else bands.rows
    )
    nodes = _build_forest(bands_with_totals, shard_bytes).filter(
        "depth = 0 OR NOT is_stem"
    )
    return PrefixTrie(
        nodes.select("node", "conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS),
        bands.rows.select("conv_id", col("end").alias("node")).dropna(),
    )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    current_node, hasher = None, hashlib.sha256()
    for batch in batches:
        completed_digests = {}
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current_node:
                hasher.update(b"," + ids)
                continue
            if current_node:
                completed_digests[current_node] = hasher.hexdigest()
            current_node, hasher = node, hashlib.sha256(ids)
        yield {
            "node": list(completed_digests),
            "ends_sha256": list(completed_digests.values()),
        }
    if current_node:
        yield {"node": [current_node], "ends_sha256": [hasher.hexdigest()]}


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``: the hash of the sorted, comma-separated IDs of conversations ending there.

    IDs are sorted and concatenated in parallel, in runs of up to 4,096. Partial SHA-256 hashes cannot be merged, so each
    node's runs are then streamed through a single hasher, with at most one batch in memory at a time.
    """
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    runs = trie.ends.groupBy("node", shiftright("conv_id", 12).alias("run")).agg(
        ids.alias("ids")
    )
    sorted_runs = runs.repartition("node").sortWithinPartitions("node", "run")
    digests = map_partitions(
        sorted_runs, _hash_id_runs, "node BINARY, ends_sha256 STRING"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
