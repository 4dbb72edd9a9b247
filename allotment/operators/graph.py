"""Connected components, distances and cycle detection on edge tables, including the request graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from allotment.functions.frames import union_all
from allotment.functions.marks import Marks
from allotment.functions.patching import PatchedTable
from allotment.functions.shrinking import SoftDeleteTable
from allotment.functions.skew import skew_join
from allotment.operators.nodes import NodeIndex, relabel
from allotment.sources.scratch import Snapshot, discard, snapshot, stored


def leaders(pointers: DataFrame, hops: int = 4) -> DataFrame:
    """Group nodes that each point to a neighbour (``node, choice``) and return ``node, leader``.

    Following the pointers ends in a 2-cycle. The leader is the lower of a walk's last two nodes, so all
    nodes within ``hops`` of the same 2-cycle get the same leader.
    """
    walks = next_hop = pointers.select("node", "choice")
    for _ in range(hops - 1):
        walks = relabel(
            walks.withColumn("previous", col("choice")), {"choice": next_hop}
        )
    return walks.select("node", least("previous", "choice").alias("leader"))


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions as ``node, neighbour``, preserving its other columns."""
    directions = ((src_col, dst_col), (dst_col, src_col))
    endpoints = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select("*", inline(array(*endpoints))).drop(src_col, dst_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, leader`` for the endpoints of the materialized edges ``a, b``; connected nodes share a leader.

    Uses randomized contraction: each iteration merges every node with a random neighbour and drops the self-loops.
    The graph shrinks by a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    leader_maps: list[Snapshot] = []
    stale_snapshots: list[Snapshot] = []
    while True:
        rank = xxhash64("neighbour", lit(len(leader_maps)))
        pointers = snapshot(
            symmetrize_edges(edges, "a", "b")
            .groupBy("node")
            .agg(min_by("neighbour", rank).alias("choice"))
        )
        leader_maps.append(snapshot(leaders(pointers.rows)))
        contracted = relabel(
            edges, {"a": leader_maps[-1].rows, "b": leader_maps[-1].rows}
        ).filter(col("a") != col("b"))
        remaining = snapshot(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        discard(pointers, *stale_snapshots)
        edges = remaining.rows
        stale_snapshots = [remaining]
        if not remaining.count:
            break

    labels = leader_maps[-1].rows
    for leader_map in reversed(leader_maps[:-1]):
        labels = relabel(leader_map.rows, {"leader": labels}, partial=True)
    components = stored(labels)
    discard(*leader_maps, *stale_snapshots)
    return components


def compute_distances(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search over ``arcs`` (``origin, node``) from distinct ``sources``; return ``node, distance``."""
    remaining_arcs = SoftDeleteTable(arcs, "node")
    levels: list[Snapshot] = []
    reached = sources
    while True:
        levels.append(
            snapshot(reached.withColumn("distance", lit(len(levels)).cast("bigint")))
        )
        if not levels[-1].count:
            remaining_arcs.discard()
            return Snapshot.union(levels)
        remaining_arcs.strike(levels[-1])
        frontier = levels[-1].rows.select(col("node").alias("origin"))
        reached = (
            remaining_arcs.alive(
                skew_join(remaining_arcs.rows, frontier, "origin", "left_semi")
            )
            .select("node")
            .distinct()
        )


def find_reachable_nodes(arcs: DataFrame, sources: DataFrame) -> Marks:
    """Return ``sources`` and all nodes reachable from them via the materialized ``arcs``. Node ids must be dense."""
    reached = Marks(sources, "node", is_reached="true")
    while reached.add(
        reached.marked(reached.unmarked(arcs), "origin"), is_reached="true"
    ):
        pass
    return reached


def _propagate_min_ranks(arcs: DataFrame, seed: int) -> PatchedTable:
    """Return ``node, forward, rank``: the minimum random rank over a node's ancestors, and over its descendants."""
    key_cols = ["node", "forward"]
    bidirectional_arcs = arcs.selectExpr(
        "stack(2, origin, node, true, node, origin, false) AS (node, next, forward)"
    )
    nodes = (
        bidirectional_arcs.select("node")
        .distinct()
        .withColumn("forward", explode(lit([True, False])))
    )
    updates = snapshot(nodes.withColumn("rank", xxhash64(lit(seed), "node")))
    ranks = PatchedTable(updates, key_cols)
    while updates.count:
        messages = skew_join(
            bidirectional_arcs, updates.rows, key_cols, at_most=updates.count
        )
        min_received = messages.groupBy(col("next").alias("node"), "forward").agg(
            F.min("rank").alias("heard")
        )
        updates = ranks.patch(
            min_received.join(ranks.rows, key_cols)
            .filter("heard < rank")
            .selectExpr(*key_cols, "heard AS rank")
        )
        ranks.tidy()
    return ranks


def find_cycle_arcs(arcs: DataFrame) -> DataFrame:
    """Return the arcs that lie on a cycle, given distinct ``origin, node`` arcs with integer node ids.

    Nodes on a cycle share the same minimum ancestor rank and minimum descendant rank, so arcs whose endpoints differ
    in either are pruned. Nodes whose two ranks are equal are strongly connected to the node with that rank. The
    remaining arcs are re-ranked in the next iteration (Fleischer et al., 2000).
    """
    passes = [snapshot(arcs.withColumn("on_cycle", lit(False)), open=count("*"))]
    while passes[-1].metrics["open"]:
        unresolved = passes[-1].rows.filter("NOT on_cycle").select("origin", "node")
        ranks = _propagate_min_ranks(unresolved, len(passes))
        min_ranks = [
            F.min(when(col("forward") == forward, col("rank")))
            for forward in (True, False)
        ]
        labels = ranks.rows.groupBy("node").agg(array(*min_ranks).alias("mark"))
        labelled_arcs = skew_join(
            skew_join(unresolved, labels, "node"),
            labels.toDF("origin", "other"),
            "origin",
            source=unresolved,
        )
        candidate_arcs = labelled_arcs.filter("mark = other").selectExpr(
            "origin", "node", "mark[0] = mark[1] AS on_cycle"
        )
        passes.append(snapshot(candidate_arcs, open=count_if(~col("on_cycle"))))
        ranks.discard()
    return Snapshot.union(passes).filter("on_cycle").select("origin", "node")


def find_request_components(requests: DataFrame) -> DataFrame:
    """Split the request graph into connected components: markets that share no person or item.

    Returns ``side, member_id, market_id, market_persons, market_items``. ``market_id`` is the market's lowest ``seq``.
    """
    node_index = NodeIndex(requests)
    memberships = stored(
        node_index.members.join(
            connected_components(node_index.links().rows.toDF("a", "b")), "node"
        )
    )
    markets = memberships.groupBy("leader").agg(
        F.min("node").alias("market_id"),
        count_if(col("side") == "person").alias("market_persons"),
        count_if(col("side") == "item").alias("market_items"),
    )
    return skew_join(memberships, markets, "leader").drop("leader", "node")
