"""Brute-force reference implementation of the conversation prefix trie."""

from __future__ import annotations

import hashlib
from collections import defaultdict

Turn = tuple[str, str]


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[Turn]]:
    """Group ``conv_id, turn, role, text`` rows into an ordered list of turns per conversation."""
    turns = defaultdict(list)
    sortable_rows = (
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    )
    for conv_id, _, _, role, text in sorted(sortable_rows):
        turns[conv_id].append((role, text))
    return dict(turns)


def build_trie_rows(conversations: dict[int, list[Turn]]) -> list[tuple]:
    """Return the expected output rows of ``with_end_digests``, sorted and without node identifiers."""
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    for node in filter(None, conv_ids_by_node):
        child_counts[node[:-1]] += 1
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node: tuple[Turn, ...], conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        stats = len(conv_ids), child_counts[node], leaf_counts[node], saved_chars[node]
        return (
            conv_ids[0],
            len(node),
            parent_conv_id,
            *stats,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(
        build_row(node, conv_ids) for node, conv_ids in conv_ids_by_node.items()
    )
