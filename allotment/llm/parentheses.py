"""Balanced-parentheses trees, indexed by a range min-max tree (Navarro and Sadakane, 2014).

A node is encoded as an opening bit, the bits of its subtrees, and a closing bit. The *excess* at a position is the
number of opening minus closing parentheses up to it. All operations are vectorized over arrays of positions.
"""

from __future__ import annotations

import numpy as np

# A block is one byte, so queries within a block can use lookup tables over all byte values.
_BLOCK_BITS = 8

_BITS = np.arange(256)[:, None] >> np.arange(_BLOCK_BITS) & 1
_ONES_BEFORE = np.cumsum(_BITS, axis=1) - _BITS
_EXCESS = np.cumsum(2 * _BITS - 1, axis=1)


def _build_first_hit_table() -> np.ndarray:
    """Map ``[byte, start, excess + _BLOCK_BITS]`` to the first bit from start with that excess, or ``_BLOCK_BITS``."""
    hits = np.full((256, _BLOCK_BITS, 2 * _BLOCK_BITS + 1), _BLOCK_BITS)
    for bit in reversed(range(_BLOCK_BITS)):
        hits[np.arange(256), : bit + 1, _EXCESS[:, bit] + _BLOCK_BITS] = bit
    return hits


_FIRST_HIT_TABLE = _build_first_hit_table()


class BitVector:
    """Packed bit vector with a precomputed rank at the start of each block."""

    def __init__(self, bits: np.ndarray):
        self.blocks = np.append(np.packbits(bits, bitorder="little"), np.uint8(0))
        popcounts = np.bitwise_count(self.blocks).astype(np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit = np.divmod(positions, _BLOCK_BITS)
        return self.ones_before[block] + _ONES_BEFORE[self.blocks[block], bit]


class BalancedParentheses(BitVector):
    """A forest encoded as one bit per parenthesis, set for an opening one. ``rank`` gives a node's preorder index."""

    def __init__(self, bits: np.ndarray):
        super().__init__(bits)
        self._leaf_pairs = BitVector(bits[:-1] & ~bits[1:])
        self._excess_before = 2 * self.ones_before - _BLOCK_BITS * np.arange(
            len(self.blocks)
        )

        # Build a binary tree over the blocks in heap layout, storing the minimum and maximum excess of each subtree.
        # Unused leaves hold an empty range, so they never match a search.
        self._first_leaf = width = 1 << len(self.blocks).bit_length()
        self._least = np.full(2 * width, len(bits))
        self._greatest = np.full(2 * width, -1)
        used_leaves = slice(width, width + len(self.blocks))
        self._least[used_leaves] = (
            self._excess_before + _EXCESS.min(axis=1)[self.blocks]
        )
        self._greatest[used_leaves] = (
            self._excess_before + _EXCESS.max(axis=1)[self.blocks]
        )
        while width := width // 2:
            self._least[width : 2 * width] = (
                self._least[2 * width : 4 * width].reshape(-1, 2).min(axis=1)
            )
            self._greatest[width : 2 * width] = (
                self._greatest[2 * width : 4 * width].reshape(-1, 2).max(axis=1)
            )

    def depth(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the number of ancestors of each node."""
        return 2 * self.rank(open_positions) - open_positions

    def find_close(self, open_positions: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Return the closing position of each node, or of its ancestor ``levels_up`` levels above, which must exist."""
        return self._search(open_positions, self.depth(open_positions) - levels_up)

    def count_leaves(
        self, open_positions: np.ndarray, close_positions: np.ndarray
    ) -> np.ndarray:
        """Return the number of leaves in each subtree."""
        return self._leaf_pairs.rank(close_positions) - self._leaf_pairs.rank(
            open_positions
        )

    def _search(self, starts: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Return the first position at or after each start that has the target excess."""
        block, bit = np.divmod(starts, _BLOCK_BITS)
        bit = self._search_block(block, bit, excess)
        unresolved = np.flatnonzero(bit == _BLOCK_BITS)
        block[unresolved] = self._next_block(block[unresolved], excess[unresolved])
        bit[unresolved] = self._search_block(block[unresolved], 0, excess[unresolved])
        return block * _BLOCK_BITS + bit

    def _search_block(
        self, block: np.ndarray, start: np.ndarray | int, excess: np.ndarray
    ) -> np.ndarray:
        delta = excess - self._excess_before[block]
        hit = _FIRST_HIT_TABLE[
            self.blocks[block],
            start,
            np.clip(delta, -_BLOCK_BITS, _BLOCK_BITS) + _BLOCK_BITS,
        ]
        return np.where(np.abs(delta) <= _BLOCK_BITS, hit, _BLOCK_BITS)

    def _next_block(self, block: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Find the next block reaching the excess: ascend to a right sibling whose range contains it, then descend."""

        def in_range(node: np.ndarray, target: np.ndarray) -> np.ndarray:
            return (self._least[node] <= target) & (target <= self._greatest[node])

        node = block + self._first_leaf
        active = np.arange(len(block))
        while len(active):
            current = node[active]
            found = (current % 2 == 0) & in_range(current | 1, excess[active])
            node[active] = np.where(found, current | 1, current // 2)
            active = active[~found]
        while len(active := np.flatnonzero(node < self._first_leaf)):
            left = 2 * node[active]
            node[active] = left + ~in_range(left, excess[active])
        return node - self._first_leaf
