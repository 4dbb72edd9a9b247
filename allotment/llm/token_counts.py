"""Count the WordPiece tokens in each document without materializing them.

Greedy longest-match-first tokenization is quadratic in word length if the search restarts for each piece. A trie with
failure links does it in one pass (Song et al., "Fast WordPiece Tokenization", 2021). Since only the token count is
needed, each link stores just the number of pieces emitted when it is followed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from allotment.functions.tasks import Columns
from allotment.llm.batches import map_texts
from allotment.llm.corpus import text_or_empty
from allotment.llm.words import split_words_with_sentinel

# Bounds the size of the broadcast automaton, which has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 8 << 20

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_START, _INSIDE_WORD, _NO_MATCH = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded word-initial pieces (``first``) and continuation pieces (``inner``).

    An empty initial piece represents a standalone word-start marker, used when no other initial piece matches.
    """

    first: frozenset[bytes]
    inner: frozenset[bytes]

    @classmethod
    def of_word_pieces(cls, pieces: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from WordPiece tokens, where a ``##`` prefix marks a continuation piece."""
        encoded = {piece.encode() for piece in pieces if piece}
        inner = {
            piece for piece in encoded if piece.startswith(b"##") and len(piece) > 2
        }
        return cls(frozenset(encoded - inner), frozenset(piece[2:] for piece in inner))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece ``.model`` file, or a text file with one WordPiece token per line."""
        if not path.endswith(".model"):
            return cls.of_word_pieces(
                Path(path).read_text(encoding="utf-8").split("\n")
            )
        model = SentencePieceProcessor(model_file=path)
        first, inner = set(), set()
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                inner.add(bytes([int(piece.strip("<>"), 16)]))
            elif piece.startswith(_WORD_START_MARKER):
                first.add(piece[1:].encode())
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                inner.add(piece.encode())
        return cls(frozenset(first), frozenset(inner))


class PieceAutomaton:
    """A trie of initial and continuation pieces. When a node has no edge for the next byte, its failure link pops the
    longest matching pieces from the start of the consumed input and points to the node for the remaining suffix.
    """

    def __init__(self, vocabulary: Vocabulary):
        if sum(map(len, [*vocabulary.first, *vocabulary.inner])) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes"
            )
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.first
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in vocabulary.inner if piece
        }
        self._link = [
            _INSIDE_WORD if node in terminal_nodes else _NO_MATCH
            for node in range(len(self._edges))
        ]
        self._popped = [1] * len(self._edges)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                if node not in terminal_nodes:
                    self._link[node], self._popped[node] = self._fail(parent, byte)
                queue.append(node)

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches an edge; return the next node and the number of pieces popped."""
        n_popped = 0
        while self._link[node] != _NO_MATCH:
            n_popped += self._popped[node]
            node = self._link[node]
            if byte in self._edges[node]:
                return self._edges[node][byte], n_popped
        return _NO_MATCH, 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        edges = self._edges
        node = _WORD_START
        n_pieces = 0
        for byte in word:
            next_node = edges[node].get(byte)
            if next_node is None:
                next_node, n_popped = self._fail(node, byte)
                if next_node == _NO_MATCH:
                    return 0
                n_pieces += n_popped
            node = next_node
        while node not in (_INSIDE_WORD, _NO_MATCH):
            n_pieces += self._popped[node]
            node = self._link[node]
        return n_pieces if node == _INSIDE_WORD else 0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` for each ``doc_id, text`` row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Word length is unlimited, and null or empty text
    yields zero counts. Rows are processed independently, so null and duplicate ids pass through.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        word_lists = split_words_with_sentinel(batch["text"])
        words = word_lists.values.dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        distinct_words = words.dictionary.cast(pa.binary()).to_pylist()
        piece_counts = np.fromiter(
            map(automaton.value.count, distinct_words), np.int64
        )[words.indices.to_numpy()]
        piece_counts[offsets[1:] - 1] = (
            1  # Don't count the end-of-text sentinel as an unknown word
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets) - 1,
            "n_tokens": np.add.reduceat(np.maximum(piece_counts, 1), offsets[:-1]) - 1,
            "n_unknown": np.add.reduceat(piece_counts == 0, offsets[:-1]),
        }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Each distinct word is matched once per batch, so large batches avoid most of the work.
    return map_texts(
        texts,
        count_batch,
        "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
        size=8 << 20,
    )
