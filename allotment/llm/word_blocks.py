"""Documents tokenized once and stored in dictionary-encoded blocks: the distinct words, plus an index per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from allotment.llm.arrays import (
    to_byte_planes,
    from_byte_planes,
    gather,
    invert_permutation,
)
from allotment.llm.batches import from_bytes, to_bytes
from allotment.llm.words import split_words_with_sentinel

_SECTION_SCHEMA = pa.schema({"section": pa.large_binary()})
_WORD_COMPRESSION_LEVEL = 5


def split_words(word_bytes: np.ndarray) -> pa.LargeBinaryArray:
    """Split a byte buffer after each space, without copying."""
    return from_bytes(
        word_bytes, np.diff(np.flatnonzero(word_bytes == ord(" ")), prepend=-1)
    )


class Tokens(NamedTuple):
    """The dictionary-encoded tokens of one or more texts, with ASCII letters lowercased.

    Attributes:
        words: sorted distinct words, each followed by a space. The first is the empty end-of-text sentinel.
        word_of: each token's index into ``words``.
    """

    words: pa.LargeBinaryArray
    word_of: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Tokens:
        lowercased = pa.array([text.lower() for text in texts], pa.binary()).view(
            pa.string()
        )
        encoded = split_words_with_sentinel(lowercased).values.dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        words = pc.binary_join_element_wise(
            encoded.dictionary.take(sort_order), "", " "
        )
        return cls(
            words.cast(pa.large_binary()),
            gather(invert_permutation(sort_order), encoded.indices.to_numpy()),
        )

    @property
    def bounds(self) -> np.ndarray:
        """The token offset of each text, followed by the end offset of the last text."""
        return np.append(0, np.flatnonzero(self.word_of == 0) + 1)


class Block(NamedTuple):
    doc_ids: np.ndarray
    tokens: Tokens

    def pack(self) -> bytes:
        words, word_ids = self.tokens
        # Assign small ids to frequent words to improve compression.
        rarity = (255 - np.minimum(np.bincount(word_ids), 255)).astype(np.uint8)
        ranks = gather(invert_permutation(np.argsort(rarity, kind="stable")), word_ids)
        sections = [zstandard.compress(to_bytes(words)[0], _WORD_COMPRESSION_LEVEL)]
        sections += [
            zstandard.compress(part, 1)
            for part in (self.doc_ids, rarity, *to_byte_planes(ranks))
        ]
        return pa.record_batch([sections], _SECTION_SCHEMA).serialize().to_pybytes()

    @classmethod
    def unpack(cls, content: bytes) -> Block:
        sections = pa.ipc.read_record_batch(pa.py_buffer(content), _SECTION_SCHEMA)[
            "section"
        ].to_pylist()
        word_bytes, doc_ids, rarity, *planes = (
            np.frombuffer(zstandard.decompress(part), np.uint8) for part in sections
        )
        word_ids = gather(np.argsort(rarity, kind="stable"), from_byte_planes(planes))
        return cls(doc_ids.view(np.int64), Tokens(split_words(word_bytes), word_ids))


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Lazily unpack the blocks in the ``content`` column."""
    return (
        Block.unpack(content.as_py())
        for batch in batches
        for content in batch["content"]
    )
