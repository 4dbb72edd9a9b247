"""Byte-level BPE tokenization with a per-worker cache that avoids re-encoding repeated words."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHE_BYTES = 64 << 20

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_SHOWN_AS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}

# An optional space followed by Latin or basic Cyrillic letters, which the pre-tokenizer never splits further.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer only splits on the standard byte-level regex and encodes the resulting parts."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition.get(key) for key in ("normalizer", "padding", "truncation")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"][0] == "<" and not set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts where the byte-level regex is guaranteed to split; return the chunks and per-text chunk offsets.

    Splits occur before a space or newline that is not followed by whitespace or an added token, and between a
    lowercase letter and a period or comma.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[whitespace] = (data[whitespace + 1] > ord(" ")) & ~np.isin(
        data[whitespace + 1], list(b"<" + _WIDE_SPACE_LEADS)
    )
    is_boundary[offsets[1:] - 1] = (
        False  # The lookahead from a text's last byte reads into the next text
    )
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


class CachingTokenizer:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False)``. Only plain byte-level tokenizers use the cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._known = pa.array([], pa.string())
        self._known_ids = self._id_lists([])
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1

    @staticmethod
    def _id_lists(token_ids: list[list[int]]) -> pa.ListArray:
        return pa.array(token_ids, pa.list_(pa.uint32()))

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_new(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode uncached chunks. Plain words bypass the pre-tokenizer, whose offset tracking dominates the runtime."""
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(chunks, _PLAIN_WORD).to_pylist()
        return self._id_lists(
            [
                (
                    [
                        token.id
                        for token in tokenize(
                            chunk.decode("latin-1").translate(_SHOWN_AS)
                        )
                    ]
                    if is_plain
                    else self._encode_one(chunk.decode())
                )
                for chunk, is_plain in zip(
                    chunks.cast(pa.binary()).to_numpy(zero_copy_only=False), plain_mask
                )
            ]
        )

    def _encode_distinct(self, chunks: pa.StringArray) -> pa.ListArray:
        chunk_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, chunks.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(chunks.take(misses))]
        )
        token_ids = self._known_ids.take(cache_indices)
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return token_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._can_cut:
            chunks, bounds = _split_into_chunks(texts.cast(pa.string()))
            encoded = chunks.dictionary_encode()
            token_ids = self._encode_distinct(encoded.dictionary).take(encoded.indices)
        else:
            token_ids = self._id_lists(
                [self._encode_one(text) for text in texts.to_pylist()]
            )
            bounds = slice(None)
        return token_ids.values.to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[bounds]
        )


@functools.lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachingTokenizer:
    """Return the tokenizer for a JSON definition, cached across tasks on the same worker."""
    return CachingTokenizer(definition)
