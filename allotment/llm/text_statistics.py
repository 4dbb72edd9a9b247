"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from allotment.functions.tasks import Columns
from allotment.llm.batches import from_matrix, map_texts, get_text_bytes
from allotment.llm.words import HashedWords

_PUNCTUATION = ".,;:'\"()-"
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

# Each byte class produces one statistic: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": string.punctuation.encode().translate(None, _PUNCTUATION.encode()),
    "space_share": string.whitespace.encode(),
}

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

# Order of the statistics in a document's feature vector.
STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "word_length_variation",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "log_line_words",
    "repeated_line_share",
    "sentence_line_share",
)


def _byte_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    class_fractions = {
        name: fractions[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return class_fractions | {
        "byte_entropy": -(fractions * np.log2(np.where(counts, fractions, 1))).sum(
            axis=1
        )
    }


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, hash) pair."""
    index_bits = np.uint64(n_texts.bit_length())
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << 64 - index_bits | hashes >> index_bits,
        return_counts=True,
    )
    return (keys >> 64 - index_bits).astype(np.intp), counts


def _word_statistics(tokenized_texts: Sequence[list[bytes]]) -> dict[str, np.ndarray]:
    hashed = HashedWords(tokenized_texts)
    word_counts = np.array([len(words) for words in tokenized_texts])
    word_lengths = np.concatenate(
        [np.fromiter(map(len, words), float, len(words)) for words in tokenized_texts]
    )

    def average_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(tokenized_texts)) / np.maximum(
            word_counts, 1
        )

    mean_length = average_per_word(hashed.owner, word_lengths)
    length_stddev = np.sqrt(
        average_per_word(hashed.owner, (word_lengths - mean_length[hashed.owner]) ** 2)
    )
    word_text_indices, word_freqs = _count_hashes_per_text(
        hashed.owner, hashed.runs(1), len(tokenized_texts)
    )
    max_word_freq = np.zeros(len(tokenized_texts), np.int64)
    np.maximum.at(max_word_freq, word_text_indices, word_freqs)
    starts = hashed.starts(_PHRASE_WORDS)
    ngram_text_indices, ngram_freqs = _count_hashes_per_text(
        hashed.owner[starts], hashed.runs(_PHRASE_WORDS)[starts], len(tokenized_texts)
    )
    return {
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log1p(mean_length),
        "word_length_variation": length_stddev / np.maximum(mean_length, 1),
        "short_word_share": average_per_word(
            hashed.owner, word_lengths <= _SHORT_WORD_BYTES
        ),
        "distinct_word_share": average_per_word(word_text_indices),
        "top_word_share": max_word_freq / np.maximum(word_counts, 1),
        "repeated_phrase_share": average_per_word(ngram_text_indices, ngram_freqs - 1),
    }


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count the non-blank lines, those that duplicate an earlier line, and those that end a sentence."""
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )


def compute_statistics_matrix(texts: Sequence[bytes]) -> np.ndarray:
    """Return a matrix with a row per text and a column per entry in ``STATISTIC_NAMES``. Empty texts give all zeros."""
    tokenized_texts = [text.split() for text in texts]
    n_lines, n_duplicate_lines, n_sentence_lines = np.array(
        [_line_counts(text) for text in texts]
    ).T
    n_lines = np.maximum(n_lines, 1)
    statistics = _byte_statistics(texts) | _word_statistics(tokenized_texts)
    statistics["log_line_words"] = np.log1p(
        [len(words) for words in tokenized_texts] / n_lines
    )
    statistics["repeated_line_share"] = n_duplicate_lines / n_lines
    statistics["sentence_line_share"] = n_sentence_lines / n_lines
    return np.column_stack([statistics[name] for name in STATISTIC_NAMES])


def compute_text_statistics(texts_df: DataFrame) -> DataFrame:
    """Compute ``doc_id, statistics`` from ``doc_id, text``. The array is ordered as in ``STATISTIC_NAMES``."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "statistics": from_matrix(
                compute_statistics_matrix(get_text_bytes(batch)).astype(np.float32)
            ),
        }

    return map_texts(
        texts_df, compute_batch_statistics, "doc_id BIGINT, statistics ARRAY<FLOAT>"
    )
