"""A smoothed word unigram model over the full vocabulary, used as the baseline for language models.

Common words are looked up in a size-bounded broadcast table. All other words are joined with the vocabulary, which is
sharded by hash. Words are packed into one row per shard, because shuffle cost per row far exceeds the cost per word.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.arrays import gather, invert_permutation
from allotment.llm.batches import from_bytes, to_bytes
from allotment.llm.nibble_sorting import hash_strings
from allotment.llm.steps import step
from allotment.llm.word_blocks import Block, iter_blocks, split_words
from allotment.sources.scratch import Snapshot

# Additive smoothing constant, applied to every word and to a single unknown word.
SMOOTHING = 0.1

# Only words with a relative frequency of at least 1 / MAX_COMMON_WORDS are broadcast, which caps their number at this.
MAX_COMMON_WORDS = 1 << 21
_MAX_COMMON_WORD_BYTES = 32

# Number of blocks that share one hash table for counting or lookup. Also the number of blocks per vocabulary shard.
_BLOCKS_TOGETHER = 8


def _group_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Block]]:
    blocks = iter_blocks(batches)
    while group := list(itertools.islice(blocks, _BLOCKS_TOGETHER)):
        yield group


def _concat_binary_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return to_bytes(column.cast(pa.large_binary()).combine_chunks())


def _unpack_int64_column(column: pa.ChunkedArray) -> np.ndarray:
    return _concat_binary_column(column)[0].view(np.int64)


def _words(column: pa.ChunkedArray) -> pa.LargeBinaryArray:
    return split_words(_concat_binary_column(column)[0])


class _ShardedWords:
    """Hash-partitioned words: ``order`` sorts them by shard, and ``words`` packs one string per entry in ``shards``."""

    def __init__(self, words: pa.LargeBinaryArray, shards: int):
        shard_ids = (hash_strings(words, 0) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        self.order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        self.shards = np.flatnonzero(sizes)
        self.sizes, (content, lengths) = sizes[self.shards], to_bytes(
            words.take(self.order)
        )
        self.words = from_bytes(
            content, np.add.reduceat(lengths, np.cumsum(self.sizes) - self.sizes)
        )


def _count_words_by_shard(blocks: list[Block], shards: int) -> Columns:
    words = pa.concat_arrays(
        [block.tokens.words for block in blocks]
    ).dictionary_encode()
    counts = np.concatenate([np.bincount(block.tokens.word_of) for block in blocks])
    counts = np.bincount(words.indices.to_numpy(), counts).astype(np.int64)
    sharded = _ShardedWords(words.dictionary, shards)
    return {
        "shard": sharded.shards,
        "words": sharded.words,
        "counts": from_bytes(counts[sharded.order], 8 * sharded.sizes),
    }


def _merge_shard_counts(shard: pa.Table) -> pa.Table:
    words = _words(shard["words"]).dictionary_encode()
    counts = np.bincount(
        words.indices.to_numpy(), _unpack_int64_column(shard["counts"])
    ).astype(np.int64)
    packed = {
        "words": [to_bytes(words.dictionary)[0].tobytes()],
        "counts": [counts.tobytes()],
    }
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **packed,
            "n_words": [len(counts)],
            "n_tokens": [counts.sum()],
        }
    )


def count_words(training_blocks: DataFrame, blocks: int) -> Snapshot:
    """Count all words in about ``blocks`` packed blocks, one row per shard. Read rows with ``unpack_vocabulary``."""
    shards = math.ceil(blocks / _BLOCKS_TOGETHER)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _count_words_by_shard(group, shards) for group in _group_blocks(batches)
        )

    partial_counts = map_partitions(
        training_blocks,
        count_partition,
        schema := "shard INT, words BINARY, counts BINARY",
    )
    merged = partial_counts.groupBy("shard").applyInArrow(
        _merge_shard_counts, f"{schema}, n_words BIGINT, n_tokens BIGINT"
    )
    totals = {name: zeroifnull(F.sum(f"n_{name}")) for name in ("words", "tokens")}
    return step(merged, shards=lit(shards), **totals)


def unpack_vocabulary(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.LargeBinaryArray, np.ndarray]]:
    """Yield the words and counts of each vocabulary shard. Words are space-terminated, as in ``Tokens``."""
    for batch in batches:
        for words, counts in zip(batch["words"], batch["counts"]):
            yield split_words(np.frombuffer(words.as_py(), np.uint8)), np.frombuffer(
                counts.as_py(), np.int64
            )


def find_frequent_words(vocabulary: Snapshot, inverse_frequency: int) -> DataFrame:
    """Return ``word, n`` for words with a relative frequency of at least ``1 / inverse_frequency``."""
    min_count = vocabulary.metrics["tokens"] / inverse_frequency

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words, counts in unpack_vocabulary(batches):
            yield {
                "word": words.filter(counts >= min_count),
                "n": counts[counts >= min_count],
            }

    return map_partitions(vocabulary.rows, filter_frequent, "word BINARY, n BIGINT")


def _score_common_words(
    batches: Iterator[pa.RecordBatch], common_counts: pa.Table, shards: int
) -> Iterator[Columns]:
    """Yield lookup requests and partial scores for each group of blocks, keyed by its first document id (``asker``).

    Rows with a ``shard`` are requests holding that shard's ``rare`` words. Rows with a null ``shard`` hold a document's
    token count, the sum of its common tokens' log counts, and the indices of its ``rare`` tokens into the group's
    requested words, concatenated in shard order.
    """
    common_words = common_counts["word"].combine_chunks().cast(pa.large_binary())
    log_counts = np.append(np.log10(common_counts["n"].to_numpy() + SMOOTHING), 0)
    for blocks in _group_blocks(batches):
        group_id = blocks[0].doc_ids[0]
        word_arrays = [common_words, *(block.tokens.words for block in blocks)]
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        sharded = _ShardedWords(words.dictionary[len(common_words) :], shards)
        null_columns = dict.fromkeys(
            ("doc_id", "n_tokens", "log_counts"), pa.nulls(len(sharded.shards))
        )
        yield {
            "asker": np.full(len(sharded.shards), group_id),
            "shard": sharded.shards,
            "rare": sharded.words,
            **null_columns,
        }

        rare_indices = np.append(
            np.full(len(common_words), -1), invert_permutation(sharded.order)
        )
        word_id_arrays = np.split(
            words.indices.to_numpy(), np.cumsum(list(map(len, word_arrays)))
        )
        for (doc_ids, tokens), word_ids in zip(blocks, word_id_arrays[1:]):
            bounds = tokens.bounds
            rare = np.flatnonzero(gather(word_ids >= len(common_words), tokens.word_of))
            yield {
                "asker": np.full(len(doc_ids), group_id),
                "shard": pa.nulls(len(doc_ids)),
                "rare": from_bytes(
                    rare_indices[word_ids[tokens.word_of[rare]]],
                    8 * np.diff(np.searchsorted(rare, bounds)),
                ),
                "doc_id": doc_ids,
                "n_tokens": np.diff(bounds),
                "log_counts": np.add.reduceat(
                    gather(log_counts.take(word_ids, mode="clip"), tokens.word_of),
                    bounds[:-1],
                ),
            }


def _lookup_rare_word_counts(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the counts of each request row's ``rare`` words in a vocabulary shard."""
    word_bytes, sizes = _concat_binary_column(asked["rare"])
    words = split_words(word_bytes)
    indices = pc.index_in(words, _words(shard["words"])).fill_null(-1).to_numpy()
    ends = np.searchsorted(np.cumsum(to_bytes(words)[1]), np.cumsum(sizes), "right")
    counts = from_bytes(
        np.append(_unpack_int64_column(shard["counts"]), 0)[indices],
        8 * np.diff(ends, prepend=0),
    )
    return asked.select(["asker", "shard"]).append_column(
        "counts", counts.cast(pa.binary())
    )


def _add_rare_word_scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    rare_indices, sizes = _concat_binary_column(texts["rare"])
    counts = _unpack_int64_column(answers.sort_by("shard")["counts"])[
        rare_indices.view(np.int64)
    ]
    doc_indices = np.arange(len(texts)).repeat(sizes // 8)
    n_known = texts["n_tokens"].to_numpy() - np.bincount(
        doc_indices[counts == 0], minlength=len(texts)
    )
    log_counts = texts["log_counts"].to_numpy() + np.bincount(
        doc_indices, np.log10(counts + SMOOTHING), len(texts)
    )
    return pa.table(
        dict(
            doc_id=texts["doc_id"],
            n_tokens=texts["n_tokens"],
            n_known=n_known,
            log_counts=log_counts,
        )
    )


def compute_unigram_scores(blocks: DataFrame, vocabulary: Snapshot) -> Snapshot:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score`` (a log10 probability) for packed blocks."""
    train_tokens = vocabulary.metrics["tokens"]
    shards = vocabulary.metrics["shards"]
    frequent = find_frequent_words(vocabulary, MAX_COMMON_WORDS).filter(
        octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    common_counts = blocks.sparkSession.sparkContext.broadcast(frequent.toArrow())
    schema = "asker BIGINT, shard INT, rare BINARY, doc_id BIGINT, n_tokens BIGINT, log_counts DOUBLE"
    first_pass = step(
        map_partitions(
            blocks,
            lambda batches: _score_common_words(batches, common_counts.value, shards),
            schema,
        )
    )
    common_counts.destroy()

    requests = (
        first_pass.rows.filter("shard IS NOT NULL")
        .select("asker", "shard", "rare")
        .groupBy("shard")
    )
    by_shard = requests.cogroup(vocabulary.rows.groupBy("shard"))
    responses = by_shard.applyInArrow(
        _lookup_rare_word_counts, "asker BIGINT, shard INT, counts BINARY"
    )
    by_group = (
        first_pass.rows.filter("shard IS NULL")
        .drop("shard")
        .groupBy("asker")
        .cogroup(responses.groupBy("asker"))
    )
    sums = by_group.applyInArrow(
        _add_rare_word_scores,
        "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE",
    )
    log_total = math.log10(train_tokens + SMOOTHING * (vocabulary.metrics["words"] + 1))
    scores = sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
    )
    result = step(scores)
    first_pass.discard()
    return result
