"""Score each document by its likelihood under a language model trained on the corpus.

Documents are tokenized once and materialized in blocks, which all later steps read. The ``context_mixing`` contexts are
counted over all training blocks. For short contexts, each task builds local count tables, which are summed and
broadcast. Word contexts grow with the corpus, so they stay distributed: blocks shuffle their phrases to shards, which
count them and return log-odds. Each document is then scored by its own copy of the mixer, which adapts to it online.
The ``unigram`` model is the baseline.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from allotment.functions.frames import union_all
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm import context_mixing, word_contexts
from allotment.llm.batches import (
    Groups,
    map_groups,
    map_texts,
    to_bytes,
    get_text_bytes,
)
from allotment.llm.context_mixing import (
    CELLS,
    Mixers,
    MixerBatch,
    SparseContextTables,
    EncodedTexts,
)
from allotment.llm.corpus import select_unique_texts
from allotment.llm.phrase_exchange import MESSAGE, ShuffleRoute, exchange_phrases
from allotment.llm.steps import (
    rows_of_wave,
    small_arrow_batches,
    step,
    materialize_in_waves,
)
from allotment.llm.unigram import (
    count_words,
    find_frequent_words,
    compute_unigram_scores,
    unpack_vocabulary,
)
from allotment.llm.word_blocks import Block, Tokens, iter_blocks
from allotment.sources.scratch import Snapshot, discard

_SHARD_CELLS = 1 << 15
_TABLE_SHARDS = math.ceil(CELLS / _SHARD_CELLS)

# Target bytes of text per document block. Also determines the number of word context shards.
BLOCK_BYTES = 3 << 20
_DOCUMENT_BYTES = 16  # Fixed overhead per document, even if empty

# Approximate number of blocks that a task processes sequentially, unless that would leave cores idle.
_BLOCKS_PER_TASK = 16

# Sentinel shard id. Blocks use the same schema as shard responses, and this sorts each block before its responses.
_NO_SHARD = -1

# A word is hot if its continuations would fill a shard and it accounts for at least one in this many tokens.
MAX_BUSY_WORDS = 1 << 16

# Tasks flush their 32-bit counts after this many bytes to avoid overflow.
_BYTES_PER_TALLY = 1 << 30


def is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == 0


def _fit_nibble_code(vocabulary: DataFrame) -> np.ndarray:
    """Fit the nibble code to the byte frequencies of the training texts, computed from their word counts."""

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words, word_counts in unpack_vocabulary(batches):
            word_bytes, lengths = to_bytes(words)
            yield {
                "byte": range(256),
                "n": np.bincount(word_bytes, word_counts.repeat(lengths), 256),
            }

    partial_counts = map_partitions(vocabulary, count_bytes, "byte INT, n DOUBLE")
    counts = dict(partial_counts.groupBy("byte").sum("n").collect())
    return context_mixing.build_nibble_code(
        np.array([counts.get(byte, 0) for byte in range(256)])
    )


def _count_partition_contexts(
    code: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    blocks = iter_blocks(batches)
    for first_block in blocks:
        counts = np.zeros(_TABLE_SHARDS * _SHARD_CELLS, np.uint32)
        bytes_read = 0
        for block in itertools.chain([first_block], blocks):
            texts = EncodedTexts(block.tokens, code)
            texts.count_into(counts)
            if (bytes_read := bytes_read + texts.lengths.sum()) > _BYTES_PER_TALLY:
                break
        shards = counts.reshape(-1, _SHARD_CELLS)
        nonempty = np.flatnonzero(shards.any(axis=1))
        yield {
            "shard": nonempty,
            "counts": [zstandard.compress(shards[shard], 1) for shard in nonempty],
        }


def _merge_shard_counts(shards: Groups) -> Iterator[Columns]:
    for shard, rows in shards:
        counts = np.zeros(_SHARD_CELLS, np.int64)
        for row in rows:
            counts += np.frombuffer(zstandard.decompress(row["counts"]), np.uint32)
        by_slot = counts.reshape(-1, 16)
        nonempty = np.flatnonzero(by_slot.any(axis=1))
        slots = (nonempty + shard * len(by_slot)).astype(np.uint32).tobytes()
        odds = [
            zstandard.compress(
                context_mixing.nibble_log_odds(by_slot[nonempty], left_out), 1
            )
            for left_out in (False, True)
        ]
        yield {"slots": [slots], "odds": odds[:1], "left_out_odds": odds[1:]}


def _count_contexts(training_blocks: DataFrame, code: np.ndarray) -> Snapshot:
    """Count the short contexts in the training blocks and return ``slots, odds, left_out_odds`` per shard."""
    partial_counts = map_partitions(
        training_blocks,
        functools.partial(_count_partition_contexts, code),
        "shard INT, counts BINARY",
    )
    return step(
        map_groups(
            partial_counts,
            "shard",
            [],
            _merge_shard_counts,
            "slots BINARY, odds BINARY, left_out_odds BINARY",
        )
    )


def _broadcast_tables(shards: DataFrame, column: str) -> Broadcast:
    return shards.sparkSession.sparkContext.broadcast(
        list(map(tuple, shards.select("slots", column).collect()))
    )


def _unpack_tables(shards: list[tuple[bytes, bytes]]) -> SparseContextTables:
    slots = b"".join(slots for slots, _ in shards)
    odds = b"".join(zstandard.decompress(odds) for _, odds in shards)
    return SparseContextTables(
        np.frombuffer(slots, np.uint32), np.frombuffer(odds, np.uint32)
    )


def _find_hot_words(vocabulary: Snapshot, code: np.ndarray, shards: int) -> np.ndarray:
    def compute_keys(batch: pa.RecordBatch) -> Columns:
        return {
            "key": word_contexts.compute_word_keys(get_text_bytes(batch), code).view(
                np.int64
            )
        }

    hot_words = find_frequent_words(vocabulary, min(shards, MAX_BUSY_WORDS))
    key_rows = map_texts(
        hot_words.select(col("word").alias("text")), compute_keys, "key BIGINT"
    ).collect()
    return np.array([row.key for row in key_rows], np.int64).view(np.uint64)


def _pack_blocks(blocks: Groups) -> Iterator[Columns]:
    for block_id, docs in blocks:
        doc_ids, texts = zip(*((doc["doc_id"], doc["text"]) for doc in docs))
        block = Block(np.array(doc_ids, np.int64), Tokens.of(texts))
        yield {"asker": [block_id], "asked": [_NO_SHARD], "content": [block.pack()]}


class _BlockStore:
    """Documents materialized in blocks. Block ids below ``training`` hold training documents; the rest are held out."""

    def __init__(self, texts: DataFrame, held_out: Column):
        split_bytes = dict(
            texts.groupBy(held_out)
            .agg(F.sum(octet_length("text") + _DOCUMENT_BYTES))
            .collect()
        )
        num_training, num_held_out = (
            split_bytes.get(split, 0) // BLOCK_BYTES + 1 for split in (False, True)
        )
        route = ShuffleRoute.for_blocks(num_training + num_held_out)
        id_hash = xxhash64("doc_id")
        block_id = when(
            held_out, num_training + pmod(id_hash, lit(num_held_out))
        ).otherwise(pmod(id_hash, lit(num_training)))
        # Row order within a block depends only on the ids, so it is deterministic.
        assigned = texts.select(
            "doc_id", col("text").cast("binary"), block_id.alias("block")
        )
        packed = map_groups(assigned, "block", [id_hash], _pack_blocks, MESSAGE)
        self.table = materialize_in_waves(packed, col("asker") % route.waves)
        self.route = route
        self.training = num_training

    def rows(self, training_only: bool = False) -> DataFrame:
        """Return ``asker, content``: the block id and the serialized block."""
        rows = self.table.rows.select("asker", "content")
        selected = rows.filter(col("asker") < self.training) if training_only else rows
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return selected.coalesce(
            cores * math.ceil(self.route.shards / (cores * _BLOCKS_PER_TASK))
        )


@dataclass(frozen=True)
class _BlockLayout:
    """Metadata that a task needs to process a block. The first ``training_blocks`` contain no held-out documents."""

    code: np.ndarray
    busy: np.ndarray
    route: ShuffleRoute
    training_blocks: int

    def unpack(
        self, content: bytes
    ) -> tuple[np.ndarray, EncodedTexts, word_contexts.Phrases]:
        doc_ids, tokens = Block.unpack(content)
        texts = EncodedTexts(tokens, self.code)
        return (
            doc_ids,
            texts,
            word_contexts.Phrases(texts, self.busy, self.route.deal(0)),
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_id, content in zip(batch["asker"].to_pylist(), batch["content"]):
                *_, phrases = self.unpack(content.as_py())
                yield self.route.send(
                    block_id,
                    0,
                    phrases.questions(counted=block_id < self.training_blocks),
                )


class _EncodedCorpus:
    """Materialized blocks with their word context log-odds. The log-odds are by far the job's largest table."""

    def __init__(self, blocks: _BlockStore, code: np.ndarray, hot_words: np.ndarray):
        self._layout = _BlockLayout(code, hot_words, blocks.route, blocks.training)
        self._tables = [
            blocks.table,
            *exchange_phrases(
                map_partitions(blocks.rows(), self._layout.ask, MESSAGE), blocks.route
            ),
        ]

    def discard(self) -> None:
        discard(*self._tables)

    def read(
        self,
        func: Callable[[np.ndarray, EncodedTexts, Iterator[MixerBatch]], Columns],
        schema: str,
        training_tables: Broadcast,
        held_out_tables: Broadcast | None = None,
    ) -> list[Snapshot]:
        """Apply ``func`` to each block's document ids, encoded texts and log-odds for all contexts.

        The broadcasts hold the short context tables. Held-out blocks are skipped unless ``held_out_tables`` is given.
        """
        layout = self._layout

        def process_block(
            tables: SparseContextTables, content: bytes, *responses: bytes
        ) -> Columns:
            doc_ids, texts, phrases = layout.unpack(content)
            return func(doc_ids, texts, texts.look_up(tables, phrases.odds(responses)))

        def process_partition(blocks: Groups) -> Iterator[Columns]:
            for is_training, split_blocks in itertools.groupby(
                blocks, lambda block: block[0] < layout.training_blocks
            ):
                tables = _unpack_tables(
                    (training_tables if is_training else held_out_tables).value
                )
                for _, rows in split_blocks:
                    yield process_block(tables, *(row["content"] for row in rows))
                    pa.default_memory_pool().release_unused()
                del tables  # Free these tables before unpacking the next ones

        def process_wave(wave: int) -> Snapshot:
            rows = union_all(rows_of_wave(table, wave) for table in self._tables)
            selected = (
                rows
                if held_out_tables
                else rows.filter(col("asker") < layout.training_blocks)
            )
            return step(
                map_groups(
                    selected,
                    "asker",
                    ["asked"],
                    process_partition,
                    schema,
                    layout.route.spread,
                )
            )

        return [process_wave(wave) for wave in range(layout.route.waves)]


def _tuned_mixer(corpus: _EncodedCorpus, left_out: Broadcast) -> Mixers:
    """Return the initial mixer for all documents: the mean of mixers trained per block, weighted by training bytes."""

    def train_block(
        doc_ids: np.ndarray, texts: EncodedTexts, batches: Iterator[MixerBatch]
    ) -> Columns:
        block_mixer = Mixers.untrained()
        context_mixing.train_mixer(block_mixer, batches)
        return {
            "parameters": [np.append(block_mixer.weights, block_mixer.gains)],
            "n_bytes": [texts.n_bytes.sum()],
        }

    mixer = Mixers.untrained()
    fitted = corpus.read(
        train_block, "parameters ARRAY<FLOAT>, n_bytes BIGINT", left_out
    )
    values = Snapshot.union(fitted).select(
        "n_bytes", posexplode("parameters").alias("place", "value")
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    weighted_mean = F.sum(
        (col("value").cast("double") * col("n_bytes")).cast("decimal(28, 8)")
    ) / F.sum("n_bytes")
    means = step(
        values.groupBy("place").agg(weighted_mean.cast("float").alias("value"))
    )
    if parameters := [value for _, value in sorted(means.rows.collect())]:
        mixer.weights.flat, mixer.gains.flat = np.split(
            parameters, [mixer.weights.size]
        )
    discard(means, *fitted)
    return mixer


def _score_texts(corpus: _EncodedCorpus, shards: DataFrame) -> list[Snapshot]:
    """Return ``doc_id, bits, n_bytes`` for every text, as one snapshot per wave."""
    leave_one_out_tables = _broadcast_tables(shards, "left_out_odds")
    full_tables = _broadcast_tables(shards, "odds")
    mixer = _tuned_mixer(corpus, leave_one_out_tables)

    def score_block(
        doc_ids: np.ndarray, texts: EncodedTexts, batches: Iterator[MixerBatch]
    ) -> Columns:
        return {
            "doc_id": doc_ids,
            "bits": context_mixing.compute_code_lengths(mixer, batches),
            "n_bytes": texts.n_bytes,
        }

    scored = corpus.read(
        score_block,
        "doc_id BIGINT, bits DOUBLE, n_bytes BIGINT",
        leave_one_out_tables,
        full_tables,
    )
    leave_one_out_tables.destroy()
    full_tables.destroy()
    return scored


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Train on ``doc_id, text`` with one fold held out, then score every document.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. ``score`` is the
    text's log10 probability under the context mixing model, and ``base_score`` under the unigram model. Tokens are the
    words, with A-Z lowercased, plus one end-of-text token. A token is known if it occurs in the training data.

    A null or empty text has only the end-of-text token. Without training data, every bit has probability 0.5 and the
    baseline score is 0. Ids are deduplicated as in ``deduplicate_by_id``, and empty input gives an empty result. Scores
    do not depend on partitioning. Texts are never truncated, and each is scored by a single task. Each nibble of a
    training document is predicted from leave-one-out counts, so training and held-out scores are comparable.

    Args:
        folds: a document is held out if the CRC-32 of its id, cast to a string, is divisible by this number.
    """
    blocks = _BlockStore(select_unique_texts(docs), is_held_out(folds))
    training_blocks = blocks.rows(training_only=True)
    vocabulary = count_words(training_blocks, blocks.route.shards)
    baseline = compute_unigram_scores(blocks.rows(), vocabulary)
    code = _fit_nibble_code(vocabulary.rows)
    shards = _count_contexts(training_blocks, code)
    hot_words = _find_hot_words(vocabulary, code, blocks.route.shards)
    vocabulary.discard()
    with small_arrow_batches(docs.sparkSession):
        corpus = _EncodedCorpus(blocks, code, hot_words)
        wave_scores = _score_texts(corpus, shards.rows)
    corpus.discard()

    scores = (
        Snapshot.union(wave_scores)
        .join(baseline.rows, "doc_id")
        .select(
            "doc_id",
            is_held_out(folds).alias("held_out"),
            *baseline.rows.drop("doc_id").columns,
            (-math.log10(2) * col("bits")).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )
    )
    result = step(scores).rows
    discard(shards, baseline, *wave_scores)
    return result
