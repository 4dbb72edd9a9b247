"""Write a corpus as compressed token ids, and read it back.

The output is a directory of Parquet files, written with Spark's standard commit protocol, with one row per block of
whole documents. Each block is range-coded independently and has a checksum, so blocks can be decoded in parallel and
corruption is detected.

==============  ==========================================================================================
``part``        index of the block's ``doc_id`` range partition; partitions are numbered in ascending order
``first_id``    token offset of the block within its partition
``doc_ids``     ids of the block's documents, in order
``lengths``     token count of each document, including the end-of-document token
``vocabulary``  vocabulary size: the highest possible token id plus one
``checksum``    CRC-32 of the token ids followed by the lengths, all as little-endian uint32
``code``        the token ids, encoded in the ``range_coder`` format
==============  ==========================================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, xxhash64

from allotment.functions.skew import skew_join
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm import range_coder
from allotment.llm.batches import slices
from allotment.llm.corpus import text_or_empty
from allotment.llm.steps import eager_shuffle_cleanup, step, exclusive_prefix_sum
from allotment.llm.tokenizing import worker_tokenizer

BLOCK_SCHEMA = (
    "part INT, first_id BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, vocabulary INT, checksum BIGINT, "
    "code BINARY"
)

# Bounds the size of the tokenizer definition, which is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20

# Rows are megabytes each and already compressed, so the writer must check the row group size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#code": False,
}


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the token ids that were written."""


def _checksum(token_ids: np.ndarray, lengths: np.ndarray) -> int:
    return zlib.crc32(
        lengths.astype("<u4"), zlib.crc32(token_ids.astype("<u4", copy=False))
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 6 << 20,
) -> None:
    """Tokenize each ``doc_id, text`` row, append ``end_id``, and write the result to the new directory ``path``.

    Documents are sorted by ``doc_id``, nulls first, with ties broken by a hash of the text. Duplicate rows and ids are
    preserved, since a data mix repeats documents intentionally. Null or empty text is encoded as just ``end_id``, and
    empty input produces a directory with no blocks.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file; only the calling process reads it.
        block_bytes: approximate bytes of text per block. A larger document gets its own block.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} has more than {MAX_TOKENIZER_BYTES} bytes")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for block in slices(batches, block_bytes):
            tokenizer = worker_tokenizer(definition.value)
            token_ids, lengths = tokenizer.encode(block["text"])
            token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
            lengths = lengths.astype(np.int64) + 1
            vocab_size = max(tokenizer.vocabulary, end_id + 1)
            yield {
                "part": [TaskContext.get().partitionId()],
                "first_id": [token_offset],
                "doc_ids": [block["doc_id"].to_pylist()],
                "lengths": [lengths],
                "vocabulary": [vocab_size],
                "checksum": [_checksum(token_ids, lengths)],
                "code": [range_coder.encode(token_ids, vocab_size)],
            }
            token_offset += len(token_ids)

    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).orderBy("doc_id", xxhash64("text"))
    blocks = map_partitions(
        texts.withColumn("text", make_valid_utf8("text")),
        encode_partition,
        BLOCK_SCHEMA,
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks.write.options(**_WRITER_OPTIONS).parquet(path)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            lengths = np.array(block["lengths"])
            offsets = np.cumsum([0, *lengths])
            token_ids = range_coder.decode(
                block["code"], int(offsets[-1]), block["vocabulary"]
            )
            if _checksum(token_ids, lengths) != block["checksum"]:
                raise CorruptBlockError(
                    f"wrong checksum in part {block['part']} at id {block['first_id']}"
                )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield {
                "part": np.full(len(lengths), block["part"]),
                "doc_id": block["doc_ids"],
                "start": block["first_id"] + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document under ``path``. A corrupt block fails the read.

    ``start`` is the document's global token offset. ``ids`` holds little-endian uint32 token ids, suitable for
    ``numpy.frombuffer``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    part_sizes = blocks.groupBy("part").agg(
        F.sum(expr("aggregate(lengths, 0L, (total, n) -> total + n)")).alias("n")
    )
    part_offsets = step(
        part_sizes.select("part", exclusive_prefix_sum("n", ["part"]).alias("before"))
    )
    decoded = map_partitions(
        blocks,
        _decode_blocks,
        "part INT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )
    joined = skew_join(
        decoded, part_offsets.rows, "part", source=blocks, at_most=part_offsets.count
    )
    return joined.select(
        "doc_id", (col("before") + col("start")).alias("start"), "n_tokens", "ids"
    )
