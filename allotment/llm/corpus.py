"""Shared document and word definitions, and helpers for joining results back to documents.

Null text is treated as empty. Columns that an operator does not reference never affect it, regardless of their names.
Operators that compare documents require ``doc_id`` to be a unique key and enforce that with ``deduplicate_by_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from allotment.functions.skew import top_k

# A word is a run of characters other than ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A Bloom filter has at most this many 64-bit rows regardless of the input size, so it can be broadcast.
BLOOM_FILTER_ROWS = 1 << 18


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id. Null ids are dropped; among duplicates, the row whose text sorts last is kept."""
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    return top_k(packed, key, [desc("row.text"), to_json("row")], 1).select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, with their columns unchanged."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return packed.join(ids.select("doc_id"), "doc_id", "left_semi").select("row.*")


def _bloom_position(hash_col: Column) -> tuple[Column, Column]:
    row_index = shiftrightunsigned(hash_col, 6).bitwiseAND(BLOOM_FILTER_ROWS - 1)
    return row_index, call_function(
        "shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
    )


def build_bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter as ``bitmap_row, bits``. Each hash value sets one bit, selected by its low-order bits."""
    row_index, bit_mask = _bloom_position(hash_col)
    return df.groupBy(row_index.alias("bitmap_row")).agg(bit_or(bit_mask).alias("bits"))


def _bloom_prefilter(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against a Bloom filter of the materialized ``ids``. The filter has a few false positives."""
    hash_col = xxhash64("doc_id")
    row_index, bit_mask = _bloom_position(hash_col)
    is_set = (row_index == col("bitmap_row")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return docs.join(broadcast(build_bloom_filter(ids, hash_col)), is_set, how)


def bloom_inner_join(docs: DataFrame, right_df: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` with the materialized ``right_df``, shuffling almost no unmatched documents."""
    return _bloom_prefilter(docs, right_df, "left_semi").join(right_df, "doc_id")


def bloom_semi_join(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``filter_by_ids``, for materialized ``ids`` that match few documents. Almost no others are shuffled."""
    packed = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    return bloom_inner_join(packed, ids).select("row.*")


def bloom_anti_join(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the materialized ``ids``, shuffling almost none of them."""
    false_positives = _bloom_prefilter(docs, ids, "left_semi").join(
        ids, "doc_id", "left_anti"
    )
    return _bloom_prefilter(docs, ids, "left_anti").unionByName(false_positives)


def select_unique_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate by id and select only the id and the text, coerced to valid UTF-8."""
    return deduplicate_by_id(docs, key).select(
        col(key).cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
