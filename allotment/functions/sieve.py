"""Prefilter a large table by a set of keys without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from allotment.functions.sizes import MAX_BROADCAST_ROWS, will_auto_broadcast
from allotment.sources.scratch import Snapshot

_BITS_PER_KEY = 3


def prefilter_by_keys(rows: DataFrame, keys: Snapshot, key_col: str) -> DataFrame:
    """Return all rows whose ``key_col`` is in ``keys``, plus all rows of any false-positive keys.

    A key set that is too large to broadcast is replaced by a bounded-size Bloom filter, a table of 64-bit words.
    The false-positive rate grows with the number of keys per word.
    """
    keys_df = keys.rows.select(key_col)
    if will_auto_broadcast(keys_df):
        return rows.join(keys_df, key_col, "left_semi").select(*rows.columns)
    word_index = pmod(xxhash64(key_col), min(keys.count // 2 + 1, MAX_BROADCAST_ROWS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({key_col}, {seed}) & 63)"
            for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.dropna(subset=key_col).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )
