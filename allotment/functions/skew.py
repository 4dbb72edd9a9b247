"""Skew-resistant joins and rankings that avoid sending all rows of a key to a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType

from allotment.functions.numbering import add_row_numbers
from allotment.functions.sizes import (
    is_broadcastable,
    needs_more_partitions,
    has_small_inputs,
    get_shuffle_partitions,
    repartition_if_large,
    spread_join,
    tasks_for,
    will_auto_broadcast,
)
from allotment.sources.scratch import snapshot, stored

# A key with this many rows or fewer is never treated as hot.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 10_000

_SAMPLED_SHARE = 0.01
_SLICES_PER_PARTITION = 4
_BUCKETS_PER_TASK = 64

Keys = str | Sequence[str]

# Iterative jobs join the same table repeatedly, so cache its hot keys to sample it only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame | None]] = (
    WeakKeyDictionary()
)


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    source: DataFrame | None = None,
    at_most: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup``, which has none, with an inner, left, semi or anti join.

    If both sides are large, hot keys are detected by sampling ``rows``. Their rows are salted, and the matching
    ``lookup`` rows are replicated for every salt value. The sample affects only the partitioning, never the
    result.

    Args:
        source: a materialized table to sample instead of ``rows``, if ``rows`` is derived from it and is expensive.
        at_most: an upper bound on the row count of a narrow ``lookup``. If it is low enough, ``lookup`` is broadcast.
        bounded: use ``spread_join``. Suitable for joining most of the input, not for small steps of an iterative job.
    """
    keys = _normalize_keys(keys)
    join = spread_join if bounded else type(rows).join
    source = rows if source is None else source
    if at_most is not None and is_broadcastable(at_most):
        return rows.join(broadcast(lookup), keys, how)
    salt_counts = (
        None
        if has_small_inputs(source) or will_auto_broadcast(lookup)
        else _get_salt_counts(source, keys)
    )
    if salt_counts is None:
        return join(rows, lookup, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
        return df.join(broadcast(salt_counts), is_hot, "left").select(
            *df.columns, salt.alias("_salt")
        )

    # The row hash spreads a key that sits in a single partition, and the partition ID spreads duplicate rows.
    # Both are deterministic across task retries.
    num_salts = coalesce("_slices", lit(1))
    salt_hash = spark_partition_id() + _hash_row(rows, keys)
    salted = add_salt(
        rows, when(num_salts > 1, pmod(salt_hash, num_salts)).otherwise(0)
    )
    replicated = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _hash_row(rows: DataFrame, keys: list[str]) -> Column:
    """Hash the non-key columns that distinguish rows with the same key."""
    hashable_cols = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    value_cols = [name for name in hashable_cols if name not in keys]
    return (
        F.hash(*(["seq"] if "seq" in value_cols else value_cols)).cast("bigint")
        if value_cols
        else lit(0)
    )


def _get_salt_counts(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    cache = _hot_key_cache.setdefault(rows, {})
    partitions = get_shuffle_partitions(rows.sparkSession)
    if (cache_key := (partitions, *keys)) not in cache:
        cache[cache_key] = _estimate_salt_counts(rows, keys, partitions)
    return cache[cache_key]


def _estimate_salt_counts(
    rows: DataFrame, keys: list[str], partitions: int
) -> DataFrame | None:
    """Return the hot keys (at most a few per shuffle partition) with their salt counts, or None if there are none."""
    counts = snapshot(
        rows.select(*keys)
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows")),
        total=zeroifnull(F.sum("_rows")),
        most=zeroifnull(F.max("_rows")),
    )
    rows_per_salt = max(
        counts.metrics["total"] / (partitions * _SLICES_PER_PARTITION),
        HOT_KEY_ROWS * _SAMPLED_SHARE,
    )
    hot_keys = counts.rows.filter(col("_rows") > rows_per_salt).select(
        struct(*(col(key).alias(f"_hot_{key}") for key in keys)).alias("key"),
        ceil(col("_rows") / rows_per_salt).alias("slices"),
    )
    # Serializing to JSON lets keys of any type fit in a literal, so no table has to outlive this call.
    salts = (
        dict(hot_keys.select(to_json("key"), "slices").collect())
        if counts.metrics["most"] > rows_per_salt
        else {}
    )
    counts.discard()
    if not salts:
        return None
    entries = explode(from_json(lit(json.dumps(salts)), "MAP<STRING, INT>")).alias(
        "key", "_slices"
    )
    salts_df = rows.sparkSession.range(0, 1, numPartitions=1).select(entries)
    return salts_df.withColumn(
        "key", from_json("key", hot_keys.schema["key"].dataType)
    ).select("key.*", "_slices")


def assign_dense_ids(
    rows: DataFrame, key: str, name: str, source: DataFrame, distinct: bool = False
) -> DataFrame:
    """Assign each key a unique ID using a single shuffle. IDs are consecutive within each hash bucket.

    Rows with the same key end up adjacent. Keys that are hot in the materialized table ``source`` are instead spread
    across all tasks and get negative IDs. With ``distinct``, rows are also deduplicated.
    """
    hot_keys = None if has_small_inputs(source) else _get_salt_counts(source, [key])
    if hot_keys is None:
        with_hot_ids = rows.withColumn(name, lit(None).cast("bigint"))
    else:
        ids = hot_keys.selectExpr(
            f"_hot_{key} AS {key}",
            f"-bigint(row_number() OVER (ORDER BY _hot_{key})) AS {name}",
        )
        with_hot_ids = rows.join(broadcast(ids), key, "left")
    num_buckets = (
        max(tasks_for(rows), get_shuffle_partitions(rows.sparkSession))
        * _BUCKETS_PER_TASK
    )
    bucket = pmod(
        when(isnull(name), xxhash64(key)).otherwise(xxhash64(*rows.columns)),
        num_buckets,
    )
    bucketed = repartition_if_large(
        with_hot_ids.repartition(bucket), bucket
    ).withColumn("_bucket", bucket)
    dense_id = shiftleft("_bucket", 32) + dense_rank().over(
        Window.partitionBy("_bucket").orderBy(key)
    )
    return (bucketed.distinct() if distinct else bucketed).select(
        *rows.columns, coalesce(name, dense_id).alias(name)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Keys, tile_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join two materialized, deduplicated tables that may have hot keys on either or both sides.

    Each side's rows for a key are hashed into tiles of about ``tile_rows``, and each tile pair is joined separately.
    """
    keys = _normalize_keys(keys)
    all_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = {"_left": count_if("_is_left"), "_right": count_if(~col("_is_left"))}
    tiles = all_keys.groupBy(*keys).agg(
        *(ceil(count / tile_rows).alias(name) for name, count in counts.items())
    )
    hot_keys = stored(tiles.filter("_left > 1 OR _right > 1"))

    def add_tiles(rows: DataFrame, own_col: str, other_col: str) -> DataFrame:
        with_counts = (
            skew_join(rows, hot_keys, keys, "left")
            .fillna(1, list(counts))
            .filter(col(other_col) > 0)
        )
        tiled = with_counts.withColumn(own_col, pmod(xxhash64(*rows.columns), own_col))
        return tiled.withColumn(
            other_col, explode(sequence(lit(0), col(other_col) - 1))
        )

    return (
        add_tiles(left, "_left", "_right")
        .join(add_tiles(right, "_right", "_left"), [*keys, *counts])
        .drop(*counts)
    )


def top_k(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so a hot group sends only ``k`` rows per map task.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    rank = row_number().over(
        Window.partitionBy(*_normalize_keys(keys)).orderBy(*order_by)
    )
    ranked = rows.withColumn("place", rank).filter(col("place") <= k)
    return ranked.withColumn("place", col("place").cast("bigint"))


def salted_top_k(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Compute ``top_k``, scaling the partition count with the input size.

    For a large input, each group is first salted with as many values as there are tasks, keeping ``k`` rows per salt.
    """
    keys = _normalize_keys(keys)
    if needs_more_partitions(rows):
        salted = rows.withColumn("_slice", pmod(_hash_row(rows, keys), tasks_for(rows)))
        partial_top_k = top_k(
            repartition_if_large(salted, *keys, "_slice"),
            [*keys, "_slice"],
            order_by,
            k,
        )
        rows = repartition_if_large(partial_top_k.select(*rows.columns), *keys)
    return top_k(rows, keys, order_by, k)


def salted_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns``, scaling the partition count with the input size.

    A large input is first salted with a hash of the other columns and deduplicated within each salt.
    """
    if needs_more_partitions(rows):
        salted = rows.select(
            *columns,
            pmod(_hash_row(rows, list(columns)), tasks_for(rows)).alias("_slice"),
        )
        rows = repartition_if_large(
            repartition_if_large(salted, *salted.columns).distinct(), *columns
        )
    return rows.select(*columns).distinct()


def limit_per_group(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], k_col: str, max_k: int
) -> DataFrame:
    """Return the first k rows of each group, where k comes from column ``k_col`` and must not exceed ``max_k``."""
    if max_k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = top_k(rows, key, order_by, max_k)
    else:
        ranked = add_row_numbers(rows, order_by, "place", [key])
    return ranked.filter(col("place") <= col(k_col)).drop("place")


def find_hot_keys(rows: DataFrame, keys: Keys, count_col: str) -> DataFrame:
    """Return the most frequent keys and their exact row counts, with a broadcast hint.

    The result has at most ``MAX_HOT_KEYS`` rows. Any omitted key has at most ``HOT_KEY_ROWS`` rows or at
    most ``1 / MAX_HOT_KEYS`` of all rows, so it is safe to process in a single task.
    """
    keys = _normalize_keys(keys)
    counts = rows.groupBy(*keys).agg(F.count("*").alias(count_col))
    hot_keys = counts.filter(col(count_col) > HOT_KEY_ROWS).orderBy(
        desc(count_col), *keys
    )
    return broadcast(hot_keys.limit(MAX_HOT_KEYS))
