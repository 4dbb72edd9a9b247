"""Tests that words and phrases are shuffled between tasks in few rows and files without affecting counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from allotment.llm import lm_scoring, steps, unigram
from allotment.llm.answer_coding import encode_responses
from allotment.llm.phrase_exchange import ShuffleRoute
from tests.llm.test_answer_coding import flatten_phrases, packed


def test_sharded_vocabulary_has_exact_counts_without_one_row_per_word(
    spark, monkeypatch
):
    def spy_step(df, **metrics):
        materialized.append(table := steps.step(df, **metrics))
        return table

    materialized, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(unigram, "step", spy_step)
    monkeypatch.setattr(unigram, "MAX_COMMON_WORDS", 100)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 2_000)
    # Each text contains a common word, plus an equally frequent word that is too long to broadcast.
    words = {
        n: ["the", "long" * 10, *(f"é{k}" for k in rng.integers(0, 5_000, 150))]
        for n in range(40)
    }
    words |= {40: [], 41: ["the"], 42: ["\x00"]}
    df = spark.createDataFrame(
        [(n, " ".join(doc_words)) for n, doc_words in words.items()],
        "doc_id BIGINT, text STRING",
    )
    batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    scores = {row.doc_id: row for row in lm_scoring.score_documents(df).collect()}

    tokens = {n: [*doc_words, None] for n, doc_words in words.items()}
    counts = Counter(
        token
        for n, doc_tokens in tokens.items()
        if zlib.crc32(b"%d" % n) % 10
        for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert scores.keys() == tokens.keys()
    for n, doc_tokens in tokens.items():
        assert scores[n][2:5] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert scores[n].base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        )
    assert max(table.count for table in materialized) < len(counts) / 10
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_bytes


@pytest.mark.parametrize(
    "route", [ShuffleRoute(3, 1), ShuffleRoute(277, 1), ShuffleRoute(30, 2)]
)
def test_shards_per_task_are_balanced_and_bounded_within_wave(spark, route):
    wave_df = spark.range(route.waves - 1, route.shards, route.waves)
    assignments = (
        route.spread(wave_df.union(wave_df), "id")
        .select("id", spark_partition_id().alias("task"))
        .collect()
    )
    shards_per_task = Counter(row.task for row in set(assignments))
    assert shards_per_task.total() == wave_df.count()
    assert max(shards_per_task.values()) <= min(min(shards_per_task.values()) + 1, 6)


def test_payloads_are_not_recompressed(spark):
    table = steps.materialize_in_waves(
        spark.range(0, 4, 1, 1).withColumn("content", lit(b"packed")), col("id") % 2
    )
    columns = [
        pq.read_metadata(path).row_group(0).column(1)
        for path in table.rows.inputFiles()
    ]
    assert [(column.compression, column.has_dictionary_page) for column in columns] == [
        ("UNCOMPRESSED", False)
    ] * 2


def test_encodes_responses_from_arbitrary_phrase_offsets():
    phrases = [[1, 2, 3], [], [1, 2, 9, 9], [0, 0]]
    indices = [2, 0, 0, 1, 3, 2]
    (odds, lengths), requested = flatten_phrases(phrases), [phrases[i] for i in indices]
    starts = np.cumsum(lengths) - lengths
    assert encode_responses(
        odds, lengths[indices], np.array([4]), starts[indices]
    ) == packed([requested[:4], requested[4:]])
