"""Predefined queries that run the text operators on a folder of ``documents``, ``labels``, ``benchmark`` and ``pages``.

The ``*_SQL`` constants are DuckDB reference queries for the output columns that do not depend on the algorithm used.
The tests validate the Spark results against them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from allotment.llm.decontamination import flag_contamination
from allotment.llm.html_text import extract_main_text
from allotment.llm.importance import rank_by_importance
from allotment.llm.jaccard_join import cluster_near_duplicates
from allotment.llm.lm_scoring import score_documents
from allotment.llm.mixing import mix_sources
from allotment.llm.pii import redact_personal_data
from allotment.llm.pii_candidates import EXTRA_PII_KINDS, PII_KINDS
from allotment.llm.quality import evaluate_quality
from allotment.llm.quality_classifier import classify_quality
from allotment.llm.substring_dedup import remove_repeated_passages
from allotment.llm.token_counts import Vocabulary, count_tokens
from allotment.llm.token_files import read_token_files, write_token_files
from allotment.sources.scratch import scratch_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# Tokenizer files in the directory set by the TOKENIZER_DIR environment variable, and the end-of-document token id.
WORD_PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"
END_ID = 2

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under context-mixing and unigram models trained on 90% of the corpus."""
    return score_documents(read(spark, folder))


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
  SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
         translate(unnest({_WORDS} || ['']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
  FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contamination(read(spark, folder), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(read(spark, folder))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
  SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
  FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
), windows AS (
  SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
  FROM words
), judged AS (
  SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM windows
), covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its group's thresholds."""
    return evaluate_quality(read(spark, folder))


BASE_QUALITY_SQL = rf"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS w,
         [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), repeated AS (
  SELECT doc_id, place FROM split, range(1, len(w) - 3) AS starts(place)
  QUALIFY count(*) OVER (PARTITION BY doc_id, w[place:place + 4]) > 1
), covered AS (SELECT doc_id, count(DISTINCT place + skip) AS n FROM repeated, range(5) AS skips(skip) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a data mixture the size of the corpus."""
    return mix_sources(read(spark, folder), SOURCE_WEIGHTS).usage()


def encode_and_verify(docs_df: DataFrame, path: str) -> DataFrame:
    """Write token files to the new folder ``path`` and read them back as ``doc_id, start, n_tokens, ids_crc32``."""
    write_token_files(docs_df, path, get_tokenizer_path(BYTE_PAIRS), END_ID)
    decoded_df = read_token_files(docs_df.sparkSession, path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset in the compressed token files and the checksum of its decoded token ids."""
    return encode_and_verify(read(spark, folder), scratch_path(spark, "tokens"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of edges in the similarity graph."""
    return cluster_near_duplicates(read(spark, folder))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedily matched word-piece tokens in each document."""
    return count_tokens(
        read(spark, folder), Vocabulary.load(get_tokenizer_path(WORD_PIECES))
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column, kinds: tuple[str, ...] = PII_KINDS) -> Column:
    spans_by_kind = concat(*(_filter_spans_by_kind(spans, kind) for kind in kinds))
    entries = transform(
        spans_by_kind,
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return array_join(entries, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the strict-format matches."""
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return redact_personal_data(read(spark, folder)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(strict_spans, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        _format_spans(col("spans"), EXTRA_PII_KINDS).alias("further_spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels is held out from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores_df = classify_quality(
        read(spark, folder), read(spark, folder, "labels").filter(~is_held_out)
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    return rank_by_importance(read(spark, folder), read(spark, folder, "benchmark"))


BENCHMARK_LIKE_SAMPLE_SQL = r"""
WITH split AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
         regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), features AS (
  SELECT doc_id,
         crc32(unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)])) % 10000 AS bucket
  FROM split, range(1, 4) AS sizes(n)
), gains AS (
  SELECT bucket, count(doc_id)::DOUBLE AS s, count(*) - s AS t,
         floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
  FROM features GROUP BY bucket
), sums AS (SELECT doc_id, count(*) AS n, sum(gain) AS total FROM features JOIN gains USING (bucket) GROUP BY doc_id
), scored AS (
  SELECT doc_id, len(w) >= 20 AS in_pool, coalesce(n, 0) AS n_features, coalesce(total, 0)::BIGINT AS weight,
         ('0x' || sha256('42:' || doc_id)[:8])::BIGINT::DOUBLE AS h,
         weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
  FROM split LEFT JOIN sums USING (doc_id) WHERE doc_id IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (ORDER BY in_pool DESC, score DESC, doc_id) AS place,
         5 * sum(in_pool::INT) OVER () // 100 AS drawn
  FROM scored)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= drawn THEN place END AS rank FROM placed
"""
