"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
target and source models. Adding Gumbel noise and taking the top-k scores samples without replacement, in proportion to
the likelihood ratios (Kool et al., 2019).

Log values are fixed-point integers (thousandths) and the noise is a hash of the id, so the sample is deterministic
regardless of row order or task retries. Each text is scanned once: its bucket indices are materialized and reused for
both the counts and the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    desc,
    floor,
    lit,
    ln,
    make_valid_utf8,
    sha2,
    substring,
    when,
)

from allotment.functions.numbering import add_row_numbers
from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.batches import (
    from_bytes,
    map_texts,
    slices,
    to_bytes,
    get_text_bytes,
)
from allotment.llm.corpus import (
    deduplicate_by_id,
    bloom_semi_join,
    text_or_empty,
    select_unique_texts,
)
from allotment.llm.ngram_buckets import DICTIONARY_BYTES, compute_ngram_crcs
from allotment.llm.steps import step

# Fixed-point scale: log values are multiplied by this and rounded down.
LOG_SCALE = 1_000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher for n-grams of 1 to ``longest`` words. An n-gram's bucket is its CRC-32 modulo ``buckets``."""

    buckets: int = 10_000
    longest: int = 3

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.longest < 1:
            raise ValueError(f"buckets and longest must be at least 1, got {self}")

    @property
    def _type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of(self, texts: DataFrame) -> DataFrame:
        """Map ``doc_id, text`` to ``doc_id, features``, the packed bucket indices of each text's n-grams."""

        def hash_ngrams(batch: pa.RecordBatch) -> Columns:
            crcs, counts = compute_ngram_crcs(get_text_bytes(batch), self.longest)
            packed = (crcs % self.buckets).astype(self._type).view(np.uint8)
            return {
                "doc_id": batch["doc_id"],
                "features": from_bytes(packed, counts * self._type.itemsize),
            }

        return map_texts(
            texts, hash_ngrams, "doc_id BIGINT, features BINARY", DICTIONARY_BYTES
        )

    def _unpacked(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in slices(batches, column="features"):
            content, lengths = to_bytes(batch["features"].cast(pa.large_binary()))
            yield batch["doc_id"], content.view(
                self._type
            ), lengths // self._type.itemsize

    def count(self, features: DataFrame) -> list[int]:
        """Return the number of features in each bucket across all rows."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(self.buckets, np.int64)
            for _, bucket_ids, _ in self._unpacked(batches):
                counts += np.bincount(bucket_ids, minlength=self.buckets)
            yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

        partial_counts = map_partitions(
            features, count_partition, "bucket BIGINT, count BIGINT"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
        return [totals.get(bucket, 0) for bucket in range(self.buckets)]

    def weigh(self, features: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        """Return ``doc_id, n_features, weight``, where the weight is the sum of the features' log ratios."""

        def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for doc_ids, bucket_ids, counts in self._unpacked(batches):
                cumulative_weights = np.append(
                    0, np.cumsum(log_ratios.take(bucket_ids))
                )[np.cumsum(counts)]
                yield {
                    "doc_id": doc_ids,
                    "n_features": counts,
                    "weight": np.diff(cumulative_weights, prepend=0),
                }

        return map_partitions(
            features, sum_log_ratios, "doc_id BIGINT, n_features BIGINT, weight BIGINT"
        )


def compute_bucket_log_ratios(
    corpus_counts: list[int], target_counts: list[int]
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (t + 1) * corpus_total / ((s + 1) * target_total)
        for s, t in zip(corpus_counts, target_counts)
    )
    return np.array(
        [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    hex_digits = substring(
        sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256), 1, 8
    )
    uniform = (conv(hex_digits, 16, 10).cast("double") + 0.5) / 16.0**8
    return floor(-LOG_SCALE * ln(-ln(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Score each document against the ``text`` of ``target`` and return ``doc_id, n_features, weight, score, rank``.

    Documents with at least ``min_words`` words are eligible. The top ``share`` of them by score (rounded down) is
    sampled and ranked from 1, with ties broken by lowest id. All other documents have a null rank.

    Null or empty texts have no features and a weight of 0. Texts are never truncated. Documents with a null id are
    dropped, and duplicate ids keep the maximum text; ``target`` is not filtered or deduplicated. An empty target gives
    a uniform distribution over the buckets, and empty ``docs`` gives an empty result. Other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    features = step(ngrams.of(select_unique_texts(docs)))
    target_texts = target.select(
        lit(None).cast("bigint").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    log_ratios = compute_bucket_log_ratios(
        ngrams.count(features.rows), ngrams.count(ngrams.of(target_texts))
    )

    is_eligible = col("n_features") >= sum(
        max(min_words - offset, 0) for offset in range(ngrams.longest)
    )
    weighted = ngrams.weigh(features.rows, log_ratios)
    scored = step(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)),
        pool=count_if(is_eligible),
    )
    features.discard()

    sample_size = math.floor(Fraction(str(share)) * scored.metrics["pool"])
    ranked = add_row_numbers(
        scored.rows, [is_eligible.desc(), desc("score"), "doc_id"], "rank"
    )
    scored.discard()
    return ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))


def importance_resample(
    docs: DataFrame, target: DataFrame, **options: object
) -> DataFrame:
    """Return the documents sampled by ``rank_by_importance`` with these options, keeping their original columns."""
    sampled = rank_by_importance(docs, target, **options).filter(
        col("rank").isNotNull()
    )
    return bloom_semi_join(deduplicate_by_id(docs), step(sampled.select("doc_id")).rows)
