"""Train a classifier on labelled documents to estimate the probability that a document is high quality.

Random Fourier features (Rahimi and Recht, 2007) map text statistics to vectors whose dot products approximate a
Gaussian kernel, so a linear model can learn any smooth decision boundary. Each partition computes partial normal
equations, Spark sums them, and solving one small system gives the ridge weights. Isotonic regression (Zadrozny and
Elkan, 2002) then calibrates ridge scores to probabilities. It is fitted on leave-one-out scores, which have a closed
form for ridge regression, so both fits can use every label without leakage into the calibration.

All labelled rows are used. Only the normal equations and a histogram are collected to the driver, both of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, posexplode, stddev_pop

from allotment.functions.tasks import Columns, map_partitions
from allotment.llm.batches import from_matrix, to_matrix
from allotment.llm.corpus import select_unique_texts
from allotment.llm.steps import step
from allotment.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

# Candidate ridge penalties for generalized cross-validation (Golub, Heath and Wahba, 1979).
RIDGE_PENALTIES = np.logspace(-4, 3, 15)

# Clip z-scores to this magnitude, since the kernel is uninformative far from the training data.
_MAX_Z_SCORE = 6.0

# Ridge scores target 0 and 1. Calibration uses bins of this width, and out-of-range scores go to the edge bins.
_BIN_WIDTH = 0.001
_SCORE_RANGE = (-0.5, 1.5)

# A partition's partial sums have the same size regardless of row count, so coalesce to about this many rows each.
_ROWS_PER_PARTIAL_SUM = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate ``1 + exp(-d^2 / (2 * bandwidth^2))`` at z-score distance ``d``."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_frequencies: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        exploded_df = train_df.select(posexplode("statistics"))
        means = np.zeros(len(STATISTIC_NAMES))
        stddevs = np.ones(len(STATISTIC_NAMES))
        for pos, mean, stddev in (
            exploded_df.groupBy("pos").agg(avg("col"), stddev_pop("col")).collect()
        ):
            means[pos], stddevs[pos] = mean, stddev if stddev > 1e-9 else 1
        return cls(
            means,
            stddevs,
            np.random.default_rng(seed).normal(
                0, 1 / bandwidth, (len(STATISTIC_NAMES), n_frequencies)
            ),
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, plus a constant intercept column."""
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        scale = angles.shape[1] ** -0.5
        return np.hstack(
            [scale * np.cos(angles), scale * np.sin(angles), np.ones((len(angles), 1))]
        )


def compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``[Z y]^T [Z y]`` for the features ``Z`` and labels ``y`` of all training examples."""
    size = features.width + 1
    schema = "line BIGINT, sums ARRAY<DOUBLE>"

    def get_nonzero_rows(sums: np.ndarray) -> Columns:
        row_indices = np.flatnonzero(sums.any(axis=1))
        return {"line": row_indices, "sums": from_matrix(sums[row_indices])}

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features(to_matrix(batch["statistics"])), batch["label"]]
            )
            sums += augmented.T @ augmented
        yield get_nonzero_rows(sums)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((size, size))
        for batch in batches:
            np.add.at(sums, batch["line"].to_numpy(), to_matrix(batch["sums"]))
        yield get_nonzero_rows(sums)

    partial_sums_df = map_partitions(
        train_df, compute_partial_sums, schema
    ).repartition("line")
    gram_matrix = np.zeros((size, size))
    for row_index, sums in map_partitions(
        partial_sums_df, merge_partial_sums, schema
    ).collect():
        gram_matrix[row_index] = sums
    return gram_matrix


class RidgeModel(NamedTuple):
    """Ridge ``weights`` and a ``whitening`` matrix. The squared norm of a whitened example is its leverage."""

    weights: np.ndarray
    whitening: np.ndarray
    penalty: float

    @classmethod
    def solve(cls, gram_matrix: np.ndarray, n_examples: int) -> RidgeModel:
        """Solve the system from ``compute_normal_equations``, choosing the penalty by generalized cross-validation."""
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
        projections = eigenvectors.T @ gram_matrix[:-1, -1]
        regularized = np.maximum(eigenvalues, 0) + RIDGE_PENALTIES[:, None]
        rss = gram_matrix[-1, -1] - (
            projections**2 * (regularized + RIDGE_PENALTIES[:, None]) / regularized**2
        ).sum(axis=1)
        residual_dof = np.maximum(
            n_examples - (eigenvalues / regularized).sum(axis=1), 1e-9
        )
        best = np.argmin(rss / residual_dof**2)
        return cls(
            eigenvectors @ (projections / regularized[best]),
            eigenvectors / np.sqrt(regularized[best]),
            RIDGE_PENALTIES[best],
        )

    def left_out_scores(
        self, feature_matrix: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the leave-one-out score of each training example."""
        leverage = ((feature_matrix @ self.whitening) ** 2).sum(axis=1)
        return (feature_matrix @ self.weights - leverage * labels) / (1 - leverage)


def fit_isotonic_knots(bins: np.ndarray) -> np.ndarray:
    """Run the pool adjacent violators algorithm on ``(count, score sum, label sum)`` bins sorted by score.

    Returns the mean score and mean label of each pool. Linear interpolation between these knots gives the centred
    isotonic regression of Oron and Flournoy (2017), which preserves the score ranking better than a step function.
    """
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array([pool[1:] / pool[0] for pool in pools])


def _calibrate(
    train_df: DataFrame, features: FourierFeatures, ridge: RidgeModel
) -> np.ndarray:
    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scores = ridge.left_out_scores(
                features(to_matrix(batch["statistics"])), batch["label"].to_numpy()
            )
            yield {"score": np.clip(scores, *_SCORE_RANGE), "label": batch["label"]}

    scored_df = map_partitions(
        train_df, score_leave_one_out, "score DOUBLE, label DOUBLE"
    )
    bins_df = scored_df.groupBy(floor(col("score") / _BIN_WIDTH)).agg(
        count("*"), F.sum("score"), F.sum("label")
    )
    histogram = sorted(bins_df.collect())
    return (
        fit_isotonic_knots(np.array(histogram)[:, 1:])
        if histogram
        else np.array([[0, 0.5]])
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. It holds a few kilobytes of arrays and can be pickled and applied to another corpus."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_frequencies: int = 256,
        bandwidth: float = 5.0,
        seed: int = 0,
    ) -> QualityModel:
        """Train on all ``statistics, label`` rows, with labels ranging from 0 (low quality) to 1 (high quality).

        Args:
            n_frequencies: the number of random frequencies. Kernel approximation error falls with its square root.
            bandwidth: the kernel bandwidth, in standard deviations of the statistics.
        """
        checkpoint = step(train_df.select("statistics", col("label").cast("double")))
        coalesced_df = checkpoint.rows.coalesce(
            max(math.ceil(checkpoint.count / _ROWS_PER_PARTIAL_SUM), 1)
        )
        features = FourierFeatures.fit(coalesced_df, n_frequencies, bandwidth, seed)
        ridge = RidgeModel.solve(
            compute_normal_equations(coalesced_df, features), checkpoint.count
        )
        knots = _calibrate(coalesced_df, features, ridge)
        checkpoint.discard()
        return cls(features, ridge.weights, knots)

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Score the output of ``compute_text_statistics``, returning ``doc_id, score, predicted, ridge_score``."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                raw_scores = (
                    self.features(to_matrix(batch["statistics"])) @ self.weights
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "score": np.interp(raw_scores, *self.knots.T).clip(0, 1),
                    "ridge_score": raw_scores,
                }

        scored_df = map_partitions(
            statistics,
            score_partition,
            "doc_id BIGINT, score DOUBLE, ridge_score DOUBLE",
        )
        return scored_df.select(
            "doc_id",
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            "ridge_score",
        )


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    **options: float,
) -> DataFrame:
    """Fit a ``QualityModel`` with the given options on the labelled documents, then score all documents.

    ``labels_df`` must contain ``doc_id`` and the column named by ``label_col``. The result has ``doc_id``; ``score``,
    the probability of label 1 given only the text; ``predicted``, which is 1 when ``score >= 0.5``; and the
    uncalibrated ``ridge_score``.

    Labels other than 0 and 1 (including nulls) and labels for unknown ids are ignored. Multiple labels for a document
    are averaged. With no labels every score is 0.5, and with a single class every score equals that label. Null text
    is scored as an empty string, and long texts are not truncated. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the maximum text. Empty input gives an empty result. Extra columns are ignored.
    """
    statistics = step(compute_text_statistics(select_unique_texts(docs_df))).rows
    valid_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    train_df = statistics.join(
        valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id"
    )
    return QualityModel.fit(train_df, **options).apply(statistics)
