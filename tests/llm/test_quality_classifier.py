"""Tests for the quality classifier: components against direct calculations, and end to end on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from allotment.llm.quality_classifier import (
    FourierFeatures,
    RidgeModel,
    classify_quality,
    fit_isotonic_knots,
    compute_normal_equations,
)
from allotment.llm.text_statistics import STATISTIC_NAMES, compute_statistics_matrix
from tests.compare import run_concurrently, collect_sorted_tuples
from tests.inputs import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_edge_case_df,
    make_docs,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_fourier_features(
    n_frequencies: int, bandwidth: float = 5.0
) -> FourierFeatures:
    frequencies = np.random.default_rng(0).normal(
        0, 1 / bandwidth, (len(STATISTIC_NAMES), n_frequencies)
    )
    return FourierFeatures(
        np.zeros(len(STATISTIC_NAMES)), np.ones(len(STATISTIC_NAMES)), frequencies
    )


def make_labeled_examples(count: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.random.default_rng(1).normal(size=(count, len(STATISTIC_NAMES)))
    return points, (points[:, 0] > points[:, 1]).astype(float)


def test_text_statistics_match_hand_computed_values():
    text = b"Go on now.\n\n go # 42 \ngo # 42"
    entropy = -sum(n / 29 * math.log2(n / 29) for n in Counter(text).values())
    byte_stats = [1 / 29, 4 / 29, 1 / 29, 2 / 29, 11 / 29, entropy]
    word_stats = [
        math.log(10),
        math.log(3),
        math.sqrt(6 / 9) / 2,
        8 / 9,
        6 / 9,
        2 / 9,
        1 / 9,
    ]
    _, empty_stats, actual = compute_statistics_matrix([b"go # 42 go #", b"", text])
    assert actual == pytest.approx(
        [*byte_stats, *word_stats, math.log(4), 1 / 3, 1 / 3]
    )
    assert not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points, _ = make_labeled_examples(30)
    features = make_fourier_features(20_000)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 5.0**2))
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.03


def test_normal_equations_are_summed_across_partitions(spark):
    (points, labels), feature_map = make_labeled_examples(200), make_fourier_features(8)
    df = frame(
        spark,
        list(zip(points.tolist(), labels.tolist())),
        "statistics ARRAY<DOUBLE>, label DOUBLE",
    )
    augmented = np.column_stack([feature_map(points), labels])
    assert compute_normal_equations(df.repartition(5), feature_map) == pytest.approx(
        augmented.T @ augmented
    )


def test_leave_one_out_scores_match_explicit_refits():
    points, labels = make_labeled_examples(60)
    features = make_fourier_features(8)(points)
    augmented = np.column_stack([features, labels])
    ridge = RidgeModel.solve(augmented.T @ augmented, len(features))

    def refit_and_score(n: int) -> float:
        x_train = np.delete(features, n, axis=0)
        y_train = np.delete(labels, n)
        return features[n] @ np.linalg.solve(
            x_train.T @ x_train + ridge.penalty * np.eye(features.shape[1]),
            x_train.T @ y_train,
        )

    assert ridge.left_out_scores(features, labels) == pytest.approx(
        [refit_and_score(n) for n in range(len(features))]
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=25))
def test_isotonic_knots_match_max_min_formula(labels):
    count = len(labels)
    expected = [
        max(
            min(np.mean(labels[a : b + 1]) for b in range(n, count))
            for a in range(n + 1)
        )
        for n in range(count)
    ]
    knots = fit_isotonic_knots(
        np.column_stack([np.ones(count), np.arange(count), labels])
    )
    assert knots[:, 1] == pytest.approx([expected[int(pos)] for pos in knots[:, 0]])


def test_learns_nonlinear_boundary_and_is_calibrated_on_held_out_labels(spark):
    # Only medium-length texts are positive, so the classes are not linearly separable; 10% of the labels are flipped.
    generator = TextGenerator(11)
    sizes = [
        generator.random.choice([15, 70, 300]) + generator.random.randrange(10)
        for _ in range(2_400)
    ]
    docs = make_docs(
        [*map(generator.text, sizes), *EDGE_CASE_TEXTS, generator.text(500_000)]
    )
    labels = [
        (doc.doc_id, int((70 <= size < 300) != (generator.random.random() < 0.1)))
        for doc, size in zip(docs, sizes)
    ]
    train_labels = [
        *labels[:1_600],
        labels[0],
        (labels[1][0], None),
        (None, 1),
        (10**9, 0),
        (labels[-1][0], 7),
    ]

    rows = collect_sorted_tuples(
        classify_quality(
            make_edge_case_df(spark, docs), frame(spark, train_labels, LABELS_SCHEMA)
        )
    )
    assert [row[0] for row in rows] == sorted(doc.doc_id for doc in docs)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in rows
    )
    scores_by_id = {doc_id: score for doc_id, score, *_ in rows}
    scores, test_labels = np.array(
        [(scores_by_id[doc_id], label) for doc_id, label in labels[1_600:]]
    ).T
    assert np.mean((scores >= 0.5) == test_labels) > 0.87
    for mask in (scores >= 0.5, scores < 0.5):
        assert scores[mask].mean() == pytest.approx(test_labels[mask].mean(), abs=0.05)


def test_too_few_labels_produce_constant_score(spark):
    docs = make_docs(["one text", "another text", None])
    first_id = docs[0].doc_id
    second_id = docs[1].doc_id
    expected = {
        (): 0.5,
        ((first_id, 1),): 1.0,
        ((first_id, 0), (second_id, 0)): 0.0,
        ((first_id, 0), (first_id, 1)): 0.5,
    }

    def collect_scores(labels):
        return collect_sorted_tuples(
            classify_quality(
                make_edge_case_df(spark, docs),
                frame(spark, list(labels), LABELS_SCHEMA),
            ),
            "score",
        )

    for labels, future in run_concurrently(collect_scores, expected).items():
        assert future.result() == [(expected[labels],)] * 3
