"""A small gradient-boosted classifier that is fitted on a bounded sample and then applied as a SQL expression.

Trees take Newton steps on the logistic loss (Friedman, "Greedy Function Approximation", 2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_RIDGE, _MIN_GAIN = 1.0, 0.5


class _SplitNode(NamedTuple):
    """A tree split: rows with a feature value <= ``bound`` go to ``low``. Each child is a split or a leaf value."""

    feature: int
    bound: int
    low: _SplitNode | float
    high: _SplitNode | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _build_tree(
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> _SplitNode | float:
    residual_sum = residual.sum()
    hessian_sum = hessian.sum() + _RIDGE
    best_score = residual_sum**2 / hessian_sum + _MIN_GAIN
    best_split = None
    for feature in range(rows.shape[1] if depth else 0):
        values, bins = np.unique(rows[:, feature], return_inverse=True)
        left_residual = np.bincount(bins, residual).cumsum()
        left_hessian = np.bincount(bins, hessian).cumsum()
        scores = left_residual**2 / (left_hessian + _RIDGE) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(values[scores.argmax()]))
    if best_split is None:
        return float(learning_rate * residual_sum / hessian_sum)
    is_left = rows[:, best_split[0]] <= best_split[1]
    left, right = (
        _build_tree(rows[mask], residual[mask], hessian[mask], depth - 1, learning_rate)
        for mask in (is_left, ~is_left)
    )
    return _SplitNode(*best_split, left, right)


def _predict_tree(tree: _SplitNode | float, rows: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, _SplitNode):
        return tree
    return np.where(
        rows[:, tree.feature] <= tree.bound,
        _predict_tree(tree.low, rows),
        _predict_tree(tree.high, rows),
    )


def _tree_to_sql(tree: _SplitNode | float, feature_cols: Sequence[str]) -> str:
    if not isinstance(tree, _SplitNode):
        return f"{tree!r}D"
    return f"IF({feature_cols[tree.feature]} <= {tree.bound}, {_tree_to_sql(tree.low, feature_cols)}, {_tree_to_sql(tree.high, feature_cols)})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[_SplitNode | float, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the model on an integer feature matrix with one binary (0 or 1) label per row."""
        trees, margins = [], np.zeros(len(rows))
        for _ in range(n_trees):
            predicted = sigmoid(margins)
            trees.append(
                _build_tree(
                    rows,
                    labels - predicted,
                    predicted * (1 - predicted),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], rows)
        return cls(tuple(trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, rows) for tree in self.trees), np.zeros(len(rows))
        )

    def as_sql(self, feature_cols: Sequence[str]) -> str:
        """Return a SQL expression that computes the margin from the given feature columns."""
        return " + ".join(_tree_to_sql(tree, feature_cols) for tree in self.trees)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (predicted * (1 - predicted)) @ design + _RIDGE * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _RIDGE * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold on held-out rows, breaking ties by distance to the Bayes-optimal threshold."""
    bayes_threshold = 1 / (1 + false_negative_cost)

    def cost(threshold: float) -> tuple[float, float]:
        is_positive = probabilities >= threshold
        return false_negative_cost * labels[~is_positive].sum() + (
            1 - labels[is_positive]
        ).sum(), abs(threshold - bayes_threshold)

    return float(min([bayes_threshold, *np.linspace(0.1, 0.9, 17)], key=cost))
