"""Logistic regression on sparse, non-negative features."""

from typing import NamedTuple, Self

import numpy as np

_ITERATIONS = 400
_REGULARISATION = 0.1


class SparseFeatures(NamedTuple):
    """A sparse matrix of ``n_rows`` rows in coordinate (COO) format: row, feature and value."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def of_features(self, selected: np.ndarray) -> Self:
        """Keep only the ``selected`` features, which must be sorted, and reindex them from 0."""
        mask = np.isin(self.features, selected, kind="table")
        new_indices = np.searchsorted(selected, self.features[mask])
        return type(self)(self.n_rows, self.rows[mask], new_indices, self.values[mask])

    def with_feature(self, feature: int, values: np.ndarray) -> Self:
        new_entries = np.arange(self.n_rows), np.full(self.n_rows, feature), values
        return type(self)(self.n_rows, *map(np.append, self[1:], new_entries))

    def probabilities(self, weights: np.ndarray, bias: float) -> np.ndarray:
        logits = (
            np.bincount(self.rows, self.values * weights[self.features], self.n_rows)
            + bias
        )
        return (1 + np.tanh(logits / 2)) / 2


class LinearModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, matrix: SparseFeatures, features: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Fit the model by accelerated proximal gradient descent, ignoring NaN labels.

        Weights are regularised and non-negative, so no word can cancel out another.
        """
        matrix = matrix.of_features(features)
        is_labelled = ~np.isnan(labels)
        _, rows, columns, values = matrix
        # Each step size is the inverse of a bound on the curvature, which prevents overshooting.
        row_sums = (np.bincount(rows, values, len(labels)) + 1) * is_labelled
        step_sizes = 1 / (
            np.bincount(columns, values * row_sums[rows], len(features)) / 4
            + _REGULARISATION
        )
        step_sizes = np.append(step_sizes, 4 / (row_sums.sum() + 1))

        prior_odds = (np.sum(labels == 1) + 0.5) / (np.sum(labels == 0) + 1)
        current = previous = np.append(np.zeros(len(features)), np.log(prior_odds))
        for iteration in range(_ITERATIONS):
            lookahead = current + iteration / (iteration + 3) * (current - previous)
            errors = np.where(
                is_labelled,
                matrix.probabilities(lookahead[:-1], lookahead[-1]) - labels,
                0,
            )
            penalties = _REGULARISATION * (lookahead[:-1] + 1)
            gradient = (
                np.bincount(columns, values * errors[rows], len(features)) + penalties
            )
            previous = current
            current = lookahead - step_sizes * np.append(gradient, errors.sum())
            current[:-1] = np.maximum(current[:-1], 0)
        return cls(features, current[:-1], current[-1])

    def predict(self, matrix: SparseFeatures) -> np.ndarray:
        return matrix.of_features(self.features).probabilities(self.weights, self.bias)
