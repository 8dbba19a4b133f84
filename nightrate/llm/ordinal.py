"""Cumulative-link (proportional odds) regression on sparse features.

A single linear score, shared by all grades, is compared against ordered thresholds:
P(grade > k) = sigmoid(score - thresholds[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format, where row r starts at `offsets[r]`. Rows must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        terms = weights.astype(self.values.dtype, copy=False).take(self.columns)
        terms *= self.values
        return np.add.reduceat(terms, self.offsets[:-1]).astype(np.float64)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, with rows weighted by `row_weights`."""
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model: ascending grades, thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        ratings: np.ndarray,
        n_features: int,
        penalty: float,
        n_fits: int,
    ) -> Self:
        """Fit the model by maximising the penalised mean log-likelihood of the ratings.

        The first fit uses a ridge penalty. Each refit divides a weight's penalty by its previous
        magnitude, which approaches the lasso. This keeps the weight on a few predictive words
        instead of spreading it over the many words that happen to co-occur with them.
        """
        grades, labels = np.unique(ratings.astype(np.float64), return_inverse=True)
        weights = np.zeros(n_features, np.float32)
        if len(grades) == 1:
            return cls(grades, np.zeros(0), weights)
        cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
        logits = np.log(cdf / (1 - cdf))
        threshold_params = np.concatenate((logits[:1], np.log(np.diff(logits))))
        scale = np.ones(n_features, np.float32)
        for _ in range(n_fits):
            scaled = features._replace(
                values=features.values * scale.take(features.columns)
            )
            x0 = np.concatenate((np.sign(weights) * scale, threshold_params))
            params = minimise_lbfgs(
                build_penalised_loss(scaled, labels, n_features, penalty), x0
            )
            weights = (params[:n_features] * scale).astype(np.float32)
            threshold_params = params[n_features:]
            scale = np.sqrt(np.abs(weights))
        return cls(grades, _compute_thresholds(threshold_params), weights)

    def at_least(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each row and each grade k."""
        probs = _sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        return np.hstack((np.ones((len(probs), 1)), probs))

    def expected_grade(self, tail_probs: np.ndarray) -> np.ndarray:
        """Return each row's expected grade, given the probabilities from `at_least`."""
        return tail_probs @ np.diff(self.grades, prepend=0.0)


def build_penalised_loss(
    features: SparseRows, labels: np.ndarray, n_features: int, l2: float
) -> Objective:
    """Build an objective that returns the L2-penalised loss and its gradient.

    The parameter vector holds the weights, the first threshold and the log threshold gaps.
    """
    n_classes = labels.max() + 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        threshold_params = params[n_features:]
        bounds = np.concatenate(
            ([-np.inf], _compute_thresholds(threshold_params), [np.inf])
        )
        scores = features.times(weights)
        low = bounds[labels] - scores
        high = bounds[labels + 1] - scores
        # Factor sigmoid(high) - sigmoid(low) into three terms for numerical stability in the tails.
        gap_factor = np.maximum(-np.expm1(low - high), 1e-12)
        losses = np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
        grad_high = (1 - 1 / gap_factor - _sigmoid(-high)) / len(labels)
        grad_low = (1 / gap_factor - 1 + _sigmoid(low)) / len(labels)

        grad_weights = l2 * weights - features.column_sums(
            grad_high + grad_low, n_features
        )
        grad_thresholds = (
            np.bincount(labels, grad_high, n_classes)[:-1]
            + np.bincount(labels, grad_low, n_classes)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_threshold_params[1:] *= np.exp(threshold_params[1:])
        loss = losses.mean() + l2 / 2 * _dot(weights, weights)
        return loss, np.concatenate((grad_weights, grad_threshold_params))

    return objective


def minimise_lbfgs(
    objective: Objective, params: np.ndarray, max_steps: int = 30
) -> np.ndarray:
    """Minimise `objective` from the initial `params` using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / _dot(grad_diff, grad_diff)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step

        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
        else:
            return params
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-6 * loss:
            break
    return params


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute thresholds from the first threshold and log gaps, which guarantees their order."""
    return np.cumsum(
        np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, so it is single-threaded and sums in a fixed order."""
    return float(np.einsum("i,i", left, right))
