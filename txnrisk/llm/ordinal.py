"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight vector ``w``: ``P(grade > k) = sigmoid(w.x - threshold[k])``, with
thresholds in ascending order.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnrisk.errors import TrainingDataError

_MAX_ITERATIONS = 50_000
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: grades in ascending order, the thresholds between them and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and each grade ``k`` except the highest."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def expected_grade(self, exceedance: np.ndarray) -> np.ndarray:
        """Return the expected grade given the exceedance probabilities."""
        return self.grades[0] + exceedance @ np.diff(self.grades)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the model by maximum likelihood with L1 regularisation of strength ``penalty``.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009). Thresholds are
    parameterised as the first threshold and the log of each gap, which keeps them ordered.
    """
    grades, levels = np.unique(labels, return_inverse=True)
    (n_rows, n_weights), n_thresholds = features.shape, len(grades) - 1
    if not n_thresholds:
        return OrdinalModel(grades, np.empty(0), np.zeros(n_weights))

    # Diagonal preconditioning: adjust each parameter's step size to the scale of its feature.
    mean_squares = np.bincount(features.columns, features.values**2, n_weights) / n_rows
    step_scale = np.concatenate(
        [1 / np.maximum(mean_squares, 1e-12), np.ones(n_thresholds)]
    )
    shrinkage = np.concatenate(
        [np.full(n_weights, penalty / n_rows), np.zeros(n_thresholds)]
    )
    cumulative_probs = np.bincount(levels).cumsum()[:-1] / n_rows
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    params = lookahead = np.concatenate(
        [np.zeros(n_weights), logits[:1], np.log(np.diff(logits))]
    )

    step, momentum_steps = 1.0, 0
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = _loss_and_gradient(lookahead, features, levels)
        updated = lookahead - step * step_scale * gradient
        candidate = np.sign(updated) * np.maximum(
            np.abs(updated) - step * step_scale * shrinkage, 0
        )
        delta = candidate - lookahead
        bound = loss + gradient @ delta + delta @ (delta / step_scale) / (2 * step)
        if not _loss_and_gradient(candidate, features, levels)[0] <= bound + 1e-15:
            step /= 2
        elif np.abs(delta / np.sqrt(step_scale)).max() < _TOLERANCE * step:
            return OrdinalModel(
                grades, _thresholds(candidate[n_weights:]), candidate[:n_weights]
            )
        else:
            momentum_steps = (
                0
                if (delta / step_scale) @ (candidate - params) < 0
                else momentum_steps + 1
            )
            params, lookahead = candidate, candidate + momentum_steps / (
                momentum_steps + 3
            ) * (candidate - params)
            step *= 1.1
    raise TrainingDataError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _loss_and_gradient(
    params: np.ndarray, features: SparseRows, levels: np.ndarray
) -> tuple[float, np.ndarray]:
    weights, spacing = np.split(params, [features.shape[1]])
    edges = np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])
    scores = features.times(weights)
    upper = edges[levels + 1] - scores
    lower = edges[levels] - scores
    gap = np.diff(edges)[levels]
    # Factor sigmoid(upper) - sigmoid(lower) into a product so its log is numerically stable.
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
    grad_upper = -_sigmoid(-upper) - 1 / np.expm1(gap)
    grad_lower = _sigmoid(lower) + 1 / np.expm1(gap)

    grad_edges = np.bincount(np.r_[levels + 1, levels], np.r_[grad_upper, grad_lower])
    grad_spacing = grad_edges[-2:0:-1].cumsum()[::-1] * np.concatenate(
        [[1], np.exp(spacing[1:])]
    )
    grad_weights = features.transposed().times(-grad_upper - grad_lower)
    return losses.mean(), np.concatenate([grad_weights, grad_spacing]) / len(levels)


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.concatenate([spacing[:1], np.exp(spacing[1:])]).cumsum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
