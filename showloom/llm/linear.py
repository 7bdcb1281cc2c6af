"""Logistic regression on sparse features, for models that are fitted on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_columns(self, dense: np.ndarray) -> "Sparse":
        """Return a new matrix with the columns of `dense` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        entries = zip(self[:3], (rows, columns + self.shape[1], dense.ravel()))
        return Sparse(
            *map(np.concatenate, entries),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


class LogisticModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, features: Sparse) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.bias)


def fit_logistic(
    features: Sparse, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit a model by minimising the weighted log loss plus the L2 term `penalty / 2 * ||weights||^2`.

    A pseudo-observation with no features and label 0 keeps the bias finite when all labels are 1. If there are no
    positive labels, including for empty input, the model predicts probability 0.
    """
    if not (labels * sample_weights).any():
        return LogisticModel(np.zeros(features.shape[1]), -np.inf)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.times(weights) + bias
        errors = sample_weights * (_sigmoid(logits) - labels)
        loss = sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + np.logaddexp(0, bias)
        gradient = np.append(
            features.transposed_times(errors) + penalty * weights,
            errors.sum() + _sigmoid(bias),
        )
        return loss + penalty / 2 * weights @ weights, gradient

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return LogisticModel(solution[:-1], solution[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(max_iterations):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (expected_decrease := gradient @ direction) > 1e-7 * (1 + loss):
            new_loss, new_gradient = objective(params - direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        history.append((-direction, new_gradient - gradient))
        params = params - direction
        loss = new_loss
        gradient = new_gradient
    return params
