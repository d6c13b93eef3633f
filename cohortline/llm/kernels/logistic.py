"""L2-regularised logistic regression on sparse features, fitted with L-BFGS."""

from __future__ import annotations

from collections import deque

import numpy as np

from cohortline.llm.kernels.arrays import RaggedArray

# A weak prior of a 10% positive rate keeps the intercept finite if one label never occurs.
_PRIOR_INTERCEPT = -np.log(9)
_INTERCEPT_PENALTY = 0.1
_MOST_STEPS = 200
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-6
_CHUNK_ROWS = 1024


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the regularised log loss and return the feature weights, then the intercept."""
    prior = np.append(np.zeros(num_features), _PRIOR_INTERCEPT)
    penalties = np.append(np.full(num_features, l2_penalty), _INTERCEPT_PENALTY)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = penalties * (weights - prior)
        loss = gradient @ (weights - prior) / 2
        for start in range(0, len(labels), _CHUNK_ROWS):
            chunk_labels = labels[start : start + _CHUNK_ROWS]
            bounds = features.bounds[start : start + _CHUNK_ROWS + 1]
            columns, chunk_values = (
                array[bounds[0] : bounds[-1]] for array in (features.values, values)
            )
            rows = RaggedArray(columns, bounds).owners
            logits = (
                np.bincount(rows, chunk_values * weights[columns], len(chunk_labels))
                + weights[-1]
            )
            errors = sigmoid(logits) - chunk_labels
            loss += np.sum(np.logaddexp(0, logits) - chunk_labels * logits)
            gradient += np.append(
                np.bincount(columns, chunk_values * errors[rows], num_features),
                errors.sum(),
            )
        return loss, gradient

    weights = prior
    loss, gradient = loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MOST_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, improvement = weights + step, loss - trial[0]
        loss, gradient = trial
        if improvement <= _TOLERANCE * loss:
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
