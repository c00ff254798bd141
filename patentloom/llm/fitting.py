"""Shared training utilities for the small classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps a weight vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by content hash."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective, n_parameters: int, penalty: float, tolerance: float = 1e-3
) -> np.ndarray:
    """Return the weights that minimise a convex loss with L2 regularisation, using L-BFGS.

    The regularisation term is `penalty` / 2 times the sum of squared weights. Stops once the
    relative decrease in loss over the last five iterations falls below `tolerance`.
    """

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        data_loss, data_gradient = objective(weights)
        return (
            data_loss + penalty / 2 * weights @ weights,
            data_gradient + penalty * weights,
        )

    x = np.zeros(n_parameters)
    history = deque(maxlen=10)
    losses = deque([np.inf], maxlen=5)
    loss, gradient = evaluate(x)
    while (
        losses[0] - loss > tolerance * abs(loss)
        and np.abs(gradient).max(initial=0) > 1e-8
    ):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := evaluate(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        losses.append(loss)
        x, (loss, gradient) = x + step, trial
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
