"""Projected L-BFGS optimiser used to fit the text classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective,
    x0: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    steps: int = 200,
) -> np.ndarray:
    """Minimise an objective that returns its value and gradient, subject to `lower_bound`.

    Uses projected L-BFGS: coordinates whose bound is active are held fixed for that iteration.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        is_free = (x > lower_bound) | (gradient < 0)
        direction = -_lbfgs_direction(gradient * is_free, history) * is_free
        for step_size in 0.5 ** np.arange(30):
            trial_x = np.maximum(x + step_size * direction, lower_bound)
            trial_value, trial_gradient = objective(trial_x)
            if trial_value < value + 1e-4 * min(_dot(gradient, trial_x - x), 0):
                break
        else:
            return x
        if value - trial_value < 1e-7 * abs(value):
            return trial_x
        delta_x = trial_x - x
        delta_grad = (trial_gradient - gradient) * is_free
        if _dot(delta_x, delta_grad) > 1e-12:
            history.append((delta_x, delta_grad))
        x = trial_x
        value = trial_value
        gradient = trial_gradient
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.abs(gradient).max(), 1e-12)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(_dot(delta_x, direction) / _dot(delta_x, delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - _dot(delta_grad, direction) / _dot(delta_x, delta_grad)
        ) * delta_x
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS: its summation order depends on the thread count, so fits would vary by machine.
    return float((left * right).sum())
