"""Adam and L-BFGS optimisers for the small models trained in this package."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable

import numpy as np


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.steps = weights, 0
        # Decayed sums of gradients and squared gradients: 10x and 100x the usual first and second moment estimates.
        self.total, self.squares, self._spare = np.zeros(
            (3, len(weights)), weights.dtype
        )

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # Add an epsilon so the sums for zero-gradient weights do not decay into subnormal floats, which are slow.
        buffer = np.add(gradient, 1e-15, out=self._spare)
        self.total *= 0.9
        self.total += buffer
        self.squares *= 0.99
        self.squares += np.square(buffer, out=buffer)
        np.sqrt(self.squares, out=buffer)
        buffer += 1e-5
        np.divide(self.total, buffer, out=buffer)
        buffer *= (
            learning_rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        )
        self.weights -= buffer


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980) and return the best parameters found. ``objective`` returns ``(loss, gradient)``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (
            not (trial := objective(params + step))[0]
            <= loss + 1e-4 * (gradient @ step)
            and step.any()
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-9 * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
