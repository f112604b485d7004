"""Cumulative link model for ordinal regression (McCullagh, 1980): ``P(level > k) = sigmoid(score - thresholds[k])``."""

from __future__ import annotations

import numpy as np

from ridelake.llm.optimisers import minimise

_CALIBRATION_STEPS = 40


def exceedance(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level > k)`` for each score and each threshold index ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def loss_and_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its gradients with respect to scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])

    def sum_by_level(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(levels, values, len(thresholds) + 1)

    # A level's probability factorises as sigmoid(-z_upper) * sigmoid(-z_lower) * gap_factor.
    z_upper = scores - edges[levels + 1]
    z_lower = edges[levels] - scores
    gap_factor = -np.expm1(-np.diff(edges))
    loss = (
        np.logaddexp(0, z_upper).sum()
        + np.logaddexp(0, z_lower).sum()
        - sum_by_level(None) @ np.log(gap_factor)
    )
    d_upper = _sigmoid(z_upper)
    d_lower = _sigmoid(z_lower)
    d_gap = sum_by_level(None) * (1 / gap_factor - 1)
    return (
        loss,
        d_upper - d_lower,
        (sum_by_level(d_lower) + d_gap)[1:] - (sum_by_level(d_upper) + d_gap)[:-1],
    )


def calibrate(
    scores: np.ndarray, levels: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a score scale and ordered thresholds by maximum likelihood, with an L1 penalty on the scale.

    Every level up to the highest must be present. The scale and the gaps between thresholds are parameterised as
    squares to keep them non-negative.
    """

    def unpack(params: np.ndarray) -> tuple[float, np.ndarray]:
        return params[0] ** 2, np.cumsum([params[1], *params[2:] ** 2])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scale, thresholds = unpack(params)
        loss, d_scores, d_thresholds = loss_and_gradients(
            scale * scores, levels, thresholds
        )
        gradient = np.array(
            [
                (d_scores * scores).sum() + l1_penalty,
                *np.cumsum(d_thresholds[::-1])[::-1],
            ]
        )
        return loss + l1_penalty * scale, gradient * np.where(
            np.arange(len(params)) == 1, 1, 2 * params
        )

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(cdf / (1 - cdf))
    return unpack(
        minimise(
            objective,
            np.array([1, log_odds[0], *np.sqrt(np.diff(log_odds))]),
            _CALIBRATION_STEPS,
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
