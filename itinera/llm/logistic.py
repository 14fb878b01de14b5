"""In-memory logistic regression for training data whose size is capped before it is collected."""

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 50
# Negligible regularisation, but enough to keep the intercept finite when all labels are the same.
_INTERCEPT_PENALTY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_STEPS):
        product = matvec(direction)
        prev_sq_norm = residual @ residual
        step_size = prev_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 1e-3 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / prev_sq_norm * direction
    return solution


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with damped Newton steps and return the coefficients and intercept.

    Targets may be probabilities. Empty input gives zero coefficients and a zero intercept.
    """
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1].astype(features.dtype) + params[-1]

    def transpose_matvec(row_values: np.ndarray) -> np.ndarray:
        return np.append(row_values.astype(features.dtype) @ features, row_values.sum())

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ params**2 / 2
        )

    def solve_newton_step(curvature: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        return _solve_conjugate_gradient(
            lambda v: transpose_matvec(curvature * compute_logits(v)) + penalties * v,
            gradient,
        )

    params = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        probs = sigmoid(compute_logits(params))
        gradient = (
            transpose_matvec(sample_weights * (probs - targets)) + penalties * params
        )
        if np.abs(gradient).max() < 1e-3:
            break
        step, current_loss = solve_newton_step(
            sample_weights * probs * (1 - probs), gradient
        ), compute_loss(params)
        trials = (params - step / 2**n_halvings for n_halvings in range(20))
        next_params = next(
            (trial for trial in trials if compute_loss(trial) < current_loss), None
        )
        if next_params is None:
            break
        params = next_params
    return params[:-1], float(params[-1])
