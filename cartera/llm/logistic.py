"""Logistic regression for small classifiers trained on samples of bounded size."""

import numpy as np

_MAX_NEWTON_STEPS = 40
_MAX_CG_STEPS = 50
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    *,
    width: int,
    ridge: float,
) -> np.ndarray:
    """Fit ``width`` weights that minimize total log loss plus ``ridge / 2`` times their squared norm.

    Features are given as a sparse matrix in COO format, with duplicate entries summed. Newton steps
    are solved by conjugate gradient, so memory scales with the number of entries, not ``width**2``.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels))

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * errors[rows], width)

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * weights @ weights
        )

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros(width)
        residual = gradient
        direction = gradient
        for _ in range(_MAX_CG_STEPS):
            residual_norm_sq = residual @ residual
            if residual_norm_sq <= _TOLERANCE * (gradient @ gradient):
                break
            hessian_product = rmatvec(curvature * matvec(direction)) + ridge * direction
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        return step

    weights = np.zeros(width)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - labels) + ridge * weights
        if gradient @ gradient <= _TOLERANCE:
            break
        step, current_loss = solve_newton_step(
            gradient, probabilities * (1 - probabilities)
        ), compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
