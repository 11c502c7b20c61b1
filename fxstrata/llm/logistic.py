"""In-memory logistic regression for datasets that are guaranteed to be small."""

import numpy as np

_MAX_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss plus `ridge / 2` times their squared L2 norm.

    `targets` may be probabilities. Uses Newton's method with a backtracking line search.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0.0, logits) - targets * logits)
        return log_loss + ridge / 2 * coefficients @ coefficients

    coef = np.zeros(features.shape[1]) if start is None else start
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ coef)
        current_loss = compute_loss(coef)
        gradient = features.T @ (weights * (probabilities - targets)) + ridge * coef
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(coef)), gradient)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return coef
        while compute_loss(coef - step) > current_loss:
            step /= 2
        coef = coef - step
    raise ArithmeticError("logistic regression did not converge")
