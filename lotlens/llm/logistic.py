"""Logistic regression on a design matrix of bounded size."""

import numpy as np

_MAX_STEPS = 50
_MAX_SWEEPS = 100
_CONVERGENCE_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_coefs: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Minimise a quadratic approximation around ``initial_coefs`` plus the L1 penalty by coordinate descent."""
    coefs = initial_coefs.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        previous_coefs = coefs.copy()
        for i in range(len(coefs)):
            rho = hessian[i, i] * coefs[i] - gradient[i]
            delta = (
                np.sign(rho) * max(abs(rho) - lasso[i], 0) / hessian[i, i] - coefs[i]
            )
            if delta:
                coefs[i] += delta
                gradient += delta * hessian[i]
        if np.abs(coefs - previous_coefs).max() < _CONVERGENCE_TOLERANCE:
            break
    return coefs


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 1e-6,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus L1 and L2 penalties on the weights.

    Each row represents ``counts`` observations, of which the fraction ``targets`` is positive. The method
    follows Friedman, Hastie and Tibshirani (2010): Newton steps, each solved by coordinate descent.
    """
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = counts / counts.sum()
    is_penalised = np.arange(design.shape[1]) > 0
    l1 = lasso * is_penalised
    l2 = np.where(is_penalised, ridge, 1e-6)

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l1 @ np.abs(coefs)
            + l2 @ coefs**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ coefs)
        hessian = (
            design.T * (sample_weights * predicted * (1 - predicted))
        ) @ design + np.diag(l2)
        step = (
            _coordinate_descent(
                hessian,
                design.T @ (sample_weights * (predicted - targets)) + l2 * coefs,
                coefs,
                l1,
            )
            - coefs
        )
        while (
            loss(coefs + step) > loss(coefs)
            and np.abs(step).max() >= _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        improvement, coefs = loss(coefs) - loss(coefs + step), coefs + step
        if improvement < _CONVERGENCE_TOLERANCE**2:
            break
    return float(coefs[0]), coefs[1:]
