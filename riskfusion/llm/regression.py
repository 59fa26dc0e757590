"""In-memory logistic regression for inputs of bounded size, such as pattern counts or a sample of examples."""

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float,
    prior_mean: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize logistic loss on ``targets`` in [0, 1], with L2 regularization towards ``prior_mean``."""
    prior_mean = np.zeros(features.shape[1]) if prior_mean is None else prior_mean

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + l2_penalty / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * (
            weights - prior_mean
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights
