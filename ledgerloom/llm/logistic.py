"""The logistic function, and logistic regression for a few dense or many hashed features."""

import numpy as np

_NEWTON_STEPS = 6
_ADAGRAD_STEPS = 100
_ADAGRAD_RATE = 0.5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of :func:`sigmoid`."""
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2: float = 0.01
) -> np.ndarray:
    """Fit weights with Newton's method. Targets are in [0, 1], and ``counts`` is the number of examples per row."""
    sample_weights = counts / max(counts.sum(), 1)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - targets)) + l2 * weights
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + l2 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def fit_hashed_logistic(
    buckets: np.ndarray,
    groups: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
    l2: float = 1.0,
) -> np.ndarray:
    """Fit one weight per hash bucket with AdaGrad, given each row's bucket indices.

    The log odds of a row's group act as a fixed offset. The weights model how a row deviates from its group, so
    they are 0 where all targets in the group are equal.
    """
    group_means = (
        np.bincount(groups, counts * targets)[groups]
        / np.bincount(groups, counts)[groups]
    )
    offsets = log_odds(np.clip(group_means, 1e-6, 1 - 1e-6))
    active_buckets, indices = np.unique(buckets, return_inverse=True)
    weights = np.zeros(len(active_buckets))
    squared_gradient_sums = np.ones(len(active_buckets))
    for _ in range(_ADAGRAD_STEPS):
        errors = counts * (sigmoid(offsets + weights[indices].sum(axis=1)) - targets)
        gradient = (
            np.bincount(indices.ravel(), np.repeat(errors, indices.shape[1]))
            + l2 * weights
        )
        squared_gradient_sums += np.square(gradient)
        weights -= _ADAGRAD_RATE * gradient / np.sqrt(squared_gradient_sums)
    return np.bincount(active_buckets, weights, n_buckets).astype(np.float32)
