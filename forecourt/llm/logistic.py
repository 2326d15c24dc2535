"""Logistic regression on a bounded, in-memory sample collected by the caller."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    signed_features: np.ndarray, l2_penalty: float, prior: np.ndarray | None = None
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with backtracking line search.

    Returns the weights w that minimize ``mean(log(1 + exp(-signed_features @ w))) + l2_penalty / 2 * |w - prior|^2``.
    Each row of ``signed_features`` is one example's feature vector, negated for negative examples. Empty input
    returns ``prior``, which defaults to zeros.
    """
    prior = np.zeros(signed_features.shape[1]) if prior is None else prior
    if not len(signed_features):
        return prior

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(signed_features @ weights)).mean()
            + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    while True:
        error_prob = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = l2_penalty * (weights - prior) - error_prob @ signed_features / len(
            signed_features
        )
        hessian = (
            signed_features.T * (error_prob * (1 - error_prob))
        ) @ signed_features / len(signed_features) + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        if gradient @ step < 1e-10:
            return weights
        weights = weights - step
