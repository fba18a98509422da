"""Platt scaling: calibrate a classifier's raw scores into probabilities (Platt, 1999)."""

import numpy as np

_RIDGE_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def fit_sigmoid(
    scores: np.ndarray, n_positive: np.ndarray, n_negative: np.ndarray
) -> tuple[float, float]:
    """Fit ``sigmoid(slope * score + intercept)`` to label counts; return the slope and intercept.

    Targets are smoothed away from 0 and 1, so the fit stays finite if the classes are separable.
    """
    positives = n_positive.sum()
    negatives = n_negative.sum()
    targets = n_positive * (positives + 1) / (positives + 2) + n_negative / (
        negatives + 2
    )
    counts = n_positive + n_negative
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            counts @ np.logaddexp(0, margins)
            - targets @ margins
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * probs - targets) + _RIDGE_PENALTY * weights
        hessian = (
            design.T * counts * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights) and np.abs(step).max() > 1e-8:
            step = step / 2
        weights = weights - step
    return float(weights[0]), float(weights[1])
