"""Probability calibration for raw scores. Both methods fit on binned counts, using all rows with little memory."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS_PER_UNIT = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def binned_labels(
    df: DataFrame, score: Column, label: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the center, row count and positive count of each ``score`` bin, in ascending order.

    ``label`` must be 0 or 1. Bins widen away from zero, so a few thousand cover any realistic score range.
    """
    bins = df.groupBy(F.round(F.asinh(score) * _BINS_PER_UNIT)).agg(
        F.count("*"), F.sum(label)
    )
    bin_ids, n_rows, n_positive = (
        np.array(sorted(bins.collect()), np.float64).reshape(-1, 3).T
    )
    return np.sinh(bin_ids / _BINS_PER_UNIT), n_rows, n_positive


def fit_isotonic(
    scores: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression (pool adjacent violators) and return its knots. Empty input gives a constant 0.5."""
    if not len(scores):
        return np.zeros(1), np.full(1, 0.5)
    pools: list[tuple[int, float, float]] = []
    for total, positives in zip(n_rows, n_positive):
        n_bins = 1
        while pools and pools[-1][2] * total >= positives * pools[-1][1]:
            n_bins, total, positives = map(
                sum, zip(pools.pop(), (n_bins, total, positives))
            )
        pools.append((n_bins, total, positives))
    return scores, np.concatenate(
        [np.full(n_bins, positives / total) for n_bins, total, positives in pools]
    )


def fit_sigmoid(
    scores: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log-odds (Platt scaling).

    A weak prior regularizes toward the identity mapping, which stabilizes the fit on small or perfectly separable data.
    """
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    prior, reg_param = np.array([1.0, 0.0]), 0.5

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            n_rows @ np.logaddexp(0, logits)
            - n_positive @ logits
            + reg_param / 2 * np.sum((coefs - prior) ** 2)
        )

    coefs = prior
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (n_rows * probs - n_positive) + reg_param * (
            coefs - prior
        )
        hessian = (
            inputs.T * n_rows * probs * (1 - probs)
        ) @ inputs + reg_param * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - newton_step / 4**exponent for exponent in range(6)), key=loss
        )
    return float(coefs[0]), float(coefs[1])
