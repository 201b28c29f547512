"""Brute-force reference implementations that follow the mathematical definitions directly."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def weighted_f1(labels: Sequence[int], predictions: Sequence[bool]) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for label in (0, 1):
        actual = labels == label
        predicted = predictions == label
        if actual.any():
            total += (
                actual.sum()
                * 2
                * (actual & predicted).sum()
                / (actual.sum() + predicted.sum())
            )
    return total / len(labels)


def f1_from_counts(tn: int, fp: int, fn: int, tp: int) -> float:
    return weighted_f1(
        np.repeat([0, 0, 1, 1], [tn, fp, fn, tp]),
        np.repeat([0, 1, 0, 1], [tn, fp, fn, tp]),
    )


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        )
        / 2
    )


def isotonic_fit(n_rows: Sequence[int], n_spoofed: Sequence[int]) -> list[float]:
    """Fit an isotonic regression using the max-min formula over all ranges of points."""
    cum_rows = np.cumsum([0, *n_rows])
    cum_spoofed = np.cumsum([0, *n_spoofed])
    n_points = len(n_rows)
    return [
        max(
            (
                (cum_spoofed[i + 1 :] - cum_spoofed[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(n_points)
    ]
