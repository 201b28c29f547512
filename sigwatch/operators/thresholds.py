"""Evaluate scores (``p``) against binary labels (``spoofed``) at decision thresholds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.numbers import ratio_or_zero
from sigwatch.functions.scores import (
    FIXED_THRESHOLD,
    IS_VALID_PROBABILITY,
    OUTCOMES,
    ROW_LOG_LOSS,
    confusion_counts,
    is_flagged,
    weighted_f1,
)

# Candidate thresholds are k / 100 for k from 1 to NUM_CANDIDATES. The fallback is used when none has an F1 above 0.
NUM_CANDIDATES = 60
FALLBACK_THRESHOLD = 0.5


def apply_threshold(
    scores_df: DataFrame, threshold: float = FIXED_THRESHOLD
) -> DataFrame:
    """Set ``spoofed`` to the predicted label: 1 where the score is at or above the threshold."""
    return derive(scores_df, spoofed=f"int({is_flagged(threshold)})")


def evaluate_threshold(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = FIXED_THRESHOLD
) -> DataFrame:
    """Compute the confusion counts and weighted F1 per key at a single threshold."""
    counts_df = scores_df.groupBy(*keys).agg(
        *to_aliased_columns(**confusion_counts(is_flagged(threshold)))
    )
    return derive(counts_df, weighted_f1=weighted_f1())


def candidate_counts(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return one histogram per label, binning each score by the number of candidate thresholds it meets."""
    bins = (np.arange(1, NUM_CANDIDATES + 1) / 100).searchsorted(scores, side="right")
    return np.bincount(
        labels * (NUM_CANDIDATES + 1) + bins, minlength=2 * (NUM_CANDIDATES + 1)
    ).reshape(2, -1)


def sweep_thresholds(
    scores_df: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    """Compute the confusion counts and weighted F1 per key and candidate threshold.

    The scores are scanned once and binned by how many thresholds they meet; the rest runs on that small histogram.
    ``count_expr`` is the aggregate that counts scores. Override it when the rows are pre-aggregated.
    """
    # Flooring p * 100 would put scores such as 0.29 in the wrong bin, so compare against the nearest candidate.
    nearest = "rint(p * 100)"
    bin_expr = f"least(int(if(p >= {nearest} / 100, {nearest}, {nearest} - 1)), {NUM_CANDIDATES})"
    hist_df = (
        derive(scores_df, reached=bin_expr)
        .groupBy(*keys, "spoofed", "reached")
        .agg(*to_aliased_columns(n=count_expr))
    )
    counts_df = (
        hist_df.selectExpr("*", f"explode(sequence(1, {NUM_CANDIDATES})) AS k")
        .groupBy(*keys, "k")
        .agg(*to_aliased_columns(**confusion_counts("reached >= k", weight="n")))
    )
    return counts_df.selectExpr(
        *keys,
        "k",
        "k / 100d AS threshold",
        *OUTCOMES,
        f"{weighted_f1()} AS weighted_f1",
    )


def best_thresholds(
    scores_df: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    """Return each key's lowest threshold with the best weighted F1, its counts, and the F1 at the fixed threshold."""
    sort_key = f"struct(weighted_f1, weighted_f1 = 0 AND threshold = {FALLBACK_THRESHOLD}d, -k)"
    aggs = to_aliased_columns(
        best=f"max_by(struct(threshold, weighted_f1, {', '.join(OUTCOMES)}), {sort_key})",
        fixed_f1=f"max(if(threshold = {FIXED_THRESHOLD}d, weighted_f1, NULL))",
    )
    return (
        sweep_thresholds(scores_df, keys, count_expr)
        .groupBy(*keys)
        .agg(*aggs)
        .select(*keys, "best.*", "fixed_f1")
    )


def classification_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each row of confusion counts into one row per true class, with its precision, recall and F1."""
    per_class_df = counts_df.selectExpr(
        *keys,
        "stack(2, 0, tn, fp, tn, fn, 1, fn, tp, tp, fp) AS (true_class, n_predicted_0, n_predicted_1, hits, strays)",
    )
    support = "(n_predicted_0 + n_predicted_1)"
    return derive(
        per_class_df,
        class_precision=ratio_or_zero("hits", "hits + strays"),
        class_recall=ratio_or_zero("hits", support),
        class_f1=ratio_or_zero("2 * hits", f"{support} + hits + strays"),
    ).drop("hits", "strays")


def log_loss(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean log loss per key over valid probabilities, or null if the key has none."""
    return scores_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows=f"count_if({IS_VALID_PROBABILITY})",
            n_spoofed=f"count_if({IS_VALID_PROBABILITY} AND spoofed = 1)",
            log_loss=f"avg(if({IS_VALID_PROBABILITY}, {ROW_LOG_LOSS}, NULL))",
        )
    )
