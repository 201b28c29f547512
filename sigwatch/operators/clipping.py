"""Sigma clipping for an outlier-robust mean and standard deviation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import checkpoint, materialize

CLIP_SIGMAS = 3.0
# Keys with at most this many distinct values are clipped to convergence in a single task.
MAX_VALUES_PER_TASK = 2_000_000


def sigma_clip(
    df: DataFrame,
    key: str,
    value_expr: str,
    n_sigmas: float = CLIP_SIGMAS,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove values more than ``n_sigmas`` standard deviations from each key's mean and summarize the rest.

    Returns ``n_rows``, ``n_kept``, ``n_rounds`` (iterations that removed values), ``mean`` and ``std`` per key.
    The input is pre-aggregated into value counts. High-cardinality keys are clipped in distributed passes until they
    converge or fit in a single task.
    """

    def clip_group(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values("value")
        n_kept, n_rounds, mean, std = clip_values(
            counts_pdf["value"].to_numpy(), counts_pdf["n"].to_numpy(), n_sigmas
        )
        first_row = counts_pdf.iloc[:1]
        return first_row[[key]].assign(
            n_kept=n_kept, n_rounds=first_row["passes"] + n_rounds, mean=mean, std=std
        )

    schema = f"{key} {dict(df.dtypes)[key]}, n_kept bigint, n_rounds int, mean double, std double"
    counts_df = (
        df.selectExpr(key, f"{value_expr} AS value")
        .groupBy(key, "value")
        .agg(*to_aliased_columns(n="count(*)", passes="0"))
    )
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy(key).agg(*to_aliased_columns(n_rows="sum(n)"))
    results_df = None
    while True:
        aggregates = to_aliased_columns(size="count(*)", mean="sum(n * value) / sum(n)")
        large_groups_df = checkpoint(
            counts_df.groupBy(key)
            .agg(*aggregates)
            .where(f"size > {max_values_per_task}")
            .drop("size")
        )
        with_mean_df = join_lookup(counts_df, large_groups_df, [key], spread_by="value")
        local_results_df = (
            with_mean_df.where("mean IS NULL")
            .groupBy(key)
            .applyInPandas(clip_group, schema)
        )
        results_df = (
            local_results_df
            if results_df is None
            else results_df.unionByName(local_results_df)
        )
        if large_groups_df.isEmpty():
            return totals_df.join(results_df, key)

        bounds_df = _compute_clip_bounds(
            with_mean_df.where("mean IS NOT NULL"), key, n_sigmas
        )
        results_df = checkpoint(
            results_df.unionByName(bounds_df.where("is_stable").drop("is_stable"))
        )
        unconverged_df = join_lookup(
            counts_df,
            bounds_df.where("NOT is_stable"),
            [key],
            "inner",
            spread_by="value",
        )
        inliers_df = unconverged_df.where(f"abs(value - mean) <= {n_sigmas}d * std")
        counts_df = materialize(
            inliers_df.selectExpr(key, "value", "n", "passes + 1 AS passes")
        )


def clip_values(
    values: np.ndarray, counts: np.ndarray, n_sigmas: float
) -> tuple[int, int, float, float]:
    """Sigma-clip distinct values weighted by their counts and return ``(n_kept, n_rounds, mean, std)``."""
    n_rounds = 0
    while len(values) > 1:
        mean = np.average(values, weights=counts)
        std = np.sqrt(np.sum(counts * (values - mean) ** 2) / (counts.sum() - 1))
        is_outlier = np.abs(values - mean) > n_sigmas * std
        if not is_outlier.any():
            return int(counts.sum()), n_rounds, mean, std
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        n_rounds = n_rounds + 1
    return int(counts.sum()), n_rounds, values[0], 0.0


def _compute_clip_bounds(
    with_mean_df: DataFrame, key: str, n_sigmas: float
) -> DataFrame:
    stats_df = with_mean_df.groupBy(key, "mean").agg(
        *to_aliased_columns(
            n_kept="sum(n)",
            n_rounds="max(passes)",
            std="sqrt(sum(n * pow(value - mean, 2)) / (sum(n) - 1))",
            reach="max(abs(value - mean))",
        )
    )
    return checkpoint(
        derive(stats_df, is_stable=f"reach <= {n_sigmas}d * std").drop("reach")
    )
