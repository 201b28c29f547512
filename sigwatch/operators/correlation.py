"""Pearson correlations between columns and between satellites.

Each task computes partial co-moments with matrix operations, and Spark merges the partial aggregates. This avoids
a self-join to pair up rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.numbers import is_finite
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import checkpoint, materialize

CO_MOMENTS_SCHEMA = (
    "n bigint, mean_a double, mean_b double, m2_a double, m2_b double, m2_ab double"
)
CELLS_PER_TASK = 20_000_000


def compute_column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each column pair (``feature_a < feature_b``) over rows finite in all ``columns``."""
    names = np.array(sorted(columns))
    idx_a, idx_b = np.triu_indices(len(names), 1)

    def compute_co_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 0
        mean = np.zeros(len(names))
        m2 = np.zeros((len(names), len(names)))
        for batch in batches:
            values = batch.to_numpy()
            values = values[np.isfinite(values).all(axis=1)]
            if len(values):
                batch_mean, centred = _centre_columns(
                    values, np.ones(values.shape, dtype=bool)
                )
                delta = batch_mean - mean
                weight = len(values) / (n + len(values))
                m2 += centred.T @ centred + np.outer(delta, delta * n * weight)
                mean += delta * weight
                n += len(values)
        yield _co_moment_frame(
            n,
            mean[idx_a],
            mean[idx_b],
            m2[idx_a, idx_a],
            m2[idx_b, idx_b],
            m2[idx_a, idx_b],
        ).assign(feature_a=names[idx_a], feature_b=names[idx_b])

    # The all-NaN row is filtered out as non-finite, but ensures that every pair is emitted even for empty input.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double('nan')"] * len(names)
    )
    values_df = df.select(*names.tolist()).union(placeholder_df)
    partials_df = values_df.mapInPandas(
        compute_co_moments, f"{CO_MOMENTS_SCHEMA}, feature_a string, feature_b string"
    )
    return merge_co_moments(partials_df, ["feature_a", "feature_b"]).withColumnRenamed(
        "n", "n_rows"
    )


def compute_satellite_correlations(
    timed_df: DataFrame, min_epochs: int = 10, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return the per-minute ``cn0`` correlation of satellite pairs that share at least ``min_epochs`` in the minute."""
    readings = materialize(
        timed_df.where(is_finite("cn0"))
        .groupBy("rx_time", "prn")
        .agg(
            *to_aliased_columns(
                cn0="min_by(cn0, row_id)", minute_no="floor(rx_time / 60)"
            )
        )
    )
    # Filter early: a satellite with fewer than min_epochs epochs cannot share enough with another.
    eligible_df = (
        readings.groupBy("minute_no", "prn").count().where(F.col("count") >= min_epochs)
    )
    # Hash each minute's epochs into enough slices to keep each epoch-by-satellite matrix within cells_per_task.
    minute_window = Window.partitionBy("minute_no")
    n_slices = F.ceil(
        F.sum("count").over(minute_window)
        / cells_per_task
        * F.count("prn").over(minute_window)
    )
    eligible_df = checkpoint(
        eligible_df.select("minute_no", "prn", n_slices.alias("n_slices"))
    )
    candidates_df = join_lookup(
        readings, eligible_df, ["minute_no", "prn"], "inner", spread_by="rx_time"
    )
    sliced_df = derive(
        candidates_df, slice_no="pmod(xxhash64(rx_time), n_slices)"
    ).drop("n_slices")
    partials_df = sliced_df.groupBy("minute_no", "slice_no").applyInPandas(
        _satellite_co_moments,
        f"{CO_MOMENTS_SCHEMA}, minute_no bigint, prn_a bigint, prn_b bigint",
    )
    pairs_df = merge_co_moments(partials_df, ["minute_no", "prn_a", "prn_b"]).where(
        F.col("n") >= min_epochs
    )
    return pairs_df.withColumnsRenamed(
        {"n": "n_epochs", "correlation": "cn0_correlation"}
    )


def merge_co_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial co-moments into each key's total ``n`` and ``correlation`` (null if either side is constant)."""
    pair_window = Window.partitionBy(*keys)
    # Subtract a reference mean from the partial means, so that a constant side has exactly zero variance.
    reference_means = {
        side: F.expr(f"max_by(mean_{side}, n)").over(pair_window) for side in "ab"
    }
    partials_df = partials_df.withColumns(
        {f"mean_{side}": F.col(f"mean_{side}") - reference_means[side] for side in "ab"}
    )

    def build_m2_expr(partial_m2: str, x: str, y: str) -> str:
        return f"sum({partial_m2} + n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"

    totals_df = partials_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n="sum(n)",
            spread_a=build_m2_expr("m2_a", "mean_a", "mean_a"),
            spread_b=build_m2_expr("m2_b", "mean_b", "mean_b"),
            shared=build_m2_expr("m2_ab", "mean_a", "mean_b"),
        )
    )
    clamped_correlation = (
        "greatest(-1d, least(1d, shared / sqrt(spread_a) / sqrt(spread_b)))"
    )
    correlations_df = derive(
        totals_df,
        correlation=f"if(spread_a > 0 AND spread_b > 0, {clamped_correlation}, NULL)",
    )
    return correlations_df.select(*keys, "n", "correlation")


def _satellite_co_moments(readings: pd.DataFrame) -> pd.DataFrame:
    """Compute each satellite pair's co-moments over its shared epochs within one slice of a minute."""
    epochs, epoch_index = np.unique(readings["rx_time"], return_inverse=True)
    prns, prn_index = np.unique(readings["prn"], return_inverse=True)
    cn0_matrix = np.full((len(epochs), len(prns)), np.nan)
    cn0_matrix[epoch_index, prn_index] = readings["cn0"]

    partials = []
    for idx_a, prn in enumerate(prns):
        observed_rows = cn0_matrix[~np.isnan(cn0_matrix[:, idx_a])]
        indices_b = (
            idx_a
            + 1
            + np.flatnonzero(~np.isnan(observed_rows[:, idx_a + 1 :]).all(axis=0))
        )
        cn0_b = observed_rows[:, indices_b]
        shared_mask = ~np.isnan(cn0_b)
        mean_a, centred_a = _centre_columns(
            np.broadcast_to(observed_rows[:, [idx_a]], cn0_b.shape), shared_mask
        )
        mean_b, centred_b = _centre_columns(cn0_b, shared_mask)
        sums = [
            (x * y).sum(axis=0)
            for x, y in (
                (centred_a, centred_a),
                (centred_b, centred_b),
                (centred_a, centred_b),
            )
        ]
        partials.append(
            (
                np.full(len(indices_b), prn),
                prns[indices_b],
                shared_mask.sum(axis=0),
                mean_a,
                mean_b,
                *sums,
            )
        )
    prn_a, prn_b, *co_moments = map(np.concatenate, zip(*partials))
    return _co_moment_frame(*co_moments).assign(
        minute_no=readings["minute_no"].iloc[0], prn_a=prn_a, prn_b=prn_b
    )


def _centre_columns(
    values: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means over ``valid_mask`` and the centred values, which are exactly 0 for a constant column."""
    reference = values[valid_mask.argmax(axis=0), np.arange(values.shape[1])]
    offsets = np.where(valid_mask, values - reference, 0.0)
    mean_offset = offsets.sum(axis=0) / valid_mask.sum(axis=0)
    return reference + mean_offset, np.where(valid_mask, offsets - mean_offset, 0.0)


def _co_moment_frame(n, mean_a, mean_b, m2_a, m2_b, m2_ab) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "n": n,
            "mean_a": mean_a,
            "mean_b": mean_b,
            "m2_a": m2_a,
            "m2_b": m2_b,
            "m2_ab": m2_ab,
        }
    )
