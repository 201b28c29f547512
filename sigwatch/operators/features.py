"""The 19 signal-consistency features used to train the detector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import (
    derive,
    to_aliased_columns,
    quoted,
    get_unique_column_name,
)
from sigwatch.functions.moments import precise_mean
from sigwatch.functions.numbers import is_finite, zero_if_missing
from sigwatch.functions.signal import (
    ROW_FEATURES,
    STEP_FEATURES,
    STEP_MEASUREMENTS,
    zscore,
)
from sigwatch.operators.cleaning import clean, fill_missing
from sigwatch.operators.lookup import fits_broadcast, join_lookup
from sigwatch.operators.series import Series
from sigwatch.schema import (
    BASELINE_MEASUREMENTS,
    DERIVED_FEATURES,
    SATELLITE_STATISTICS,
)
from sigwatch.sources.scratch import checkpoint, materialize

# Feature tables fill a null PRN with 0. Valid rows have signal power, so only null-PRN rows have a mean C/N0 of 0.
HAS_NO_SATELLITE = "(cn0_prn_mean = 0)"


def engineer(raw_df: DataFrame) -> DataFrame:
    """Build the feature table from a raw log: keep valid rows, append the features and fill missing values."""
    return fill_missing(add_features(materialize(clean(raw_df, together=True))))


def add_features(
    df: DataFrame, keys: Sequence[str] = ("prn",), arrival: str = "row_id"
) -> DataFrame:
    """Append all derived features to a cleaned, materialized log, leaving its source columns unchanged.

    ``keys`` identify a satellite's series and ``arrival`` breaks ties between equal timestamps. A row with a null key
    belongs to no series, so its step features and statistics are 0.
    """
    features_df = add_row_features(build_step_series(df, keys, arrival).rows)
    features_df = add_satellite_features(
        features_df, checkpoint(satellite_statistics(df, keys)), keys, arrival
    )
    return features_df.selectExpr(*_feature_columns(df))


def add_features_sorted(df: DataFrame) -> DataFrame:
    """Return the result of :func:`add_features` in :func:`sort_series` order.

    The shuffle for the lag window also sorts the log, before the feature columns make the rows wider.
    """
    null_prn_col = get_unique_column_name(df, "_untracked")
    stats_df = checkpoint(satellite_statistics(df))
    steps = build_step_series(
        derive(df, **{null_prn_col: "prn IS NULL"}), [null_prn_col, "prn"], sort=True
    )
    features_df = add_satellite_features(
        add_row_features(steps.rows), stats_df
    ).selectExpr(*_feature_columns(df))
    # Statistics too large to broadcast need a shuffle join, which does not preserve the sort order.
    return features_df if fits_broadcast(stats_df) else sort_series(features_df)


def sort_series(df: DataFrame) -> DataFrame:
    """Sort by PRN (nulls last), receive time and arrival order. Call this before filling missing values."""
    return df.orderBy(F.asc_nulls_last("prn"), "rx_time", "row_id")


def build_step_series(
    df: DataFrame,
    keys: Sequence[str] = ("prn",),
    arrival: str = "row_id",
    sort: bool = False,
) -> Series:
    """Build a time-ordered series per satellite from materialized rows, with step features against the previous row."""
    lagged = Series.paired(df, keys, ["rx_time", arrival], STEP_MEASUREMENTS, sort)
    return lagged.holding(add_step_features(lagged.blocked))


def build_minimal_step_series(cleaned_df: DataFrame, *columns: str) -> Series:
    """Build the step series of a cleaned log, pruned to the required measurements and any extra ``columns``."""
    return build_step_series(
        materialize(cleaned_df.select("row_id", "prn", *STEP_MEASUREMENTS, *columns))
    )


def add_row_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the features that depend only on the current row."""
    return _add_zero_filled_features(cleaned_df, ROW_FEATURES)


def add_step_features(lagged_df: DataFrame) -> DataFrame:
    """Add the features that compare each row with its ``previous`` struct, then drop the struct."""
    return _add_zero_filled_features(lagged_df, STEP_FEATURES).drop("previous")


def satellite_statistics(
    cleaned_df: DataFrame, keys: Sequence[str] = ("prn",)
) -> DataFrame:
    """Compute each satellite's row count and the mean and sample standard deviation of C/N0, Doppler and range.

    Supports both batch and streaming DataFrames.
    """
    agg_exprs = {"n_rows": "count(*)"}
    for name in BASELINE_MEASUREMENTS:
        agg_exprs[f"{name}_prn_mean"] = zero_if_missing(precise_mean(name))
        agg_exprs[f"{name}_prn_std"] = zero_if_missing(f"stddev_samp({name})")
    return (
        cleaned_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )


def add_satellite_features(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str] = ("prn",),
    arrival: str = "row_id",
) -> DataFrame:
    """Join materialized satellite statistics and add the C/N0 z-score. All default to 0 for unmatched rows."""
    joined_df = join_lookup(
        df, stats_df.select(*keys, *SATELLITE_STATISTICS), keys, spread_by=arrival
    )
    # An infinite mean has no standard deviation, so the z-score is undefined.
    z_expr = f"if({is_finite('cn0_prn_mean')}, {zscore('cn0', 'cn0_prn_mean', 'cn0_prn_std')}, NULL)"
    return _add_zero_filled_features(
        joined_df,
        {"cn0_zscore": z_expr, **{name: name for name in SATELLITE_STATISTICS}},
    )


def _feature_columns(df: DataFrame) -> list[str]:
    return [
        *(quoted(name) for name in df.columns if name not in DERIVED_FEATURES),
        *DERIVED_FEATURES,
    ]


def _add_zero_filled_features(
    df: DataFrame, feature_exprs: Mapping[str, str]
) -> DataFrame:
    return derive(
        df, **{name: zero_if_missing(expr) for name, expr in feature_exprs.items()}
    )
