"""Features aggregated across the satellites in an epoch (all rows with the same receive time)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.moments import precise_mean
from sigwatch.functions.numbers import zero_if_missing
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import materialize

EPOCH_FEATURES = ("n_satellites", "cn0_epoch_mean", "cn0_epoch_std", "cn0_epoch_dev")


def add_epoch_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the epoch's satellite count, C/N0 mean and standard deviation, and each row's deviation from that mean.

    Signals spoofed by a single transmitter have nearly the same power, unlike authentic signals.
    Rows without a receive time belong to no epoch and default to 0.
    """
    df = materialize(cleaned_df)
    agg_exprs = to_aliased_columns(
        n_satellites="count(DISTINCT prn)",
        cn0_epoch_mean=precise_mean("cn0"),
        cn0_epoch_std="stddev_samp(cn0)",
    )
    epoch_stats_df = materialize(
        df.where("rx_time <> 0").groupBy("rx_time").agg(*agg_exprs)
    )
    return derive(
        join_lookup(df, epoch_stats_df, ["rx_time"]),
        n_satellites="coalesce(n_satellites, 0)",
        cn0_epoch_mean=zero_if_missing("cn0_epoch_mean"),
        cn0_epoch_std=zero_if_missing("cn0_epoch_std"),
        cn0_epoch_dev=zero_if_missing("cn0 - cn0_epoch_mean"),
    )
