"""Streaming jobs that monitor satellite signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.moments import precise_mean
from sigwatch.functions.numbers import finite_or_null, is_finite
from sigwatch.functions.scores import LABEL
from sigwatch.functions.signal import IS_VALID, zscore
from sigwatch.operators.cleaning import clean, coerce_numeric
from sigwatch.operators.features import satellite_statistics
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.runs import filter_timed_rows
from sigwatch.sources.datasets import read_dataset, write_dataset
from sigwatch.sources.versions import latest_version
from sigwatch.streaming.sinks import start_append_sink, start_upsert_sink

HEALTH_WINDOW_S = 10
SECONDS_PER_DAY = 86_400
ALERT_DEVIATIONS = 3


def start_satellite_baselines(
    observations: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each satellite's row count and its power, Doppler and range statistics."""
    return start_upsert_sink(
        satellite_statistics(clean(observations)), ["prn"], out_dir, interval
    )


def start_signal_health(
    observations: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each satellite's invalid epoch count, mean power and max peak asymmetry per 10-second ``rx_time`` window.

    Late rows update their window. State is still bounded, because receiver time is measured in seconds of the week.
    """
    typed_df = filter_timed_rows(coerce_numeric(observations))
    windowed_df = derive(
        typed_df, window_start=f"{HEALTH_WINDOW_S} * floor(rx_time / {HEALTH_WINDOW_S})"
    )
    health_df = windowed_df.groupBy("prn", "window_start").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_dead=f"count_if(NOT {IS_VALID})",
            cn0_mean=f"avg(if({IS_VALID}, {finite_or_null('cn0')}, NULL))",
            max_abs_diff=f"max(if({IS_VALID}, {finite_or_null('abs(ec - lc)')}, NULL))",
        )
    )
    return start_upsert_sink(
        health_df,
        ["prn", "window_start"],
        out_dir,
        interval,
        f"window_start div {SECONDS_PER_DAY}",
    )


def power_baselines(history: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of authentic signal power per satellite with at least two samples."""
    authentic_df = clean(history).where(
        f"prn IS NOT NULL AND {LABEL} = 0 AND {is_finite('cn0')}"
    )
    aggregations = to_aliased_columns(
        baseline_mean=precise_mean("cn0"), baseline_std="stddev_samp(cn0)"
    )
    return (
        authentic_df.groupBy("prn").agg(*aggregations).where("baseline_std IS NOT NULL")
    )


def start_power_alerts(
    observations: DataFrame,
    history: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for every valid row whose power is a z-score outlier against its satellite's authentic baseline.

    Baselines are persisted on the first run and reused unchanged after restarts.
    """
    spark = observations.sparkSession
    baselines_dir = f"{out_dir}/baselines"
    if latest_version(spark, baselines_dir) is None:
        write_dataset(power_baselines(history), baselines_dir)
    baselines_df = read_dataset(spark, baselines_dir)

    def detect_outliers(batch_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(batch_df, baselines_df, ["prn"], "inner")
        baseline_columns = ["baseline_mean", "baseline_std"]
        scored_df = joined_df.select(
            *batch_df.columns,
            *baseline_columns,
            *to_aliased_columns(zscore=zscore("cn0", *baseline_columns)),
        )
        return scored_df.where(
            f"abs(zscore) > {ALERT_DEVIATIONS} AND NOT isnan(zscore)"
        )

    return start_append_sink(
        clean(observations).select("row_id", "prn", "rx_time", "cn0"),
        detect_outliers,
        out_dir,
        interval,
    )
