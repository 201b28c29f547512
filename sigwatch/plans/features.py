"""Queries that clean a receiver log and derive features from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.jobs.features import write_features
from sigwatch.operators.cleaning import clean
from sigwatch.operators.epochs import EPOCH_FEATURES, add_epoch_features
from sigwatch.operators.features import build_minimal_step_series
from sigwatch.operators.running import (
    causal_statistics,
    add_drift_cusum,
    moving_statistics,
)
from sigwatch.operators.runs import filter_timed_rows
from sigwatch.sources.datasets import read_dataset
from sigwatch.sources.scratch import scratch_path
from sigwatch.sources.tables import read_log


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled log's valid rows with measurements parsed as numbers. All analyses start from these rows."""
    return clean(read_log(spark, data_dir, "train"))


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the labelled log's feature table: its valid rows with the 19 signal-consistency features."""
    version = write_features(
        read_log(spark, data_dir, "train"), out_dir or scratch_path(spark, "features")
    )
    return read_dataset(spark, version.root)


def epoch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid labelled row, compute the epoch's satellite count and the row's C/N0 relative to the epoch."""
    observations = clean(read_log(spark, data_dir, "train")).select(
        "row_id", "rx_time", "prn", "cn0"
    )
    return add_epoch_features(observations).select("row_id", "rx_time", *EPOCH_FEATURES)


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding-window satellite statistics for each valid labelled row, avoiding leakage from later rows."""
    return causal_statistics(clean(read_log(spark, data_dir, "train")))


def rolling_signal_quality(
    spark: SparkSession, data_dir: str, seconds: int = 5
) -> DataFrame:
    """Compute the rolling mean and stddev of peak asymmetry and C/N0 to reveal slow attacks that per-row checks miss."""
    timed_rows = filter_timed_rows(clean(read_log(spark, data_dir, "train")))
    return moving_statistics(timed_rows, seconds, diff="ec - lc", cn0="cn0")


def residual_drift_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CUSUM of the unlabelled log's range-Doppler residuals to detect drag-off below per-row thresholds."""
    observations = clean(read_log(spark, data_dir, "test")).where("prn IS NOT NULL")
    return add_drift_cusum(build_minimal_step_series(observations)).select(
        "row_id", "prn", "drift_up", "drift_down"
    )
