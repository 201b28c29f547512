"""Queries on satellite tracking and signal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.operators.cleaning import clean, coerce_numeric
from sigwatch.operators.consistency import (
    summarize_clock_mismatches,
    detect_cycle_slips,
    summarize_residuals,
    get_top_residuals,
)
from sigwatch.operators.correlation import compute_satellite_correlations
from sigwatch.operators.runs import (
    find_tracking_arcs,
    find_episodes,
    find_outages,
    filter_timed_rows,
)
from sigwatch.sources.tables import read_log


def residual_by_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals between range rate and Doppler by satellite and class (authentic or spoofed)."""
    return summarize_residuals(clean(read_log(spark, data_dir, "train")))


def largest_residuals(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each satellite's largest range-Doppler residuals in the unlabelled log, for manual review."""
    return get_top_residuals(clean(read_log(spark, data_dir, "test")), count)


def tracking_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's continuous tracking arcs, which show where the delta features span a gap."""
    return find_tracking_arcs(clean(read_log(spark, data_dir, "train")))


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the invalid epochs that cleaning drops into loss-of-lock intervals per receiver channel."""
    return find_outages(coerce_numeric(read_log(spark, data_dir, "train")))


def spoofing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spoofed rows into attack episodes per satellite, with the power and Doppler changes at onset."""
    return find_episodes(clean(read_log(spark, data_dir, "train")))


def cycle_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect carrier-phase jumps that the Doppler shift does not explain."""
    return detect_cycle_slips(clean(read_log(spark, data_dir, "train")))


def clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize travel time vs. pseudorange mismatches, a sign of time spoofing, per satellite and minute."""
    return summarize_clock_mismatches(clean(read_log(spark, data_dir, "train")))


def satellite_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute C/N0 correlation for satellite pairs. High values suggest a shared transmitter."""
    return compute_satellite_correlations(
        filter_timed_rows(clean(read_log(spark, data_dir, "train")))
    )
