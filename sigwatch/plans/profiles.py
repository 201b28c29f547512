"""Queries that profile the distributions of the model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.functions.expressions import derive
from sigwatch.functions.numbers import is_finite
from sigwatch.functions.scores import LABEL
from sigwatch.operators.cleaning import clean
from sigwatch.operators.clipping import sigma_clip
from sigwatch.operators.correlation import compute_column_correlations
from sigwatch.operators.distributions import (
    approximate_percentiles,
    class_separation,
    distribution_drift,
)
from sigwatch.operators.features import add_features
from sigwatch.schema import DERIVED_FEATURES, REQUIRED_COLUMNS, SIGNAL_INPUTS
from sigwatch.sources.scratch import materialize
from sigwatch.sources.tables import read_log

ALARM_INDICATORS = ("residual_pd", "correlator_diff", "doppler_delta", "cn0_zscore")
ALARM_PERCENTILE = 99


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each derived feature's per-class statistics and univariate AUC for spoofed versus authentic rows."""
    features = _load_features(spark, data_dir, "train", f"{LABEL} AS spoofed")
    return class_separation(
        materialize(features.select("spoofed", *DERIVED_FEATURES)), DERIVED_FEATURES
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measured and derived inputs to identify redundant features."""
    return compute_column_correlations(
        _load_features(spark, data_dir, "train"), SIGNAL_INPUTS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each derived feature's distribution drift between the training log and the unlabelled log."""
    train = derive(_load_features(spark, data_dir, "train"), is_test="false")
    test = derive(_load_features(spark, data_dir, "test"), is_test="true")
    return distribution_drift(
        materialize(train.union(test).select("is_test", *DERIVED_FEATURES)),
        DERIVED_FEATURES,
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1st to 99th percentiles of every measured or derived input."""
    return approximate_percentiles(
        _load_features(spark, data_dir, "train"), SIGNAL_INPUTS, range(1, 100)
    )


def approx_alarm_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-satellite alarm limits on the main spoofing indicators that about 1% of authentic rows exceed."""
    authentic = _load_features(spark, data_dir, "train", f"{LABEL} AS spoofed").where(
        "spoofed = 0 AND prn IS NOT NULL"
    )
    magnitudes = derive(
        authentic, **{name: f"abs({name})" for name in ALARM_INDICATORS}
    )
    limits = approximate_percentiles(
        magnitudes, ALARM_INDICATORS, [ALARM_PERCENTILE], ["prn"]
    )
    return limits.selectExpr("prn", "feature", "n_values", "estimate AS alarm_limit")


def clipped_satellite_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each satellite's baseline C/N0 in the unlabelled log, sigma-clipping outliers until convergence."""
    observations = clean(read_log(spark, data_dir, "test")).where(
        f"prn IS NOT NULL AND {is_finite('cn0')}"
    )
    return sigma_clip(observations, "prn", "cn0").withColumnsRenamed(
        {"mean": "cn0_mean", "std": "cn0_std"}
    )


def _load_features(
    spark: SparkSession, data_dir: str, split: str, *other_columns: str
) -> DataFrame:
    """Load a log's measurements and derived features, dropping text columns and leaving null PRNs unfilled."""
    cleaned = clean(read_log(spark, data_dir, split))
    return add_features(
        materialize(cleaned.selectExpr("row_id", *REQUIRED_COLUMNS, *other_columns))
    )
