"""Queries on the hold-out scores that tuning trials logged in the table ``trial_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.functions.expressions import derive
from sigwatch.functions.scores import IS_VALID_PROBABILITY, LABEL
from sigwatch.model.tuning import SETTING_NAMES, winning_trials
from sigwatch.operators.bootstrap import bootstrap_f1_intervals
from sigwatch.operators.thresholds import (
    best_thresholds,
    classification_report,
    log_loss,
    evaluate_threshold,
    sweep_thresholds,
)
from sigwatch.sources.datasets import read_dataset, write_dataset
from sigwatch.sources.scratch import scratch_path
from sigwatch.sources.tables import read_table

TRIAL_KEYS = ["trial_id"]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion counts and weighted F1 at each of the 60 candidate thresholds."""
    return sweep_thresholds(_read_usable_scores(spark, data_dir), TRIAL_KEYS)


def best_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each trial's best threshold, its F1 and the fixed-threshold F1 to CSV, and read the result back."""
    best_df = best_thresholds(_read_usable_scores(spark, data_dir), TRIAL_KEYS)
    output_df = best_df.select("trial_id", "threshold", "weighted_f1", "fixed_f1")
    return read_dataset(
        spark,
        write_dataset(
            output_df, out_dir or scratch_path(spark, "thresholds"), "csv"
        ).root,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion matrix at its best threshold, with per-class precision, recall and F1."""
    report_df = classification_report(
        best_thresholds(_read_usable_scores(spark, data_dir), TRIAL_KEYS),
        [*TRIAL_KEYS, "threshold"],
    )
    return report_df.selectExpr(
        "trial_id", "true_class", "* EXCEPT (trial_id, true_class)"
    )


def validation_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's validation log loss, the metric used for early stopping."""
    return log_loss(_read_scores(spark, data_dir), TRIAL_KEYS)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best trial and its hyperparameters, among trials with at least one valid score."""
    trials_df = read_table(spark, data_dir, "tuning_trials").select(
        "study_id", "trial_id", "trial_no", *SETTING_NAMES
    )
    results_df = best_thresholds(
        _read_usable_scores(spark, data_dir), TRIAL_KEYS
    ).select("trial_id", "threshold", "weighted_f1")
    return winning_trials(trials_df.join(results_df, "trial_id"))


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% CI for each trial's weighted F1 at the fixed threshold, to separate real gains from noise."""
    return bootstrap_f1_intervals(
        evaluate_threshold(_read_usable_scores(spark, data_dir), TRIAL_KEYS), TRIAL_KEYS
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive(read_table(spark, data_dir, "trial_scores"), spoofed=LABEL).distinct()


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores(spark, data_dir).where(IS_VALID_PROBABILITY)
