"""Monitoring queries on the live detector scores in the table ``monitor_scores``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import (
    FIXED_THRESHOLD,
    IS_VALID_PROBABILITY,
    LABEL,
    OUTCOMES,
    is_flagged,
)
from sigwatch.functions.signal import IS_IN_TIMELINE
from sigwatch.operators.calibration import calibrate
from sigwatch.operators.cleaning import clean
from sigwatch.operators.comparison import compare_model_pairs
from sigwatch.operators.distributions import (
    compute_ranking_metrics,
    thresholds_within_budget,
)
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.runs import assign_episodes
from sigwatch.operators.thresholds import evaluate_threshold
from sigwatch.sources.scratch import materialize
from sigwatch.sources.tables import read_log, read_table


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's score range and flagged row counts at the fixed and model-specific thresholds."""
    thresholds = _read_model_thresholds(spark, data_dir)
    scores = derive(
        _read_scores(spark, data_dir), p=f"if({IS_VALID_PROBABILITY}, p, NULL)"
    )
    # Add a placeholder row per saved model so that models with no scores still appear in the output.
    scores_with_thresholds = join_lookup(scores, thresholds, ["model_id"]).unionByName(
        thresholds, allowMissingColumns=True
    )
    return scores_with_thresholds.groupBy("model_id").agg(
        *to_aliased_columns(
            n_scored="count(p)",
            n_unusable="count(row_id) - count(p)",
            p_min="min(p)",
            p_mean="avg(p)",
            p_max="max(p)",
            n_flagged=f"count_if({is_flagged()})",
            n_flagged_own="if(count(threshold) > 0, count_if(p >= threshold), NULL)",
        )
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics per detector: exact ROC AUC and average precision."""
    return compute_ranking_metrics(
        materialize(
            _read_labelled_scores(spark, data_dir).select("model_id", "p", "spoofed")
        ),
        ["model_id"],
    )


def errors_by_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, miss rate, false-alarm rate and weighted F1 per detector and satellite."""
    return evaluate_threshold(
        _read_labelled_scores(spark, data_dir), ["model_id", "prn"]
    ).selectExpr(
        "model_id",
        "prn",
        *OUTCOMES,
        "try_divide(fn, tp + fn) AS miss_rate",
        "try_divide(fp, fp + tn) AS false_alarm_rate",
        "weighted_f1",
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detectors pairwise on the rows both scored, each at its own threshold, to inform model promotion."""
    scores = join_lookup(
        _read_labelled_scores(spark, data_dir),
        _read_model_thresholds(spark, data_dir),
        ["model_id"],
    )
    return compare_model_pairs(
        derive(scores, flagged=f"p >= coalesce(threshold, {FIXED_THRESHOLD}d)")
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's flagged row count and detection delay for every labelled attack episode it scored."""
    episode_rows = assign_episodes(clean(read_log(spark, data_dir, "train")))
    return (
        episode_rows.join(
            _read_scores(spark, data_dir).where(IS_VALID_PROBABILITY), "row_id"
        )
        .groupBy("model_id", "first_row_id", "prn", "start_time")
        .agg(
            *to_aliased_columns(
                n_scored="count(*)",
                n_flagged=f"count_if({is_flagged()})",
                delay_s=f"min(if({is_flagged()}, rx_time, NULL)) - start_time",
            )
        )
    )


def epoch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each detector and epoch, mark the receiver as under attack if more than half its satellites are flagged."""
    # Duplicate rows do not affect max(), so there is no need to deduplicate first.
    scores = read_table(spark, data_dir, "monitor_scores").where(
        f"{IS_VALID_PROBABILITY} AND {IS_IN_TIMELINE}"
    )
    satellite_scores = scores.groupBy("model_id", "rx_time", "prn").agg(
        *to_aliased_columns(p="max(p)")
    )
    epoch_stats = satellite_scores.groupBy("model_id", "rx_time").agg(
        *to_aliased_columns(
            n_satellites="count(*)",
            n_flagged=f"count_if({is_flagged()})",
            p_max="max(p)",
        )
    )
    return derive(epoch_stats, under_attack="2 * n_flagged > n_satellites")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each detector's scores, which class weights inflate, against observed spoofing rates."""
    return calibrate(_read_labelled_scores(spark, data_dir), ["model_id"])


def false_alarm_thresholds(
    spark: SparkSession, data_dir: str, budgets: Sequence[float] = (0.001, 0.01, 0.05)
) -> DataFrame:
    """Return each detector's exact threshold and detection rate for every false-alarm budget.

    Unlike weighted F1, this shows how often an operator would receive a false alarm.
    """
    labelled_scores = materialize(
        _read_labelled_scores(spark, data_dir).select("model_id", "p", "spoofed")
    )
    return thresholds_within_budget(labelled_scores, ["model_id"], budgets)


def disputed_labels(
    spark: SparkSession, data_dir: str, confidence: float = 0.8, min_models: int = 2
) -> DataFrame:
    """Find relabelling candidates: rows whose label is confidently contradicted by every detector that scored them."""
    label_disagreement = (
        _read_labelled_scores(spark, data_dir)
        .groupBy("row_id", "prn", "spoofed")
        .agg(
            *to_aliased_columns(
                n_models="count(*)", least_doubt="min(if(spoofed = 1, 1 - p, p))"
            )
        )
    )
    return label_disagreement.where(
        f"n_models >= {min_models} AND least_doubt >= {confidence}d"
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "monitor_scores")
        .select("model_id", "row_id", "p")
        .distinct()
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid scores and inner-join them to the labelled log to add the satellite and label."""
    log = read_table(spark, data_dir, "train_observations")
    labels = log.selectExpr("row_id", "coalesce(prn, 0) AS prn", f"{LABEL} AS spoofed")
    return (
        _read_scores(spark, data_dir).where(IS_VALID_PROBABILITY).join(labels, "row_id")
    )


def _read_model_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models").selectExpr(
        "model_id", "nanvl(threshold, NULL) AS threshold"
    )
