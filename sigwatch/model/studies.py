"""Model evaluation experiments: feature importance, cross-validation, ablation and temporal holdout."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive
from sigwatch.functions.scores import LABEL
from sigwatch.model.binning import binned
from sigwatch.model.boosting import (
    Budget,
    Fit,
    Settings,
    fit_trees,
    predict,
    stored_inputs,
)
from sigwatch.model.detector import Detector
from sigwatch.model.layout import concurrently
from sigwatch.model.training_set import TrainingSet
from sigwatch.operators.cleaning import fill_missing
from sigwatch.operators.features import add_features
from sigwatch.operators.ranks import get_row_at_quantile
from sigwatch.operators.sampling import (
    NUM_FOLDS,
    SEED,
    build_fold_expr,
    build_split_expr,
)
from sigwatch.operators.thresholds import evaluate_threshold
from sigwatch.schema import DERIVED_FEATURES, SATELLITE_STATISTICS
from sigwatch.sources.scratch import materialize

FEATURE_GROUPS = {
    "none": (),
    "correlator": (
        "correlator_diff",
        "correlator_ratio",
        "prompt_balance",
        "pc_magnitude",
    ),
    "residual": (
        "pseudo_delta",
        "time_delta",
        "pseudo_rate",
        "doppler_velocity",
        "residual_pd",
    ),
    "temporal": ("doppler_delta", "phase_jump", "cn0_zscore"),
    "clock": ("clock_error",),
    "satellite": SATELLITE_STATISTICS,
    "derived": DERIVED_FEATURES,
}
TRAIN_FRACTION = Fraction(4, 5)

_OUTCOME_SCHEMA = (
    "threshold double, tn bigint, fp bigint, fn bigint, tp bigint, weighted_f1 double"
)


def compute_feature_importances(training_set: TrainingSet, fit: Fit) -> DataFrame:
    """Return each feature's importance (its fraction of the total split gain), ranked from 1."""
    importances = fit.model.featureImportances.toArray().tolist()
    ranked_indices = sorted(range(len(importances)), key=lambda idx: -importances[idx])
    rows = [
        (fit.feature_names[idx], idx, importances[idx], rank)
        for rank, idx in enumerate(ranked_indices, start=1)
    ]
    schema = "feature string, feature_pos int, importance double, rank_no int"
    return training_set.matrix.sparkSession.createDataFrame(rows, schema)


def cross_validate(
    training_set: TrainingSet,
    settings: Settings,
    budget: Budget,
    n_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation and return the metrics for each held-out fold.

    The remaining folds are split into training and validation sets, so early stopping and threshold selection
    never use the held-out labels.
    """
    spark = training_set.matrix.sparkSession
    # Materialize only the labels: each split takes several passes, none of which needs the features.
    labels_df = materialize(training_set.matrix.select("row_id", "spoofed"))
    fold_expr = build_fold_expr(labels_df, n_folds)
    folds_df = derive(
        stored_inputs(training_set.matrix, training_set.feature_names), _fold=fold_expr
    )

    def evaluate_fold(fold: int) -> dict:
        train_df = folds_df.where(f"_fold <> {fold}")
        held_out_df = folds_df.where(f"_fold = {fold}")
        split_expr = build_split_expr(
            labels_df.where(f"{fold_expr} <> {fold}"), seed=SEED + 1
        )
        matrix_df = derive(
            training_set.matrix.where(f"{fold_expr} <> {fold}"), subset=split_expr
        )
        fit = fit_trees(matrix_df, training_set.feature_names, settings, budget)
        threshold = fit.validate(derive(train_df, subset=split_expr)).threshold
        counts_df = evaluate_threshold(
            predict(fit.model, held_out_df, fit.feature_names), [], threshold
        )
        metrics = (
            derive(counts_df, n_held_out="tn + fp + fn + tp").fillna(0).first().asDict()
        )
        return {
            "fold": fold,
            "n_train": training_set.n_rows - metrics["n_held_out"],
            "threshold": threshold,
            **metrics,
        }

    schema = f"fold int, n_train bigint, n_held_out bigint, {_OUTCOME_SCHEMA}"
    return spark.createDataFrame(
        concurrently(spark, training_set.n_rows, evaluate_fold, range(n_folds)), schema
    )


def run_ablation(
    training_set: TrainingSet, settings: Settings, budget: Budget
) -> DataFrame:
    """Return, for each group of derived features, the validation metrics of a detector trained without it."""
    spark = training_set.matrix.sparkSession

    def evaluate_without_group(group: str) -> dict:
        feature_names = [
            name
            for name in training_set.feature_names
            if name not in FEATURE_GROUPS[group]
        ]
        metrics = fit_trees(binned_matrix, feature_names, settings, budget).validate(
            training_set.matrix
        )
        n_validation = metrics.tn + metrics.fp + metrics.fn + metrics.tp
        return {
            "left_out": group,
            "n_features": len(feature_names),
            "n_validation": n_validation,
            **metrics.asDict(),
        }

    with binned(
        training_set.matrix, training_set.feature_names, budget.max_bins
    ) as binned_matrix:
        results = dict(
            zip(
                FEATURE_GROUPS,
                concurrently(
                    spark, training_set.n_rows, evaluate_without_group, FEATURE_GROUPS
                ),
            )
        )
    rows = [
        {**row, "f1_loss": results["none"]["weighted_f1"] - row["weighted_f1"]}
        for row in results.values()
    ]
    schema = f"left_out string, n_features int, n_validation bigint, {_OUTCOME_SCHEMA}, f1_loss double"
    return spark.createDataFrame(rows, schema)


def score_temporal_holdout(
    cleaned_df: DataFrame,
    settings: Settings,
    budget: Budget,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Train on the earliest ``train_fraction`` of a cleaned log and score the rest, computing features per split."""
    materialized_df = materialize(cleaned_df)
    cutoff_row = get_row_at_quantile(
        materialized_df.select("rx_time", "row_id"),
        ["rx_time", "row_id"],
        train_fraction,
    )
    if cutoff_row is None:
        raise ValueError("the log has no valid rows")
    is_train = materialized_df["rx_time"] <= cutoff_row.rx_time
    train_df, test_df = (
        fill_missing(add_features(materialized_df.where(condition)))
        for condition in (is_train, ~is_train)
    )
    scored_df = Detector.fit(train_df, settings, budget).score(test_df)
    return scored_df.selectExpr("row_id", "rx_time", f"{LABEL} AS spoofed", "p")
