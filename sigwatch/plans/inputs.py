"""Queries that prepare a model's inputs: category codes, matrices, splits and submission ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.functions.expressions import to_aliased_columns
from sigwatch.functions.scores import LABEL
from sigwatch.model.detector import (
    read_category_maps,
    write_category_maps,
    write_feature_names,
)
from sigwatch.operators.cleaning import clean, fill_missing
from sigwatch.operators.encoding import (
    category_counts,
    build_input_matrix,
    build_inputs_per_model,
    build_category_maps,
    get_feature_columns,
)
from sigwatch.operators.features import add_features, engineer
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.ranks import assign_ids
from sigwatch.operators.sampling import (
    NUM_FOLDS,
    SEED,
    build_fold_expr,
    build_split_expr,
)
from sigwatch.sources.scratch import checkpoint, materialize, scratch_path
from sigwatch.sources.tables import read_log, read_table
from sigwatch.sources.versions import new_version


def fit_category_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit integer encodings for the labelled log's categorical columns, save them as JSON and read them back."""
    # Derived features are all numeric, so the cleaned log has the same categorical columns as the feature table.
    category_maps = build_category_maps(
        fill_missing(clean(read_log(spark, data_dir, "train")))
    )
    with new_version(spark, out_dir or scratch_path(spark, "categories")) as version:
        write_category_maps(category_maps, version.path)
    return read_category_maps(spark, version.path)


def training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the float32 training features with their label, and save the ordered feature names as JSON."""
    cleaned = materialize(clean(read_log(spark, data_dir, "train")))
    features = fill_missing(add_features(cleaned))
    with new_version(spark, out_dir or scratch_path(spark, "manifest")) as version:
        write_feature_names(spark, get_feature_columns(features), version.path)
    return build_input_matrix(
        features, build_category_maps(fill_missing(cleaned)), f"{LABEL} AS spoofed"
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the unlabelled log with each saved detector's feature list and category codes, handling schema drift."""
    # Safe to collect: the model registry has one row per detector and does not grow with the logs.
    feature_names_by_model = dict(
        read_table(spark, data_dir, "saved_models")
        .select("model_id", "feature_names")
        .collect()
    )
    features = engineer(read_log(spark, data_dir, "test"))
    return build_inputs_per_model(
        features,
        feature_names_by_model,
        read_table(spark, data_dir, "saved_categories"),
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the unlabelled log that are absent from training. Scoring would silently encode them as 0."""
    train_counts = category_counts(
        fill_missing(clean(read_log(spark, data_dir, "train")))
    )
    test_counts = checkpoint(
        category_counts(fill_missing(clean(read_log(spark, data_dir, "test"))))
    )
    totals = test_counts.groupBy("column_name").agg(
        *to_aliased_columns(n_valid="sum(n_rows)")
    )
    unseen_counts = test_counts.join(
        train_counts, ["column_name", "category"], "left_anti"
    )
    return join_lookup(
        unseen_counts, totals, ["column_name"], spread_by="category"
    ).selectExpr("column_name", "category", "n_rows", "n_rows / n_valid AS row_share")


def assign_submission_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation to its submission id, which is just its row index in the filtered and sorted log."""
    observations = clean(read_log(spark, data_dir, "test")).select(
        "row_id", "prn", "rx_time"
    )
    return assign_ids(observations).select("row_id", "id", "prn", "rx_time")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a random 20% of the labelled rows for validation, preserving the class ratio exactly."""
    labels = _read_labels(spark, data_dir)
    return labels.selectExpr("*", f"{build_split_expr(labels, seed=seed)} AS subset")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled rows to cross-validation folds of equal size and class ratio."""
    labels = _read_labels(spark, data_dir)
    return labels.selectExpr("*", f"{build_fold_expr(labels, folds, seed)} AS fold")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        clean(read_log(spark, data_dir, "train")).selectExpr(
            "row_id", f"{LABEL} AS spoofed"
        )
    )
