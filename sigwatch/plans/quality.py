"""Data quality queries on the logs: validity, ordering, duplicates and class balance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import LABEL
from sigwatch.operators.cleaning import clean, coercion_counts, validity_counts
from sigwatch.operators.consistency import audit_time_order, find_duplicate_rows
from sigwatch.operators.encoding import get_feature_columns, get_categorical_columns
from sigwatch.schema import DERIVED_FEATURES
from sigwatch.sources.tables import SPLITS, read_log


def validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each log that the validity filter drops for having no signal or no pseudorange."""
    return _union_split_reports(spark, data_dir, validity_counts)


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing or unparseable values that are silently coerced to zero, per log and measurement."""
    return _union_split_reports(spark, data_dir, coercion_counts)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set's size and class imbalance, which guide the class weight for spoofed rows."""
    cleaned = clean(read_log(spark, data_dir, "train"))
    counts = cleaned.agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_authentic=f"count_if({LABEL} = 0)",
            n_spoofed=f"count_if({LABEL} = 1)",
            n_unlabelled="count_if(spoofed IS NULL)",
        )
    )
    return derive(
        counts,
        authentic_per_spoofed="try_divide(n_authentic, n_spoofed)",
        n_features=str(len({*get_feature_columns(cleaned), *DERIVED_FEATURES})),
        n_text_features=str(len(get_categorical_columns(cleaned))),
    )


def series_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each satellite's out-of-order, missing and duplicate timestamps, which distort time deltas."""
    return audit_time_order(clean(read_log(spark, data_dir, "train")))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among the valid labelled rows, which can leak across a random train/validation split."""
    return find_duplicate_rows(clean(read_log(spark, data_dir, "train")))


def _union_split_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train, test = (
        report(read_log(spark, data_dir, split)).selectExpr(
            f"'{split}' AS split_name", "*"
        )
        for split in SPLITS
    )
    return train.unionByName(test)
