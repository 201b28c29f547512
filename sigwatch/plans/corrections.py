"""Queries that merge ``observation_updates`` into the labelled log and refresh its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.jobs.corrections import merge_updates, refresh, store_features, store_log
from sigwatch.operators.corrections import live_rows
from sigwatch.schema import DERIVED_FEATURES
from sigwatch.sources.feature_store import FeatureStore
from sigwatch.sources.scratch import scratch_path
from sigwatch.sources.stored_table import StoredTable
from sigwatch.sources.tables import read_table


def merge_observation_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to the stored labelled log and return its active rows with their raw values."""
    log_path = _ensure_stored_log(
        spark, data_dir, out_dir or scratch_path(spark, "corrections")
    )
    merge_updates(read_table(spark, data_dir, "observation_updates"), log_path)
    return live_rows(StoredTable(spark, log_path).read())


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the feature table, recomputing only the ranges affected by the updates."""
    out_dir = out_dir or scratch_path(spark, "corrections")
    log_path = _ensure_stored_log(spark, data_dir, out_dir)
    feature_store = FeatureStore(spark, f"{out_dir}/features")
    if feature_store.version() is None:
        store_features(spark, log_path, feature_store.path)
    refresh(
        read_table(spark, data_dir, "observation_updates"), log_path, feature_store.path
    )
    return feature_store.read().select(
        "row_id", "prn", "rx_time", "spoofed", *DERIVED_FEATURES
    )


def _ensure_stored_log(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = f"{out_dir}/log"
    if StoredTable(spark, path).version() is None:
        store_log(read_table(spark, data_dir, "train_observations"), path)
    return path
