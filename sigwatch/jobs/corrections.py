"""Incrementally apply corrections to a log table and its feature store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sigwatch.operators.cleaning import clean
from sigwatch.operators.corrections import (
    apply_updates,
    as_ledger,
    as_log,
    conformed,
    effective_updates,
)
from sigwatch.operators.lookup import fits_broadcast, join_lookup
from sigwatch.sources.feature_store import FeatureStore
from sigwatch.sources.scratch import materialize
from sigwatch.sources.stored_table import StoredTable
from sigwatch.sources.versions import read_version

logger = logging.getLogger(__name__)


def store_log(log_df: DataFrame, path: str) -> None:
    """Create a log table that preserves the raw values.

    Corrections mostly affect recent rows, so the table is range-partitioned by row id.
    """
    StoredTable.by_row_id(log_df, path).replace(as_ledger(log_df))


def merge_updates(updates_df: DataFrame, log_path: str) -> None:
    """Merge a batch of updates into a log table, rewriting only the affected partitions.

    Each row keeps its highest ``update_id``, so batches can safely be replayed, reordered or split.
    """
    log_table = StoredTable.by_row_id(updates_df, log_path)
    existing_df = log_table.read(log_table.parts_of(updates_df))
    changes_df = materialize(
        effective_updates(existing_df, conformed(updates_df, existing_df))
    )
    partitions = log_table.parts_of(changes_df)
    if partitions:
        # When the changed ids fit in a broadcast, unchanged rows are copied without a shuffle.
        needs_shuffle = not fits_broadcast(changes_df.select("row_id"))
        log_table.replace(
            apply_updates(
                log_table.read(partitions), changes_df.repartitionByRange("row_id")
            ),
            partitions,
            needs_shuffle,
        )
    logger.info(
        "%s: %d rows changed in %d parts", log_path, changes_df.count(), len(partitions)
    )


def store_features(spark: SparkSession, log_path: str, features_path: str) -> None:
    """Build the feature store from the full log table."""
    log_table = StoredTable(spark, log_path)
    FeatureStore(spark, features_path).create(
        clean(as_log(log_table.read())), log_version=log_table.version().name
    )


def refresh(updates_df: DataFrame, log_path: str, features_path: str) -> None:
    """Merge updates into the log table, then recompute the feature partitions affected by removed or added rows.

    The feature store records the log version it was built from, and only log partitions changed since that version are
    read. This also catches up after an earlier run that was interrupted between writes or only merged updates.
    """
    spark = updates_df.sparkSession
    log_table = StoredTable(spark, log_path)
    feature_store = FeatureStore(spark, features_path)
    if feature_store.version() is None:
        raise FileNotFoundError(f"no stored features at {features_path}")
    merge_updates(updates_df, log_path)
    synced_version = read_version(
        spark, log_path, feature_store.version().notes["log_version"]
    )
    changed_partitions = log_table.parts_changed_since(synced_version)
    if not changed_partitions:
        return

    before_df = log_table.at(synced_version).read(changed_partitions)
    after_df = log_table.read(changed_partitions)
    changes_df = materialize(
        effective_updates(before_df, after_df.where("update_id IS NOT NULL"))
    )
    replaced_df = join_lookup(
        before_df, changes_df.select("row_id"), ["row_id"], "semi"
    )
    removed_df, added_df = (
        materialize(clean(as_log(df))) for df in (replaced_df, changes_df)
    )
    recomputed_partitions = feature_store.revise(
        removed_df, added_df, log_version=log_table.version().name
    )
    logger.info(
        "%s: %d parts engineered again", features_path, len(recomputed_partitions)
    )
