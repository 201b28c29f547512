"""Ingestion, feature engineering and scoring jobs for a delivery of receiver CSV files."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import FIXED_THRESHOLD
from sigwatch.model.registry import ModelRegistry
from sigwatch.operators.cleaning import fill_missing, filter_valid
from sigwatch.operators.encoding import build_inputs_per_model
from sigwatch.operators.features import add_features
from sigwatch.operators.series import Series
from sigwatch.operators.thresholds import apply_threshold
from sigwatch.schema import DERIVED_FEATURES
from sigwatch.sources.csv_files import write_csv
from sigwatch.sources.deliveries import COLUMNS, Delivery
from sigwatch.sources.scratch import materialize
from sigwatch.sources.versions import new_version

logger = logging.getLogger(__name__)


def ingest_delivery(lines: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``observations``, ``quarantine`` and ``rejected_files`` as one version and return the observations.

    A rerun publishes a new version that supersedes the previous one, so rows are never duplicated.
    """
    spark = lines.sparkSession
    delivery = Delivery.of(lines)
    delivery = replace(delivery, lines=materialize(delivery.lines.where("accepted")))
    observations_df = delivery.observations()
    with new_version(spark, out_dir) as version:
        observations_df.write.parquet(f"{version.path}/observations")
        delivery.quarantine().write.parquet(f"{version.path}/quarantine")
        _write_file_reports(lines, delivery, version.path)
    return spark.read.schema(observations_df.schema).parquet(
        f"{version.path}/observations"
    )


def engineer_delivery(lines: DataFrame, out_dir: str) -> DataFrame:
    """Compute features for each accepted file independently and publish ``features``, partitioned by ``file_id``."""
    spark = lines.sparkSession
    delivery = Delivery.of(lines)
    valid_df = materialize(filter_valid(delivery.observations()))
    features_df = fill_missing(
        add_features(valid_df, ["file_id", "prn"], arrival="line_no")
    )
    with new_version(spark, out_dir) as version:
        features_df.hint("rebalance", "file_id").write.partitionBy("file_id").parquet(
            f"{version.path}/features"
        )
        _write_file_reports(lines, delivery, version.path)
    return (
        spark.read.schema(features_df.schema)
        .parquet(f"{version.path}/features")
        .select(*features_df.columns)
    )


def score_delivery(
    lines: DataFrame,
    registry: ModelRegistry,
    out_dir: str,
    threshold: float = FIXED_THRESHOLD,
) -> DataFrame:
    """Compute features per accepted file, score them with every saved detector and publish the results as one version.

    ``submissions`` has one partition per detector and file with valid rows, written as ``Id,spoofed`` CSV with a header
    and sorted by ``Id``. ``summary`` has each submission's score range and flagged count. ``report`` counts each file's
    valid, dead and malformed lines, and ``quarantine`` holds the malformed ones. A rerun supersedes the previous version.

    A model input that is neither an ingested nor a derived column is parsed as a number from the CSV column with exactly
    that name. Returns the ``decisions`` table, which maps each submission row back to its source line.
    """
    spark = lines.sparkSession
    feature_names = {name for names in registry.manifests.values() for name in names}
    extra_headers = sorted(
        feature_names - {None, "file_id", "line_no", *COLUMNS, *DERIVED_FEATURES}
    )
    # Alias extra columns by index: Spark is case-insensitive, so a header such as CN0 would collide with cn0.
    aliases = {header: f"extra_{index}" for index, header in enumerate(extra_headers)}
    manifests = {
        model_id: [aliases.get(name, name) for name in names]
        for model_id, names in registry.manifests.items()
    }

    delivery = Delivery.of(lines, aliases)
    delivery = replace(delivery, lines=materialize(delivery.lines))
    numbered_df = materialize(
        _with_submission_ids(filter_valid(delivery.observations()))
    )
    features_df = fill_missing(
        add_features(numbered_df, ["file_id", "prn"], arrival="line_no")
    )
    scored_df = registry.score(
        build_inputs_per_model(
            features_df, manifests, registry.categories, ["file_id", "line_no", "id"]
        )
    )
    predictions_df = apply_threshold(scored_df, threshold).select(
        "model_id", "file_id", "line_no", "id", "p", "spoofed"
    )

    with new_version(spark, out_dir, threshold=threshold) as version:
        predictions_df.write.parquet(f"{version.path}/decisions")
        decisions_df = spark.read.schema(predictions_df.schema).parquet(
            f"{version.path}/decisions"
        )
        _write_submissions(decisions_df, version.path)
        delivery.report().write.parquet(f"{version.path}/report")
        delivery.quarantine().write.parquet(f"{version.path}/quarantine")
        _write_file_reports(lines, delivery, version.path)
    return decisions_df


def _with_submission_ids(valid_df: DataFrame) -> DataFrame:
    """Add ``id``, a zero-based row number per file, ordered by satellite (nulls last), time and line number."""
    order_cols = ["_no_satellite", "prn", "rx_time", "line_no"]
    series = Series.of(
        derive(valid_df, _no_satellite="prn IS NULL"), ["file_id"], order_cols
    )
    return series.with_running_sums(place="1").rows.selectExpr(
        *valid_df.columns, "place - 1 AS id"
    )


def _write_submissions(decisions_df: DataFrame, version_dir: str) -> None:
    partition_cols = ["model_id", "file_id"]
    write_csv(
        decisions_df.selectExpr(*partition_cols, "id AS Id", "spoofed").orderBy(
            *partition_cols, "Id"
        ),
        f"{version_dir}/submissions",
        partition_cols,
    )
    summary_df = decisions_df.groupBy(*partition_cols).agg(
        *to_aliased_columns(
            p_min="min(p)", p_max="max(p)", n_flagged="count_if(spoofed = 1)"
        )
    )
    summary_df.write.parquet(f"{version_dir}/summary")


def _write_file_reports(lines: DataFrame, delivery: Delivery, version_dir: str) -> None:
    rejected_df = delivery.rejected_files()
    rejected_df.write.parquet(f"{version_dir}/rejected_files")
    if "file_name" in lines.columns:
        lines.select("file_id", "file_name").distinct().write.parquet(
            f"{version_dir}/file_names"
        )
    # Log one warning per set of missing columns rather than one per file.
    for missing_columns, n_files in (
        rejected_df.groupBy("missing_columns").count().collect()
    ):
        logger.warning(
            "skipped %d file(s) lacking %s; see %s/rejected_files",
            n_files,
            missing_columns,
            version_dir,
        )
