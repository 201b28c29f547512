"""Queries on the delivered CSV files in the table ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.jobs.deliveries import engineer_delivery, ingest_delivery, score_delivery
from sigwatch.model.registry import ModelRegistry
from sigwatch.schema import DERIVED_FEATURES
from sigwatch.sources.deliveries import Delivery, infer_columns
from sigwatch.sources.scratch import scratch_path
from sigwatch.sources.tables import read_table


def ingest_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files with varying schemas into one typed table, quarantining invalid files and malformed lines."""
    return ingest_delivery(
        read_table(spark, data_dir, "csv_lines"),
        out_dir or scratch_path(spark, "delivery"),
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status, missing required columns and valid line count."""
    return Delivery.of(read_table(spark, data_dir, "csv_lines")).report()


def engineer_each_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute features for a whole delivery in one run, with lags and statistics partitioned by file."""
    features = engineer_delivery(
        read_table(spark, data_dir, "csv_lines"),
        out_dir or scratch_path(spark, "delivery"),
    )
    return features.select("file_id", "line_no", "prn", "rx_time", *DERIVED_FEATURES)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type (numeric or text) from all its values and report its role in training."""
    return infer_columns(read_table(spark, data_dir, "csv_lines"))


def label_delivered_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run batch inference on raw files, producing one submission per file and saved detector."""
    lines = read_table(spark, data_dir, "csv_lines")
    registry = ModelRegistry.load(spark, data_dir)
    return score_delivery(lines, registry, out_dir or scratch_path(spark, "delivery"))
