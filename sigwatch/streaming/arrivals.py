"""Streaming Parquet file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigwatch.schema import (
    LABELLED_OBSERVATION_SCHEMA,
    OBSERVATION_SCHEMA,
    SCORE_SCHEMA,
)

FILES_PER_BATCH = 1000


def observation_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    labelled: bool = False,
) -> DataFrame:
    """Stream raw receiver observations, oldest files first."""
    return _read_parquet_stream(
        spark,
        input_dir,
        LABELLED_OBSERVATION_SCHEMA if labelled else OBSERVATION_SCHEMA,
        files_per_batch,
    )


def score_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the scores reported by live detectors, oldest files first."""
    return _read_parquet_stream(spark, input_dir, SCORE_SCHEMA, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
