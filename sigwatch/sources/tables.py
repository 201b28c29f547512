"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPLITS = ("train", "test")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the labelled (``train``) or unlabelled (``test``) receiver log."""
    return ensure_parallelism(read_table(spark, data_dir, f"{split}_observations"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a log across all cores if it has too few input splits.

    Parsing strings as numbers costs more than the shuffle. Large logs have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "row_id")
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
