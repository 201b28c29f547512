"""DataFrame helpers for adding result columns without affecting other columns, and for checkpointing pipeline steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.functions.expressions import get_unique_column_name
from sigwatch.sources.scratch import scratch_path, scratch_scope


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into top-level columns, replacing any with the same name."""
    temp_col = get_unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Write a step's result to the shared checkpoint directory and clean up its intermediate tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
