"""Shared vector search helpers for filtering input vectors and ranking each query's results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm.batches import flatten_lists


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a non-empty ``embedding`` of finite numbers."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_df = df.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def infer_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return ``(count, length)`` for the most common vector length. Ties go to the greater length."""
    length_counts = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .select("count", "length")
    )
    return tuple(
        length_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 1)
    )


def deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to vectors of length ``dimension`` and deduplicate by ``vec_id``, keeping the smallest vector."""
    return (
        vectors.where(F.size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def rank_top_k(
    results: DataFrame, k: int, order_by: Column, *partition_cols: str
) -> DataFrame:
    """Return the top ``k`` results per ``query_id`` with a 1-based ``rank``. Ties go to the smaller ``vec_id``."""
    window = Window.partitionBy("query_id", *partition_cols).orderBy(order_by, "vec_id")
    return results.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors)[0].reshape(len(vectors), dimension)


def top_k_indices_per_row(
    rows: np.ndarray, keys: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` entries with the smallest keys in each row, breaking ties by id."""
    order = np.lexsort((ids, keys, rows))
    return order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
