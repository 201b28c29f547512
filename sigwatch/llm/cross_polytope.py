"""Approximate nearest neighbours using cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a unit vector with three rounds of random sign flips and fast Hadamard transforms, and returns the
nearest signed axis. A table's bucket key concatenates enough hashes to keep buckets small. Each query probes its
top-scoring buckets in every table; probes and indexed rows are shuffled by bucket, and candidates are ranked by exact
distance. Large buckets are split into tiles, never truncated.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.batches import unflatten_lists
from sigwatch.llm.tiles import map_tiles
from sigwatch.llm.vectors import (
    as_matrix,
    infer_shape,
    filter_finite_vectors,
    top_k_indices_per_row,
    deduplicate_vectors,
    rank_top_k,
)
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import materialize

BUCKET_ROWS = 1024
TILE_ROWS = 8192
# Maximum number of elements in an intermediate array.
_MAX_MATRIX_CELLS = 1 << 21
_PAIR_SCHEMA = "query_id long, vec_id long, score double"


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. The row length must be a power of two."""
    length = vectors.shape[1]
    for _ in range(length.bit_length() - 1):
        even, odd = vectors[:, ::2], vectors[:, 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=1)
    return vectors / math.sqrt(length)


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """LSH parameters: random ``signs`` indexed by table, hash and round, and the number of ``axes`` for each hash."""

    signs: np.ndarray
    axes: tuple[int, ...]
    dimension: int

    @classmethod
    def sized_for(
        cls, num_rows: int, dimension: int, num_tables: int, bucket_rows: int, seed: int
    ) -> CrossPolytopeHasher:
        """Create a hasher with one full hash per table, adding full or partial hashes to target ``bucket_rows``."""
        padded_dim = max(16, 1 << (dimension - 1).bit_length())
        bits_per_hash = padded_dim.bit_length()
        key_bits = max(bits_per_hash, (num_rows // bucket_rows).bit_length())
        axes = tuple(
            1 << (min(bits_per_hash, key_bits - used_bits) - 1)
            for used_bits in range(0, key_bits, bits_per_hash)
        )
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (num_tables, len(axes), 3, padded_dim)
            ),
            axes,
            dimension,
        )

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table. Using this many probes makes a search exhaustive."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top ``num_probes`` buckets per table, starting with the bucket it hashes to."""
        batch_size = max(
            1, _MAX_MATRIX_CELLS // (num_probes * 2 * self.signs.shape[-1])
        )
        return np.concatenate(
            [
                self._buckets(vectors[i : i + batch_size], num_probes)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        num_vectors = len(vectors)
        unit_vectors = np.zeros((num_vectors, self.signs.shape[-1]))
        unit_vectors[:, : self.dimension] = vectors / np.abs(vectors).max(
            axis=1, keepdims=True
        )
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        keys_by_table = []
        for table_id, table_signs in enumerate(self.signs):
            keys = np.full((num_vectors, 1), table_id)
            scores = np.zeros((num_vectors, 1))
            for hash_signs, num_axes in zip(table_signs, self.axes):
                rotated = unit_vectors
                for signs in hash_signs:
                    rotated = hadamard_transform(rotated * signs)
                # A bucket's score is the sum of the projections onto its signed axes, so beam search is exact.
                projections = np.concatenate(
                    [rotated[:, :num_axes], -rotated[:, :num_axes]], axis=1
                )
                sums = (scores[:, :, None] + projections[:, None, :]).reshape(
                    num_vectors, -1
                )
                top_idx = (
                    np.argsort(-sums, axis=1, kind="stable")[:, :num_probes]
                    if num_probes > 1
                    else sums.argmax(1)[:, None]
                )
                keys = np.take_along_axis(keys, top_idx // (2 * num_axes), axis=1) * (
                    2 * num_axes
                ) + top_idx % (2 * num_axes)
                scores = np.take_along_axis(sums, top_idx, axis=1)
            keys_by_table.append(keys)
        return np.concatenate(keys_by_table, axis=1)

    def with_buckets(self, vectors: DataFrame, num_probes: int) -> DataFrame:
        """Add a ``buckets`` array column computed from the ``vector`` column."""

        @F.arrow_udf("array<long>")
        def buckets_udf(column: pa.Array) -> pa.Array:
            keys = self.buckets(as_matrix(column, self.dimension), num_probes)
            return unflatten_lists(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )

        return vectors.withColumn("buckets", buckets_udf("vector"))


@dataclass(frozen=True)
class LSHIndex:
    """A materialized table of ``vec_id``, ``vector`` and ``buckets``, and the hasher used to build it."""

    rows: DataFrame
    hasher: CrossPolytopeHasher


def build_index(
    embeddings: DataFrame,
    num_tables: int = 4,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 0,
) -> LSHIndex:
    """Build an LSH index from the ``vec_id`` and ``embedding`` columns.

    Rows are dropped if their id is null, or their vector is null, empty or zero, contains a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id. No other column is read.
    """
    vectors = _filter_nonzero_vectors(embeddings)
    hasher = CrossPolytopeHasher.sized_for(
        *infer_shape(vectors), num_tables, bucket_rows, seed
    )
    return LSHIndex(
        materialize(
            hasher.with_buckets(deduplicate_vectors(vectors, hasher.dimension), 1)
        ),
        hasher,
    )


def search(
    index: LSHIndex,
    queries: DataFrame,
    k: int = 10,
    num_probes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is Euclidean distance, with ties broken by the smaller id. Queries are filtered as in :func:`build_index`
    and never match the row with their own id. ``num_probes`` is per table and defaults to the result of
    :func:`tune_probes`. Queries with fewer than ``k`` matches are retried with more probes until they have ``k`` or the
    search is exhaustive. The result is empty if there are no queries or indexed rows.
    """
    pending_queries = materialize(
        deduplicate_vectors(_filter_nonzero_vectors(queries), index.hasher.dimension)
    )
    num_probes = num_probes or tune_probes(
        index, pending_queries.toDF("vec_id", "embedding"), k
    )
    results = None
    while True:
        matches = materialize(
            _probe_index(index, pending_queries, k, num_probes, tile_rows)
        )
        completed_ids = matches.where(F.col("rank") == k).select("query_id")
        pending_queries = materialize(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        )
        finished = (
            num_probes >= index.hasher.buckets_per_table or pending_queries.isEmpty()
        )
        matches = (
            matches if finished else matches.join(completed_ids, "query_id", "semi")
        )
        results = matches if results is None else results.union(matches)
        if finished:
            return results
        num_probes = min(8 * num_probes, index.hasher.buckets_per_table)


def tune_probes(
    index: LSHIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.96,
    sample_size: int = 100,
) -> int:
    """Return the fewest probes per table that reach ``target_recall`` on at most ``sample_size`` queries.

    The brute-force ground truth takes one scan of the index, which is not shuffled. The sample is only used for tuning.
    """
    hasher = index.hasher
    sample = (
        deduplicate_vectors(_filter_nonzero_vectors(queries), hasher.dimension)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
    )
    sample = sample.toArrow().sort_by("vec_id")

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbours(
                sample, pa.table(batch), hasher.dimension, k, carry=("buckets",)
            ).to_batches()

    ground_truth = rank_top_k(
        index.rows.mapInArrow(
            find_exact_neighbours, f"{_PAIR_SCHEMA}, buckets array<long>"
        ),
        k,
        F.asc("score"),
    ).toArrow()
    if not len(ground_truth):
        return hasher.buckets_per_table
    query_ids = ground_truth["query_id"].to_numpy()
    true_buckets = as_matrix(ground_truth["buckets"], len(hasher.signs))

    def meets_target_recall(num_probes: int) -> bool:
        probed = zip(
            sample["vec_id"].to_numpy(),
            hasher.buckets(as_matrix(sample["vector"], hasher.dimension), num_probes),
        )
        return sum(
            np.isin(true_buckets[query_ids == query_id], keys).any(axis=1).sum()
            for query_id, keys in probed
        ) >= target_recall * len(ground_truth)

    upper_bound = 1
    while not meets_target_recall(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, lo=upper_bound // 2 + 1, key=meets_target_recall
    )


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).where(
        F.exists("vector", lambda component: component != 0)
    )


def _probe_index(
    index: LSHIndex, queries: DataFrame, k: int, num_probes: int, tile_rows: int
) -> DataFrame:
    dimension = index.hasher.dimension

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector", F.explode("buckets").alias("bucket"))

    def count_bucket_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_col)
        )

    def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(query_rows, index_rows, dimension, k)

    left, right = explode_buckets(
        materialize(index.hasher.with_buckets(queries, num_probes))
    ), explode_buckets(index.rows)
    tile_grid = materialize(
        count_bucket_splits(left, "left_parts").join(
            count_bucket_splits(right, "right_parts"), "bucket"
        )
    )
    left, right = (
        join_lookup(side, tile_grid, ["bucket"], "inner", spread_by="vec_id")
        for side in (left, right)
    )
    pairs = map_tiles(left, right, ["bucket"], "vec_id", search_tile, _PAIR_SCHEMA)
    # A row matches a query at most once per table, so the top k * num_tables results contain the top k distinct rows.
    distinct_pairs = rank_top_k(
        pairs, k * len(index.hasher.signs), F.asc("score")
    ).dropDuplicates(["query_id", "vec_id"])
    return rank_top_k(distinct_pairs, k, F.asc("score")).select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_nearest_neighbours(
    queries: pa.Table,
    rows: pa.Table,
    dimension: int,
    k: int,
    carry: tuple[str, ...] = (),
) -> pa.Table:
    """Find each query's ``k`` nearest rows: select candidates with a matrix product, then rank by exact distance."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors, row_vectors = (
        as_matrix(table["vector"], dimension).astype(np.float64)
        for table in (queries, rows)
    )
    row_sq_norms = np.square(row_vectors).sum(axis=1)
    kth = min(k, len(rows) - 1)
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    block_size = max(1, _MAX_MATRIX_CELLS // max(1, len(rows)))
    for start in range(0, len(queries) if len(rows) else 0, block_size):
        block = query_vectors[start : start + block_size]
        sq_norm_sums = np.square(block).sum(axis=1)[:, None] + row_sq_norms
        approx_sq_dists = sq_norm_sums - 2 * block @ row_vectors.T
        tolerances = sq_norm_sums * 1e-12
        # The threshold allows for floating-point error and for a self-match among the nearest rows.
        thresholds = np.partition(approx_sq_dists + tolerances, kth, axis=1)[
            :, kth, None
        ]
        query_idx, row_idx = np.nonzero(
            ~(approx_sq_dists - tolerances > thresholds)
            & (query_ids[start : start + block_size, None] != row_ids)
        )
        chunks = np.array_split(
            np.arange(len(row_idx)), 1 + len(row_idx) * dimension // _MAX_MATRIX_CELLS
        )
        distances = np.concatenate(
            [
                np.linalg.norm(
                    block[query_idx[chunk]] - row_vectors[row_idx[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        top_idx = top_k_indices_per_row(query_idx, distances, row_ids[row_idx], k)
        results.append(
            (start + query_idx[top_idx], row_idx[top_idx], distances[top_idx])
        )
    query_idx, row_idx, distances = map(np.concatenate, zip(*results))
    passthrough_cols = {name: rows[name].take(row_idx) for name in carry}
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": distances,
            **passthrough_cols,
        }
    )
