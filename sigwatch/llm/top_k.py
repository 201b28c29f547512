"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vectors are split into ``m`` subvectors. For a query, each subvector ranks all rows by partial score, forming a *list*.

1. Collect the top entries of each list. Their k-th best full score is a lower bound (``floor``) on the true k-th best.
2. A row that reaches this bound must score at least ``floor / m`` in some list, so fetch every entry at or above that
   cutoff. Rows found in all lists now have a full score and tighten the lower bound. Prune the rows whose upper bound
   (their known partial scores plus the maximum possible from the other lists) is below it.
3. Compute exact scores for the remaining candidates.

Lists are computed in tiles (a block of queries by a block of rows), so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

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

TILE_COMPONENTS = 1 << 20
# Phase 1 takes the top HEAD_FACTOR * k entries of each list. Larger values give a tighter lower bound.
HEAD_FACTOR = 10
_MAX_MATRIX_CELLS = 1 << 21
_MIN_SCORE = -(1 << 62)

# Takes a block of queries, the row ids and the partial scores; returns the selected (query indices, row indices).
_Selector = Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def search(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    num_lists: int = 2,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Only ``vec_id`` and ``embedding`` are read from each input. Each component ``x`` is quantized to
    ``floor(scale * x)``. Ties go to the smaller id, and a query never matches the row with its own id. Rows are dropped
    if their id is null, or their vector is null or empty, has a null or non-finite component, or differs from the most
    common length. Rows are deduplicated by id. The result is empty if either input is empty. Scores that overflow
    64 bits raise an error.
    """
    num_vectors, dimension = infer_shape(filter_finite_vectors(embeddings))
    width = -(-dimension // num_lists)

    def quantize(df: DataFrame) -> DataFrame:
        quantized = F.transform(
            "vector", lambda component: F.floor(component.cast("double") * scale)
        )
        padded = F.concat(
            quantized,
            F.array_repeat(F.lit(0).cast("long"), width * num_lists - dimension),
        )
        return deduplicate_vectors(filter_finite_vectors(df), dimension).withColumn(
            "vector", padded
        )

    corpus = materialize(_prune_duplicate_vectors(quantize(embeddings), k))
    queries = materialize(quantize(queries))
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    grid = {
        "left_parts": F.lit(
            max(1, math.ceil(queries.count() * width / tile_components))
        ),
        "right_parts": F.lit(
            max(parallelism, math.ceil(num_vectors * width / tile_components))
        ),
    }

    def scan_lists(query_df: DataFrame, selector: _Selector) -> DataFrame:
        return _compute_partial_scores(
            query_df.withColumns(grid),
            corpus.withColumns(grid),
            num_lists,
            width,
            selector,
        )

    heads = rank_top_k(
        scan_lists(queries, _make_top_n_selector(k + 1)),
        HEAD_FACTOR * k,
        F.desc("partial"),
        "list_no",
    )
    head_scores = materialize(
        _compute_full_scores(
            heads.select("query_id", "vec_id").distinct(), queries, corpus
        )
    )
    lower_bounds = _get_kth_scores(head_scores, k)

    bounded_queries = join_lookup(
        queries,
        lower_bounds.withColumnRenamed("query_id", "vec_id"),
        ["vec_id"],
        "inner",
        "vec_id",
    )
    partial_sums = scan_lists(
        bounded_queries, _make_cutoff_selector(num_lists)
    ).groupBy("query_id", "vec_id")
    partial_sums = materialize(
        partial_sums.agg(
            F.sum("partial").alias("score"), (num_lists - F.count("*")).alias("unseen")
        )
    )
    known_scores = head_scores.union(
        partial_sums.where("unseen = 0").drop("unseen")
    ).distinct()
    thresholds = materialize(
        lower_bounds.join(
            _get_kth_scores(known_scores, k).selectExpr("query_id", "floor AS raised"),
            "query_id",
        )
    )
    max_unseen_score = F.expr(f"(floor - pmod(floor, {num_lists})) div {num_lists}")
    candidates = join_lookup(
        partial_sums.where("unseen > 0"), thresholds, ["query_id"], "inner", "vec_id"
    )
    candidates = candidates.where(
        F.col("score") + F.col("unseen") * max_unseen_score >= F.col("raised")
    )

    candidate_scores = rank_top_k(
        _compute_full_scores(candidates.select("query_id", "vec_id"), queries, corpus),
        k,
        F.desc("score"),
    )
    scores = known_scores.union(candidate_scores.drop("rank")).distinct()
    return rank_top_k(scores, k, F.desc("score")).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` copies of each vector. Duplicates always tie, so later ones cannot reach the top k."""
    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("copy_no", copy_no)
        .where(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def _compute_partial_scores(
    queries: DataFrame,
    corpus: DataFrame,
    num_lists: int,
    width: int,
    selector: _Selector,
) -> DataFrame:
    """Return ``query_id``, ``vec_id``, ``list_no`` and the ``partial`` score of the entries selected in each tile."""

    def explode_subvectors(df: DataFrame) -> DataFrame:
        subvectors = F.array(
            *(
                F.slice("vector", list_no * width + 1, width)
                for list_no in range(num_lists)
            )
        )
        return df.select(
            "*", F.posexplode(subvectors).alias("list_no", "components")
        ).drop("vector")

    def score_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.Table:
        row_ids = corpus_tile["vec_id"].to_numpy()
        matrix = as_matrix(corpus_tile["components"], width)
        results = [[np.zeros(0, np.int64)] * 4]
        batch_size = max(1, _MAX_MATRIX_CELLS // max(1, len(corpus_tile)))
        for start in range(0, len(query_tile) if len(corpus_tile) else 0, batch_size):
            batch = query_tile.slice(start, batch_size)
            query_ids = batch["vec_id"].to_numpy()
            list_nos = batch["list_no"].to_numpy()
            partials = _exact_inner_products(
                as_matrix(batch["components"], width), matrix
            )
            query_idx, row_idx = selector(batch, row_ids, partials)
            results.append(
                [
                    query_ids[query_idx],
                    row_ids[row_idx],
                    list_nos[query_idx],
                    partials[query_idx, row_idx],
                ]
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "list_no", "partial"],
        )

    schema = "query_id long, vec_id long, list_no long, partial long"
    selected = map_tiles(
        explode_subvectors(queries),
        explode_subvectors(corpus),
        ["list_no"],
        "vec_id",
        score_tile,
        schema,
    )
    return selected.where("query_id != vec_id")


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer rows, using faster floating-point arithmetic when it is exact."""
    bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if bound < 2**52:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    if bound >= -_MIN_SCORE:
        raise OverflowError("inner products do not fit in 64 bits; lower the scale")
    return left @ right.T


def _make_top_n_selector(n: int) -> _Selector:
    def select(
        queries: pa.Table, row_ids: np.ndarray, partials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        kth = max(0, len(row_ids) - n)
        query_idx, row_idx = np.nonzero(
            partials >= np.partition(partials, kth, axis=1)[:, kth, None]
        )
        top_idx = top_k_indices_per_row(
            query_idx, -partials[query_idx, row_idx], row_ids[row_idx], n
        )
        return query_idx[top_idx], row_idx[top_idx]

    return select


def _make_cutoff_selector(num_lists: int) -> _Selector:
    def select(
        queries: pa.Table, row_ids: np.ndarray, partials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Rows with an id above floor_id lose the tie-break, so they must strictly exceed the lower bound.
        min_scores = queries["floor"].to_numpy()[:, None] + (
            row_ids > queries["floor_id"].to_numpy()[:, None]
        )
        return np.nonzero(partials >= -(-min_scores // num_lists))

    return select


def _get_kth_scores(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best score and row id. A query is absent only if phase 1 found all its candidates."""
    kth = rank_top_k(scores, k, F.desc("score")).where(F.col("rank") == k)
    return materialize(
        kth.selectExpr("query_id", "score AS floor", "vec_id AS floor_id")
    )


def _compute_full_scores(
    pairs: DataFrame, queries: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Compute the full inner-product ``score`` for each (``query_id``, ``vec_id``) pair."""
    pairs = join_lookup(pairs, corpus, ["vec_id"], "inner", spread_by="query_id")
    pairs = join_lookup(
        pairs,
        queries.toDF("query_id", "query"),
        ["query_id"],
        "inner",
        spread_by="vec_id",
    )
    score = F.aggregate(
        F.zip_with("query", "vector", lambda a, b: a * b),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return pairs.select("query_id", "vec_id", score.alias("score"))
