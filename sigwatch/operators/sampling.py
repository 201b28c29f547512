"""Exact stratified random splits that are independent of partitioning and row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive
from sigwatch.functions.scores import LABEL
from sigwatch.operators.blocks import BLOCK_COLUMN
from sigwatch.operators.ranks import get_rows_at_ranks
from sigwatch.operators.series import Series

SEED = 42
VALIDATION_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
# Hashes are uniformly distributed, so their leading bits split a class into evenly sized blocks.
BLOCK_BITS = 12

Quotas = dict[int, list[int]]


def split_quotas(
    class_sizes: Mapping[int, int], fraction: Fraction = VALIDATION_FRACTION
) -> Quotas:
    """Return per-class validation and training counts, allocating the rounded-up fraction by largest remainder."""
    total = sum(class_sizes.values())
    n_validation = math.ceil(fraction * total)
    validation_sizes = {
        label: n_validation * size // total for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(n_validation * class_sizes[label] % total), label),
    )
    for label in by_remainder[: n_validation - sum(validation_sizes.values())]:
        validation_sizes[label] += 1
    return {
        label: [validation_sizes[label], size - validation_sizes[label]]
        for label, size in class_sizes.items()
    }


def fold_quotas(class_sizes: Mapping[int, int], n_folds: int = NUM_FOLDS) -> Quotas:
    """Return per-class row counts for each fold. Remainders are assigned round-robin, continuing across classes."""
    quotas, offset = {}, 0
    for label, size in sorted(class_sizes.items()):
        quotas[label] = [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        offset += size
    return quotas


def build_split_expr(
    materialized_df: DataFrame,
    fraction: Fraction = VALIDATION_FRACTION,
    seed: int = SEED,
) -> str:
    """Build a SQL expression over ``row_id`` and ``spoofed`` that assigns these rows to "train" or "validation".

    The split is exactly stratified by class.
    """
    bucket_expr = _build_stratified_bucket_expr(
        materialized_df, lambda sizes: split_quotas(sizes, fraction), seed
    )
    return f"if({bucket_expr} = 0, 'validation', 'train')"


def build_fold_expr(
    materialized_df: DataFrame, n_folds: int = NUM_FOLDS, seed: int = SEED
) -> str:
    """Build a SQL expression over ``row_id`` and ``spoofed`` that assigns these rows a zero-based fold index.

    Fold sizes differ by at most one, within each class and overall.
    """
    return _build_stratified_bucket_expr(
        materialized_df, lambda sizes: fold_quotas(sizes, n_folds), seed
    )


def _build_stratified_bucket_expr(
    df: DataFrame, quota_fn: Callable[[dict[int, int]], Quotas], seed: int
) -> str:
    """Build a SQL expression that assigns each class's rows to buckets of exactly the given sizes.

    Rows are ordered by a seeded hash of ``row_id``, which is collision-free for 64-bit integers. Only the hashes at
    bucket boundaries are looked up, so the table itself is never shuffled.
    """
    row_hash = f"xxhash64({seed}L, bigint(row_id))"
    hashed_df = df.selectExpr(f"{LABEL} AS label", f"{row_hash} AS draw")
    quotas = quota_fn(dict(hashed_df.groupBy("label").count().collect()))
    starts = {
        label: [end + 1 for end in accumulate(sizes[:-1])]
        for label, sizes in quotas.items()
    }
    if not starts:
        return "0"

    when_clauses = " ".join(
        f"WHEN {label} THEN array({', '.join(map(str, ranks))})"
        for label, ranks in starts.items()
    )
    series = Series(
        derive(hashed_df, **{BLOCK_COLUMN: f"shiftright(draw, {64 - BLOCK_BITS})"}),
        ("label",),
        ("draw",),
    )
    bounds = get_rows_at_ranks(series, f"CASE label {when_clauses} END").collect()
    bucket_terms = [
        f"if({LABEL} = {row.label} AND {row_hash} >= {row.draw}L, {starts[row.label].count(row.rank)}, 0)"
        for row in bounds
    ]
    return f"({' + '.join(bucket_terms) or 0})"
