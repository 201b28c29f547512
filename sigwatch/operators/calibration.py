"""Exact isotonic regression of labels on scores."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.operators.blocks import BLOCK_COLUMN, RangeBoundaries
from sigwatch.operators.series import Series
from sigwatch.sources.scratch import materialize

# Number of adjacent blocks whose pools are merged in one task.
FAN_IN = 64


def calibrate(
    scores_df: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Return the row count, spoofed count and isotonic fit ``calibrated_p`` for each key and distinct ``p``.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so blocks of scores are
    pooled in parallel and then tree-reduced to a single block. Pools have distinct rates, so n rows produce at most
    about n^(2/3) pools, and typically n^(1/3).
    """
    counts_df = materialize(
        scores_df.groupBy(*keys, "p").agg(
            *to_aliased_columns(n_rows="count(*)", n_spoofed="count_if(spoofed = 1)")
        )
    )
    boundaries = RangeBoundaries.of(counts_df, [*keys, "p"])
    pools_df = boundaries.assign(counts_df)
    n_blocks = len(boundaries.keys) + 1
    while True:
        pools_df = pools_df.groupBy(*keys, BLOCK_COLUMN).applyInPandas(
            pool_violators, pools_df.schema
        )
        if n_blocks == 1:
            break
        pools_df = derive(
            pools_df, **{BLOCK_COLUMN: f"int({BLOCK_COLUMN} div {fan_in})"}
        )
        n_blocks = -(-n_blocks // fan_in)

    # Each pool is keyed by its lowest score. Rates increase across pools, so a running maximum forward-fills them.
    rates_df = materialize(
        pools_df.selectExpr(*keys, "p", "n_spoofed / n_rows AS rate")
    )
    combined_df = boundaries.assign(
        counts_df.unionByName(rates_df, allowMissingColumns=True)
    )
    filled_series = Series(combined_df, tuple(keys), ("p", "n_rows")).with_running_max(
        calibrated_p="rate"
    )
    return filled_series.rows.where("rate IS NULL").drop("rate")


def pool_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent points until spoofed rates are strictly increasing. Each pool keeps its lowest score."""
    points = points.sort_values("p")
    pools: list[tuple[int, int, int]] = []
    for idx, (row_count, spoofed_count) in enumerate(
        zip(points["n_rows"].tolist(), points["n_spoofed"].tolist())
    ):
        start_idx = idx
        while pools and pools[-1][2] * row_count >= spoofed_count * pools[-1][1]:
            start_idx, prev_row_count, prev_spoofed_count = pools.pop()
            row_count = row_count + prev_row_count
            spoofed_count = spoofed_count + prev_spoofed_count
        pools.append((start_idx, row_count, spoofed_count))
    start_indices, n_rows, n_spoofed = map(list, zip(*pools))
    return points.iloc[start_indices].assign(n_rows=n_rows, n_spoofed=n_spoofed)
