"""Exact ranks and order statistics, computed without sorting all rows of a key in a single task."""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive
from sigwatch.operators.blocks import BLOCK_COLUMN
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.series import Series, preceding_rows_frame, whole
from sigwatch.sources.scratch import checkpoint, materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers and return the rows in that order. ``order_by`` must have no ties."""
    series = Series.of(materialize(df), [], order_by)
    offset = F.get(
        F.from_json(F.lit(json.dumps(_collect_block_offsets(series))), "array<bigint>"),
        BLOCK_COLUMN,
    )
    partitioned_df = series.blocked.repartitionByRange(BLOCK_COLUMN)
    return partitioned_df.withColumn(
        output_col, offset + F.row_number().over(series.within) - 1
    ).drop(BLOCK_COLUMN)


def get_row_at_quantile(
    materialized_df: DataFrame, order_by: Sequence[str], quantile: Fraction
) -> Row | None:
    """Return the row at ``quantile`` using the nearest-rank method. Only the block containing it is sorted."""
    series = Series.of(materialized_df, [], order_by)
    offsets = _collect_block_offsets(series)
    rank = max(math.ceil(quantile * offsets[-1]), 1)
    block = bisect_left(offsets, rank) - 1
    ranked_df = series.where(f"{BLOCK_COLUMN} = {block}").blocked.withColumn(
        "_place", F.row_number().over(series.within)
    )
    return (
        ranked_df.where(f"_place = {rank - offsets[block]}")
        .drop(BLOCK_COLUMN, "_place")
        .first()
    )


def get_rows_at_ranks(series: Series, ranks_expr: str) -> DataFrame:
    """Return each key's rows at the given ranks, with the one-based ``rank`` and the key's row count ``n_rows``.

    ``ranks_expr`` is a SQL array expression over the keys and ``n_rows``. Per-block counts identify the blocks that
    contain those ranks, and only those blocks are shuffled and sorted.
    """
    sizes_df = series.summarise(_size="count(*)").withColumns(
        {
            "_start": F.coalesce(
                F.sum("_size").over(preceding_rows_frame(series.across)), F.lit(0)
            ),
            "n_rows": F.sum("_size").over(whole(series.across)),
        }
    )
    targets_df = checkpoint(
        sizes_df.where(
            f"exists({ranks_expr}, rank -> rank > _start AND rank <= _start + _size)"
        )
    )
    joined_df = join_lookup(
        series.blocked,
        targets_df,
        [*series.keys, BLOCK_COLUMN],
        "inner",
        spread_by=series.order[-1],
    )
    ranked_df = joined_df.withColumn(
        "rank", F.col("_start") + F.row_number().over(series.within)
    )
    return ranked_df.where(f"array_contains({ranks_expr}, rank)").drop(
        BLOCK_COLUMN, "_size", "_start"
    )


def exact_medians(series: Series) -> DataFrame:
    """Compute the ``median`` of the first sort column per key, averaging the two middle values for an even count."""
    middle_df = get_rows_at_ranks(series, "array((n_rows + 1) div 2, n_rows div 2 + 1)")
    return middle_df.groupBy(*series.keys).agg(F.avg(series.order[0]).alias("median"))


def assign_ids(df: DataFrame, no_satellite_expr: str = "prn IS NULL") -> DataFrame:
    """Add the submission ``id``: the row number by satellite, time and arrival, with rows lacking a satellite last."""
    order_by = ["_no_satellite", "prn", "rx_time", "row_id"]
    return add_row_numbers(
        derive(df, _no_satellite=no_satellite_expr), order_by, "id"
    ).drop("_no_satellite")


def _collect_block_offsets(series: Series) -> list[int]:
    """Return the starting row offset of each block in an unkeyed series, followed by the total row count.

    Collects one count per block to the driver, so at most ``MAX_BLOCKS`` rows.
    """
    sizes = dict(series.summarise(size="count(*)").collect())
    return list(
        accumulate(
            (sizes.get(block, 0) for block in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
