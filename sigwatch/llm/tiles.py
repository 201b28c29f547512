"""Compare two DataFrames in tiles of bounded size, regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides so that each left/right row pair with the same join key is in exactly one ``compare`` call.

    Both sides must have ``left_parts`` and ``right_parts`` columns, constant per key, giving each side's bucket count.
    Rows are bucketed by a hash of ``spread_by``. Each call receives one bucket per side, and either may be empty.
    """

    def hash_to_bucket(num_buckets_col: str) -> Column:
        return F.pmod(F.xxhash64(spread_by), F.col(num_buckets_col)).cast("int")

    def explode_buckets(num_buckets_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col).cast("int") - 1))

    def group_by_tile(df: DataFrame, left_bucket: Column, right_bucket: Column):
        # Aliasing assigns new expression ids, which avoids ambiguity when both sides come from the same DataFrame.
        data_cols = [
            F.col(name).alias(name)
            for name in df.columns
            if name not in ("left_parts", "right_parts")
        ]
        bucketed_df = df.select(
            *data_cols, left_bucket.alias("left_part"), right_bucket.alias("right_part")
        )
        return bucketed_df.groupBy(*join_keys, "left_part", "right_part")

    left_groups = group_by_tile(
        left, hash_to_bucket("left_parts"), explode_buckets("right_parts")
    )
    return left_groups.cogroup(
        group_by_tile(
            right, explode_buckets("left_parts"), hash_to_bucket("right_parts")
        )
    ).applyInArrow(compare, schema)
