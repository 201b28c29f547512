"""Range partitioning of an ordered table into similarly sized blocks, regardless of value distribution."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

BLOCK_COLUMN = "_block"
IS_OVERLAP_COLUMN = "_is_overlap"

# Target block size. Blocks grow beyond it once their number reaches MAX_BLOCKS.
ROWS_PER_BLOCK = 100_000
MAX_BLOCKS = 32_768
# Target number of rows sorted per task, even if the session has few shuffle partitions.
ROWS_PER_TASK = 400_000
# Blocks are hash-partitioned, so each shuffle partition needs several to avoid skew.
BLOCKS_PER_PARTITION = 8
SAMPLES_PER_BLOCK = 8
# Minimum block size. Below it, the planning overhead outweighs the benefit.
MIN_ROWS_SETTING = "spark.sigwatch.minRowsPerBlock"
DEFAULT_MIN_ROWS = 500


@dataclass(frozen=True)
class RangeBoundaries:
    """Sort keys that form the blocks' inclusive upper bounds, ascending with nulls first. Keys must not be NaN.

    Boundaries come from a sample of bounded size. Block assignment is then a pure function of the row, so it is
    deterministic across task retries and needs no shuffle.
    """

    key_type: StructType
    keys: list[Row]
    n_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], max_blocks: int = MAX_BLOCKS
    ) -> RangeBoundaries:
        """Sample boundaries at regular row intervals. ``df`` is scanned twice and should be materialized."""
        keys_df = df.select(*order_by)
        n_rows = keys_df.count()
        key_type = keys_df.schema.toNullable()
        n_blocks = min(_block_count(df.sparkSession, n_rows), max_blocks)
        if n_blocks < 2:
            return cls(key_type, [], n_rows)
        sample = keys_df.sample(
            min(1.0, n_blocks * SAMPLES_PER_BLOCK / n_rows), seed=0
        ).collect()
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        stride = max(2, math.ceil(len(sample) / n_blocks))
        return cls(key_type, list(dict.fromkeys(sample[stride::stride])), n_rows)

    def assign(self, df: DataFrame, overlap: bool = False) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of boundaries that sort before the row.

        With ``overlap``, each boundary row is duplicated at the start of the next block, with ``IS_OVERLAP_COLUMN``
        set to 1.
        """
        key, node = F.col("_key"), F.col("_node")
        # Cast the key to the boundaries' exact type once, to avoid a cast in every comparison.
        search_df = df.withColumns(
            {
                "_key": F.struct(*self.key_type.names).cast(self.key_type),
                "_node": F.lit(0),
            }
        )
        # Binary search with one projection per level supports codegen, unlike a higher-order function.
        for bit in reversed(range(len(self.keys).bit_length())):
            level_keys = self._literal(self.keys[(1 << bit) - 1 :: 2 << bit])
            search_df = search_df.withColumn(
                "_node",
                node * 2 + F.when(F.get(level_keys, node) < key, 1).otherwise(0),
            )

        block_ids = F.array(node)
        if overlap:
            block_ids = F.when(
                F.get(self._literal(self.keys), node) == key, F.array(node, node + 1)
            ).otherwise(block_ids)
        # posexplode also keeps the optimizer from inlining all levels into downstream filters and join keys.
        assigned_df = search_df.select(
            "*", F.posexplode(block_ids).alias(IS_OVERLAP_COLUMN, BLOCK_COLUMN)
        ).drop("_key", "_node")
        return assigned_df if overlap else assigned_df.drop(IS_OVERLAP_COLUMN)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the boundaries as a DataFrame of at most ``MAX_BLOCKS`` rows."""
        return spark.range(1, numPartitions=1).select(
            F.inline(self._literal(self.keys))
        )

    def _literal(self, keys: list[Row]) -> Column:
        keys_json = json.dumps([key.asDict() for key in keys], default=str)
        return F.from_json(
            F.lit(keys_json), ArrayType(self.key_type), {"mode": "FAILFAST"}
        )


def deal_blocks(
    blocked: DataFrame, keys: Sequence[str], n_rows: int, in_order: bool = False
) -> DataFrame:
    """Repartition by block, so that downstream windows and joins by block need no further shuffle.

    The partition count scales with ``n_rows``; inputs that fit in one task are left for Spark to size.
    With ``in_order``, range partitioning preserves the block order.
    """
    if n_rows <= ROWS_PER_TASK:
        return blocked.repartitionByRange(BLOCK_COLUMN) if in_order else blocked
    shuffle_partitions = int(
        blocked.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, min(math.ceil(n_rows / ROWS_PER_TASK), MAX_BLOCKS)
    )
    return (
        blocked.repartitionByRange(n_partitions, BLOCK_COLUMN)
        if in_order
        else blocked.repartition(n_partitions, *keys, BLOCK_COLUMN)
    )


def _block_count(spark: SparkSession, n_rows: int) -> int:
    blocks_for_balance = BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_at_min_size = n_rows // int(
        spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))
    )
    return max(
        min(blocks_for_balance, blocks_at_min_size), math.ceil(n_rows / ROWS_PER_BLOCK)
    )
