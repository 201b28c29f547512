"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType

from sigwatch.functions.expressions import quoted, get_unique_column_name

BROADCAST_LIMIT_SETTING = "spark.sigwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# A key is hot if it accounts for this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 512


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "row_id",
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to a single task.

    The lookup is scanned to estimate its size, so it should be materialized. It is broadcast if it fits the limit.
    Otherwise a sort-merge join is used: hot keys are salted by ``spread_by`` and only their lookup rows are replicated.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    dtypes = dict(df.dtypes)
    salt = get_unique_column_name(df, "_salt")
    key_hash = F.xxhash64(*(F.col(quoted(key)).cast(dtypes[key]) for key in keys))
    is_hot = key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    salted_df = df.withColumn(
        salt,
        F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))).otherwise(0),
    )
    replicated_df = lookup_df.withColumn(
        salt,
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt], how).drop(salt)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated uncompressed size is within the broadcast limit."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        name, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
            size_exprs.append(f"coalesce(16 + 8L * size({name}), 0)")
        elif not isinstance(dtype, (NumericType, BooleanType)):
            size_exprs.append(f"coalesce(octet_length(string({name})), 0)")
    size_bytes = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
