"""Tests that block-partitioned windows match standard Spark windows and keep partitions small under data skew."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sigwatch.operators.blocks import BLOCK_COLUMN, MIN_ROWS_SETTING, RangeBoundaries
from sigwatch.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from sigwatch.operators.ranks import exact_medians, add_row_numbers, get_row_at_quantile
from sigwatch.operators.running import moving_statistics
from sigwatch.operators.series import Series, preceding_rows_frame, through, whole
from tests.comparison import assert_same_rows

N_ROWS = 6000
KEYS, ORDER = ["key"], ["time", "row_id"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one key and timestamp, with some null keys and infinite times."""
    return spark.range(N_ROWS, numPartitions=5).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id % 11 END AS key",
        "CASE WHEN id % 2 = 0 THEN 0d WHEN id % 13 = 0 THEN double('-inf') ELSE hash(id) % 500 / 7 END AS time",
        "hash(id, 1) % 1000 AS value",
    )


@pytest.fixture
def plain(spark):
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


def test_blocks_are_ordered_and_balanced_under_key_and_time_skew(skewed):
    blocks = [
        row[BLOCK_COLUMN]
        for row in Series.of(skewed, KEYS, ORDER)
        .blocked.orderBy(*KEYS, *ORDER)
        .collect()
    ]
    assert blocks == sorted(blocks)
    assert max(blocks.count(block) for block in set(blocks)) < N_ROWS / 12


def test_range_boundaries_respect_max_blocks(skewed, configure):
    configure("spark.sql.shuffle.partitions", 10_000)
    assert len(RangeBoundaries.of(skewed, ORDER, max_blocks=20).keys) < 20


def test_previous_matches_lag(skewed, plain):
    actual = Series.paired(skewed, KEYS, ORDER, ["value"]).rows.select(
        "row_id", "previous.value"
    )
    expected = skewed.select(
        "row_id", F.when(F.col("key").isNotNull(), F.lag("value").over(plain))
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_running_sums_and_maxima_match_window_functions(skewed, plain):
    keyed_df = skewed.where("key IS NOT NULL")
    series = Series.of(keyed_df, KEYS, ORDER)
    for actual, expected in [
        (
            series.with_running_sums(x="value"),
            [F.sum("value").over(frame(plain)) for frame in (through, whole)],
        ),
        (series.with_running_max(x="value"), [F.max("value").over(through(plain))]),
        (
            series.with_earlier_max(x="value"),
            [F.max("value").over(preceding_rows_frame(plain))],
        ),
    ]:
        assert_same_rows(
            actual.rows.drop("key", "time", "value").collect(),
            keyed_df.select("row_id", *expected).collect(),
        )


def test_row_numbers_are_ordered_and_consecutive(skewed):
    numbered_df = add_row_numbers(skewed, [*KEYS, *ORDER], "place").orderBy(
        *KEYS, *ORDER
    )
    assert [row.place for row in numbered_df.collect()] == list(range(N_ROWS))


@pytest.mark.parametrize("share", [Fraction(1, N_ROWS), Fraction(3, 7), Fraction(1)])
def test_row_at_quantile_is_exact(skewed, share):
    assert (
        get_row_at_quantile(skewed, ORDER, share)
        == skewed.orderBy(*ORDER).collect()[math.ceil(share * N_ROWS) - 1]
    )


def test_small_table_uses_single_block(skewed, plain, configure):
    configure(MIN_ROWS_SETTING, N_ROWS)
    keyed_df = skewed.where("key IS NOT NULL")
    actual = Series.paired(keyed_df, KEYS, ORDER, ["value"]).blocked.select(
        "row_id", "previous.value", BLOCK_COLUMN
    )
    assert_same_rows(
        actual.collect(),
        keyed_df.select("row_id", F.lag("value").over(plain), F.lit(0)).collect(),
    )


def test_medians_are_exact(skewed):
    keyed_df = skewed.where("key IS NOT NULL")
    actual = exact_medians(Series.of(keyed_df, KEYS, ["value", "row_id"]))
    assert_same_rows(
        actual.collect(), keyed_df.groupBy("key").agg(F.median("value")).collect()
    )


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, configure
):
    lookup = spark.range(1, 9).selectExpr("id AS key", "repeat('x', 100) AS note")
    configure(BROADCAST_LIMIT_SETTING, 500)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    assert fits_broadcast(lookup.select("key")) and not fits_broadcast(lookup)

    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_same_rows(
            join_lookup(skewed, lookup, KEYS, how).collect(),
            skewed.join(lookup, KEYS, how).collect(),
        )
    partition_sizes = (
        join_lookup(skewed, lookup, KEYS).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < N_ROWS / 6


def test_moving_statistics_partition_count_scales_with_row_count(spark, monkeypatch):
    df = spark.range(N_ROWS).selectExpr(
        "id AS row_id", "id % 2 AS prn", "id / 20 AS rx_time", "id % 17 / 4 AS cn0"
    )
    expected = moving_statistics(df, 5, cn0="cn0").collect()
    monkeypatch.setattr("sigwatch.operators.blocks.ROWS_PER_TASK", 1000)
    actual = moving_statistics(df, 5, cn0="cn0")
    assert_same_rows(actual.collect(), expected)
    assert actual.rdd.getNumPartitions() == 2 * N_ROWS // 1000
