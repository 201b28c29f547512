"""Tests for numeric coercion and missing-value handling in logs. The corrupted text is synthetic."""

from __future__ import annotations

import math

import pytest

from sigwatch.operators.cleaning import coerce_numeric, fill_missing
from tests.made_up import make_observation

NUMBERS = {
    "5": 5.0,
    "5.": 5.0,
    ".5": 0.5,
    "-2.1E+07": -2.1e7,
    " \t+3e-2 ": 0.03,
    "INF": math.inf,
    " -Infinity\t": -math.inf,
    "+inf": math.inf,
    "1e999": math.inf,
    "0." + "1" * 20_000: 1 / 9,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "1d",
    "1f",
    "0x1p3",
    "1_000",
    "4,5",
    "５",
    "−5",
    "1e",
    ".",
    "5\n",
    "\x015",
    "1 2",
    "ınf",
]


def test_coerce_numeric_parses_only_decimal_scientific_and_infinite_values(spark):
    expected = NUMBERS | dict.fromkeys(INVALID_NUMBERS, 0.0)
    df = spark.createDataFrame(
        [(text, text) for text in expected], "text string, cn0 string"
    )
    assert dict(coerce_numeric(df).collect()) == expected


def test_coerce_numeric_replaces_only_null_and_nan_in_numeric_columns(spark):
    df = spark.createDataFrame(
        [(math.nan, 3), (None, None), (-math.inf, 0)], "cn0 double, ec int"
    )
    assert coerce_numeric(df).collect() == [(0.0, 3.0), (0.0, 0.0), (-math.inf, 0.0)]


def test_fill_missing_fills_all_columns_and_preserves_types(spark):
    schema = "a double, b float, c int, d string, `e.f` string, g boolean"
    df = spark.createDataFrame(
        [(math.nan, None, None, None, "", None), (math.inf, 1.5, 2, " ", "x", True)],
        schema,
    )
    filled_df = fill_missing(df)
    assert filled_df.dtypes == df.dtypes
    assert filled_df.collect() == [
        (0.0, 0.0, 0, "0", "0", False),
        (math.inf, 1.5, 2, " ", "x", True),
    ]
