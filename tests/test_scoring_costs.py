"""Tests that scoring raw text uses one regex match per row and runs only compiled code. All data is synthetic."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from sigwatch.operators.cleaning import coerce_numeric
from sigwatch.operators.features import engineer
from sigwatch.streaming.features import start_scoring
from tests import made_up

JIT_METHOD_SIZE_LIMIT = 8000
ROWS = made_up.make_adversarial_log(random.Random(7), 400)


@pytest.fixture
def explained(configure, capsys):
    """Return a reader for captured explain output. AQE is disabled because it shows no generated code before execution."""
    configure("spark.sql.adaptive.enabled", "false")
    return lambda: capsys.readouterr().out


def max_method_size(code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def test_numeric_parsing_is_independent_of_other_columns(spark):
    expected = {
        "7": 7.0,
        "-.5": -0.5,
        "3.": 3.0,
        "+2": 2.0,
        " 1e3\t": 1000.0,
        "-Inf": float("-inf"),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "-",
            ".",
            "1/2",
            "1.2.3",
            "4-",
            "1d",
            "0x1p3",
            "NaN",
            "5\n",
            "\n5",
            "٣",
        ],
        0.0,
    )
    pairs = list(itertools.product(expected, repeat=2))
    actual = coerce_numeric(
        spark.createDataFrame(pairs, "ec string, lc string"), together=True
    ).collect()
    assert actual == [(expected[first], expected[second]) for first, second in pairs]
