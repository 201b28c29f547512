"""Tests that fitting and scoring avoid unnecessary per-row and per-pass overhead. All data is synthetic."""

from __future__ import annotations

import gc
import itertools
import re

import numpy as np
import pandas as pd
import pytest

from sigwatch.functions import numbers
from sigwatch.operators.features import engineer
from sigwatch.sources.scratch import materialize

NAMES = ["cn0", "clock_error", "residual_pd"]


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(9000, 3)), columns=NAMES)
    pdf["spoofed"] = (
        pdf.cn0 * pdf.clock_error + pdf.residual_pd + rng.normal(size=9000) > 1
    ).astype(int)
    pdf["row_id"], pdf["subset"] = pdf.index, np.where(
        pdf.index % 5, "train", "validation"
    )
    edge_case_expr = "array(double('inf'), double('-inf'), double('nan'), NULL, 1e300, residual_pd)[int(least(row_id % 31, 5))]"
    return materialize(
        spark.createDataFrame(pdf).selectExpr(
            "* EXCEPT (residual_pd)", f"{edge_case_expr} AS residual_pd"
        )
    )


def test_cast_fast_path_parses_only_valid_numbers(spark):
    texts = [
        "".join(chars)
        for size in range(1, 6)
        for chars in itertools.product("-./07", repeat=size)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    is_castable = f"text RLIKE r'{numbers.CASTABLE_PATTERN}'"
    expected = [
        (True, float(text) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text) else None)
        for text in texts
    ]
    assert (
        df.selectExpr(is_castable, numbers.parse_number("text")).collect() == expected
    )
