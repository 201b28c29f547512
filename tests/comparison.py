"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected, tolerance)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, allowing floats the absolute ``tolerance`` or a small relative error."""
    assert len(actual) == len(expected)
    float_columns = {
        i
        for row in (*actual, *expected)
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def floats_last_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    for actual_row, expected_row in zip(
        sorted(actual, key=floats_last_key), sorted(expected, key=floats_last_key)
    ):
        differences = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row))
            if not _is_close(a, b, tolerance)
        ]
        assert (
            len(actual_row) == len(expected_row) and not differences
        ), f"{differences} in {actual_row}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
