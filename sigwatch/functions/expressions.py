"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches none of the DataFrame's lowercased column names."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns without changing the data.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which is expensive
    when they parse text. It cannot push a filter on a generator's output below that generator.
    """
    column_list = ", ".join(map(quoted, columns))
    barrier_df = df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
    return barrier_df.selectExpr(*map(quoted, df.columns))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Force downstream operators into a separate generated method without changing the data.

    Whole-stage codegen fuses adjacent projections and broadcast joins into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A generator over all columns starts a new method, at the cost of blocking column pruning.
    """
    return df.selectExpr("inline(array(struct(*)))")
