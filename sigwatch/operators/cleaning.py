"""Type coercion and cleaning of raw logs, with data quality counts for dropped rows and coerced values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from sigwatch.functions.expressions import (
    add_pushdown_barrier,
    derive,
    to_aliased_columns,
    quoted,
)
from sigwatch.functions.numbers import (
    is_blank,
    is_finite,
    zero_if_missing,
    parse_number,
)
from sigwatch.functions.signal import HAS_RANGE, HAS_SIGNAL, IS_VALID
from sigwatch.schema import MEASUREMENTS, require_columns

VALUE_CLASSES = ("missing", "junk", "zero", "infinite", "ordinary")


def coerce_numeric(
    log: DataFrame, columns: Sequence[str] = MEASUREMENTS, together: bool = False
) -> DataFrame:
    """Cast the given columns to double, replacing null, NaN and unparseable values with 0. Absent columns are skipped.

    With ``together``, a row's string values are validated in one combined check. This is faster and gives the same
    result, but prevents column pruning when only some of them are used.
    """
    string_columns = [
        quoted(name)
        for name, dtype in log.dtypes
        if together and name in columns and dtype == "string"
    ]
    numeric_exprs = {
        name: (
            parse_number(quoted(name), string_columns)
            if dtype == "string"
            else f"double({quoted(name)})"
        )
        for name, dtype in log.dtypes
        if name in columns
    }
    return derive(
        log, **{name: zero_if_missing(expr) for name, expr in numeric_exprs.items()}
    )


def filter_valid(typed_df: DataFrame) -> DataFrame:
    """Drop rows that have no signal power or no pseudorange."""
    return add_pushdown_barrier(typed_df, "cn0", "pseudorange_m").where(IS_VALID)


def clean(log: DataFrame, together: bool = False) -> DataFrame:
    """Cast measurements to double and drop invalid rows. Set ``together`` if the job uses every measurement."""
    require_columns(log.columns)
    return filter_valid(coerce_numeric(log, together=together))


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace null and NaN numbers with 0, null or empty strings with "0" and null booleans with false."""
    fill_exprs = {}
    for field in df.schema:
        column, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, (DoubleType, FloatType)):
            fill_exprs[field.name] = (
                f"CAST({zero_if_missing(column)} AS {dtype.simpleString()})"
            )
        elif isinstance(dtype, (NumericType, BooleanType)):
            fill_exprs[field.name] = (
                f"coalesce({column}, CAST(0 AS {dtype.simpleString()}))"
            )
        elif isinstance(dtype, StringType):
            fill_exprs[field.name] = f"if({column} <> '', {column}, '0')"
    return derive(df, **fill_exprs)


def validity_counts(log: DataFrame) -> DataFrame:
    """Return a single-row summary of how many rows cleaning keeps and drops, with a count per drop reason."""
    counts_df = coerce_numeric(log).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_no_signal=f"count_if(NOT {HAS_SIGNAL})",
            n_no_range=f"count_if({HAS_SIGNAL} AND NOT {HAS_RANGE})",
        )
    )
    return derive(counts_df, n_dropped="n_no_signal + n_no_range").selectExpr(
        "n_rows",
        "n_rows - n_dropped AS n_kept",
        "n_dropped",
        "n_no_signal",
        "n_no_range",
        "try_divide(100d * n_dropped, n_rows) AS dropped_pct",
    )


def coercion_counts(log: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Return one row per string column with the number of values in each of ``VALUE_CLASSES``."""
    parsed_df = derive(
        log.select(*columns),
        **{f"{name}_number": parse_number(name) for name in columns},
    )

    def build_counts_expr(name: str) -> str:
        parsed_column = f"{name}_number"
        conditions = (
            f"{parsed_column} IS NULL AND {is_blank(name)}",
            f"{parsed_column} IS NULL AND NOT {is_blank(name)}",
            f"{parsed_column} = 0",
            f"NOT {is_finite(parsed_column)}",
            f"{parsed_column} <> 0 AND {is_finite(parsed_column)}",
        )
        fields = (
            f"count_if({condition}) AS n_{value_class}"
            for value_class, condition in zip(VALUE_CLASSES, conditions)
        )
        return f"struct('{name}' AS column_name, {', '.join(fields)})"

    return parsed_df.selectExpr(
        f"array({', '.join(map(build_counts_expr, columns))}) AS counts"
    ).selectExpr("inline(counts)")
