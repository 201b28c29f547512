"""SQL expressions for numeric parsing and for arithmetic that handles infinities and missing values."""

from __future__ import annotations

from collections.abc import Sequence

INFINITY = "double('inf')"

# Decimal, scientific or infinity literals. A bare cast would also accept NaN, hexadecimal and suffixes such as "1d".
_NUMBER_PATTERN = r"[ \t]*+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?))[ \t]*+"
# Fast path: most strings contain only characters from "-" to "9", and the cast alone validates those correctly.
CASTABLE_PATTERN = rf"\A(?:[--9]+\z|{_NUMBER_PATTERN}\z)"


def parse_number(expr: str, all_exprs: Sequence[str] = ()) -> str:
    """Parse a string to the nearest double, or null if it is not numeric.

    ``all_exprs`` lists every string parsed in the same projection, including ``expr``. Regex setup costs more than
    matching, so they share one fast-path match and are only matched individually on rows that fail it.
    """
    is_castable = f"{expr} RLIKE r'{CASTABLE_PATTERN}'"
    if all_exprs:
        is_castable = rf"(concat_ws('', {', '.join(all_exprs)}) RLIKE r'\A[--9]*\z' AND {expr} <> '') OR {is_castable}"
    return f"if({is_castable}, try_cast({expr} AS double), NULL)"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or only spaces and tabs."""
    return rf"({expr} IS NULL OR {expr} RLIKE r'\A[ \t]*+\z')"


def is_finite(value: str) -> str:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace infinities and NaN with null so that aggregates ignore them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def zero_if_missing(value: str) -> str:
    """Replace null and NaN with 0, leaving infinities unchanged."""
    return f"coalesce(nanvl({value}, 0d), 0d)"


def ieee_divide(numerator: str, denominator: str) -> str:
    """Divide without raising: a zero denominator gives a signed infinity, and 0/0 gives NaN."""
    return f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, try_divide({numerator}, {denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0d)"
