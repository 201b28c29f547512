"""Numerically stable means and standard deviations built from mergeable partial aggregates.

The moments of a group ``g`` are three columns: the count ``g_n``, the mean ``g_mean`` and the sum of squared deviations
``g_m2``. Pseudoranges are around 2e7 m and may vary by millimetres, so raw sums of squares would suffer catastrophic
cancellation; moments merge without subtracting large numbers (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations


def precise_mean(value: str) -> str:
    """Average the integer and fractional parts separately to preserve precision over many rows."""
    return f"(avg(rint({value})) + avg({fractional_part(value)}))"


def fractional_part(value: str) -> str:
    """Return the value minus its nearest integer, or 0 for infinities."""
    return f"nanvl({value} - rint({value}), 0d)"


def moment_columns(prefix: str, n: str, mean: str, m2: str) -> dict[str, str]:
    """Build a group's three moment columns, defaulting to zero for an empty group."""
    return {
        f"{prefix}_n": f"coalesce({n}, 0L)",
        f"{prefix}_mean": f"coalesce({mean}, 0d)",
        f"{prefix}_m2": f"coalesce({m2}, 0d)",
    }


def between_group_m2(left: str, right: str) -> str:
    """Return the between-group sum of squares that is added to ``m2`` when two groups are merged."""
    delta = f"({right}_mean - {left}_mean)"
    weight = f"try_divide(double({left}_n) * {right}_n, {left}_n + {right}_n)"
    return f"if({left}_n = 0 OR {right}_n = 0, 0d, {delta} * {delta} * {weight})"


def merge_moments(prefix: str, left: str, right: str) -> dict[str, str]:
    """Merge the moments of two groups into columns named with ``prefix``."""
    n = f"({left}_n + {right}_n)"
    weighted_mean = (
        f"try_divide({left}_n * {left}_mean + {right}_n * {right}_mean, {n})"
    )
    mean = f"if({left}_mean = {right}_mean, {left}_mean, {weighted_mean})"
    return moment_columns(
        prefix, n, mean, f"{left}_m2 + {right}_m2 + {between_group_m2(left, right)}"
    )


def mean_from_moments(prefix: str) -> str:
    """Return the mean, or null for an empty group."""
    return f"if({prefix}_n > 0, {prefix}_mean, NULL)"


def stddev_from_moments(prefix: str) -> str:
    """Return the sample standard deviation, or null for fewer than two values."""
    return f"if({prefix}_n > 1, sqrt({prefix}_m2 / ({prefix}_n - 1)), NULL)"
