"""Per-satellite running statistics: expanding windows, rolling time windows and CUSUM drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.moments import (
    between_group_m2,
    stddev_from_moments,
    fractional_part,
    mean_from_moments,
    merge_moments,
    moment_columns,
)
from sigwatch.functions.numbers import finite_or_null, is_finite, zero_if_missing
from sigwatch.functions.signal import MAX_GAP_S, zscore
from sigwatch.operators.blocks import BLOCK_COLUMN
from sigwatch.operators.series import Series, preceding_rows_frame, through
from sigwatch.schema import BASELINE_MEASUREMENTS
from sigwatch.sources.scratch import materialize


def with_running_moments(
    series: Series, source: Series | None = None, /, **exprs: str
) -> Series:
    """Add the running moments of each expression, including the current row. Nulls are ignored.

    If given, ``source`` is used for the block aggregates. It must hold the same rows, before other windows were added.
    """
    sums = {}
    block_moments = {}
    prior_moments = {}
    prior_m2_exprs = {}
    merged_moments = {}
    for name, expr in exprs.items():
        sums[f"_{name}_count"] = f"count({expr})"
        sums[f"_{name}_whole"] = f"sum(rint({expr}))"
        sums[f"_{name}_fraction"] = f"sum({fractional_part(expr)})"
        block_moments |= _moments_from_sums(
            f"_{name}", m2=f"_{name}_variance * _{name}_count"
        )
        prior_moments |= _moments_from_sums(f"_earlier_{name}", m2="0d")
        # Each block contributes its own M2 plus a between-group term relative to the preceding blocks.
        prior_m2_exprs[f"_earlier_{name}_m2"] = (
            f"sum(_{name}_m2 + {between_group_m2(f'_earlier_{name}', f'_{name}')})"
        )
        merged_moments |= merge_moments(name, f"_earlier_{name}", f"_{name}")
    aggs = sums | {
        f"_{name}_variance": f"var_pop({expr})" for name, expr in exprs.items()
    }

    preceding_window = preceding_rows_frame(series.across)
    running_window = through(series.within)
    blocks_df = (source or series).summarise(**aggs)
    blocks_df = blocks_df.withColumns(
        {f"_earlier{name}": F.sum(name).over(preceding_window) for name in sums}
    )
    blocks_df = derive(blocks_df, **block_moments, **prior_moments).withColumns(
        {
            name: F.coalesce(F.expr(m2).over(preceding_window), F.lit(0.0))
            for name, m2 in prior_m2_exprs.items()
        }
    )
    df = series.attach(blocks_df.select(*series.keys, BLOCK_COLUMN, *prior_moments))
    df = df.withColumns(
        {name: F.expr(agg).over(running_window) for name, agg in aggs.items()}
    )
    return series.holding(
        derive(derive(df, **block_moments), **merged_moments).drop(
            *aggs, *block_moments, *prior_moments
        )
    )


def _moments_from_sums(prefix: str, m2: str) -> dict[str, str]:
    return moment_columns(
        prefix,
        f"{prefix}_count",
        f"try_divide({prefix}_whole + {prefix}_fraction, {prefix}_count)",
        m2,
    )


def causal_statistics(cleaned_df: DataFrame) -> DataFrame:
    """Compute each row's satellite statistics and C/N0 z-score from the current and preceding rows only."""
    df = materialize(
        cleaned_df.select("prn", "rx_time", "row_id", *BASELINE_MEASUREMENTS)
    )
    value_exprs = {
        f"{name}_run": f"if(prn IS NULL, NULL, {name})"
        for name in BASELINE_MEASUREMENTS
    }
    series = with_running_moments(
        Series.of(df, ["prn"], ["rx_time", "row_id"]), **value_exprs
    )
    stat_exprs = {}
    for name in value_exprs:
        stat_exprs[f"{name}_mean"] = mean_from_moments(name)
        stat_exprs[f"{name}_std"] = stddev_from_moments(name)
    stat_exprs["cn0_run_zscore"] = zscore(
        "cn0", mean_from_moments("cn0_run"), stddev_from_moments("cn0_run")
    )
    return series.rows.selectExpr(
        "row_id",
        *(f"{zero_if_missing(sql)} AS {name}" for name, sql in stat_exprs.items()),
    )


def moving_statistics(
    timed_df: DataFrame, window_seconds: int, /, **exprs: str
) -> DataFrame:
    """Compute the rolling row count and each expression's rolling mean and standard deviation per satellite.

    A sliding frame would re-aggregate the whole window for every row, which is quadratic in the sampling rate.
    Instead, time is split into tiles of ``window_seconds``, so each trailing window is the tail of one tile plus the
    head of the next. Every row is replicated into the next tile and sorted among the window start times there: a
    forward scan over the original rows gives the heads, and a backward scan over the replicas gives the tails.
    Non-finite values are ignored.
    """
    df = materialize(
        timed_df.select("prn", "rx_time", "row_id", *to_aliased_columns(**exprs))
    )
    tiled_df = derive(
        df.selectExpr("*", "explode(array(false, true)) AS is_echo"),
        tile=f"floor(rx_time / {window_seconds}) + int(is_echo)",
        position=f"if(is_echo, rx_time, rx_time - {window_seconds})",
        present="0d",
        **{name: finite_or_null(name) for name in exprs},
    )
    tiles = Series.of(
        tiled_df, ["prn", "tile"], ["position", "is_echo", "rx_time", "row_id"]
    )
    names = ["present", *exprs]
    heads = {f"{name}_head": f"if(is_echo, NULL, {name})" for name in names}
    tails = {f"{name}_tail": f"if(is_echo, {name}, NULL)" for name in names}
    scanned = with_running_moments(
        with_running_moments(tiles, **heads).reversed(), tiles.reversed(), **tails
    )
    moments = {
        col: sql
        for name in names
        for col, sql in merge_moments(name, f"{name}_tail", f"{name}_head").items()
    }
    windows_df = derive(scanned.rows.where("NOT is_echo"), **moments)
    stat_exprs = ["present_n AS n_window"]
    for name in exprs:
        stat_exprs += [
            f"{mean_from_moments(name)} AS {name}_mean",
            f"{stddev_from_moments(name)} AS {name}_std",
        ]
    return windows_df.selectExpr("row_id", "prn", *stat_exprs)


def add_drift_cusum(
    steps: Series, allowance: float = 1.0, clip_limit: float = 5.0
) -> DataFrame:
    """Compute the two-sided CUSUM (``drift_up``, ``drift_down``) of the range-Doppler residual.

    Each sum accumulates the residual (clipped to ``clip_limit``) minus ``allowance``, weighted by the time step, and
    is floored at 0. Both reset after a gap or at a non-finite residual. This recurrence equals the plain running sum
    minus its minimum since the last reset, and both terms can be computed block by block.
    """
    is_reset = f"(time_delta > {MAX_GAP_S} OR NOT {is_finite('residual_pd')})"
    clipped_residual = f"least(greatest(residual_pd, -{clip_limit}d), {clip_limit}d)"
    increments = steps.derive(
        restart=f"int({is_reset})",
        up=f"if({is_reset}, 0d, ({clipped_residual} - {allowance}d) * time_delta)",
        down=f"if({is_reset}, 0d, (-{clipped_residual} - {allowance}d) * time_delta)",
    ).stored("restart", "up", "down")
    running_sums = increments.with_running_sums(
        stretch="restart", sum_up="up", sum_down="down"
    )
    running_mins = running_sums.stored(
        "stretch", "sum_up", "sum_down"
    ).with_running_max(
        low_up="struct(stretch, -sum_up AS depth)",
        low_down="struct(stretch, -sum_down AS depth)",
    )
    drifts = running_mins.derive(
        drift_up="sum_up + low_up.depth", drift_down="sum_down + low_down.depth"
    )
    return drifts.rows.select(*steps.keys, *steps.order, "drift_up", "drift_down")
