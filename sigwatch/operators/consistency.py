"""Physical consistency, time ordering and duplicate checks for a cleaned log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.functions.expressions import (
    add_pushdown_barrier,
    derive,
    to_aliased_columns,
    quoted,
)
from sigwatch.functions.numbers import is_finite
from sigwatch.functions.scores import LABEL
from sigwatch.functions.signal import (
    HAS_VALID_TIME,
    MAX_GAP_S,
    SPEED_OF_LIGHT_M_S,
    step,
)
from sigwatch.operators.features import build_minimal_step_series
from sigwatch.operators.ranks import exact_medians
from sigwatch.operators.runs import filter_timed_rows, build_timeline
from sigwatch.operators.series import Series
from sigwatch.sources.scratch import materialize

SLIP_LIMIT_CYCLES = 0.5
MISMATCH_LIMIT_M = 100

_IS_REGULAR_STEP = f"time_delta > 0 AND time_delta <= {MAX_GAP_S}"


def summarize_residuals(cleaned_df: DataFrame) -> DataFrame:
    """Return the mean, exact median and maximum of finite absolute range-Doppler residuals per satellite and class."""
    steps_df = build_minimal_step_series(cleaned_df, "spoofed").rows.where(
        is_finite("residual_pd")
    )
    abs_residuals_df = materialize(
        steps_df.select(
            "row_id",
            *to_aliased_columns(
                prn="coalesce(prn, 0)", spoofed=LABEL, size="abs(residual_pd)"
            ),
        )
    )
    keys = ["prn", "spoofed"]
    stats_df = abs_residuals_df.groupBy(*keys).agg(
        *to_aliased_columns(n_rows="count(*)", mean="avg(size)", max="max(size)")
    )
    return stats_df.join(
        exact_medians(Series.of(abs_residuals_df, keys, ["size", "row_id"])), keys
    ).selectExpr(
        *keys,
        "n_rows",
        *(
            f"{statistic} AS {statistic}_abs_residual"
            for statistic in ("mean", "median", "max")
        ),
    )


def get_top_residuals(cleaned_df: DataFrame, top_n: int) -> DataFrame:
    """Return each satellite's ``top_n`` finite residuals by magnitude over regular time steps, ranked from 1."""
    steps_df = build_minimal_step_series(cleaned_df.where("prn IS NOT NULL")).rows
    candidates_df = steps_df.where(f"{_IS_REGULAR_STEP} AND {is_finite('residual_pd')}")
    # Spark also applies the rank filter before the shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("prn").orderBy(
        F.abs("residual_pd").desc(), "row_id"
    )
    ranked_df = candidates_df.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).where(F.col("rank_no") <= top_n)
    return ranked_df.select("prn", "rank_no", "row_id", "rx_time", "residual_pd")


def detect_cycle_slips(
    cleaned_df: DataFrame, threshold_cycles: float = SLIP_LIMIT_CYCLES
) -> DataFrame:
    """Return the steps whose carrier phase change deviates from the mean Doppler prediction beyond the threshold."""
    timeline_df = build_timeline(cleaned_df, "carrier_phase", "carrier_doppler_hz").rows
    steps_df = derive(
        timeline_df, time_delta=step("rx_time"), phase_delta=step("carrier_phase")
    )
    mean_doppler = "((carrier_doppler_hz + previous.carrier_doppler_hz) / 2)"
    # Zero marks a missing measurement, which would otherwise look like a large slip.
    has_measurements = "0 NOT IN (carrier_phase, carrier_doppler_hz, previous.carrier_phase, previous.carrier_doppler_hz)"
    return (
        derive(steps_df, slip_cycles=f"phase_delta + time_delta * {mean_doppler}")
        .where(
            f"{_IS_REGULAR_STEP} AND {has_measurements} AND {is_finite('slip_cycles')} AND abs(slip_cycles) > {threshold_cycles}d"
        )
        .select("row_id", "prn", "rx_time", "time_delta", "phase_delta", "slip_cycles")
    )


def summarize_clock_mismatches(
    cleaned_df: DataFrame, threshold_m: float = MISMATCH_LIMIT_M
) -> DataFrame:
    """Summarize the mismatch in metres between signal travel time and pseudorange, per satellite and minute."""
    mismatch_expr = f"abs((rx_time - tow) * {SPEED_OF_LIGHT_M_S} - pseudorange_m)"
    mismatches_df = derive(
        add_pushdown_barrier(filter_timed_rows(cleaned_df), "tow"),
        minute_no="floor(rx_time / 60)",
        mismatch=mismatch_expr,
    )
    return (
        mismatches_df.where(f"tow <> 0 AND {is_finite('mismatch')}")
        .groupBy("prn", "minute_no")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                n_over=f"count_if(mismatch > {threshold_m})",
                mean_clock_error="avg(rx_time - tow)",
                mean_mismatch_m="avg(mismatch)",
                max_mismatch_m="max(mismatch)",
            )
        )
    )


def audit_time_order(cleaned_df: DataFrame) -> DataFrame:
    """Count the invalid, out-of-order and duplicate timestamps for each satellite."""
    timestamps_df = cleaned_df.where("prn IS NOT NULL").selectExpr(
        "prn", "row_id", f"if({HAS_VALID_TIME}, rx_time, NULL) AS rx_time"
    )
    arrival_series = Series.of(
        materialize(timestamps_df), ["prn"], ["row_id"]
    ).with_running_max(latest="rx_time")
    return arrival_series.rows.groupBy("prn").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_untimed="count(*) - count(rx_time)",
            n_late="count_if(rx_time < latest)",
            max_lateness_s="coalesce(max(latest - rx_time), 0d)",
            n_repeated_time="count(rx_time) - count(DISTINCT rx_time)",
        )
    )


def find_duplicate_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, comparing all columns except ``row_id`` and the label."""
    hash_columns = ", ".join(
        quoted(name) for name in cleaned_df.columns if name not in ("row_id", "spoofed")
    )
    # Group by a content hash to avoid shuffling the wide rows.
    hashed_df = derive(
        cleaned_df, digest=f"unhex(sha2(to_json(struct({hash_columns})), 256))"
    )
    groups_df = hashed_df.groupBy("digest", "prn", "rx_time").agg(
        *to_aliased_columns(
            first_row_id="min(row_id)",
            n_copies="count(*)",
            n_spoofed="count_if(spoofed = 1)",
        )
    )
    return groups_df.where("n_copies > 1").select(
        "first_row_id", "prn", "rx_time", "n_copies", "n_spoofed"
    )
