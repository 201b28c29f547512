"""Gaps-and-islands operators for tracking arcs, attack episodes, channel outages and interval merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import (
    add_pushdown_barrier,
    derive,
    to_aliased_columns,
)
from sigwatch.functions.numbers import finite_or_null
from sigwatch.functions.scores import LABEL
from sigwatch.functions.signal import (
    IS_WITHIN_MAX_GAP,
    IS_IN_TIMELINE,
    HAS_VALID_TIME,
    IS_VALID,
    MAX_GAP_S,
    step,
)
from sigwatch.operators.blocks import BLOCK_COLUMN
from sigwatch.operators.series import Series, through
from sigwatch.sources.scratch import materialize


def filter_timed_rows(cleaned_df: DataFrame) -> DataFrame:
    """Keep the rows that can be placed in a satellite's timeline."""
    return add_pushdown_barrier(cleaned_df, "rx_time").where(IS_IN_TIMELINE)


def build_timeline(cleaned_df: DataFrame, *columns: str) -> Series:
    """Build a time-ordered series per satellite with the given columns and their values from the previous row."""
    timed_df = materialize(
        filter_timed_rows(cleaned_df).select("prn", "rx_time", "row_id", *columns)
    )
    return Series.paired(
        timed_df, ["prn"], ["rx_time", "row_id"], ["rx_time", *columns]
    )


def find_tracking_arcs(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per continuous tracking arc of each satellite, numbered from 1 in time order."""
    series = build_timeline(cleaned_df, "cn0", "spoofed").derive(
        opens=f"int(NOT {IS_WITHIN_MAX_GAP})"
    )
    # Pre-aggregate each arc within its blocks, which needs no additional shuffle.
    partial_arcs_df = (
        series.blocked.withColumn("piece", F.sum("opens").over(through(series.within)))
        .groupBy("prn", BLOCK_COLUMN, "piece")
        .agg(
            *to_aliased_columns(
                start_time="min(rx_time)",
                end_time="max(rx_time)",
                gap_before_s=f"max(if(opens = 1, {step('rx_time')}, NULL))",
                n_rows="count(*)",
                n_spoofed="count_if(spoofed = 1)",
                cn0_sum="sum(cn0)",
            )
        )
    )
    numbered = Series(
        materialize(partial_arcs_df), ("prn",), ("piece",)
    ).with_running_sums(arc_no="int(piece > 0)")
    return numbered.rows.groupBy("prn", "arc_no").agg(
        *to_aliased_columns(
            start_time="min(start_time)",
            end_time="max(end_time)",
            gap_before_s="max(gap_before_s)",
            n_rows="sum(n_rows)",
            n_spoofed="sum(n_spoofed)",
            cn0_mean="sum(cn0_sum) / sum(n_rows)",
        )
    )


def assign_episodes(cleaned_df: DataFrame) -> DataFrame:
    """Return the spoofed timeline rows, each tagged with its episode's ``first_row_id`` and ``start_time``.

    The first row of an episode also has the measurement deltas at onset, ``cn0_step`` and ``doppler_step``.
    """

    def build_onset_expr(measurement: str) -> str:
        return f"if({IS_WITHIN_MAX_GAP} AND previous.spoofed = 0, {finite_or_null(step(measurement))}, NULL)"

    spoofed = build_timeline(
        derive(cleaned_df, spoofed=LABEL), "spoofed", "cn0", "carrier_doppler_hz"
    ).where("spoofed = 1")
    flagged = spoofed.derive(
        opens=f"NOT ({IS_WITHIN_MAX_GAP} AND previous.spoofed = 1)",
        cn0_step=build_onset_expr("cn0"),
        doppler_step=build_onset_expr("carrier_doppler_hz"),
    )
    return _with_run_start(flagged, ["cn0_step", "doppler_step"])


def find_episodes(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive spoofed rows for each satellite."""
    return (
        assign_episodes(cleaned_df)
        .groupBy("first_row_id", "prn", "start_time")
        .agg(
            *to_aliased_columns(
                end_time="max(rx_time)",
                n_rows="count(*)",
                cn0_step="max(cn0_step)",
                doppler_step="max(doppler_step)",
            )
        )
    )


def find_outages(typed_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive invalid rows for each channel, with its recovery time, if any."""
    df = add_pushdown_barrier(typed_df, "rx_time").where(
        f"channel <> '' AND {HAS_VALID_TIME}"
    )
    df = materialize(
        df.selectExpr("channel", "rx_time", "row_id", f"NOT {IS_VALID} AS dead")
    )
    series = Series.paired(df, ["channel"], ["rx_time", "row_id"], ["rx_time", "dead"])
    # Keep the valid row that ends an outage as the last row of the run.
    outages = series.derive(opens=f"NOT ({IS_WITHIN_MAX_GAP} AND previous.dead)").where(
        "dead OR NOT opens"
    )
    return (
        _with_run_start(outages, ["dead"])
        .groupBy("first_row_id", "channel", "start_time")
        .agg(
            *to_aliased_columns(
                end_time="max(if(dead, rx_time, NULL))",
                n_rows="count_if(dead)",
                recovered_time="max(if(dead, NULL, rx_time))",
            )
        )
    )


def with_merged_start(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ``merged_start``: the start after merging intervals (``start_time``, ``end_time``) within ``MAX_GAP_S``."""
    series = Series.of(
        materialize(df), keys, ["start_time", *tie_breakers]
    ).with_earlier_max(reach="end_time")
    merged = series.with_running_max(
        merged_start=f"if(start_time - reach <= {MAX_GAP_S}, NULL, start_time)"
    )
    return merged.rows.drop("reach")


def _with_run_start(series: Series, columns: Sequence[str]) -> DataFrame:
    """Forward-fill the row ID and time of each run's first row, which is flagged by ``opens``."""
    runs = series.stored("opens", *columns).with_running_max(
        opening="if(opens, struct(rx_time, row_id), NULL)"
    )
    return derive(
        runs.rows, first_row_id="opening.row_id", start_time="opening.rx_time"
    ).drop("opens", "opening")
