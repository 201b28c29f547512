"""Streaming jobs for cleaning, feature engineering and scoring of receiver observations."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import FIXED_THRESHOLD
from sigwatch.functions.signal import STEP_FEATURES, STEP_MEASUREMENTS
from sigwatch.model.detector import Detector
from sigwatch.operators.cleaning import (
    clean,
    coerce_numeric,
    fill_missing,
    filter_valid,
)
from sigwatch.operators.features import (
    add_row_features,
    add_satellite_features,
    add_step_features,
)
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.series import Series
from sigwatch.operators.thresholds import apply_threshold
from sigwatch.schema import require_columns
from sigwatch.sources.stored_table import StoredTable
from sigwatch.streaming.sinks import is_new_batch, result_table, start_foreach_batch

logger = logging.getLogger(__name__)

# On-time rows arrive in rx_time order, so the latest reading is the maximum of these structs.
_READING = "struct(rx_time, row_id, pseudorange_m, carrier_doppler_hz, carrier_phase)"


def start_cleaning(
    observations: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that casts numeric columns and appends valid rows with their row-level features.

    Each table version records in its metadata how many rows of the batch were dropped as invalid.
    """
    require_columns(observations.columns)
    table = result_table(observations.sparkSession, out_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            valid_df = filter_valid(batch_df)
            n_rows = batch_df.count()
            n_valid = valid_df.count()
            table.append(
                add_row_features(valid_df),
                batch_id=batch_id,
                n_kept=n_valid,
                n_dropped=n_rows - n_valid,
            )
            logger.info(
                "batch %d: dropped %d dead rows, kept %d",
                batch_id,
                n_rows - n_valid,
                n_valid,
            )

    return start_foreach_batch(
        coerce_numeric(observations.drop("time_index")), out_dir, append_batch, interval
    )


def start_step_features(
    observations: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each valid row's step features and ``is_late`` flag. Batches must arrive in ``row_id`` order."""
    cleaned_df = clean(observations).select("row_id", "prn", *STEP_MEASUREMENTS)
    output_columns = ["row_id", "prn", "is_late", *STEP_FEATURES]
    return _start_step_feature_stream(
        cleaned_df, lambda df: df.select(output_columns), out_dir, interval
    )


def start_scoring(
    observations: DataFrame,
    model_dir: str,
    out_dir: str,
    interval: str | None = None,
    threshold: float = FIXED_THRESHOLD,
) -> StreamingQuery:
    """Append a saved detector's prediction for each valid row. Batches must arrive in ``row_id`` order.

    Uses the per-satellite statistics saved with the detector, because a stream's future rows are not available.
    """
    detector = Detector.load(observations.sparkSession, model_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = fill_missing(
            add_satellite_features(add_row_features(batch_df), detector.statistics)
        )
        predictions_df = apply_threshold(detector.score(features_df), threshold)
        return predictions_df.select(
            "row_id", "is_late", "residual_pd", "cn0_zscore", "p", "spoofed"
        )

    return _start_step_feature_stream(
        clean(observations, together=True), score_batch, out_dir, interval
    )


def add_live_steps(
    materialized_df: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Add ``is_late`` and the step features, comparing each row only with rows that arrived before it.

    A row is late if its satellite has already reported a later time; it gets no step features and is never used as
    a previous reading. ``state_df`` holds each satellite's ``last_reading`` from earlier batches.
    """
    df = (
        Series.of(materialized_df, ["prn"], ["row_id"])
        .with_earlier_max(previous=f"if(prn IS NULL, NULL, {_READING})")
        .rows
    )
    if state_df is not None:
        df = derive(
            join_lookup(df, state_df, ["prn"]),
            previous="greatest(previous, last_reading)",
        )
    df = derive(
        df.drop("last_reading"), is_late="coalesce(rx_time < previous.rx_time, false)"
    )
    return add_step_features(derive(df, previous="if(is_late, NULL, previous)"))


def _start_step_feature_stream(
    cleaned_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``add_live_steps`` and ``transform`` to each micro-batch and append the result.

    State is kept in a small table, because per-key streaming state would send all of a satellite's rows through one
    task. The state is committed after the result, so a replayed batch still reads the state it started from.
    """
    spark = cleaned_df.sparkSession
    output_table = result_table(spark, out_dir)
    state_table = StoredTable(spark, f"{out_dir}/last_readings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read() if state_table.version() else None
        if is_new_batch(output_table, batch_id):
            output_table.append(
                transform(add_live_steps(batch_df, state_df)), batch_id=batch_id
            )
        if is_new_batch(state_table, batch_id):
            readings_df = batch_df.where("prn IS NOT NULL").selectExpr(
                "prn", f"{_READING} AS last_reading"
            )
            readings_df = (
                readings_df if state_df is None else readings_df.unionByName(state_df)
            )
            state_table.replace(
                readings_df.groupBy("prn").agg(
                    *to_aliased_columns(last_reading="max(last_reading)")
                ),
                batch_id=batch_id,
            )

    return start_foreach_batch(cleaned_df, out_dir, process_batch, interval)
