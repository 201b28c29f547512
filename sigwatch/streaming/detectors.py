"""Streaming jobs that monitor detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import (
    IS_VALID_PROBABILITY,
    LABEL,
    OUTCOMES,
    is_flagged,
    weighted_f1,
)
from sigwatch.functions.signal import HAS_VALID_TIME, MAX_GAP_S
from sigwatch.operators.runs import with_merged_start
from sigwatch.operators.thresholds import evaluate_threshold
from sigwatch.sources.scratch import materialize
from sigwatch.sources.stored_table import StoredTable
from sigwatch.streaming.sinks import (
    is_new_batch,
    deduplicate_batch,
    result_table,
    start_foreach_batch,
)

# Results are partitioned by detector and six-hour window. Incidents are assigned by their start time.
PARTITION_SECONDS = 6 * 3600
INCIDENT_PARTITION_EXPR = (
    f"pmod(model_id, 64) * 32 + floor(start_time / {PARTITION_SECONDS})"
)
HOURLY_PARTITION_EXPR = (
    f"pmod(model_id, 64) * 32 + hour_no * 3600 div {PARTITION_SECONDS}"
)

_SPAN_AGGREGATIONS = {
    "start_time": "min(start_time)",
    "end_time": "max(end_time)",
    "n_alerts": "sum(n_alerts)",
    "p_max": "max(p_max)",
}


def start_alert_incidents(
    scores: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes each detector's alerts into incidents, across all satellites.

    A state table next to the result holds one span per incident and satellite. Each batch's alerts are merged with
    the spans within ``MAX_GAP_S`` of them, so a late alert can extend an incident or merge two.
    """
    spark = scores.sparkSession
    incidents_table = result_table(spark, out_dir, INCIDENT_PARTITION_EXPR)
    spans_table = StoredTable(spark, f"{out_dir}/spans", INCIDENT_PARTITION_EXPR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = deduplicate_batch(
            batch_df, batch_id, ["model_id", "row_id"], f"{out_dir}/alerts"
        ).where("is_new")
        max_duration = (
            spans_table.version().notes["longest"] if spans_table.version() else 0.0
        )
        partitions = spans_table.parts_of(
            _candidate_start_times(alerts_df, max_duration)
        )
        if is_new_batch(spans_table, batch_id):
            merged_df = materialize(
                merge_incident_spans(
                    alerts_df,
                    spans_table.read(partitions) if spans_table.version() else None,
                )
            )
            max_duration = max(
                max_duration,
                merged_df.selectExpr("max(end_time - start_time)").first()[0] or 0.0,
            )
            spans_table.replace(
                merged_df, partitions, batch_id=batch_id, longest=max_duration
            )
        if is_new_batch(incidents_table, batch_id):
            incidents_table.replace(
                aggregate_incidents(spans_table.read(partitions)),
                partitions,
                batch_id=batch_id,
            )

    return start_foreach_batch(
        scores.where(f"{IS_VALID_PROBABILITY} AND {is_flagged()} AND {HAS_VALID_TIME}"),
        out_dir,
        process_batch,
        interval,
    )


def _candidate_start_times(alerts_df: DataFrame, max_duration: float) -> DataFrame:
    """Return, for each alert, one ``start_time`` per partition that could hold an incident it merges with."""
    first_bucket = F.floor(
        F.greatest(F.col("rx_time") - max_duration - 2 * MAX_GAP_S, F.lit(0))
        / PARTITION_SECONDS
    )
    last_bucket = F.floor((F.col("rx_time") + MAX_GAP_S) / PARTITION_SECONDS)
    start_times = F.sequence(
        first_bucket * PARTITION_SECONDS,
        last_bucket * PARTITION_SECONDS,
        F.lit(PARTITION_SECONDS),
    )
    return alerts_df.select("model_id", F.explode(start_times).alias("start_time"))


def merge_incident_spans(
    alerts_df: DataFrame, existing_spans_df: DataFrame | None = None
) -> DataFrame:
    """Merge new alerts with existing spans into one span per model, incident and satellite.

    Every span takes its incident's ``start_time``, which serves as the key for grouping spans into incidents.
    """
    # Pre-aggregate by MAX_GAP_S time bucket, since alerts in the same bucket always belong to the same incident.
    alert_spans_df = derive(
        alerts_df, start_time="rx_time", end_time="rx_time", n_alerts="1L", p_max="p"
    )
    by_bucket = alert_spans_df.groupBy(
        "model_id", "prn", *to_aliased_columns(slot=f"floor(rx_time / {MAX_GAP_S})")
    )
    spans_df = by_bucket.agg(*to_aliased_columns(**_SPAN_AGGREGATIONS))
    if existing_spans_df is not None:
        spans_df = spans_df.unionByName(existing_spans_df, allowMissingColumns=True)
    merged_df = derive(
        with_merged_start(spans_df, ["model_id"], ["prn", "slot"]),
        start_time="merged_start",
    )
    return (
        merged_df.groupBy("model_id", "prn", "merged_start")
        .agg(*to_aliased_columns(**_SPAN_AGGREGATIONS))
        .drop("merged_start")
    )


def aggregate_incidents(spans_df: DataFrame) -> DataFrame:
    """Aggregate per-satellite spans into one row per incident."""
    return spans_df.groupBy("model_id", "start_time").agg(
        *to_aliased_columns(
            end_time="max(end_time)",
            n_alerts="sum(n_alerts)",
            n_satellites="count(prn)",
            p_max="max(p_max)",
        )
    )


def start_detector_quality(
    scores: DataFrame, labelled: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each detector's hourly confusion counts and weighted F1. Scores and labels may arrive in any order."""
    table = result_table(scores.sparkSession, out_dir, HOURLY_PARTITION_EXPR)
    group_keys = ["model_id", "hour_no"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_batch(
            batch_df,
            batch_id,
            ["is_label", "model_id", "row_id"],
            f"{out_dir}/arrivals",
        )
        if is_new_batch(table, batch_id):
            labels_df = deduplicated_df.where("is_label").selectExpr(
                "row_id", "spoofed", "is_new AS label_is_new"
            )
            matched_df = (
                deduplicated_df.where("NOT is_label")
                .drop("spoofed")
                .join(labels_df, "row_id")
                .where("is_new OR label_is_new")
            )
            counts_df = materialize(evaluate_threshold(matched_df, group_keys))
            partitions = table.parts_of(counts_df)
            if table.version():
                counts_df = counts_df.unionByName(table.read(partitions))
            totals_df = counts_df.groupBy(*group_keys).agg(
                *to_aliased_columns(
                    **{outcome: f"sum({outcome})" for outcome in OUTCOMES}
                )
            )
            table.replace(
                derive(totals_df, weighted_f1=weighted_f1()),
                partitions,
                batch_id=batch_id,
            )

    valid_scores_df = scores.where(f"{IS_VALID_PROBABILITY} AND {HAS_VALID_TIME}")
    score_events_df = valid_scores_df.selectExpr(
        "false AS is_label",
        "model_id",
        "row_id",
        "floor(rx_time / 3600) AS hour_no",
        "p",
    )
    label_events_df = labelled.selectExpr(
        "true AS is_label", "row_id", f"{LABEL} AS spoofed"
    )
    return start_foreach_batch(
        score_events_df.unionByName(label_events_df, allowMissingColumns=True),
        out_dir,
        process_batch,
        interval,
    )
