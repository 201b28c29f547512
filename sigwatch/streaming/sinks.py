"""Exactly-once sinks that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.sources.scratch import materialize, scratch_scope
from sigwatch.sources.stored_table import StoredTable


def result_table(
    spark: SparkSession, out_dir: str, partition_expr: str = "0"
) -> StoredTable:
    """Return a streaming job's result table."""
    return StoredTable(spark, f"{out_dir}/table", partition_expr)


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a streaming job's result table as of its last committed batch."""
    return result_table(spark, out_dir).read()


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to the table.

    A restarted stream may replay its last batch. Each table version records its ``batch_id`` in its commit marker,
    so a batch is never applied twice or partially.
    """
    version = table.version()
    return version is None or version.notes["batch_id"] < batch_id


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, keys: Sequence[str], path: str
) -> DataFrame:
    """Insert rows with unseen keys and return all rows in the batch's partitions, flagging inserts with ``is_new``.

    Accepting arbitrarily late data means retaining every row. With a table partitioned by ``row_id`` range, later
    batches read and rewrite only the partitions they touch, whereas streaming state would grow without bound.
    """
    table = StoredTable.by_row_id(batch_df, path)
    partitions = table.parts_of(batch_df)
    if is_new_batch(table, batch_id):
        deduplicated_df = batch_df.dropDuplicates(list(keys)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        if table.version():
            existing_df = table.read(partitions)
            deduplicated_df = deduplicated_df.join(
                existing_df,
                [deduplicated_df[key].eqNullSafe(existing_df[key]) for key in keys],
                "anti",
            ).unionByName(existing_df)
        table.replace(deduplicated_df, partitions, batch_id=batch_id)
    return (
        table.read(partitions)
        .withColumn("is_new", F.col("batch_id") == batch_id)
        .drop("batch_id")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    out_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``, materialized so that it can be reread without recomputation."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_append_sink(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the output to the result table."""
    table = result_table(stream_df.sparkSession, out_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.append(transform(batch_df), batch_id=batch_id)

    return start_foreach_batch(stream_df, out_dir, append_batch, interval)


def start_upsert_sink(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    interval: str | None,
    partition_expr: str = "0",
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the result table by ``keys``."""
    table = result_table(aggregated_df.sparkSession, out_dir, partition_expr)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.upsert(updates_df, keys, batch_id=batch_id)

    return start_foreach_batch(aggregated_df, out_dir, upsert_batch, interval, "update")
