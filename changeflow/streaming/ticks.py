"""The trailing total, published for every minute that brings new records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.records import inserted_orders, to_messages
from changeflow.operators.trailing import next_whole_minute, trailing_totals_at
from changeflow.sources.log import append_log, log_ends, read_log, read_log_stream, read_messages, records_after
from changeflow.sources.tables import folder_is_complete
from changeflow.streaming.jobs import TOTAL_KEY, Trigger


def new_record_times(
    spark: SparkSession, log: str, checkpoint: str, backend: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """The log times of records that arrive after the job's very first start, as a stream without payloads.

    A topic is followed from its latest offsets, which the stream's checkpoint keeps. For a folder of files the newest offset of each
    partition is written beside the checkpoint at the first start and used again after every restart.
    """
    if backend != "parquet":
        return read_log_stream(spark, log, backend, start="latest", options=options).select("log_ts")
    start = f"{checkpoint.rstrip('/')}-start"
    if not folder_is_complete(spark, start):
        log_ends(read_log(spark, log, spread=False)).write.mode("append").parquet(start)
    coordinates = read_log_stream(spark, log, spread=False).select("topic", "log_partition", "log_offset", "log_ts")
    # A first start that was cut short may have left offsets too; the earliest count.
    ends = spark.read.parquet(start).groupBy("topic", "log_partition").agg(F.min("end_offset").alias("end_offset"))
    return records_after(coordinates, ends).select("log_ts")


def trailing_total_ticks_stream(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    lookback: str = "30 minutes",
    trigger: Trigger = None,
    backend: str = "parquet",
    options: dict[str, str] | None = None,
    started_at: datetime | None = None,
    key: str = TOTAL_KEY,
):
    """Publish the trailing total after each minute in which new records were logged.

    New records only say that it is time to look: each micro-batch (one a minute unless ``trigger`` says otherwise) reads the whole log,
    history included, and appends one message ``{"tick_at", "total"}`` under ``key`` for each minute that its records complete.
    Records that were in the log at the first start cause no message. Those logged while the job was stopped cause one, at
    ``started_at``, a whole minute; by default the present one. A batch that falls behind publishes every minute it missed.
    """
    start = F.lit(started_at or datetime.now(timezone.utc).replace(second=0, microsecond=0))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.select(F.greatest(next_whole_minute(F.col("log_ts")), start).alias("tick_at")).distinct().persist()
        if not ticks.isEmpty():
            totals = trailing_totals_at(ticks, inserted_orders(read_log(spark, log, backend, options=options)), lookback)
            append_log(to_messages(totals, key=F.lit(key)), output, batch_id, backend, options)
        ticks.unpersist()

    times = new_record_times(spark, log, checkpoint, backend, options)
    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def published_ticks(spark: SparkSession, output: str) -> DataFrame:
    """Every total in the output log with its minute; a minute published again after a restart keeps its last value."""
    messages = read_messages(spark, output).select("log_offset", F.from_json("msg_value", "tick_at timestamp, total double").alias("m"))
    last = messages.groupBy("m.tick_at").agg(F.max_by(F.struct("m.total"), "log_offset").alias("last"))
    return last.select("tick_at", "last.total")
