"""A lasting archive of a change log, for logs whose broker deletes records after a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.timefmt import utc_day
from changeflow.operators.records import COORDS
from changeflow.sources.log import LOG_SCHEMA, read_log_stream
from changeflow.streaming.jobs import Trigger, state_partitioning


def archive_log_stream(
    spark: SparkSession,
    log: str,
    archive: str,
    checkpoint: str,
    trigger: Trigger = None,
    backend: str = "parquet",
    options: dict[str, str] | None = None,
    repeats: bool = False,
    state_partitions: int | None = None,
):
    """Copy every record of the log, whatever it holds, into parquet files divided by the UTC day of its log time.

    Spark's file sink lists the files of finished micro-batches, so a stopped and restarted or retried job loses and repeats nothing.
    A broker delivers each offset once. Exports may hold a record more than once; ``repeats`` then remembers the coordinates of all
    records seen, in the checkpoint, so use it for exports only and with ``rocksdb`` state for large ones.
    """
    records = read_log_stream(spark, log, backend, start="earliest", options=options, spread=False)
    if repeats:
        records = records.dropDuplicates(COORDS)
    writer = (
        records.withColumn("log_day", utc_day(F.col("log_ts")))
        .writeStream.format("parquet").partitionBy("log_day").outputMode("append")
        .option("path", archive).option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitioning(spark, state_partitions):
        return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records with their ``log_day``; a filter on the day reads only that day's files.

    It has the columns of a log, so every batch job can run on the archive instead of the log.
    """
    return spark.read.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField("log_day", T.DateType())])).parquet(archive).select(
        "log_day", "topic", "log_partition", "log_offset", "log_ts", "ts_kind", "msg_key", "msg_value")
