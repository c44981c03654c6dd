"""The change log: bounded and streaming reads, message sinks.

Records have the columns of a Kafka topic, renamed so they do not clash with
table columns: ``msg_key, msg_value, topic, log_partition, log_offset,
log_ts, ts_kind``.  Two backends share this shape:

* ``kafka``: Spark's Kafka source and sink (needs the Kafka connector on the
  classpath); ``location`` is the topic and ``options`` carry
  ``kafka.bootstrap.servers`` and friends.
* ``parquet``: a parquet file or folder holding records in that shape, for
  exported topics, replays and tests.

Output logs written by the jobs (window updates, trailing totals) hold
messages ``msg_key string, msg_value string`` plus ``batch_id`` and
``log_offset``; offsets rise with the batch id without a global sort.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("ts_kind", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("log_offset", T.LongType()),
    ]
)

_FROM_KAFKA = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "log_partition",
    "offset": "log_offset",
    "timestamp": "log_ts",
    "timestampType": "ts_kind",
}


def _kafka_shape(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in _FROM_KAFKA.items()])


def read_log(
    spark: SparkSession,
    location: str,
    backend: str = "parquet",
    start: str = "earliest",
    end: str = "latest",
    options: dict[str, str] | None = None,
    since: str | None = None,
    spread: bool | None = None,
) -> DataFrame:
    """Bounded scan of every retained record between ``start`` and ``end``.

    Records are read where they lie and decoded there. Only a small export, whose few row groups would keep
    most cores idle, is first dealt over the cluster by record coordinates; ``spread`` decides this explicitly.

    ``since`` (an ISO-8601 instant) skips records logged before it: Kafka
    starts each partition at that log time (``startingTimestamp``); on
    parquet the bound becomes a pushed-down filter on ``log_ts``.
    """
    if backend == "kafka":
        reader = (
            spark.read.format("kafka")
            .options(**(options or {}))
            .option("subscribe", location)
            .option("endingOffsets", end)
        )
        if since is not None:
            millis = int(datetime.fromisoformat(since).timestamp() * 1000)
            reader = reader.option("startingTimestamp", str(millis))
        else:
            reader = reader.option("startingOffsets", start)
        return _kafka_shape(reader.load())
    if backend == "parquet":
        records = spark.read.schema(LOG_SCHEMA).parquet(location)
        if since is not None:
            records = records.where(F.col("log_ts") >= F.lit(since).cast("timestamp"))
        if spread is None:
            spread = 2 * records.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        return records.repartition("topic", "log_partition", "log_offset") if spread else records
    raise ValueError(f"unknown log backend {backend!r}")


def log_ends(records: DataFrame) -> DataFrame:
    """The newest offset of each partition of a log: ``topic, log_partition, end_offset``."""
    return records.groupBy("topic", "log_partition").agg(F.max("log_offset").alias("end_offset"))


def records_after(records: DataFrame, ends: DataFrame) -> DataFrame:
    """Records behind the offsets in ``ends`` (one row per partition of the log)."""
    joined = records.join(F.broadcast(ends), ["topic", "log_partition"], "left")
    return joined.where(F.col("end_offset").isNull() | (F.col("log_offset") > F.col("end_offset"))).drop("end_offset")


def read_log_stream(
    spark: SparkSession,
    location: str,
    backend: str = "parquet",
    start: str = "earliest",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool | None = None,
) -> DataFrame:
    """Follow the log as a stream.

    ``start="earliest"`` replays the retained records first; ``"latest"``
    follows only new ones (Kafka).  A parquet log is a folder of files: each
    new file is new records, and the first micro-batch holds the files
    present at start.

    With ``spread`` (the default for parquet, where one exported file is one
    task) records are hash-partitioned by (topic, partition, offset) before
    decoding, so every core parses; the partitioning equals the one the
    streaming de-duplication on those coordinates needs, so it costs no
    extra shuffle there.
    """
    if spread is None:
        spread = backend == "parquet"
    if backend == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .options(**(options or {}))
            .option("subscribe", location)
            .option("startingOffsets", start)
        )
        stream = _kafka_shape(reader.load())
        return stream.repartition("topic", "log_partition", "log_offset") if spread else stream
    if backend == "parquet":
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        folder, name = _split_file(spark, location)
        if name is not None:
            # A single exported file: follow its folder, restricted to that file.
            reader = reader.option("pathGlobFilter", name)
        stream = reader.parquet(folder)
        return stream.repartition("topic", "log_partition", "log_offset") if spread else stream
    raise ValueError(f"unknown log backend {backend!r}")


def _split_file(spark: SparkSession, location: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return location, None


def append_log(
    messages: DataFrame,
    location: str,
    batch_id: int = 0,
    backend: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append keyed messages (``msg_key``, ``msg_value``) from a batch.

    On the parquet backend each batch goes to its own ``batch_id=<n>``
    folder, written with overwrite: a retried batch replaces its own output
    instead of adding it twice.
    """
    if backend == "kafka":
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", location)
            .mode("append")
            .save()
        )
        return
    out = messages.select(
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        F.monotonically_increasing_id().alias("log_offset"),
    )
    out.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch_id={batch_id}")


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read an output log written by :func:`append_log` or :func:`write_log_stream`.

    ``log_offset`` rises with the batch and, inside a batch, with the row number
    that was written; as a wide decimal it has room for both whatever the number of
    batches and partitions.
    """
    position = F.col("batch_id").cast("decimal(19,0)") * F.lit(1 << 62).cast("decimal(19,0)") + F.col("log_offset")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(location).withColumn("log_offset", position.cast("decimal(38,0)"))


def write_log_stream(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    mode: str = "update",
    backend: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict[str, Any] | None = None,
    query_name: str | None = None,
):
    """Publish a streaming DataFrame of messages (``msg_value``, optional ``msg_key``).

    Returns the started ``StreamingQuery``.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` or
    ``{"processingTime": "1 minute"}``); the default runs batches as fast as
    data arrives.
    """
    if "msg_key" not in messages.columns:
        messages = messages.withColumn("msg_key", F.lit(None).cast("string"))
    writer = messages.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if backend == "kafka":
        writer = (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .format("kafka")
            .options(**(options or {}))
            .option("topic", location)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    return writer.foreachBatch(_appender(location)).start()


def _appender(location: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        append_log(batch, location, batch_id)

    return write


def last_message_per_key(messages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Reduce an update log to the newest message per key (what a consumer keeps)."""
    newest = F.max_by(F.struct(*[c for c in messages.columns]), F.col("log_offset"))
    return messages.groupBy(*key_cols).agg(newest.alias("m")).select("m.*")
