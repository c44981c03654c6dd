"""Log maintenance and health: compaction, retention, partition and activity summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import ORDER_FIELDS, decode_envelope
from changeflow.functions.timefmt import utc_day
from changeflow.operators.records import COORDS, distinct_records
from changeflow.operators.windows import duration_micros

RECORD_COLUMNS = ["msg_key", "msg_value", "topic", "log_partition", "log_offset", "log_ts"]


def compact(records: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Keep the last record per (topic, partition, key); a null value deletes the key.

    The newest offset of each key is found on rows without payloads; only
    then are the payloads of those offsets fetched, by a hash join, so that no
    payload is sorted or parsed.  Copies of a record count once.  Compacting
    the result again returns it unchanged.
    """
    newest = records.groupBy("topic", "log_partition", "msg_key").agg(F.max("log_offset").alias("log_offset")).drop("msg_key")
    values = records.where(F.col("msg_value").isNotNull())
    return values.join(newest.hint("shuffle_hash"), COORDS, "left_semi").select(*columns).distinct()


def retain(records: DataFrame, as_of: Column, horizon: str = "1 hour") -> DataFrame:
    """Records logged at or after ``as_of - horizon``; later records are kept too."""
    bound = F.timestamp_micros(F.unix_micros(as_of) - F.lit(duration_micros(horizon)))
    return records.where(F.col("log_ts") >= bound)


def log_offset_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct records, offset range, gaps, tombstones.

    Two aggregation levels: first per record (the shuffle is spread over
    offsets, so a big partition is not one task's work), then per partition
    on one row per record, combined map-side.
    """
    per_record = records.groupBy(*COORDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("msg_value").isNull().cast("int")).alias("tomb"),
    )
    agg = per_record.groupBy("topic", "log_partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.sum("tomb").alias("tombstones"),
    )
    return agg.select(
        "topic",
        "log_partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        F.col("tombstones").cast("bigint").alias("tombstones"),
    )


def change_activity_daily(records: DataFrame) -> DataFrame:
    """Daily count of records by kind: each op, ``tombstone`` and ``undecodable``."""
    decoded = decode_envelope(
        records.select(*COORDS, "log_ts", "msg_value"),
        {"id": ORDER_FIELDS["id"]},
        keep=(*COORDS, "log_ts", "msg_value"),
    )
    kind = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(F.col("decodable"), F.col("op"))
        .otherwise("undecodable")
    )
    narrow = decoded.select(*COORDS, utc_day(F.col("log_ts")).alias("log_day"), kind.alias("kind"))
    return (
        distinct_records(narrow)
        .groupBy("log_day", "kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )
