"""Structured Streaming jobs: late data across batches, restarts, ticks, merges."""

import os
import time

from pyspark.sql import functions as F

from changeflow.operators import records
from changeflow.sources.log import append_log, read_messages
from tests.builders import log_frame, order

ONCE = {"availableNow": True}


def deliver(spark, folder, rows):
    log_frame(spark, rows).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


# One customer; each list is one delivery to the stream's source folder.
LATE_DELIVERIES = [
    [(0, "2025-10-30 12:01:00", 1, order("c", 1, 1, 10.0, "2025-10-30T12:00:30Z"))],
    [(1, "2025-10-30 12:31:00", 2, order("c", 2, 1, 20.0, "2025-10-30T12:30:00Z"))],
    [
        (2, "2025-10-30 12:32:00", 3, order("c", 3, 1, 5.0, "2025-10-30T12:15:00Z")),
        (3, "2025-10-30 12:33:00", 4, order("c", 4, 1, 7.0, "2025-10-30T12:05:00Z")),
    ],
]


def test_split_log_keeps_valid_records_unchanged(spark, scratch_dir):
    from changeflow.plans import batch
    from tests.conftest import tables

    folder = tables("sf0.01")
    valid_out, bad_out = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "bad")
    batch.split_order_log(spark, folder, valid_out, bad_out)
    log = spark.read.parquet(f"{folder}/order_log.parquet")
    valid, bad = spark.read.parquet(valid_out), spark.read.parquet(bad_out)
    assert valid.count() + bad.count() == log.count()
    assert valid.unionByName(bad.drop("reason")).exceptAll(log).count() == 0
    from changeflow.operators import records as rec
    assert bad.select("topic", "log_partition", "log_offset").distinct().count() == rec.quarantine_order_records(log).count()


def test_output_positions_rise_over_many_partitions_and_batches(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    for batch in (0, 1, 1 << 33):
        messages = spark.range(600).repartition(200).select(F.lit("k").alias("msg_key"), F.lit(str(batch)).alias("msg_value"))
        append_log(messages, out, batch)
    seen = read_messages(spark, out)
    assert seen.select("log_offset").distinct().count() == 1800
    spans = {r.batch_id: (r.low, r.high) for r in seen.groupBy("batch_id").agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high")).collect()}
    assert spans[0][1] < spans[1][0] and spans[1][1] < spans[1 << 33][0]
