"""What the jobs ask of a Kafka source and sink, and the archive and tick streams over folders of made-up records."""

import datetime as dt

from pyspark.sql import functions as F

from changeflow.sources.log import append_log, read_log, read_log_stream
from changeflow.streaming.archive import archive_log_stream, read_archive
from changeflow.streaming.ticks import new_record_times, published_ticks, trailing_total_ticks_stream
from tests.builders import log_frame, order

BROKER = {"kafka.bootstrap.servers": "broker:9092"}
ONCE = {"availableNow": True}
DAY = "2026-05-04"


class Recorder:
    """Stands in for a Spark reader or writer and notes every option given to it."""

    def __init__(self, table=None):
        self.seen, self.table = {}, table

    @property
    def read(self):
        return self

    readStream = write = read

    def format(self, name):
        self.seen["format"] = name
        return self

    def option(self, key, value):
        self.seen[key] = value
        return self

    def options(self, **options):
        self.seen |= options
        return self

    def mode(self, mode):
        return self.option("mode", mode)

    def load(self):
        return self.table

    def save(self):
        self.seen["saved"] = True

    def select(self, *columns):
        return self


def topic(spark):
    return spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_kafka_reader_options(spark):
    table = topic(spark)
    batch, stream, ticks = Recorder(table), Recorder(table), Recorder(table)
    assert read_log(batch, "orders", "kafka", options=BROKER).columns[:2] == ["msg_key", "msg_value"]
    assert batch.seen == {"format": "kafka", "subscribe": "orders", "startingOffsets": "earliest", "endingOffsets": "latest"} | BROKER
    read_log_stream(stream, "orders", "kafka", options=BROKER)
    assert stream.seen == {"format": "kafka", "subscribe": "orders", "startingOffsets": "earliest"} | BROKER
    assert new_record_times(ticks, "orders", "unused", "kafka", BROKER).columns == ["log_ts"]
    assert ticks.seen == {"format": "kafka", "subscribe": "orders", "startingOffsets": "latest"} | BROKER


def test_kafka_writer_options():
    sink = Recorder()
    append_log(sink, "totals", backend="kafka", options=BROKER)
    assert sink.seen == {"format": "kafka", "topic": "totals", "mode": "append", "saved": True} | BROKER


def orders(spark, *rows):
    """rows: (offset, log time, amount); each order is placed when it is logged."""
    return log_frame(spark, [(o, f"{DAY} {t}", o, order("c", o, 1, a, f"{DAY}T{t}Z")) for o, t, a in rows])


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_history_causes_no_tick_but_counts(spark, scratch_dir):
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "out", "checkpoint"))

    def step(rows, hour, minute):
        orders(spark, *rows).write.mode("append").parquet(source)
        started = dt.datetime(2026, 5, 4, hour, minute, tzinfo=dt.timezone.utc)
        run(trailing_total_ticks_stream(spark, source, out, checkpoint, trigger=ONCE, started_at=started))

    step([(0, "10:00:00", 1.0), (1, "10:20:30", 2.0)], 10, 21)
    step([(2, "10:21:10", 4.0), (3, "10:21:50", 8.0), (4, "10:31:00", None)], 10, 21)
    step([(5, "11:00:00", 16.0), (6, "11:10:00", 32.0), (7, "11:30:00", 64.0)], 11, 20)
    found = published_ticks(spark, out).orderBy("tick_at").collect()
    assert [(r.tick_at.strftime("%H:%M"), r.total) for r in found] == [("10:22", 15.0), ("10:32", 14.0), ("11:20", 48.0), ("11:31", 96.0)]


def test_ticks_read_no_payload(spark, scratch_dir):
    orders(spark, (0, "10:00:00", 1.0)).write.parquet(f"{scratch_dir}/log")
    query = new_record_times(spark, f"{scratch_dir}/log", f"{scratch_dir}/checkpoint").writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/c").trigger(**ONCE).start()
    run(query)
    plan = query._jsq.explainInternal(False)
    assert "ReadSchema" in plan and "msg_value" not in plan[plan.index("ReadSchema"):]


def test_archive_survives_a_stop(spark, scratch_dir):
    log, archive, checkpoint = (f"{scratch_dir}/{name}" for name in ("log", "archive", "checkpoint"))
    first = orders(spark, (0, "10:00:00", 1.0), (1, "23:59:59", 2.0)).unionByName(log_frame(spark, [(2, "2026-05-05 00:00:00", 2, None), (3, "2026-05-05 00:00:00", 3, b"\xff{")]))
    for records in (first, first, orders(spark, (4, "10:00:00", 1.0))):
        records.write.mode("append").parquet(log)
        run(archive_log_stream(spark, log, archive, checkpoint, trigger=ONCE, repeats=True, state_partitions=2))
    found = read_archive(spark, archive)
    assert [(str(r.log_day), r.log_offset) for r in found.orderBy("log_offset").collect()] == [(DAY, 0), (DAY, 1), ("2026-05-05", 2), ("2026-05-05", 3), (DAY, 4)]
    assert found.where("log_offset = 3").first().msg_value == b"\xff{"
    assert "PartitionFilters: [isnotnull(log_day" in found.where(F.col("log_day") == DAY)._jdf.queryExecution().toString()


def test_logs_of_many_files_are_decoded_where_they_lie(spark, scratch_dir):
    records = orders(spark, *[(i, "10:00:00", 1.0) for i in range(64)]).repartition(32)
    with_files = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    try:
        records.write.parquet(f"{scratch_dir}/log")
        assert "Exchange" not in read_log(spark, f"{scratch_dir}/log")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_files)
