"""Capture, mirrors, compaction, retention and data-quality laws."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changeflow.operators import capture, logs, mirror, quality, records
from changeflow.plans import batch
from tests.builders import log_frame, ts
from tests.conftest import tables

ORDERS = "id bigint, customer_id bigint, amount decimal(12,2), ordered_at timestamp"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_capture_events_between_snapshots(spark):
    from decimal import Decimal as D

    old = orders(spark, [(1, 1, D("10"), None), (2, 1, D("20"), None), (3, 1, None, None), (5, 1, None, None)])
    new = orders(spark, [(1, 1, D("10"), None), (3, 1, D("30"), None), (4, 1, D("40"), None), (5, 1, None, None)])
    got = {(r.op, r.id, r.amount) for r in capture.capture_changes(old, new).collect()}
    assert got == {("d", 2, None), ("u", 3, 30.0), ("c", 4, 40.0)}


def test_applying_captured_events_to_old_gives_new(spark):
    folder = tables("sf0.01")
    old = spark.read.parquet(f"{folder}/order_snap_start.parquet")
    new = spark.read.parquet(f"{folder}/order_snap_end.parquet")
    events = capture.capture_changes(old, new).withColumn("log_offset", F.lit(0).cast("bigint")).withColumn(
        "log_partition", F.lit(0)
    )
    rebuilt = mirror.apply_changes(events, mirror.ORDER_COLUMNS, mirror.snapshot_orders(old))
    want = mirror.snapshot_orders(new)
    assert rebuilt.exceptAll(want).count() == 0 and want.exceptAll(rebuilt).count() == 0


def test_encoded_rows_decode_back(spark):
    folder = tables("sf0.01")
    snap = spark.read.parquet(f"{folder}/order_snap_end.parquet")
    enc = capture.encode_changes(snap)
    as_log = enc.select(
        F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("log_partition"),
        F.col("id").alias("log_offset"),
        F.current_timestamp().alias("log_ts"),
        F.lit(0).alias("ts_kind"),
    )
    back = records.order_changes(as_log, dedupe=False).select(*mirror.ORDER_COLUMNS)
    want = mirror.snapshot_orders(snap)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    sample = json.loads(enc.where(F.col("id") == snap.first().id).first().msg_value)
    assert sample["op"] == "r" and set(sample["after"]) <= {"id", "customer_id", "amount", "ordered_at"}


def test_route_tables_keeps_only_included_tables(spark):
    folder = tables("sf0.01")
    topics = {r.topic for r in batch.route_table_changes(spark, folder, include=("public.orders",)).collect()}
    assert topics == {"shopcdc.public.orders"}
    both = {r.topic for r in batch.route_table_changes(spark, folder).collect()}
    assert both == {"shopcdc.public.orders", "shopcdc.public.customers"}


def test_compaction_keeps_last_value_and_is_idempotent(spark):
    def rec(offset, key, value):
        return (key.encode(), None if value is None else str(value).encode(), "t", 0, offset, ts("2026-05-01 00:00:00"), 0)

    from changeflow.sources.log import LOG_SCHEMA

    log = spark.createDataFrame([rec(0, "a", 1), rec(1, "b", 2), rec(2, "a", 3), rec(3, "b", None), rec(3, "b", None)], LOG_SCHEMA)
    once = logs.compact(log)
    assert [(r.msg_key, r.msg_value) for r in once.collect()] == [(b"a", b"3")]
    twice = logs.compact(once)
    assert sorted(twice.collect()) == sorted(once.collect())
    big = batch.compact_order_log(spark, tables("sf0.01"))
    assert logs.compact(big).exceptAll(big).count() == 0


def test_retention_is_inclusive(spark):
    rows = [(0, "2026-05-01 10:59:59", 1, b"{}"), (1, "2026-05-01 11:00:00", 2, b"{}"), (2, "2026-05-01 11:30:00", 3, b"{}")]
    kept = logs.retain(log_frame(spark, rows), F.lit("2026-05-01T12:00:00Z").cast("timestamp"), "1 hour")
    assert sorted(r.log_offset for r in kept.collect()) == [1, 2]


def test_shared_emails_ignore_case_and_spaces(spark):
    # Made-up accounts sharing one address written three ways.
    people = spark.createDataFrame(
        [(1, "A@x.test"), (2, "  a@X.TEST "), (3, "a@x.test\t"), (4, "b@x.test"), (5, None), (6, None)],
        "id bigint, email string",
    )
    got = [(r.email_norm, r.customers, r.first_id) for r in quality.shared_customer_emails(people).collect()]
    assert got == [("a@x.test", 3, 1)]


def test_order_mirror_matches_end_snapshot_except_damaged_records(spark):
    folder = tables("sf0.01")
    drift = batch.mirror_drift_report(spark, folder)
    # The end snapshot reflects every change, including those whose records
    # are damaged in the log, so a few ids may differ; most must agree.
    assert drift.count() < 0.1 * spark.read.parquet(f"{folder}/order_snap_end.parquet").count()


def test_orders_as_of_the_end_is_the_mirror(spark):
    folder = tables("sf0.01")
    full = batch.order_table_mirror(spark, folder)
    late = batch.orders_as_of(spark, folder, as_of="2100-01-01T00:00:00Z")
    assert full.exceptAll(late).count() == 0 and late.exceptAll(full).count() == 0
    start = batch.orders_as_of(spark, folder, as_of="2000-01-01T00:00:00Z")
    assert start.count() == spark.read.parquet(f"{folder}/order_snap_start.parquet").count()


def test_forecast_tracks_held_out_days(spark):
    folder = tables("sf0.01")
    ins = batch._inserts(spark, folder)
    daily = {r.order_day: r.total_sales for r in batch.daily_sales(spark, folder).collect() if r.order_day}
    last_logged = ins.agg(F.max("log_ts")).first()[0].date()
    horizon = 5
    cutoff = last_logged - dt.timedelta(days=horizon)
    history = ins.where(F.to_date("log_ts") <= F.lit(cutoff))
    fc = {r.forecast_day: r.forecast_sales for r in batch.sales.daily_sales_forecast(history, horizon).collect()}
    assert len(fc) == horizon
    actual = [daily[d] for d in sorted(fc) if d in daily]
    predicted = [fc[d] for d in sorted(fc) if d in daily]
    mean = sum(actual) / len(actual)
    mae = sum(abs(a - p) for a, p in zip(actual, predicted)) / len(actual)
    naive = sum(abs(a - mean) for a in actual) / len(actual)
    # Within 50% of the average daily revenue on days it never saw.
    assert mae <= 0.5 * mean, (mae, naive, mean)


def test_change_table_gives_the_same_sales(spark, scratch_dir):
    from changeflow.operators import sales

    folder = tables("sf0.01")
    out = f"{scratch_dir}/changes"
    batch.write_change_table(spark, folder, out)
    inserts = batch.read_change_table(spark, out)
    got = sales.daily_sales(inserts)
    want = batch.daily_sales(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
