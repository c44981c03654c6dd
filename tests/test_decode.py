"""Decoding of change envelopes: dirty payloads, field types, names, plan shape."""

import json

from pyspark.sql import functions as F

from changeflow.operators.records import decode_order_changes, quarantine_order_records
from changeflow.functions.envelope import FieldNames
from changeflow.operators import records
from tests.builders import envelope, log_frame, order


def decoded(spark, rows):
    return {r.log_offset: r for r in records.decode_order_changes(log_frame(spark, rows)).collect()}


def test_dirty_payloads_keep_their_row_with_null_fields(spark):
    # Deliberately damaged payloads, made up for the test.
    cut = order("c", 10, 1, 5.0, "2026-05-01T00:00:00Z")[:60]
    # A cut-off value that still contains a complete "op" member.
    cut_after_op = order("c", 11, 1, 5.0, "2026-05-01T00:00:00Z")[:-10]
    wrapped = json.dumps({"schema": {"type": "struct"}, "payload": json.loads(order("c", 12, 1, 5.0, "x"))}).encode()
    broken_utf8 = order("c", 13, 1, 5.0, "2026-05-01T00:00:00Z")[:40] + b"\xc3"
    rows = [
        (0, "2026-05-01 00:00:00", 10, cut),
        (1, "2026-05-01 00:00:01", 11, cut_after_op),
        (2, "2026-05-01 00:00:02", 12, wrapped),
        (3, "2026-05-01 00:00:03", 13, broken_utf8),
        (4, "2026-05-01 00:00:04", 14, None),
        (5, "2026-05-01 00:00:05", 15, b""),
    ]
    got = decoded(spark, rows)
    assert len(got) == 6
    for r in got.values():
        assert r.op is None and r.id is None and r.amount is None and r.ordered_at is None


def test_field_types_and_times(spark):
    rows = [
        (0, "2026-05-01 00:00:00", 3000000000, order("c", 3000000000, 7, "12.5", "2025-10-30T09:00:00-03:00")),
        (1, "2026-05-01 00:00:01", 2, order("c", 2, 7, 12.5, 1761825600000000)),
        (2, "2026-05-01 00:00:02", 3, order("c", 3, 7, 1.0, "nope")),
        (3, "2026-05-01 00:00:03", 4, order("c", 4, 7, 1.0, "2025-10-30 12:00:00")),
        (4, "2026-05-01 00:00:04", 5, order("c", 5, 7, 1.0, "2025-10-30T12:00:00+00:00", notes="é✓🙂" * 300)),
        (5, "2026-05-01 00:00:05", 6, order("d", 6, None, None, None)),
    ]
    got = decoded(spark, rows)
    assert got[0].id == 3000000000 and got[0].amount is None
    assert got[0].ordered_at.isoformat().startswith("2025-10-30T12:00:00")
    assert got[1].ordered_at is None and got[1].ordered_at_raw == "1761825600000000"
    assert got[2].ordered_at is None and got[2].ordered_at_raw == "nope"
    # No zone designator: not an instant.
    assert got[3].ordered_at is None
    assert got[4].ordered_at.isoformat().startswith("2025-10-30T12:00:00")
    assert got[5].op == "d" and got[5].id is None
    assert got[0].msg_key == '{"id": 3000000000}'


def test_copies_are_one_record(spark):
    v = order("c", 1, 1, 10.0, "2026-05-01T00:00:00Z")
    rows = [(0, "2026-05-01 00:00:00", 1, v), (0, "2026-05-01 00:00:00", 1, v), (1, "2026-05-01 00:00:05", 1, v)]
    ins = records.inserted_orders(log_frame(spark, rows))
    # The copy at offset 0 counts once; the redelivery at offset 1 counts again.
    assert sorted(r.log_offset for r in ins.collect()) == [0, 1]


def test_configurable_field_names(spark):
    # A feed whose image uses other field names, read with a mapping.
    after = {"id": 1, "cliente_id": 42, "valor_total": 99.9, "data_pedido": "2025-10-30T12:00:00Z"}
    rows = [(0, "2025-10-30 12:00:00", 1, envelope("c", after))]
    names = FieldNames({"customer_id": "cliente_id", "amount": "valor_total", "ordered_at": "data_pedido"})
    [r] = records.inserted_orders(log_frame(spark, rows), names=names).collect()
    assert (r.customer_id, r.amount, r.cents) == (42, 99.9, 9990)
    assert r.ordered_at.isoformat().startswith("2025-10-30T12:00:00")


def test_payload_is_parsed_once_and_stays_in_the_jvm(spark):
    rows = [(0, "2026-05-01 00:00:00", 1, order("c", 1, 1, 10.0, "2026-05-01T00:00:00Z"))]
    df = records.inserted_orders(log_frame(spark, rows)).where(F.col("amount") > 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quarantine_reasons(spark):
    # Made-up records, each damaged in one way.
    rows = [
        (0, "2026-05-01 00:00:00", 1, b'{"after":{"id":1'),
        (1, "2026-05-01 00:00:01", 2, json.dumps({"schema": {}, "payload": {"op": "c"}}).encode()),
        (2, "2026-05-01 00:00:02", 3, order("c", 3, 1, 1.0, 1761825600000000)),
        (3, "2026-05-01 00:00:03", 4, order("u", 4, 1, "7.00", "2026-05-01T00:00:00Z")),
        (4, "2026-05-01 00:00:04", 5, order("c", 5, 1, 1.0, "N/A")),
        (5, "2026-05-01 00:00:05", 6, None),
        (6, "2026-05-01 00:00:06", 7, order("c", 7, 1, 1.0, "2026-05-01T00:00:00Z")),
        (7, "2026-05-01 00:00:07", 8, order("d", 8, None, None, None)),
        (8, "2026-05-01 00:00:08", 9, b"[1, 2]"),
    ]
    got = {r.log_offset: r.reason for r in records.quarantine_order_records(log_frame(spark, rows)).collect()}
    assert got == {0: "not_json", 1: "no_op", 2: "bad_time", 3: "bad_amount", 4: "bad_time", 8: "not_json"}
    valid, bad = records.split_order_records(log_frame(spark, rows))
    assert valid.count() + bad.count() == len(rows)
    assert set(valid.columns) == set(log_frame(spark, rows).columns)


def test_messages_carry_the_key_outside_the_value(spark):
    df = spark.createDataFrame([(None,), (12.5,)], "total double")
    msgs = records.to_messages(df, key=F.lit("TOTAL_30MIN")).collect()
    assert {(m.msg_key, m.msg_value) for m in msgs} == {("TOTAL_30MIN", "{}"), ("TOTAL_30MIN", '{"total":12.5}')}


def test_strict_times_fail_on_junk(spark):
    import pytest

    rows = [(0, "2026-05-01 00:00:00", 1, order("c", 1, 1, 1.0, "nope"))]
    frame = records.decode_order_changes(log_frame(spark, rows), strict=True)
    with pytest.raises(Exception):
        frame.collect()


def test_huge_amounts_do_not_fail_the_job(spark):
    rows = [(0, "2026-05-01 00:00:00", 1, order("c", 1, 1, 1e300, "2026-05-01T00:00:00Z"))]
    [r] = records.inserted_orders(log_frame(spark, rows)).collect()
    assert r.amount == 1e300 and r.cents is None


def test_kafka_records_take_the_log_shape(spark):
    from changeflow.sources.log import LOG_SCHEMA, _kafka_shape

    # A made-up row with the columns Spark's Kafka source produces.
    kafka = spark.createDataFrame(
        [(b'{"id":1}', b"{}", "t", 0, 5, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    assert _kafka_shape(kafka).schema.simpleString() == LOG_SCHEMA.simpleString()


def test_log_reads_from_an_instant_with_a_pushed_filter(spark):
    from changeflow.sources.log import read_log
    from tests.conftest import tables

    path = tables("sf0.01") + "/order_log.parquet"
    recent = read_log(spark, path, since="2026-05-30T00:00:00Z")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(log_ts" in plan
    full = read_log(spark, path)
    assert recent.count() == full.where(F.col("log_ts") >= F.lit("2026-05-30T00:00:00Z").cast("timestamp")).count()


def test_only_one_whole_json_object_is_decoded(spark):
    # Made-up payloads: one is right, the others are damaged in ways a lenient parser accepts.
    image = '{"after":{"id":1,"amount":%s,"ordered_at":"%s"},"op":"c"}'
    good, short = image % ("2.5", "2026-05-01T00:00:00Z"), image % ("2.5", "2026-05-01T02:30+02:00")
    damaged = [good.replace('"', "'"), good + " x", good + good, good + "," + good, good + "]", image % ("NaN", "2026-05-01T00:00:00Z"), "NaN", "null", ""]
    texts = [good, short, image % ('"NaN"', "2026-05-01T00:00:00Z"), *damaged]
    log = spark.createDataFrame([(b"k", t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)],
                                "msg_key binary, msg_value binary, topic string, log_partition int, log_offset bigint, log_ts timestamp, ts_kind int")
    decoded = {r.log_offset: (r.op, r.amount, r.at) for r in decode_order_changes(log).select("log_offset", "op", "amount", F.unix_seconds("ordered_at").alias("at")).collect()}
    assert decoded == {0: ("c", 2.5, 1777593600), 1: ("c", 2.5, 1777595400), 2: ("c", None, 1777593600), **{i: (None, None, None) for i in range(3, len(texts))}}
    reasons = {r.log_offset: r.reason for r in quarantine_order_records(log).collect()}
    assert reasons == {2: "bad_amount", **{i: "not_json" for i in range(3, len(texts))}}
