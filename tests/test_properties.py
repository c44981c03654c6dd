"""Properties over generated payloads: decoding never fails, validation partitions the log."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.operators import records
from tests.builders import log_frame

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False), st.text(max_size=12)
)
images = st.fixed_dictionaries(
    {},
    optional={"id": scalars, "customer_id": scalars, "amount": scalars, "ordered_at": scalars, "notes": scalars},
)
envelopes = st.fixed_dictionaries(
    {}, optional={"op": st.one_of(st.sampled_from(["r", "c", "u", "d"]), scalars), "after": st.one_of(st.none(), images)}
)


def payload(draw_kind, doc, raw, cut):
    if draw_kind == 0:
        return None
    if draw_kind == 1:
        return raw
    text = json.dumps(doc).encode()
    return text[: max(0, len(text) - cut)] if draw_kind == 3 else text


# Made-up payloads: generated envelopes, cut-off copies and random bytes.
records_strategy = st.lists(
    st.tuples(st.integers(0, 3), envelopes, st.binary(max_size=40), st.integers(1, 30)), min_size=1, max_size=25
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records_strategy)
def test_decoding_and_validation_never_fail_and_cover_every_record(spark, generated):
    rows = [(i, "2026-05-01 00:00:00", i, payload(*g)) for i, g in enumerate(generated)]
    log = log_frame(spark, rows)
    decoded = records.decode_order_changes(log).collect()
    assert len(decoded) == len(rows)
    valid, bad = records.split_order_records(log)
    assert valid.count() + bad.count() == len(rows)
    ins = records.inserted_orders(log).collect()
    for r in ins:
        assert r.ordered_at is None or r.ordered_at.year > 0
    decodable = {r.log_offset for r in decoded if r.op is not None}
    not_json = {r.log_offset for r in bad.collect() if r.reason in ("not_json", "no_op")}
    assert decodable.isdisjoint(not_json)


snapshots = st.dictionaries(
    st.integers(1, 40),
    st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(0, 500))),
    max_size=25,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshots, snapshots)
def test_applying_captured_events_rebuilds_the_new_snapshot(spark, old_rows, new_rows):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from changeflow.operators import capture, mirror

    schema = "id bigint, customer_id bigint, amount decimal(12,2), ordered_at timestamp"

    def frame(rows):
        return spark.createDataFrame(
            [(k, c, None if a is None else Decimal(a) / 100, None) for k, (c, a) in rows.items()], schema
        )

    old, new = frame(old_rows), frame(new_rows)
    events = capture.capture_changes(old, new).select(
        "*", F.lit(0).cast("bigint").alias("log_offset"), F.lit(0).alias("log_partition")
    )
    rebuilt = mirror.apply_changes(events, mirror.ORDER_COLUMNS, mirror.snapshot_orders(old))
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, mirror.snapshot_orders(new).collect()))
    changed = {k for k in set(old_rows) | set(new_rows) if old_rows.get(k) != new_rows.get(k)}
    assert {r.id for r in events.collect()} == changed


keyed_logs = st.lists(st.tuples(st.sampled_from([b"a", b"b", b"c", b"d"]), st.one_of(st.none(), st.binary(max_size=6))), max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keyed_logs)
def test_compaction_keeps_live_keys_and_is_idempotent(spark, entries):
    import datetime as dt

    from changeflow.operators.logs import compact
    from changeflow.sources.log import LOG_SCHEMA

    when = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(k, v, "t", 0, i, when, 0) for i, (k, v) in enumerate(entries)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    once = compact(log)
    last = {}
    for k, v in entries:
        last[k] = v
    assert {(bytes(r.msg_key), bytes(r.msg_value)) for r in once.collect()} == {(k, v) for k, v in last.items() if v is not None}
    assert sorted(map(tuple, compact(once).collect())) == sorted(map(tuple, once.collect()))
