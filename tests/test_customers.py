"""Sessions, cohorts, enriched orders, lifecycles and fields on made-up change records."""

import datetime as dt
import json

from changeflow.operators.customers import cohort_retention, customer_versions, enriched_orders, spend_sessions
from changeflow.operators.lifecycle import order_field_drift, order_lifecycle_latency
from changeflow.operators.records import decode_order_changes, inserted_orders
from changeflow.streaming.reminders import published_reminders, signup_reminders_stream
from tests.builders import envelope, log_frame, order

DAY = "2026-05-04"


def orders(spark, *rows, op="c"):
    """rows: (customer, amount, order time)."""
    return log_frame(spark, [(i, f"{DAY} 00:00:00", i, order(op, i, *row)) for i, row in enumerate(rows)])


def test_sessions_join_up_to_the_gap(spark):
    rows = [(1, 5.0, f"{DAY}T10:00:00Z"), (1, 0.1, f"{DAY}T10:30:00Z"), (1, None, f"{DAY}T10:59:59.999999Z"), (1, 7.0, f"{DAY}T11:30:00Z"),
            (1, 7.0, f"{DAY}T09:29:59.999999Z"), (None, None, f"{DAY}T10:00:00Z"), (1, 9.0, None)]
    found = spend_sessions(inserted_orders(orders(spark, *rows))).orderBy("session_start", "customer_id").collect()
    stamp = "%H:%M:%S.%f"
    assert [(r.customer_id, r.session_start.strftime(stamp), r.session_end.strftime(stamp), r.order_count, r.total) for r in found] == [
        (1, "09:29:59.999999", "09:59:59.999999", 1, 7.0), (None, "10:00:00.000000", "10:30:00.000000", 1, None),
        (1, "10:00:00.000000", "11:29:59.999999", 3, 5.1), (1, "11:30:00.000000", "12:00:00.000000", 1, 7.0)]


def test_cohorts_skip_weeks_without_orders(spark):
    # 2026-05-03 is a Sunday, 2026-05-04 a Monday.
    rows = [(1, 1.0, "2026-05-03T23:59:59Z"), (1, 1.0, "2026-05-18T00:00:00Z"), (1, 1.0, "2026-05-18T00:00:00Z"), (2, 1.0, "2026-05-01T00:00:00Z"),
            (3, 1.0, "2026-05-04T00:00:00Z"), (None, 1.0, "2026-04-01T00:00:00Z"), (3, 1.0, None)]
    found = cohort_retention(inserted_orders(orders(spark, *rows))).collect()
    assert {tuple(r) for r in found} == {(dt.date(2026, 4, 27), 0, 2, 2), (dt.date(2026, 4, 27), 3, 1, 2), (dt.date(2026, 5, 4), 0, 1, 1)}


def person(op, name, email=None):
    return envelope(op, None if op == "d" else {"id": 1, "name": name, "email": email})


def test_orders_carry_the_customer_of_their_time(spark):
    people = log_frame(spark, [
        (0, f"{DAY} 10:00:00", 1, person("c", "Ann", "a@x")), (1, f"{DAY} 11:00:00", 1, person("u", "Anna")), (2, f"{DAY} 11:00:00", 1, person("u", "Anne", "b@x")),
        (3, f"{DAY} 12:00:00", 1, person("d", None)), (4, f"{DAY} 12:00:01", 1, None), (5, f"{DAY} 13:00:00", 1, b'{"op":'), (6, f"{DAY} 14:00:00", 2, person("d", None)),
        (7, f"{DAY} 15:00:00", 2, person("c", "Bo"))], topic="people")
    times = ["09:00:00", "10:00:00", "10:59:59", "11:00:00", "12:00:00", "13:30:00"]
    log = log_frame(spark, [(i, f"{DAY} {t}", i, order("c", i, 1, 1.0, None)) for i, t in enumerate(times)]
                    + [(6 + i, f"{DAY} 09:00:00", 6 + i, order("c", 6 + i, c, 1.0, None)) for i, c in enumerate((2, 9, None))] + [(0, f"{DAY} 09:00:00", 0, order("c", 0, 1, 1.0, None))])
    found = enriched_orders(inserted_orders(log), customer_versions(people.unionByName(people)), spread=3).orderBy("log_offset").collect()
    assert [(r.customer_name, r.customer_email) for r in found] == [
        ("Ann", "a@x"), ("Ann", "a@x"), ("Ann", "a@x"), ("Anne", "b@x"), (None, None), (None, None), ("Bo", None), (None, None), (None, None)]


def test_customer_versions_are_not_gathered_on_the_driver(spark):
    log, people = orders(spark, (1, 1.0, None)), log_frame(spark, [(0, f"{DAY} 10:00:00", 1, person("c", "Ann"))], topic="people")
    plan = enriched_orders(inserted_orders(log), customer_versions(people).limit(1))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_reminders_in_steps_are_published_once(spark, scratch_dir):
    def signed(offset, time, key, op="c", name="Al"):
        return offset, f"2026-05-{time}", key, envelope(op, None if op == "d" else {"id": key, "name": name, "email": None})

    def bought(offset, time, customer):
        return offset, f"2026-05-{time}", offset, order("c", offset, customer, 1.0, None)

    steps = [([signed(0, "01 10:00:00", 1), signed(1, "01 11:00:00", 2), signed(2, "01 12:00:00", 3)], [bought(0, "01 12:00:00", 2), bought(1, "02 10:00:00", 3)]),
             ([signed(3, "02 11:30:00", 3, "u", "Bo"), signed(4, "02 11:40:00", 4)], [bought(2, "02 12:00:00", 3)]),
             ([signed(5, "01 09:00:00", 5), signed(6, "03 11:00:00", 4, "d"), signed(7, "03 11:00:00", 6)], [bought(3, "04 10:59:59", 9)])]
    sent = []
    for people, orders in steps:
        log_frame(spark, people, topic="people").write.mode("append").parquet(f"{scratch_dir}/people")
        log_frame(spark, orders).write.mode("append").parquet(f"{scratch_dir}/orders")
        signup_reminders_stream(spark, f"{scratch_dir}/people", f"{scratch_dir}/orders", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                                trigger={"availableNow": True}).awaitTermination()
        sent.append(sorted((r.customer_id, r.name) for r in published_reminders(spark, f"{scratch_dir}/out").collect()))
    # Customer 3 ordered within the day, customer 4 was deleted by then, and the sign-up of customer 5 arrived late.
    assert sent == [[(1, "Al")], [(1, "Al")], [(1, "Al"), (5, "Al")]]


def test_a_busy_customer_is_split_over_tasks(spark):
    people = log_frame(spark, [(0, f"{DAY} 00:00:00", 7, person("c", "Kim"))])
    log = orders(spark, *[(7, 1.0, None)] * 400)
    joined = enriched_orders(inserted_orders(log), customer_versions(people).hint("merge"))
    assert joined.where("customer_name = 'Kim'").count() == 400
    assert "share" in joined._jdf.queryExecution().executedPlan().toString()


def test_lifecycle_counts_from_the_first_insert(spark):
    def at(offset, time, key, op):
        return offset, f"{DAY} {time}", key, order(op, key, 1, 1.0, None)

    log = log_frame(spark, [
        at(0, "10:00:00", 1, "u"), at(1, "10:00:01", 1, "c"), at(2, "10:00:05", 1, "c"), at(3, "10:00:11", 1, "u"), at(4, "10:01:00", 1, "u"), at(5, "10:02:01", 1, "d"),
        at(6, "11:00:00", 2, "c"), at(7, "11:00:30.500000", 2, "u"), at(8, "11:00:00", 3, "u"), at(9, "11:00:00", 4, "c"), at(9, "11:00:00", 4, "c")])
    [found] = order_lifecycle_latency(log).collect()
    assert tuple(found) == (dt.date(2026, 5, 4), 3, 2, 1, (10 + 30.5) / 2, 120.0)


def test_fields_of_mixed_and_nested_kinds(spark):
    images = [{"id": 1, "Id": "x", "tags": [1], "more": {"id": True}}, {"id": None, "amount": 1e300, "ordered_at": 5}, {"id": 2.5, "flag": False}, {"id": 2.5, "flag": False}]
    rows = [(min(i, 2), f"{DAY} 00:00:0{min(i, 2)}", 1, envelope("c", image)) for i, image in enumerate(images)]
    rows += [(9, f"{DAY} 00:00:09", 1, json.dumps({"after": {"id": 1}}).encode()), (10, f"{DAY} 00:00:09", 1, envelope("d")), (11, f"{DAY} 00:00:09", 1, None)]
    found = {(r.field, r.kind): (r.records, r.as_declared) for r in order_field_drift(log_frame(spark, rows)).collect()}
    assert found == {("id", "number"): (2, True), ("id", "null"): (1, True), ("Id", "string"): (1, False), ("tags", "array"): (1, False), ("more", "object"): (1, False),
                     ("amount", "number"): (1, True), ("ordered_at", "number"): (1, False), ("flag", "boolean"): (1, False)}


def test_text_after_the_object_is_not_json(spark):
    good = '{"op":"c","after":{"id":1}}'
    texts = [good, good + "] {}", good + "][{}", good + ",{}] x", good + good, good + " ", " " + good, good + ',{"end_mark":"1"}]}']
    decoded = decode_order_changes(log_frame(spark, [(i, f"{DAY} 00:00:00", 1, t.encode()) for i, t in enumerate(texts)])).orderBy("log_offset")
    assert [r.decodable for r in decoded.collect()] == [True, False, False, False, False, True, True, False]
