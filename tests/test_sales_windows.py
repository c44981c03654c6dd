"""Sales summaries, sliding windows and trailing totals on hand-built edge cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators import records, sales, trailing, windows
from tests.builders import EDGE_RECORDS, log_frame, order, ts


@pytest.fixture()
def inserts(spark):
    return records.inserted_orders(log_frame(spark, EDGE_RECORDS))


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_sales_utc_and_local(inserts):
    utc = as_set(sales.daily_sales(inserts), "order_day", "total_sales", "order_count")
    assert utc == {
        (dt.date(2025, 10, 31), 1500.00, 1),
        (dt.date(2025, 10, 30), 211.35, 5),
        (None, 10.00, 1),
    }
    local = as_set(sales.daily_sales(inserts, tz="America/Sao_Paulo"), "order_day", "total_sales", "order_count")
    assert local == {(dt.date(2025, 10, 30), 1711.35, 6), (None, 10.00, 1)}


def test_latest_days_put_the_null_day_last(inserts):
    rows = sales.latest_days(sales.daily_sales(inserts), 10).collect()
    assert [r.order_day for r in rows] == [dt.date(2025, 10, 31), dt.date(2025, 10, 30), None]
    assert [r.order_day for r in sales.latest_days(sales.daily_sales(inserts), 1).collect()] == [
        dt.date(2025, 10, 31)
    ]


def test_ten_minute_windows(inserts):
    got = windows.sliding_totals(inserts, "10 minutes", "1 minute")
    assert got.count() == 45
    by_customer = {}
    for r in got.collect():
        by_customer.setdefault(r.customer_id, {})[r.window_start.strftime("%m-%d %H:%M")] = r.total
        assert r.window_end - r.window_start == dt.timedelta(minutes=10)
    c1 = by_customer[1]
    assert all(c1[f"10-30 11:{m}"] == 100.10 for m in range(51, 56))
    assert all(c1[f"10-30 {h}"] == 150.35 for h in ["11:56", "11:57", "11:58", "11:59", "12:00"])
    assert all(c1[f"10-30 12:0{m}"] == 50.25 for m in range(1, 6))
    c2 = by_customer[2]
    assert all(c2[f"10-30 12:{m:02d}"] == 61.00 for m in range(1, 11))
    assert all(c2[f"10-30 12:{m:02d}"] is None for m in range(11, 21))
    assert set(by_customer[3].values()) == {1500.00} and len(by_customer[3]) == 10


def test_one_hour_windows(inserts):
    got = windows.sliding_totals(inserts, "1 hour", "1 minute")
    counts = {r.customer_id: r.n for r in got.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 65, 2: 70, 3: 60}


def brute_force_windows(rows, size_min):
    """Every (window start, customer) total by direct enumeration."""
    totals = {}
    for customer, t, cents_ in rows:
        minute = t.replace(second=0, microsecond=0)
        for k in range(size_min):
            key = (minute - dt.timedelta(minutes=k), customer)
            if key in totals:
                prev = totals[key]
                totals[key] = cents_ if prev is None else (prev if cents_ is None else prev + cents_)
            else:
                totals[key] = cents_
    return totals


@pytest.mark.parametrize("size", [10, 60])
def test_windows_match_brute_force_with_a_hot_customer(spark, size):
    rnd = random.Random(7)
    start = ts("2026-05-01 00:00:00")
    rows, log = [], []
    for i in range(600):
        customer = 7 if rnd.random() < 0.4 else rnd.choice([1, 2, 3, None])
        t = start + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        amount = None if rnd.random() < 0.05 else round(rnd.uniform(0, 500), 2)
        log.append((i, "2026-05-01 06:00:00", i, order("c", i, customer, amount, t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))))
        rows.append((customer, t, None if amount is None else round(amount * 100)))
    got = windows.sliding_totals(records.inserted_orders(log_frame(spark, log)), f"{size} minutes", "1 minute")
    have = {
        (r.window_start.replace(tzinfo=dt.timezone.utc), r.customer_id): (None if r.total is None else round(r.total * 100))
        for r in got.collect()
    }
    assert got.count() == len(have)
    assert have == brute_force_windows(rows, size)


def test_window_totals_add_up_to_size_times_input(spark):
    from changeflow.sources.log import read_log
    from tests.conftest import tables

    ins = records.inserted_orders(read_log(spark, tables("sf0.01") + "/order_log.parquet"))
    timed_total = ins.where(F.col("ordered_at").isNotNull()).agg(F.sum("cents")).first()[0]
    got = windows.sliding_totals(ins, "10 minutes", "1 minute").agg(F.sum(F.round(F.col("total") * 100))).first()[0]
    assert int(got) == 10 * timed_total


def test_trailing_total_bounds(inserts):
    def total(at):
        return trailing.trailing_total(inserts, F.lit(at).cast("timestamp")).first().total

    assert total("2025-10-30T12:30:00Z") == 1711.35
    assert total("2025-10-30T12:30:00.000001Z") == 1611.25
    assert total("2025-11-01T00:00:00Z") is None


def test_trailing_ticks_match_brute_force(spark):
    rnd = random.Random(3)
    start = ts("2026-05-01 00:00:00")
    log, facts = [], []
    for i in range(300):
        logged = start + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600))
        placed = logged - dt.timedelta(seconds=rnd.choice([0, 30, 600, 3000, -7200]))
        amount = round(rnd.uniform(1, 100), 2)
        log.append((i, logged.strftime("%Y-%m-%d %H:%M:%S.%f"), i, order("c", i, 1, amount, placed.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))))
        facts.append((logged, placed, round(amount * 100)))
    frame = log_frame(spark, log)
    got = {r.tick_at.replace(tzinfo=dt.timezone.utc): r.total for r in trailing.trailing_total_ticks(records.inserted_orders(frame), frame).collect()}
    ticks = {f[0].replace(second=0, microsecond=0) + dt.timedelta(minutes=1) for f in facts}
    assert set(got) == ticks
    for tick in ticks:
        seen = [c for logged, placed, c in facts if logged < tick and placed >= tick - dt.timedelta(minutes=30)]
        want = sum(seen) / 100 if seen else None
        assert got[tick] == (None if want is None else pytest.approx(want, abs=1e-9)), tick
    every = trailing.trailing_total_every_minute(records.inserted_orders(frame), frame)
    minutes = every.collect()
    assert len(minutes) == (max(ticks) - min(ticks)) // dt.timedelta(minutes=1) + 1
    for r in minutes:
        tick = r.tick_at.replace(tzinfo=dt.timezone.utc)
        if tick in got:
            assert r.total == got[tick]


def test_exact_cents_in_sums(spark):
    # 0.1 + 0.2 style drift must not appear in totals.
    log = [(i, "2026-05-01 00:00:00", i, order("c", i, 1, 0.1 if i % 2 else 0.2, "2026-05-01T00:00:00Z")) for i in range(1000)]
    [r] = sales.daily_sales(records.inserted_orders(log_frame(spark, log))).collect()
    assert r.total_sales == 150.0


def test_approximate_aggregates_stay_in_their_bounds(spark):
    from changeflow.sources.log import read_log
    from tests.conftest import tables

    ins = records.inserted_orders(read_log(spark, tables("sf0.01") + "/order_log.parquet")).cache()
    exact = {r.order_day: r.customers for r in sales.active_customers_daily(ins).collect()}
    approx = {r.order_day: r.approx_customers for r in sales.approx_distinct_customers_daily(ins).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    amounts = {}
    for r in ins.where(F.col("ordered_at").isNotNull() & F.col("amount").isNotNull()).collect():
        amounts.setdefault(r.ordered_at.date(), []).append(r.amount)
    for r in sales.approx_amount_quantiles_daily(ins).collect():
        values = sorted(amounts.get(r.order_day, []))
        if not values:
            assert r.p50 is None
            continue
        n = len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    shares = {r.customer_id: r.share for r in sales.heavy_hitter_customers(ins).collect()}
    counts = ins.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()
    total = sum(c["count"] for c in counts)
    for c in counts:
        true = c["count"] / total
        if true >= 0.01:
            assert abs(shares[c.customer_id] - true) <= 0.001
        if true < 0.009:
            assert c.customer_id not in shares
    ins.unpersist()


@pytest.mark.parametrize("size,slide", [("2 minutes", "1 minute"), ("15 minutes", "5 minutes"), ("1 hour", "1 minute"), ("3 hours", "30 minutes")])
def test_windows_match_spark_window_grouping(spark, size, slide):
    from changeflow.sources.log import read_log
    from tests.conftest import tables

    ins = records.inserted_orders(read_log(spark, tables("odd") + "/order_log.parquet")).where(F.col("ordered_at").isNotNull())
    ours = windows.sliding_totals(ins, size, slide).select("window_start", "customer_id", F.round(F.col("total") * 100).cast("bigint").alias("c"))
    theirs = ins.groupBy(F.window("ordered_at", size, slide).alias("w"), "customer_id").agg(F.sum("cents").alias("c")).select(
        F.col("w.start").alias("window_start"), "customer_id", "c"
    )
    from collections import Counter

    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, theirs.collect()))


def test_a_hot_customer_is_spread_over_tasks(spark):
    # Made-up orders: customer 7 places a third of them, over two days.
    n = 30_000
    ids = spark.range(n)
    t0 = 1_777_593_600  # 2026-05-01T00:00:00Z in epoch seconds
    inserts = ids.select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("log_partition"),
        F.col("id").alias("log_offset"),
        F.timestamp_seconds(F.lit(t0) + F.col("id") * 37 % (2 * 86400)).alias("log_ts"),
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).cast("bigint").alias("customer_id"),
        F.lit(1.0).alias("amount"),
        F.lit(100).cast("bigint").alias("cents"),
        F.timestamp_seconds(F.lit(t0) + F.col("id") * 37 % (2 * 86400)).alias("ordered_at"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = windows.sliding_totals(inserts, "1 hour", "1 minute")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        hot = out.where(F.col("customer_id") == 7).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 0.25 * sum(sizes)
    # The hot customer's windows land in many tasks, not one.
    assert len(hot) >= 4


def summed_before_expanding(windows_of) -> bool:
    plan = windows_of._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the result down.
    return "Aggregate" in plan and plan.index("Generate") < plan.index("Aggregate")


def test_hour_windows_are_written_without_holding_them(inserts):
    assert summed_before_expanding(windows.sliding_totals(inserts, "1 hour", "1 minute"))


def test_windows_of_amounts_at_the_limit_do_not_overflow(spark):
    # Made-up amounts whose cents fill 63 bits, in windows that touch.
    rows = [(i, "2025-10-30 12:00:00", i, order("c", i, 1, 9e16, f"2025-10-30T12:{m}:00Z")) for i, m in enumerate(("00", "10"))]
    found = windows.sliding_totals(records.inserted_orders(log_frame(spark, rows)), "10 minutes", "1 minute").collect()
    assert [r.total for r in found] == [9e16] * 20


def test_peaks_are_found_without_sorting_windows(inserts):
    plan = windows.peak_window_per_customer(windows.sliding_totals(inserts))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_messages_are_encoded_without_holding_windows(inserts):
    assert summed_before_expanding(windows.encode_window_messages(windows.sliding_totals(inserts)))


def test_ten_minute_windows_are_written_without_holding_them(inserts):
    assert summed_before_expanding(windows.sliding_totals(inserts, "10 minutes", "1 minute"))
