"""Trailing totals: sales of the orders placed in the last ``lookback``.

A trailing total at instant ``T`` sums the inserts whose order time is at
least ``T - lookback``; the bound is inclusive and there is no upper bound,
so orders dated in the future count.  The refresh job publishes it rounded
to cents, null when nothing qualifies.

Histories of the total (one value per tick minute) are computed without
re-scanning the log per tick.  An insert logged at ``a`` with order time
``t`` is visible at every tick ``T > a`` and inside the lookback while
``T <= t + lookback``: its amount contributes to one contiguous range of
ticks.  Each insert adds ``+amount`` at the first tick of its range and
``-amount`` just after the last; the per-minute deltas are combined map-side
and a running sum over minutes gives every tick's total.  The delta table
has one row per minute of the log's span, whatever the volume of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.money import cents_to_double
from changeflow.functions.timefmt import DAY, MINUTE, floor_div
from changeflow.operators.windows import duration_micros


def trailing(inserts: DataFrame, as_of: Column, lookback: str = "30 minutes") -> DataFrame:
    """Inserts with an order time ``>= as_of - lookback`` (no upper bound)."""
    return inserts.where(
        F.unix_micros("ordered_at") >= F.unix_micros(as_of) - F.lit(duration_micros(lookback))
    )


def trailing_total(
    inserts: DataFrame, as_of: Column | None = None, lookback: str = "30 minutes"
) -> DataFrame:
    """One row: the trailing total at ``as_of`` (default: the current time)."""
    clock = F.current_timestamp() if as_of is None else as_of
    return trailing(inserts, clock, lookback).agg(cents_to_double(F.sum("cents")).alias("total"))


def latest_log_time(records: DataFrame) -> Column:
    """The largest log time of ``records`` as a scalar column (an uncorrelated subquery)."""
    return records.select(F.max("log_ts")).scalar()


def next_whole_minute(ts: Column) -> Column:
    """The smallest whole minute strictly after ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MINUTE)) + F.lit(MINUTE))


def _tick_deltas(inserts: DataFrame, lookback: str) -> DataFrame:
    """Per tick minute: change of the summed cents and of the count of amounts."""
    look = duration_micros(lookback)
    a = F.unix_micros("log_ts")
    first_tick = a - F.pmod(a, F.lit(MINUTE)) + F.lit(MINUTE)
    t = F.unix_micros("ordered_at")
    # Last tick T with t >= T - lookback; T is a whole minute.
    last_tick = (t + F.lit(look)) - F.pmod(t + F.lit(look), F.lit(MINUTE))
    visible = inserts.where(F.col("ordered_at").isNotNull() & F.col("cents").isNotNull()).select(
        first_tick.alias("open"), last_tick.alias("close"), "cents"
    )
    visible = visible.where(F.col("open") <= F.col("close"))
    edges = visible.select(
        F.explode(
            F.array(
                F.struct(F.col("open").alias("tick"), F.col("cents"), F.lit(1).alias("n")),
                F.struct(
                    (F.col("close") + F.lit(MINUTE)).alias("tick"),
                    (-F.col("cents")).alias("cents"),
                    F.lit(-1).alias("n"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return edges.groupBy("tick").agg(F.sum("cents").alias("d_cents"), F.sum("n").alias("d_n"))


def _running(ticks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Totals at each tick of ``ticks`` (column ``tick``, micros) from the deltas.

    The running sum is taken in two levels so no single task sees every
    minute: per day, and then over the per-day sums (one row per day).
    """
    points = ticks.select("tick", F.lit(0).cast("bigint").alias("d_cents"), F.lit(0).cast("bigint").alias("d_n"), F.lit(True).alias("is_tick"))
    moves = deltas.select("tick", "d_cents", "d_n", F.lit(False).alias("is_tick"))
    allpts = points.unionByName(moves).groupBy("tick").agg(
        F.sum("d_cents").alias("d_cents"), F.sum("d_n").alias("d_n"), F.max("is_tick").alias("is_tick")
    )
    allpts = allpts.withColumn("day", floor_div(F.col("tick"), DAY))
    in_day = Window.partitionBy("day").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    local = allpts.select(
        "*",
        F.sum("d_cents").over(in_day).alias("c_in_day"),
        F.sum("d_n").over(in_day).alias("n_in_day"),
    )
    per_day = allpts.groupBy("day").agg(F.sum("d_cents").alias("c"), F.sum("d_n").alias("n"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "day",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
    )
    totals = local.where("is_tick").join(F.broadcast(offsets), "day")
    c = F.col("c_in_day") + F.col("c_before")
    n = F.col("n_in_day") + F.col("n_before")
    return totals.select(
        F.timestamp_micros("tick").alias("tick_at"),
        F.when(n > 0, cents_to_double(c)).alias("total"),
    )


def trailing_totals_at(ticks: DataFrame, inserts: DataFrame, lookback: str = "30 minutes") -> DataFrame:
    """The total at each instant in ``tick_at``, a whole minute, from the inserts logged before it."""
    return _running(ticks.select(F.unix_micros("tick_at").alias("tick")).distinct(), _tick_deltas(inserts, lookback))


def trailing_total_ticks(inserts: DataFrame, records: DataFrame, lookback: str = "30 minutes") -> DataFrame:
    """The total at every whole minute ``T`` that follows a minute with new records.

    ``T`` ticks when some record (of any kind) was logged in ``[T - 1 min, T)``;
    at ``T`` the job has seen the records logged before ``T``.
    """
    a = F.unix_micros("log_ts")
    ticks = records.select((a - F.pmod(a, F.lit(MINUTE)) + F.lit(MINUTE)).alias("tick")).distinct()
    return _running(ticks, _tick_deltas(inserts, lookback))


def trailing_total_every_minute(
    inserts: DataFrame, records: DataFrame, lookback: str = "30 minutes"
) -> DataFrame:
    """The total at every whole minute of the log's span, new records or not.

    Ticks run from the first whole minute after the earliest log time to the
    first whole minute after the latest; they are generated from the span
    itself, day by day, so they are spread over tasks like any other rows.
    """
    a = F.unix_micros("log_ts")
    bounds = records.agg(F.min(a).alias("lo"), F.max(a).alias("hi"))
    first = F.col("lo") - F.pmod(F.col("lo"), F.lit(MINUTE)) + F.lit(MINUTE)
    last = F.col("hi") - F.pmod(F.col("hi"), F.lit(MINUTE)) + F.lit(MINUTE)
    span = bounds.select(first.alias("first"), last.alias("last"))
    # Days first (one row each), then the minutes of each day, so no single
    # row or task holds every minute of a long span.
    days = span.select(
        "first",
        "last",
        F.explode(
            F.sequence(floor_div(F.col("first"), DAY), floor_div(F.col("last"), DAY))
        ).alias("day"),
    ).repartition("day")
    day_first = F.greatest(F.col("first"), F.col("day") * F.lit(DAY))
    day_last = F.least(F.col("last"), (F.col("day") + 1) * F.lit(DAY) - F.lit(MINUTE))
    ticks = days.select(
        F.explode(F.sequence(day_first, day_last, F.lit(MINUTE).cast("bigint"))).alias("tick")
    )
    return _running(ticks, _tick_deltas(inserts, lookback))
