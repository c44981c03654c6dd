"""Sales summaries over the insert stream.

Every input here is the output of :func:`changeflow.operators.records.inserted_orders`
(columns ``topic, log_partition, log_offset, log_ts, id, customer_id,
amount, cents, ordered_at``).  All sums are exact sums of cents returned as
doubles; ``sum`` ignores nulls, so a group whose amounts are all null has a
null total while its rows still count.

Group keys such as a day or a hot customer can hold a large share of all
rows; every aggregate here is algebraic (sum, count, min, max, max_by,
sketches), so Spark combines it map-side before the shuffle and a hot key
costs one partial row per task, not one task holding the key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.money import cents_sum_to_double, cents_to_double
from changeflow.functions.timefmt import DAY, HOUR, day_in_zone, floor_to, utc_day


def _daily(inserts: DataFrame, day: Column) -> DataFrame:
    return inserts.groupBy(day.alias("order_day")).agg(
        cents_sum_to_double(F.col("cents")).alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
    )


def daily_sales(inserts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Revenue and order count per calendar day of the order time in zone ``tz``.

    Inserts without an order time form one row with a null day.
    """
    return _daily(inserts, day_in_zone(F.col("ordered_at"), tz))


def newest_first(daily: DataFrame) -> DataFrame:
    """Days in descending order, the null day last."""
    return daily.orderBy(F.col("order_day").desc_nulls_last())


def latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent days (a top-k: each task keeps ``n`` rows)."""
    return newest_first(daily).limit(n)


def daily_sales_distinct_orders(inserts: DataFrame) -> DataFrame:
    """Daily revenue counting each order once: only its first insert by log position counts."""
    first = inserts.groupBy("id").agg(
        F.min_by(F.struct("cents", "ordered_at"), F.struct("log_partition", "log_offset")).alias("f")
    )
    return _daily(first.select("f.*"), utc_day(F.col("ordered_at")))


def daily_sales_by_channel(inserts: DataFrame) -> DataFrame:
    """Revenue and order count per (UTC day, sales channel); a null channel is a group.

    ``inserts`` must carry the ``channel`` field of the order image.
    """
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"), "channel")
        .agg(
            cents_sum_to_double(F.col("cents")).alias("total_sales"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def hourly_sales(inserts: DataFrame) -> DataFrame:
    """Revenue and order count per UTC clock hour (tumbling one-hour windows)."""
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(floor_to(F.col("ordered_at"), HOUR).alias("hour_start"))
        .agg(
            cents_sum_to_double(F.col("cents")).alias("total_sales"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def customer_daily_spend(inserts: DataFrame) -> DataFrame:
    """Spend and order count per (UTC day, customer); a null customer is a group."""
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"), "customer_id")
        .agg(
            cents_sum_to_double(F.col("cents")).alias("total"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def customer_order_stats(inserts: DataFrame) -> DataFrame:
    """First and last order time, insert count and distinct orders per customer."""
    return (
        inserts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("id").alias("distinct_orders"),
        )
    )


def _customer_totals(inserts: DataFrame) -> DataFrame:
    return (
        inserts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("order_count"))
    )


def top_customers(inserts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend; ties go to the smaller id.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    totals = _customer_totals(inserts).where(F.col("cents").isNotNull())
    order = [F.col("cents").desc(), F.col("customer_id").asc()]
    best = totals.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        cents_to_double(F.col("cents")).alias("total"),
        "order_count",
    )


def top_customers_per_day(inserts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` biggest-spending customers of each UTC day.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so a day with millions of customers ships ``n`` rows per task.
    """
    per_day = (
        inserts.where(F.col("ordered_at").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"), "customer_id")
        .agg(F.sum("cents").alias("cents"))
        .where(F.col("cents").isNotNull())
    )
    w = Window.partitionBy("order_day").orderBy(F.col("cents").desc(), F.col("customer_id").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "order_day",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        cents_to_double(F.col("cents")).alias("total"),
    )


def new_customers_daily(inserts: DataFrame) -> DataFrame:
    """Customers whose first insert (by order time) falls on each UTC day.

    Two aggregates, both combined map-side: the first order time per
    customer, then a count per day of those first times.
    """
    first = (
        inserts.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("ordered_at").alias("first_at"))
    )
    return first.groupBy(utc_day(F.col("first_at")).alias("order_day")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def active_customers_daily(inserts: DataFrame) -> DataFrame:
    """Distinct non-null customers per UTC day (0 when a day's inserts all lack one)."""
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"))
        .agg(F.countDistinct("customer_id").alias("customers"))
    )


def approx_distinct_customers_daily(inserts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per UTC day.

    The sketch is a fixed-size buffer merged map-side, so the cost does not
    grow with the number of customers; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_amount_quantiles_daily(inserts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of order amounts per UTC day.

    ``percentile_approx`` keeps a bounded quantile summary per group; its
    rank error is at most ``n / accuracy`` and the values it returns occur in
    the data.
    """
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("ordered_at")).alias("order_day"))
        .agg(
            F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("q"),
        )
        .select("order_day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def heavy_hitter_customers(inserts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the inserts with a customer.

    One pass over the inserts: per-customer counts are combined map-side, so
    the shuffle carries one row per customer per task, and the grand total is
    a scalar subquery summed from those same counts (the exchange is
    reused).  Shares are exact.
    """
    known = inserts.where(F.col("customer_id").isNotNull())
    counts = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("customer_id", (F.col("n") / total).alias("share")).where(
        F.col("share") >= min_share
    )


def customer_lifetime_spend(customers: DataFrame, inserts: DataFrame) -> DataFrame:
    """Lifetime spend of every current customer, including those who never ordered."""
    totals = _customer_totals(inserts)
    joined = customers.join(totals, customers["id"] == totals["customer_id"], "left")
    return joined.select(
        customers["id"],
        customers["name"],
        customers["email"],
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        cents_to_double(F.col("cents")).alias("total"),
    )


def arrival_lag_profile(inserts: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC day of log time: how late inserts reach the log.

    ``late_10m`` counts inserts logged more than ``late_after_seconds`` after
    their order time, ``future`` those dated after their log time, and
    ``max_lag_seconds`` is the largest delay.
    """
    lag_micros = F.unix_micros("log_ts") - F.unix_micros("ordered_at")
    return (
        inserts.where(F.col("ordered_at").isNotNull())
        .groupBy(utc_day(F.col("log_ts")).alias("log_day"))
        .agg(
            F.count(F.lit(1)).alias("inserts"),
            F.count(F.when(lag_micros > late_after_seconds * 1_000_000, 1)).alias("late_10m"),
            F.count(F.when(lag_micros < 0, 1)).alias("future"),
            (F.max(lag_micros) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
        )
    )


def daily_sales_forecast(inserts: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` after the last logged day.

    The model is a least-squares linear trend over the daily totals of the
    days the log covers, plus the mean residual of each weekday.  Both are
    Spark aggregates over the daily table (one row per day), so the fit is
    cheap whatever the volume of orders behind it.
    """
    log_day = utc_day(F.col("log_ts"))
    per_day = inserts.groupBy(utc_day(F.col("ordered_at")).alias("order_day")).agg(
        cents_sum_to_double(F.col("cents")).alias("total_sales"),
        F.min(log_day).alias("first_log_day"),
        F.max(log_day).alias("last_log_day"),
    )
    # The span of log days comes from the daily rows, so the log is read once;
    # the span and the fitted line are one-row scalar subqueries.
    first_day = per_day.select(F.min("first_log_day")).scalar()
    last_day = per_day.select(F.max("last_log_day")).scalar()
    daily = (
        per_day.where(F.col("order_day").isNotNull())
        .where(F.col("order_day").between(first_day, last_day))
        .select(
            "order_day",
            F.unix_date("order_day").cast("double").alias("x"),
            F.col("total_sales").alias("y"),
            F.dayofweek("order_day").alias("weekday"),
        )
    )
    fit = daily.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("history_days"),
    ).select("*", last_day.alias("last_day"))
    slope = daily.select(F.regr_slope("y", "x")).scalar()
    intercept = daily.select(F.regr_intercept("y", "x")).scalar()
    residual = daily.groupBy("weekday").agg(
        F.avg(F.col("y") - (slope * F.col("x") + intercept)).alias("season")
    )
    future = fit.select(
        "slope",
        "intercept",
        "history_days",
        F.explode(
            F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))
        ).alias("forecast_day"),
    )
    x = F.unix_date("forecast_day").cast("double")
    return (
        future.join(
            F.broadcast(residual), F.dayofweek("forecast_day") == residual["weekday"], "left"
        )
        .select(
            "forecast_day",
            F.round(
                F.col("slope") * x + F.col("intercept") + F.coalesce(F.col("season"), F.lit(0.0)), 2
            ).alias("forecast_sales"),
            F.round(F.col("slope") * x + F.col("intercept"), 2).alias("trend_sales"),
            "history_days",
        )
    )


__all__ = [
    "DAY",
    "daily_sales",
    "newest_first",
    "latest_days",
    "daily_sales_distinct_orders",
    "hourly_sales",
    "daily_sales_by_channel",
    "customer_daily_spend",
    "customer_order_stats",
    "top_customers",
    "top_customers_per_day",
    "new_customers_daily",
    "active_customers_daily",
    "approx_distinct_customers_daily",
    "approx_amount_quantiles_daily",
    "heavy_hitter_customers",
    "customer_lifetime_spend",
    "arrival_lag_profile",
    "daily_sales_forecast",
]
