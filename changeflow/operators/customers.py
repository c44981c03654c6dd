"""How customers behave over time: sessions, weekly cohorts, scores, expected orders, and who they were when they ordered.

One customer can hold a large share of all orders. Everything here combines orders before or while
they are shuffled, or splits such a customer over several tasks.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.envelope import CUSTOMER_FIELDS, decode_envelope
from changeflow.functions.money import cents, cents_to_double
from changeflow.functions.timefmt import DAY, floor_div
from changeflow.operators.records import LOG_META, distinct_records
from changeflow.operators.windows import duration_micros
from changeflow.sources.tables import saved


def spend_sessions(inserts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each customer's orders, with their spend: a pause of more than ``gap`` starts a new one.

    Orders exactly ``gap`` apart share a session; ``session_end`` is the last order time plus ``gap``. Orders without a time are left out,
    a null customer is a group, and a session without any amount has a null total.

    Orders within one ``gap``-long slice of time always share a session. They are summed there first, so a busy customer
    brings at most one row per slice to the task that joins slices into sessions.
    """
    pause = duration_micros(gap)
    t = F.unix_micros("ordered_at")
    slices = inserts.where(F.col("ordered_at").isNotNull()).groupBy("customer_id", floor_div(t, pause).alias("slice")).agg(
        F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last"), F.count("*").alias("n"), F.sum("cents").alias("cents"))
    # Windows that touch are one session.
    seconds = (F.unix_micros("last") - F.unix_micros("first") + F.lit(pause)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    length = F.make_interval(secs=seconds.cast("decimal(18,6)"))
    sessions = slices.groupBy("customer_id", F.session_window("first", length).alias("session")).agg(
        F.max("last").alias("last"), F.sum("n").alias("order_count"), F.sum("cents").alias("cents"))
    return sessions.select(
        "customer_id", F.col("session.start").alias("session_start"), F.timestamp_micros(F.unix_micros("last") + F.lit(pause)).alias("session_end"),
        "order_count", cents_to_double(F.col("cents")).alias("total"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the week of their first order, and how many of them order again in each later week.

    ``orders`` should hold snapshot reads as well as inserts, or old customers look new. Weeks begin on Monday, UTC; weeks without an
    active customer have no row. Each customer is reduced to the weeks with orders before anything else.
    """
    # The first of January 1970 was a Thursday.
    week = floor_div(F.unix_micros("ordered_at") + F.lit(3 * DAY), 7 * DAY)
    weeks = orders.where(F.col("ordered_at").isNotNull() & F.col("customer_id").isNotNull()).select("customer_id", week.alias("week")).distinct()
    cohorts = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort", "week").agg(F.count("*").alias("active_customers"))
    # In the week of its cohort every customer is active.
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"), (F.col("week") - F.col("cohort")).cast("int").alias("week_number"),
        "active_customers", size.alias("cohort_customers"))


def _score(customers: DataFrame, value: str, slices: int = 256) -> Column:
    """1 to 5 by the share of ``customers`` whose ``value``, a whole number, is smaller; null is the smallest.

    Ranks come from the distinct values. These are cut into slices of about equal size, ranked inside their slice and
    moved up by the customers of the slices before it, so no task sorts them all. What is left are the four
    values at which the scores begin.
    """
    values = customers.groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n"))
    bounds = values.select(F.percentile_approx("value", [i / slices for i in range(1, slices)])).scalar()
    values = values.withColumn("bounds", bounds).withColumn("slice", F.coalesce(F.size(F.filter("bounds", lambda b: b < F.col("value"))), F.lit(0)))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = values.groupBy("slice").agg(F.sum("n").alias("n")).select("slice", earlier.alias("earlier"))
    in_slice = Window.partitionBy("slice").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(F.broadcast(offsets), "slice").withColumn("smaller", F.col("earlier") + F.coalesce(F.sum("n").over(in_slice), F.lit(0)))
    total = customers.select(F.count("*")).scalar()
    starts = ranked.select(F.array(*[F.min(F.when(5 * F.col("smaller") >= step * total, F.col("value"))) for step in range(1, 5)])).scalar()
    return sum((F.when(F.col(value) >= F.get(starts, F.lit(step)), 1).otherwise(0) for step in range(4)), F.lit(1))


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Each customer's last order, order count and spend, scored from 1 to 5 against all other customers; 5 is best.

    ``orders`` holds the orders that stand, each once. Equal customers get equal scores. Customers without a known order time or
    amount come last there.
    """
    customers = saved(orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.unix_micros("ordered_at")).alias("last"), F.count("*").alias("order_count"), F.sum(cents(F.col("amount"))).alias("cents")))
    return customers.select(
        "customer_id", F.timestamp_micros("last").alias("last_ordered_at"), "order_count", cents_to_double(F.col("cents")).alias("total"),
        *[_score(customers, value).cast("int").alias(f"{name}_score") for name, value in (("recency", "last"), ("frequency", "order_count"), ("spend", "cents"))])


def expected_orders(orders: DataFrame, as_of: datetime, days: int = 7, half_life: float = 28.0, prior_days: float = 0.5) -> DataFrame:
    """How many orders each known customer will place in the ``days`` after ``as_of``, judged by nothing logged later.

    ``orders`` are inserts and snapshot reads; the reads only make a customer known. The forecast is the customer's daily rate since
    they were first seen. Orders and days lose half their weight every ``half_life`` days, so a customer who stops ordering fades.
    ``prior_days`` at the average rate of all customers steady those who were seen for hours only; customers differ too much for more.
    """
    now = F.lit(as_of)
    known = orders.where((F.col("log_ts") < now) & F.col("customer_id").isNotNull())
    # An order counts once, however often its insert was delivered.
    once = known.groupBy("customer_id", F.when(F.col("op") == "c", F.col("id")).alias("order_id")).agg(F.min("log_ts").alias("log_ts"))
    age = (F.unix_micros(now) - F.unix_micros("log_ts")) / F.lit(float(DAY))
    weight = F.pow(F.lit(0.5), age / half_life)
    customers = once.withColumn("weight", weight).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNotNull(), F.col("weight"))), F.lit(0.0)).alias("placed"),
        # The weights of all days since the customer was first seen, the oldest of which is the least.
        ((1 - F.min("weight")) * (half_life / math.log(2))).alias("seen"))
    average = customers.select(F.try_divide(F.sum("placed"), F.sum("seen"))).scalar()
    rate = (F.col("placed") + prior_days * F.coalesce(average, F.lit(0.0))) / (F.col("seen") + prior_days)
    return customers.select("customer_id", (days * rate).alias("expected_orders"))


def signup_reminders(customer_records: DataFrame, inserts: DataFrame, until: Column, wait: str = "24 hours") -> DataFrame:
    """Customers who placed no order within ``wait`` of signing up, once that time has passed by ``until``.

    Returns ``customer_id, signed_up_at, due_at, name, email`` and the sign-up's ``log_partition`` and ``log_offset``. The record's key
    names the customer; the first insert is the sign-up. Name and email are those that held at ``due_at``; customers deleted by then
    are left out. Orders are reduced to the customers who need no reminder before these are taken away.
    """
    decoded = decode_envelope(customer_records, CUSTOMER_FIELDS, keep=(*LOG_META, "msg_key")).where(F.col("op").isin("r", "c", "u", "d"))
    people = decoded.select(*LOG_META, F.from_json(F.col("msg_key").cast("string"), "id long")["id"].alias("customer_id"), "op", "name", "email").where("customer_id is not null")
    first = people.where("op = 'c'").groupBy("customer_id").agg(F.min_by(F.struct("log_ts", "log_partition", "log_offset"), "log_offset").alias("first"))
    due_at = F.timestamp_micros(F.unix_micros("first.log_ts") + F.lit(duration_micros(wait)))
    signups = first.select("customer_id", F.col("first.log_ts").alias("signed_up_at"), due_at.alias("due_at"), "first.log_partition", "first.log_offset").where(F.col("due_at") <= until)
    times = signups.select("customer_id", "signed_up_at", "due_at")
    ordered = inserts.select("customer_id", "log_ts").join(times, "customer_id").where("log_ts >= signed_up_at and log_ts < due_at").select("customer_id").distinct()
    last = people.join(times, "customer_id").where("log_ts <= due_at").groupBy("customer_id").agg(F.max_by(F.struct("op", "name", "email"), people["log_offset"]).alias("last"))
    return signups.join(ordered, "customer_id", "left_anti").join(last.where("last.op <> 'd'"), "customer_id").select(
        "customer_id", "signed_up_at", "due_at", "last.name", "last.email", "log_partition", "log_offset")


def customer_versions(customer_records: DataFrame) -> DataFrame:
    """What each customer was called, and since and until when, in log time: ``customer_id, since, until, name, email``.

    The record's key names the customer. A version holds from its record to the next one; deletes are versions without name and
    email. Before the first record, the first version that is not a delete holds, because a sign-up may be logged after the first order.
    """
    decoded = decode_envelope(customer_records, CUSTOMER_FIELDS, keep=(*LOG_META, "msg_key"))
    key = F.from_json(F.col("msg_key").cast("string"), "id long")["id"]
    records = distinct_records(decoded.where("decodable").select(*LOG_META, key.alias("customer_id"), "op", "name", "email")).where("customer_id is not null")
    named = F.struct(F.when(F.col("op") != "d", F.col("name")).alias("name"), F.when(F.col("op") != "d", F.col("email")).alias("email"))
    in_order = Window.partitionBy("customer_id").orderBy("log_offset")
    versions = records.select("customer_id", F.col("log_ts").alias("since"), F.lead("log_ts").over(in_order).alias("until"), named.alias("v"))
    image = F.col("op").isin("r", "c", "u")
    before = records.groupBy("customer_id").agg(
        F.min("log_ts").alias("until"), F.min_by(F.when(image, named), F.when(image, F.col("log_offset"))).alias("v"))
    return versions.unionByName(before.withColumn("since", F.lit(None).cast("timestamp"))).select("customer_id", "since", "until", "v.name", "v.email")


def enriched_orders(inserts: DataFrame, versions: DataFrame, spread: int = 16) -> DataFrame:
    """Each insert with the customer's name and email as they stood when it was logged; nulls if unknown or deleted.

    A customer has few versions but may have very many orders. Orders are dealt over ``spread`` tasks per customer, each of which gets all
    versions of the customer. Both sides are sorted for the join: Spark takes the versions for smaller than they are, and would
    gather all of them on the driver to send them to every task.
    """
    share = F.pmod(F.xxhash64("topic", "log_partition", "log_offset"), F.lit(spread)).cast("int")
    versions = versions.select("*", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("share")).withColumnRenamed("customer_id", "of_customer")
    orders = inserts.withColumn("share_of_orders", share)
    holds = ((F.col("customer_id") == F.col("of_customer")) & (F.col("share_of_orders") == F.col("share"))
             & (F.col("since").isNull() | (F.col("log_ts") >= F.col("since"))) & (F.col("until").isNull() | (F.col("log_ts") < F.col("until"))))
    return orders.join(versions.hint("merge"), holds, "left").select(
        *LOG_META, "id", "customer_id", "amount", "ordered_at", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
