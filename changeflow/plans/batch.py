"""Batch jobs over a folder of captured tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``order_log``, ``customer_log``, ``order_snap_start``, ``order_snap_end``,
``customer_snap`` as parquet) and returns a DataFrame; nothing is collected.
The change logs are read as bounded scans of every retained record.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.money import cents
from changeflow.functions.timefmt import utc_day
from changeflow.operators import capture, customers, lifecycle, logs, mirror, quality, records, recovery, sales, trailing, windows
from changeflow.sources.log import LOG_SCHEMA, read_log
from changeflow.sources.tables import read_table, run_dir, table_path

DEFAULT_AS_OF = "2026-05-16T00:00:00Z"


def order_log(spark: SparkSession, tables: str) -> DataFrame:
    """The order change log as a bounded scan of every retained record."""
    return read_log(spark, table_path(tables, "order_log"))


def customer_log(spark: SparkSession, tables: str) -> DataFrame:
    """The customer change log as a bounded scan of every retained record."""
    return read_log(spark, table_path(tables, "customer_log"))


def _inserts(spark: SparkSession, tables: str) -> DataFrame:
    return records.inserted_orders(order_log(spark, tables))


def _order_changes(spark: SparkSession, tables: str, dedupe: bool = False) -> DataFrame:
    return records.order_changes(order_log(spark, tables), dedupe=dedupe)


def _customers(spark: SparkSession, tables: str) -> DataFrame:
    changes = records.decode_customer_changes(customer_log(spark, tables), dedupe=False)
    return mirror.customer_table_mirror(
        changes.where(F.col("decodable")).drop("id").withColumnRenamed("key", "id")
    )


# --- decoding and validation ------------------------------------------------


def write_change_table(spark: SparkSession, tables: str, out: str) -> None:
    """Decode the order log once into a narrow typed table, partitioned by log day.

    Every record keeps its coordinates, op and typed after-fields (cents
    included); copies are removed; payload bytes are not kept.  Jobs that run
    often can read this table with :func:`read_change_table` instead of
    re-parsing every payload: the insert stream is then a column-pruned,
    partition-pruned parquet scan.  Appending a new day's partition keeps it
    current.  Spark sizes the write: small days share a task and a busy day
    is split over several.
    """
    changes = records.order_changes(order_log(spark, tables), dedupe=True)
    (
        changes.withColumn("log_day", utc_day(F.col("log_ts")))
        .hint("rebalance", "log_day")
        .write.mode("overwrite")
        .partitionBy("log_day")
        .parquet(out)
    )


def read_change_table(spark: SparkSession, location: str, ops: tuple[str, ...] = ("c",)) -> DataFrame:
    """Records of ops ``ops`` from a table written by :func:`write_change_table`.

    With the default this is the insert stream in the shape every sales
    operator takes.
    """
    return spark.read.parquet(location).where(F.col("op").isin(*ops)).drop("log_day", "op")


def decode_order_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct order record decoded into typed columns; undecodable ones keep a row with null fields."""
    return records.decode_order_changes(order_log(spark, tables)).drop("decodable", "key")


def decode_customer_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct customer record decoded; names and emails exactly as sent."""
    return records.decode_customer_changes(customer_log(spark, tables)).drop("decodable", "key")


def inserted_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The typed insert stream: one row per distinct insert record, redeliveries included."""
    return _inserts(spark, tables).drop("cents")


def quarantine_order_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records no job can use (not JSON, no op, bad time, bad amount), each with its first failing reason."""
    return records.quarantine_order_records(order_log(spark, tables))


def split_order_log(spark: SparkSession, tables: str, valid_out: str, quarantine_out: str) -> None:
    """Write the order log's usable records and its quarantined ones (with reasons) apart.

    Valid records keep their columns unchanged, so every job can read
    ``valid_out`` as its log; ``quarantine_out`` adds the first failing
    reason.  Copies are kept as they are in both.
    """
    valid, quarantined = records.split_order_records(order_log(spark, tables))
    valid.write.mode("overwrite").parquet(valid_out)
    quarantined.write.mode("overwrite").parquet(quarantine_out)


def recover_order_log(spark: SparkSession, tables: str, out: str) -> None:
    """Repair the order log's quarantined records and write them to fresh folders under ``out``.

    ``repaired`` is a log like the one they came from, so every sales job can read it beside that; ``quarantine`` keeps the others
    as they were sent, with their reason; ``checked`` holds all of them with the outcome.
    """
    quarantined = records.distinct_records(records.split_order_records(order_log(spark, tables))[1])
    recovery.recovered_orders(quarantined).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("repaired").select(*LOG_SCHEMA.names).write.parquet(f"{out}/repaired")
    as_sent = checked.where(~F.col("repaired")).withColumn("msg_value", F.col("sent_value"))
    as_sent.select(*LOG_SCHEMA.names, "reason").write.parquet(f"{out}/quarantine")


def recover_quarantined_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined order records after repair: what they say now, and whether jobs can use them."""
    out = run_dir(spark, "recovered_orders")
    recover_order_log(spark, tables, out)
    return spark.read.parquet(f"{out}/checked").select(
        *records.COORDS, "reason", "op", "id", "customer_id", "amount", "ordered_at", "repaired")


# --- daily and per-customer sales -------------------------------------------


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and order count per UTC day of the order time (a null day for orders without a time)."""
    return sales.daily_sales(_inserts(spark, tables))


def daily_sales_local(spark: SparkSession, tables: str, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Revenue and order count per calendar day in the shop's zone (default America/Sao_Paulo)."""
    return sales.daily_sales(_inserts(spark, tables), tz=tz)


def latest_days(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The newest ``n`` days of the daily summary, the null day last, as the batch job previews them."""
    return sales.latest_days(sales.daily_sales(_inserts(spark, tables)), n)


def daily_sales_distinct_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue counting each order's first insert only, so redeliveries do not inflate sales."""
    return sales.daily_sales_distinct_orders(_inserts(spark, tables))


def daily_sales_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and order count per UTC day and sales channel."""
    inserts = records.inserted_orders(order_log(spark, tables), extra_fields={"channel": T.StringType()})
    return sales.daily_sales_by_channel(inserts)


def hourly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and order count per UTC clock hour."""
    return sales.hourly_sales(_inserts(spark, tables))


def customer_daily_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Spend and order count per customer and UTC day."""
    return sales.customer_daily_spend(_inserts(spark, tables))


def customer_order_stats(spark: SparkSession, tables: str) -> DataFrame:
    """First and last order time, insert count and distinct orders per customer."""
    return sales.customer_order_stats(_inserts(spark, tables))


def top_customers(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total spend."""
    return sales.top_customers(_inserts(spark, tables), n)


def top_customers_per_day(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """The ``n`` biggest-spending customers of each UTC day."""
    return sales.top_customers_per_day(_inserts(spark, tables), n)


def new_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose first order falls on each UTC day."""
    return sales.new_customers_daily(_inserts(spark, tables))


def active_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Exact count of distinct ordering customers per UTC day."""
    return sales.active_customers_daily(_inserts(spark, tables))


def approx_distinct_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per UTC day."""
    return sales.approx_distinct_customers_daily(_inserts(spark, tables))


def approx_amount_quantiles_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of order amounts per UTC day."""
    return sales.approx_amount_quantiles_daily(_inserts(spark, tables))


def heavy_hitter_customers(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the inserts, with their share."""
    return sales.heavy_hitter_customers(_inserts(spark, tables), min_share)


def customer_lifetime_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Lifetime spend and order count of every current customer, with name and email."""
    return sales.customer_lifetime_spend(_customers(spark, tables), _inserts(spark, tables))


def arrival_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC log day: inserts, late and future-dated ones, and the largest arrival lag."""
    return sales.arrival_lag_profile(_inserts(spark, tables))


def daily_sales_forecast(spark: SparkSession, tables: str, horizon_days: int = 7) -> DataFrame:
    """Revenue forecast for the days after the log, from a trend and weekday profile."""
    return sales.daily_sales_forecast(_inserts(spark, tables), horizon_days)


# --- customers and order histories ------------------------------------------


def enriched_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Every new order with the customer's name and email as they stood when it was logged."""
    return customers.enriched_orders(_inserts(spark, tables), customers.customer_versions(customer_log(spark, tables)))


def customer_spend_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's buying sessions, separated by more than 30 minutes without an order."""
    return customers.spend_sessions(_inserts(spark, tables))


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly cohorts of customers by first order, and how many order again in later weeks."""
    return customers.cohort_retention(records.inserted_orders(order_log(spark, tables), ops=("c", "r"), dedupe=False))


def customer_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every ordering customer scored from 1 to 5 on how recently, how often and for how much they ordered."""
    return customers.rfm_scores(order_table_mirror(spark, tables))


def customer_order_forecast(spark: SparkSession, tables: str, as_of: datetime = datetime(2026, 5, 23, tzinfo=timezone.utc)) -> DataFrame:
    """Orders that each known customer is expected to place in the seven days from ``as_of``."""
    return customers.expected_orders(records.order_changes(order_log(spark, tables), dedupe=False).where(F.col("op").isin("c", "r")), as_of)


def order_lifecycle_latency(spark: SparkSession, tables: str) -> DataFrame:
    """How long after their insert orders are first updated and deleted, per day."""
    return lifecycle.order_lifecycle_latency(order_log(spark, tables))


def order_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Fields and value kinds that order records carry, and whether the jobs read them."""
    return lifecycle.order_field_drift(order_log(spark, tables))


# --- sliding windows and the watermark replay -------------------------------


def sliding_totals_10m(spark: SparkSession, tables: str) -> DataFrame:
    """Per-customer spend in 10-minute windows sliding by 1 minute."""
    return windows.sliding_totals(_inserts(spark, tables), "10 minutes", "1 minute")


def sliding_totals_1h(spark: SparkSession, tables: str) -> DataFrame:
    """Per-customer spend in 1-hour windows sliding by 1 minute."""
    return windows.sliding_totals(_inserts(spark, tables), "1 hour", "1 minute")


def encode_window_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each 10-minute window total as the JSON message the spend stream publishes."""
    return windows.encode_window_messages(sliding_totals_10m(spark, tables))


def peak_window_per_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's 10-minute window with the greatest spend."""
    return windows.peak_window_per_customer(sliding_totals_10m(spark, tables))


def spend_windows_late_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Final 10-minute totals of the spend stream when fed one log hour per micro-batch."""
    return windows.late_window_totals(windows.hourly_batches(_inserts(spark, tables)))


def late_records_side_output(spark: SparkSession, tables: str) -> DataFrame:
    """Inserts that the hourly-fed spend stream drops from closed windows, with the watermark."""
    return windows.late_records(windows.hourly_batches(_inserts(spark, tables)))


def spend_window_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The update messages of the hourly-fed spend stream, batch by batch."""
    return windows.window_updates(windows.hourly_batches(_inserts(spark, tables)))


def spend_windows_restart_replay(spark: SparkSession, tables: str, cut: str = DEFAULT_AS_OF) -> DataFrame:
    """Window totals of a stream stopped at log time ``cut`` and restarted."""
    return windows.late_window_totals(windows.split_batches(_inserts(spark, tables), cut))


# --- trailing totals --------------------------------------------------------


def trailing_total_30m(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Total sales of orders placed in the 30 minutes before ``as_of`` (default: the newest log time)."""
    log = order_log(spark, tables)
    clock = F.lit(as_of).cast("timestamp") if as_of else trailing.latest_log_time(log)
    return trailing.trailing_total(records.inserted_orders(log), clock, "30 minutes")


def trailing_total_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """The trailing total at every minute that follows a minute with new records."""
    log = order_log(spark, tables)
    return trailing.trailing_total_ticks(records.inserted_orders(log), log, "30 minutes")


def trailing_total_every_minute(spark: SparkSession, tables: str) -> DataFrame:
    """The trailing total at every minute of the log's span."""
    log = order_log(spark, tables)
    return trailing.trailing_total_every_minute(records.inserted_orders(log), log, "30 minutes")


# --- mirrors and histories --------------------------------------------------


def order_table_mirror(spark: SparkSession, tables: str) -> DataFrame:
    """The current orders table: the start snapshot with every change applied."""
    return mirror.order_table_mirror(read_table(spark, tables, "order_snap_start"), _order_changes(spark, tables))


def orders_as_of(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood at ``as_of``, from the snapshot and the records logged by then."""
    log = order_log(spark, tables).where(F.col("log_ts") <= F.lit(as_of).cast("timestamp"))
    return mirror.order_table_mirror(
        read_table(spark, tables, "order_snap_start"), records.order_changes(log, dedupe=False)
    )


def mirror_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Orders where the log-built mirror and the end snapshot disagree, with the kind of issue."""
    return mirror.mirror_drift_report(order_table_mirror(spark, tables), read_table(spark, tables, "order_snap_end"))


def daily_sales_current(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue of the current orders table, so updates and deletes correct the totals."""
    current = order_table_mirror(spark, tables).withColumn("cents", cents(F.col("amount")))
    return sales.daily_sales(current)


def customer_table_mirror(spark: SparkSession, tables: str) -> DataFrame:
    """The current customers table rebuilt from its change log."""
    return _customers(spark, tables)


def customer_email_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Customer updates that changed the email address, with the address before."""
    changes = records.decode_customer_changes(customer_log(spark, tables), dedupe=False)
    return mirror.customer_email_changes(
        changes.where(F.col("decodable")).drop("id").withColumnRenamed("key", "id")
    )


def order_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every order's versions with their validity intervals in log time."""
    return mirror.order_versions(_order_changes(spark, tables))


def order_amount_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every order update with the amount before and after it."""
    return mirror.order_amount_revisions(_order_changes(spark, tables))


def order_value_rollforward(spark: SparkSession, tables: str) -> DataFrame:
    """Day by day, how new orders, revisions and deletions moved the value of the orders table."""
    log = order_log(spark, tables)
    return mirror.order_value_rollforward(
        read_table(spark, tables, "order_snap_start"), records.order_changes(log, dedupe=False), read_log(spark, table_path(tables, "order_log"), spread=False))


def deleted_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Deleted orders with their delete time and last known customer and amount."""
    return mirror.deleted_orders(_order_changes(spark, tables))


# --- capture ----------------------------------------------------------------


def encode_order_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The end snapshot's rows as keyed change envelopes (snapshot reads)."""
    return capture.encode_changes(read_table(spark, tables, "order_snap_end"), key="id", op="r")


def capture_order_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Insert, update and delete events that turn the start snapshot into the end snapshot."""
    return capture.capture_changes(
        read_table(spark, tables, "order_snap_start"), read_table(spark, tables, "order_snap_end"), key="id"
    )


def route_table_changes(
    spark: SparkSession,
    tables: str,
    prefix: str = "shopcdc",
    include: tuple[str, ...] = ("public.orders", "public.customers"),
) -> DataFrame:
    """Change events of the included tables with their per-table topic."""
    customers = capture.capture_changes(None, read_table(spark, tables, "customer_snap"), key="id")
    return capture.route_tables(
        {"orders": capture_order_changes(spark, tables), "customers": customers}, prefix, list(include)
    )


# --- log maintenance and health ---------------------------------------------


def compact_order_log(spark: SparkSession, tables: str) -> DataFrame:
    """The order log compacted: the newest record per key, deleted keys removed."""
    return logs.compact(order_log(spark, tables))


def compact_customer_log(spark: SparkSession, tables: str) -> DataFrame:
    """The customer log compacted: the newest record per key, deleted keys removed."""
    return logs.compact(customer_log(spark, tables))


def retain_order_log(
    spark: SparkSession, tables: str, horizon: str = "1 hour", as_of: str | None = None
) -> DataFrame:
    """The order log's records inside the retention horizon before ``as_of``."""
    log = order_log(spark, tables)
    clock = F.lit(as_of).cast("timestamp") if as_of else trailing.latest_log_time(log)
    kept = logs.retain(log, clock, horizon)
    return records.distinct_records(kept).select(*logs.RECORD_COLUMNS)


def log_offset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per log partition: rows, records, offset range, gaps, copies and tombstones."""
    return logs.log_offset_summary(order_log(spark, tables))


def change_activity_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily count of order records by kind (each op, tombstones, undecodable)."""
    return logs.change_activity_daily(order_log(spark, tables))


# --- data quality -----------------------------------------------------------


def orphan_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Inserts naming a customer that is not in the current customers table."""
    return quality.orphan_orders(_inserts(spark, tables), _customers(spark, tables))


def shared_customer_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Email addresses shared by several customers once case and spaces are ignored."""
    return quality.shared_customer_emails(read_table(spark, tables, "customer_snap"))


def redelivered_inserts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose insert record was delivered more than once."""
    digest = {"value_digest": F.sha2(F.col("msg_value"), 256)}
    return quality.redelivered_inserts(records.inserted_orders(order_log(spark, tables), carry=digest))
