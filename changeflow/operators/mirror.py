"""Rebuilding tables from their change log, and per-key change histories.

A mirror applies the log to a starting snapshot: per primary key the record
with the greatest log offset wins; an ``r``, ``c`` or ``u`` record replaces
the row with its after-image and a ``d`` removes it.  Tombstones and
undecodable records change nothing.  "Latest record per key" is a
``max_by`` aggregate, which Spark combines map-side, so a key with many
changes costs one partial row per task.  Copies of one record carry the same
offset and content, so mirrors need no de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.money import cents, cents_to_double
from changeflow.functions.timefmt import utc_day
from changeflow.operators.records import COORDS

IMAGE_OPS = ("r", "c", "u")
CHANGE_OPS = ("r", "c", "u", "d")
ORDER_COLUMNS = ["id", "customer_id", "amount", "ordered_at"]
CUSTOMER_COLUMNS = ["id", "name", "email", "created_at"]


def apply_changes(
    changes: DataFrame,
    columns: list[str],
    snapshot: DataFrame | None = None,
    key: str = "id",
) -> DataFrame:
    """Current table: ``snapshot`` with the latest change per key applied.

    ``changes`` are decodable records with ``op``, ``log_partition``,
    ``log_offset`` and the table's columns.  Snapshot rows rank below every
    log record.
    """
    fields = [c for c in columns if c != key]
    # One id keeps to one log partition, so its offset orders its records;
    # snapshot rows get -1.  Each column is reduced with its own max_by over
    # that one 64-bit position, which keeps the aggregation buffers
    # fixed-width (a hash aggregate rather than a sort) for numeric tables.
    logged = changes.where(F.col("op").isin(*CHANGE_OPS)).select(
        key,
        F.col("log_offset").alias("pos"),
        (F.col("op") == "d").alias("deleted"),
        *[F.col(c) for c in fields],
    )
    if snapshot is not None:
        start = snapshot.select(
            key,
            F.lit(-1).cast("bigint").alias("pos"),
            F.lit(False).alias("deleted"),
            *[F.col(c) for c in fields],
        )
        logged = start.unionByName(logged)
    latest = logged.groupBy(key).agg(
        F.max_by("deleted", "pos").alias("deleted"),
        *[F.max_by(c, "pos").alias(c) for c in fields],
    )
    return latest.where(~F.col("deleted")).select(key, *fields)


def latest_changes(changes: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """The latest change per key of ``changes``: ``key``, ``pos``, ``deleted`` and the columns.

    This is what one micro-batch contributes to a merge-on-read mirror.
    """
    fields = [c for c in columns if c != key]
    logged = changes.where(F.col("op").isin(*CHANGE_OPS)).select(
        key, F.col("log_offset").alias("pos"), (F.col("op") == "d").alias("deleted"), *fields
    )
    return logged.groupBy(key).agg(
        F.max("pos").alias("pos"),
        F.max_by("deleted", "pos").alias("deleted"),
        *[F.max_by(c, "pos").alias(c) for c in fields],
    )


def apply_latest(base: DataFrame, latest: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``base`` rows with per-key latest changes (from :func:`latest_changes`) applied."""
    fields = [c for c in columns if c != key]
    start = base.select(key, F.lit(-1).cast("bigint").alias("pos"), F.lit(False).alias("deleted"), *fields)
    both = start.unionByName(latest.select(key, "pos", "deleted", *fields))
    reduced = both.groupBy(key).agg(
        F.max_by("deleted", "pos").alias("deleted"), *[F.max_by(c, "pos").alias(c) for c in fields]
    )
    return reduced.where(~F.col("deleted")).select(key, *fields)


def snapshot_orders(snapshot: DataFrame) -> DataFrame:
    """An orders snapshot with the amount as a double."""
    return snapshot.select(
        "id", "customer_id", F.col("amount").cast("double").alias("amount"), "ordered_at"
    )


def order_table_mirror(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders table rebuilt from a start snapshot and the change log."""
    return apply_changes(changes, ORDER_COLUMNS, snapshot_orders(snapshot))


def customer_table_mirror(changes: DataFrame) -> DataFrame:
    """The customers table rebuilt from its change log."""
    return apply_changes(changes, CUSTOMER_COLUMNS)


def mirror_drift_report(mirror: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every id where the mirror and an independent snapshot disagree.

    Issues: ``missing_in_mirror``, ``missing_in_snapshot`` or ``differs``
    (customer, amount to the cent, or order time; null equals null).
    """
    m = mirror.select(
        "id",
        F.col("customer_id").alias("m_customer"),
        cents(F.col("amount")).alias("m_cents"),
        F.col("ordered_at").alias("m_at"),
        F.lit(True).alias("in_m"),
    )
    s = snapshot.select(
        "id",
        F.col("customer_id").alias("s_customer"),
        cents(F.col("amount")).alias("s_cents"),
        F.col("ordered_at").alias("s_at"),
        F.lit(True).alias("in_s"),
    )
    both = m.join(s, "id", "full_outer")
    same = (
        F.col("m_customer").eqNullSafe(F.col("s_customer"))
        & F.col("m_cents").eqNullSafe(F.col("s_cents"))
        & F.col("m_at").eqNullSafe(F.col("s_at"))
    )
    issue = (
        F.when(F.col("in_m").isNull(), "missing_in_mirror")
        .when(F.col("in_s").isNull(), "missing_in_snapshot")
        .when(~same, "differs")
    )
    return both.select("id", issue.alias("issue")).where(F.col("issue").isNotNull())


def _log_order():
    """Records of one id in log order (copies adjacent)."""
    return Window.partitionBy("id").orderBy("log_offset", "log_partition", "topic")


def _by_id(changes: DataFrame) -> DataFrame:
    """Decodable records of each id in log order, one row per record.

    Copies of a record sit next to each other in this order and are dropped
    by comparing each row with the one before it; the later per-id windows
    use the same partitioning and order, so the records are shuffled and
    sorted a single time.
    """
    here = F.struct(*[F.col(c) for c in COORDS])
    prev = F.lag(here).over(_log_order())
    return changes.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != here)
    ).drop("_prev")


def order_versions(changes: DataFrame) -> DataFrame:
    """Every order's versions with validity intervals in log time.

    Each ``r``, ``c`` or ``u`` record is a version; it is valid until the
    log time of the order's next ``r``, ``c``, ``u`` or ``d`` record.
    """
    recs = _by_id(changes.where(F.col("op").isin(*CHANGE_OPS)))
    order = _log_order()
    is_image = F.col("op").isin(*IMAGE_OPS)
    seq = recs.select(
        "*",
        F.lead("log_ts").over(order).alias("valid_to"),
        F.sum(F.when(is_image, 1).otherwise(0)).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("version"),
    )
    return seq.where(is_image).select(
        "id",
        F.col("version").cast("int").alias("version"),
        "op",
        "customer_id",
        "amount",
        "ordered_at",
        F.col("log_ts").alias("valid_from"),
        "valid_to",
    )


def order_amount_revisions(changes: DataFrame) -> DataFrame:
    """Every update record with the amount of the order's previous image."""
    recs = _by_id(changes.where(F.col("op").isin(*CHANGE_OPS)))
    order = _log_order()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_image = F.last(
        F.when(F.col("op").isin(*IMAGE_OPS), F.struct(F.col("cents").alias("c"))), ignorenulls=True
    ).over(earlier)
    seq = recs.select("*", prev_image.alias("prev"))
    return seq.where(F.col("op") == "u").select(
        "log_partition",
        "log_offset",
        "id",
        "log_ts",
        cents_to_double(F.col("prev.c")).alias("old_amount"),
        "amount",
        cents_to_double(F.col("cents") - F.col("prev.c")).alias("delta"),
    ).withColumnRenamed("amount", "new_amount").select(
        "log_partition", "log_offset", "id", "log_ts", "old_amount", "new_amount", "delta"
    )


def deleted_orders(changes: DataFrame) -> DataFrame:
    """Deleted orders with the time of their last delete and their last image before it."""
    recs = _by_id(changes.where(F.col("op").isin(*CHANGE_OPS)))
    order = _log_order()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_image = F.last(
        F.when(
            F.col("op").isin(*IMAGE_OPS), F.struct(F.col("customer_id").alias("c"), F.col("amount").alias("a"))
        ),
        ignorenulls=True,
    ).over(earlier)
    deletes = recs.select("*", prev_image.alias("prev")).where(F.col("op") == "d")
    last_delete = deletes.groupBy("id").agg(
        F.max_by(F.struct("log_ts", "prev"), F.struct("log_offset", "log_partition")).alias("d")
    )
    return last_delete.select(
        "id",
        F.col("d.log_ts").alias("deleted_at"),
        F.col("d.prev.c").alias("last_customer_id"),
        F.col("d.prev.a").alias("last_amount"),
    )


def order_value_rollforward(snapshot: DataFrame, changes: DataFrame, log: DataFrame) -> DataFrame:
    """How the value of the orders table moved on each UTC day of log time: opening, added, revised, removed, closing.

    ``snapshot`` is the table before the log and ``changes`` are the decodable records of ``log``, whose first and last record
    bound the days. Each record is compared with what it finds: an image puts a row's amount in (``added``) or changes it
    (``revised``), and a delete takes it out (``removed``, counted positive). A null amount counts as 0. A copy of a record
    finds its own effect and moves nothing. Only orders are sorted, each by itself; what is summed over time is one row a day.
    """
    amount = F.coalesce(cents(F.col("amount")), F.lit(0))
    start = snapshot.select("id", F.lit(-1).cast("bigint").alias("pos"), F.lit(None).cast("timestamp").alias("log_ts"), amount.alias("value"))
    logged = changes.where(F.col("op").isin(*CHANGE_OPS)).select(
        "id", F.col("log_offset").alias("pos"), "log_ts", F.when(F.col("op") != "d", amount).alias("value"))
    found = F.lag("value").over(Window.partitionBy("id").orderBy("pos"))
    moves = start.unionByName(logged).withColumn("found", found).where(F.col("log_ts").isNotNull())
    per_day = moves.groupBy(utc_day(F.col("log_ts")).alias("log_day")).agg(
        F.sum(F.when(F.col("found").isNull(), F.col("value"))).alias("added"),
        F.sum(F.col("value") - F.col("found")).alias("revised"),
        F.sum(F.when(F.col("value").isNull(), F.col("found"))).alias("removed"))
    span = log.agg(utc_day(F.min("log_ts")).alias("first"), utc_day(F.max("log_ts")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("log_day")).join(per_day, "log_day", "left").na.fill(0)
    opening = snapshot.select(F.coalesce(F.sum(amount), F.lit(0))).scalar()
    moved = F.col("added") + F.col("revised") - F.col("removed")
    closing = opening + F.sum(moved).over(Window.orderBy("log_day"))
    return days.select(
        "log_day", cents_to_double(closing - moved).alias("opening_value"), *[cents_to_double(F.col(c)).alias(c) for c in ("added", "revised", "removed")],
        cents_to_double(closing).alias("closing_value"))


def customer_email_changes(changes: DataFrame) -> DataFrame:
    """Every customer update that changed the email, with the email before it.

    ``changes`` are decodable customer records keyed by ``id`` (deletes
    included).  The previous email is the one of the customer's previous
    ``r``, ``c`` or ``u`` record by log offset; comparison is exact (case and
    spaces count), and null differs from any address.
    """
    recs = _by_id(changes.where(F.col("op").isin(*CHANGE_OPS)))
    order = _log_order()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_image = F.last(
        F.when(F.col("op").isin(*IMAGE_OPS), F.struct(F.col("email").alias("e"))), ignorenulls=True
    ).over(earlier)
    seq = recs.select("*", prev_image.alias("prev"))
    changed = (F.col("op") == "u") & F.col("prev").isNotNull() & ~F.col("prev.e").eqNullSafe(F.col("email"))
    return seq.where(changed).select(
        "id",
        "log_partition",
        "log_offset",
        "log_ts",
        F.col("prev.e").alias("old_email"),
        F.col("email").alias("new_email"),
    )
