"""Data-quality checks: referential integrity, shared emails, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalize_email(email):
    """Email without surrounding white space, lower-cased (Unicode case mapping)."""
    return F.lower(F.regexp_replace(email, _EDGE_SPACE, ""))


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """Email addresses held by two or more customers once case and spaces are ignored."""
    return (
        customers.where(F.col("email").isNotNull())
        .groupBy(normalize_email(F.col("email")).alias("email_norm"))
        .agg(F.count(F.lit(1)).alias("customers"), F.min("id").alias("first_id"))
        .where(F.col("customers") >= 2)
    )


def orphan_orders(inserts: DataFrame, customers: DataFrame) -> DataFrame:
    """Inserts naming a customer that is not in the current customers table.

    An anti join on the customer id.  The customers side is small next to
    the orders and is broadcast when its measured size allows; otherwise the
    sort-merge join relies on adaptive execution to split the partition of a
    hot customer.
    """
    known = customers.select(F.col("id").alias("customer_id")).distinct()
    return inserts.where(F.col("customer_id").isNotNull()).join(
        known, "customer_id", "left_anti"
    ).select("topic", "log_partition", "log_offset", "id", "customer_id")


def redelivered_inserts(inserts: DataFrame) -> DataFrame:
    """Orders whose insert was delivered more than once.

    ``same_value`` compares the payloads through their SHA-256 digests, so
    the aggregate carries 32 bytes per record instead of the payload.
    """
    return (
        inserts.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("insert_records"),
            F.min("log_ts").alias("first_log_ts"),
            F.max("log_ts").alias("last_log_ts"),
            (F.min("value_digest") == F.max("value_digest")).alias("same_value"),
        )
        .where(F.col("insert_records") > 1)
    )
