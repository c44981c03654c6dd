"""Record-level operators: de-duplication, decoding, the insert stream, validation.

A log export can hold the same record twice (same topic, partition and
offset).  Such copies are byte-identical, so decoding a copy gives the same
row as decoding the original.  The operators therefore decode first and
de-duplicate the narrow decoded rows: the shuffle that finds copies carries a
few dozen bytes per record instead of the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.envelope import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    FieldNames,
    decode_envelope,
    strict_json,
)
from changeflow.functions.money import cents
from changeflow.functions.timefmt import iso_instant

COORDS = ["topic", "log_partition", "log_offset"]
LOG_META = ["topic", "log_partition", "log_offset", "log_ts"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows repeating (topic, partition, offset) are copies."""
    return records.dropDuplicates(COORDS)


def decode_order_changes(
    records: DataFrame, names: FieldNames = FieldNames(), strict: bool = False, dedupe: bool = True
) -> DataFrame:
    """Decode every order change record into typed columns.

    Undecodable records stay as rows with a null ``op`` and null fields.
    ``amount`` is null unless sent as a JSON number; ``ordered_at_raw`` is
    the text as sent and ``ordered_at`` its instant when it is ISO-8601 with
    ``Z`` or an offset.
    """
    decoded = decode_envelope(
        records.withColumn("msg_key", F.col("msg_key").cast("string")),
        ORDER_FIELDS,
        keep=tuple(LOG_META) + ("msg_key",),
        names=names,
    )
    out = decoded.select(
        *LOG_META,
        "msg_key",
        "op",
        "decodable",
        "id",
        "customer_id",
        "amount",
        F.col("ordered_at").alias("ordered_at_raw"),
        iso_instant(F.col("ordered_at"), strict=strict).alias("ordered_at"),
    )
    return distinct_records(out) if dedupe else out


def decode_customer_changes(
    records: DataFrame, names: FieldNames = FieldNames(), dedupe: bool = True
) -> DataFrame:
    """Decode every customer change record; names and emails are kept exactly as sent.

    ``id`` is the after-image's id (null for deletes); ``key`` is the
    customer id of every decodable record, deletes included.
    """
    decoded = decode_envelope(records, CUSTOMER_FIELDS, keep=tuple(LOG_META), names=names)
    out = decoded.select(
        *LOG_META,
        "op",
        "decodable",
        "key",
        "id",
        "name",
        "email",
        iso_instant(F.col("created_at")).alias("created_at"),
    )
    return distinct_records(out) if dedupe else out


def order_changes(records: DataFrame, names: FieldNames = FieldNames(), dedupe: bool = True) -> DataFrame:
    """Decodable order records with log coordinates, typed after-fields and cents."""
    decoded = decode_envelope(records, ORDER_FIELDS, keep=tuple(LOG_META), names=names)
    out = decoded.where(F.col("decodable")).select(
        *LOG_META,
        "op",
        F.col("key").alias("id"),
        "customer_id",
        "amount",
        cents(F.col("amount")).alias("cents"),
        iso_instant(F.col("ordered_at")).alias("ordered_at"),
    )
    return distinct_records(out) if dedupe else out


def with_event_time(
    df: DataFrame, source: str = "ordered_at_raw", target: str = "ordered_at", strict: bool = False
) -> DataFrame:
    """Add ``target``: the instant of the ISO-8601 text in ``source`` (null if none)."""
    return df.withColumn(target, iso_instant(F.col(source), strict=strict))


def to_messages(df: DataFrame, key: Column | None = None, timestamp_format: str | None = None) -> DataFrame:
    """Serialise each whole row as a JSON ``msg_value``; with ``key``, add ``msg_key``.

    The key (for instance a constant ``F.lit("TOTAL_30MIN")``) is not repeated
    in the value; null fields are omitted; timestamps are ISO-8601 in UTC.
    """
    options = {"timestampFormat": timestamp_format or "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("msg_value")
    if key is None:
        return df.select(value)
    return df.select(key.cast("string").alias("msg_key"), value)


def keep_ops(changes: DataFrame, ops: tuple[str, ...] = ("c",)) -> DataFrame:
    """Keep records whose op is listed; other and null ops are dropped."""
    return changes.where(F.col("op").isin(*ops))


def inserted_orders(
    records: DataFrame,
    names: FieldNames = FieldNames(),
    ops: tuple[str, ...] = ("c",),
    dedupe: bool = True,
    carry: dict[str, Column] | None = None,
    extra_fields: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """The typed insert stream every sales job consumes.

    Snapshot reads, updates and deletes are not inserts; a redelivered insert
    (same key and value at a new offset) is a row of its own.  Copies of one
    record (same coordinates) count once.  Works on batch and streaming
    input; on a stream pass ``dedupe=False`` and de-duplicate with state.
    ``carry`` adds columns computed from the raw record (for example a digest
    of the payload); ``extra_fields`` declares more after-image fields to
    decode (for example ``{"channel": StringType()}``).
    """
    carry = carry or {}
    extra_fields = extra_fields or {}
    if carry:
        records = records.select("*", *[c.alias(n) for n, c in carry.items()])
    decoded = decode_envelope(
        records, {**ORDER_FIELDS, **extra_fields}, keep=tuple(LOG_META) + tuple(carry), names=names
    )
    out = keep_ops(decoded, ops).select(
        *LOG_META,
        *carry,
        *extra_fields,
        "id",
        "customer_id",
        "amount",
        cents(F.col("amount")).alias("cents"),
        iso_instant(F.col("ordered_at")).alias("ordered_at"),
    )
    return distinct_records(out) if dedupe else out


# Reasons a record is set aside, in the order they are checked.
QUARANTINE_REASONS = ("not_json", "no_op", "bad_time", "bad_amount")


def classify_order_records(records: DataFrame) -> DataFrame:
    """Attach to every record the first check it fails, as ``reason`` (null if valid).

    ``not_json``: a non-null value that is not a UTF-8 JSON object (cut off,
    broken bytes); ``no_op``: JSON without a top-level op (schema-wrapped);
    ``bad_time``: an image (op c, r, u) whose ``ordered_at`` is non-null but
    not ISO-8601 text with a zone; ``bad_amount``: an image whose ``amount``
    is non-null and not a JSON number.  Tombstones are valid.

    Two declared parses tell the cases apart: one with every leaf as text and
    a corrupt-record column (so only malformed JSON is flagged), and one with
    a typed amount (null exactly when the amount is not a number).
    """
    raw = T.StructType(
        [
            T.StructField(
                "after",
                T.StructType(
                    [
                        T.StructField("amount", T.StringType()),
                        T.StructField("ordered_at", T.StringType()),
                    ]
                ),
            ),
            T.StructField("op", T.StringType()),
        ]
    )
    typed = T.StructType(
        [T.StructField("after", T.StructType([T.StructField("amount", T.DoubleType())]))]
    )
    text = F.col("msg_value").cast("string")
    checks = F.struct(strict_json(text, raw).alias("j"), strict_json(text, typed).alias("t"))
    both = records.select("*", F.inline_outer(F.array(F.struct(checks.alias("chk")))))
    is_object = F.col("chk.j").isNotNull()
    image_op = F.col("chk.j.op").isin("c", "r", "u")
    raw_time = F.col("chk.j.after.ordered_at")
    raw_amount = F.col("chk.j.after.amount")
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit(None).cast("string"))
        .when(~is_object, F.lit("not_json"))
        .when(F.col("chk.j.op").isNull(), F.lit("no_op"))
        .when(image_op & raw_time.isNotNull() & iso_instant(raw_time).isNull(), F.lit("bad_time"))
        .when(
            image_op & raw_amount.isNotNull() & F.col("chk.t.after.amount").isNull(),
            F.lit("bad_amount"),
        )
    )
    return both.select(*records.columns, reason.alias("reason"))


def split_order_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into records every job can use and records set aside.

    Returns ``(valid, quarantined)``: valid rows keep their columns unchanged;
    quarantined rows add ``reason``.
    """
    classified = classify_order_records(records)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull())
    return valid, quarantined


def quarantine_order_records(records: DataFrame) -> DataFrame:
    """Distinct records that fail validation, with the first failing reason."""
    classified = classify_order_records(records.select(*LOG_META, "msg_value"))
    bad = classified.where(F.col("reason").isNotNull()).select(*LOG_META, "reason")
    return distinct_records(bad)
