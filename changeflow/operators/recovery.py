"""Repairing order records that validation has set aside but whose content can still be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.envelope import ORDER_FIELDS, envelope_schema, strict_json
from changeflow.functions.timefmt import iso_instant
from changeflow.operators.records import classify_order_records

PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

_ENVELOPE = [
    T.StructField("op", T.StringType()), T.StructField("before", T.VariantType()), T.StructField("after", T.MapType(T.StringType(), T.VariantType())),
    T.StructField("source", T.VariantType()), T.StructField("ts_ms", T.VariantType())]


def _parsed(records: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Add the parsed value of each record; inside a generator it is parsed once."""
    return records.select("*", F.inline_outer(F.array(F.struct(strict_json(F.col("msg_value").cast("string"), schema).alias(name)))))


def _mended_field(name: Column, value: Column) -> Column:
    """An amount sent as text becomes a number, an order time sent as microseconds since 1970 becomes ISO-8601 text."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    amount = F.try_parse_json(text.try_cast("double").cast("string"))
    instant = F.struct(F.timestamp_micros(F.try_variant_get(value, "$", "bigint")).alias("at"))
    written = F.to_json(instant, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"})
    return (F.when((name == "amount") & (kind == "STRING") & text.rlike(PLAIN_DECIMAL), amount)
            .when((name == "ordered_at") & (kind == "BIGINT"), F.try_variant_get(F.try_parse_json(written), "$.at", "variant"))
            .otherwise(value))


def mend_order_records(records: DataFrame) -> DataFrame:
    """Rewrite ``msg_value`` where it can be repaired.

    An envelope wrapped as ``{"schema", "payload"}`` is taken out, and amounts and times sent as the wrong kind of value are converted.
    All other fields stay. Values that are not JSON stay as they are.
    """
    read = _parsed(records, T.StructType([*_ENVELOPE, T.StructField("payload", T.StructType(_ENVELOPE))]), "sent")
    wrapped = F.col("sent.op").isNull() & F.col("sent.payload").isNotNull()
    fields = {f.name: F.when(wrapped, F.col(f"sent.payload.{f.name}")).otherwise(F.col(f"sent.{f.name}")) for f in _ENVELOPE}
    fields["after"] = F.transform_values(fields["after"], _mended_field)
    mended = F.to_json(F.struct(*[value.alias(name) for name, value in fields.items()])).cast("binary")
    return read.withColumn("msg_value", F.when(F.col("sent").isNotNull(), mended).otherwise(F.col("msg_value"))).select(*records.columns)


def recovered_orders(quarantined: DataFrame) -> DataFrame:
    """Try to repair quarantined records and check them again.

    ``quarantined`` are log records with the ``reason`` they were set aside for. Adds ``sent_value`` (``msg_value`` is the mended one), the
    order as it reads now (``op, id, customer_id, amount, ordered_at``, the id from the record's key) and ``repaired``, which
    tells whether the record now passes every check.
    """
    mended = mend_order_records(quarantined.withColumnRenamed("reason", "first_reason").withColumn("sent_value", F.col("msg_value")))
    read = _parsed(classify_order_records(mended), envelope_schema(ORDER_FIELDS), "now")
    return read.select(
        *[c for c in quarantined.columns if c != "reason"], "sent_value", F.col("first_reason").alias("reason"), "now.op",
        F.from_json(F.col("msg_key").cast("string"), "id long")["id"].alias("id"), "now.after.customer_id", "now.after.amount",
        iso_instant(F.col("now.after.ordered_at")).alias("ordered_at"), F.col("reason").isNull().alias("repaired"))
