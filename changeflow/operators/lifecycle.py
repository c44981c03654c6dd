"""What happens to order records after their insert, and which fields they really carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.envelope import ORDER_FIELDS, decode_envelope, strict_json
from changeflow.functions.timefmt import utc_day
from changeflow.operators.records import COORDS, LOG_META


def order_lifecycle_latency(records: DataFrame) -> DataFrame:
    """Per UTC day of the insert: how many orders were updated and deleted later, and the median time until then.

    The record's key names the order, and records follow each other by offset. Only an order's first insert counts, with the first update
    and the first delete after it. Times are seconds of log time.
    """
    decoded = decode_envelope(records, ORDER_FIELDS, keep=(*LOG_META, "msg_key")).where(F.col("op").isin("c", "u", "d"))
    changes = decoded.select(F.from_json(F.col("msg_key").cast("string"), "id long")["id"].alias("order_id"), "op", "log_offset", "log_ts").where("order_id is not null")
    # Copies of a record are equal here, so they change no minimum.
    first = changes.where("op = 'c'").groupBy("order_id").agg(F.min("log_offset").alias("inserted_offset"), F.min_by("log_ts", "log_offset").alias("inserted_at"))
    later = changes.where("op <> 'c'").join(first, "order_id").where("log_offset > inserted_offset")
    latest = later.groupBy("order_id").agg(*[F.min_by(F.when(F.col("op") == op, F.col("log_ts")), F.when(F.col("op") == op, F.col("log_offset"))).alias(name)
                                             for op, name in (("u", "updated_at"), ("d", "deleted_at"))])

    def seconds(until: str):
        return (F.unix_micros(until) - F.unix_micros("inserted_at")) / F.lit(1e6)

    return first.join(latest, "order_id", "left").groupBy(utc_day(F.col("inserted_at")).alias("log_day")).agg(
        F.count("*").alias("inserted"), F.count("updated_at").alias("updated"), F.count("deleted_at").alias("deleted"),
        F.median(seconds("updated_at")).alias("median_update_seconds"), F.median(seconds("deleted_at")).alias("median_delete_seconds"))


#: The kinds of JSON value that the declared fields of an order may hold.
DECLARED_KINDS = {"id": "number", "customer_id": "number", "amount": "number", "ordered_at": "string"}


def order_field_drift(records: DataFrame) -> DataFrame:
    """Fields of the order image and the kinds of JSON value they hold, found without a declared schema.

    One row per field name as sent and kind, with the number of records, when they were logged, and whether the
    declared schema reads them (null counts as declared). Records without an ``op`` or without an image are skipped.
    """
    schema = T.StructType([T.StructField("op", T.StringType()), T.StructField("after", T.MapType(T.StringType(), T.VariantType()))])
    images = records.select(*COORDS, "log_ts", F.inline(F.array(F.struct(strict_json(F.col("msg_value").cast("string"), schema).alias("record")))))
    fields = images.where("record.op is not null").select(*COORDS, "log_ts", F.explode("record.after").alias("field", "value"))
    spelled = F.schema_of_variant("value")
    kind = (F.when(F.col("value").isNull() | F.is_variant_null("value"), "null").when(spelled == "STRING", "string").when(spelled == "BOOLEAN", "boolean")
            .when(spelled.startswith("OBJECT"), "object").when(spelled.startswith("ARRAY"), "array").otherwise("number"))
    # Names and kinds are narrow, so copies of a record are removed here rather than with their payloads.
    found = fields.select(*COORDS, "log_ts", "field", kind.alias("kind")).dropDuplicates([*COORDS, "field"])
    declared = F.lit(False)
    for field, expected in DECLARED_KINDS.items():
        declared = declared | ((F.col("field") == field) & F.col("kind").isin(expected, "null"))
    return found.groupBy("field", "kind").agg(F.count("*").alias("records"), F.min("log_ts").alias("first_seen"), F.max("log_ts").alias("last_seen")).withColumn("as_declared", declared)
