"""Change-envelope decoding.

A change record's value is a bare JSON envelope
``{"before": ..., "after": {...}, "source": {...}, "op": "c", ...}``.
Only ``op`` and the declared fields of ``after`` are decoded; every other
field is ignored.  The schema is declared, never inferred, and the input
field names are configurable so a feed whose columns carry other names (for
instance Portuguese ones) can be read as is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared row image of the orders table: canonical name -> type as sent.
ORDER_FIELDS: dict[str, T.DataType] = {
    "id": T.LongType(),
    "customer_id": T.LongType(),
    "amount": T.DoubleType(),
    "ordered_at": T.StringType(),
}

# Declared row image of the customers table.
CUSTOMER_FIELDS: dict[str, T.DataType] = {
    "id": T.LongType(),
    "name": T.StringType(),
    "email": T.StringType(),
    "created_at": T.StringType(),
}


@dataclass(frozen=True)
class FieldNames:
    """Maps canonical field names to the names used in the feed.

    ``FieldNames({"customer_id": "cliente_id", "amount": "valor_total"})``
    reads a feed that names those fields differently; unmapped names are
    taken as they are.
    """

    renames: dict[str, str] = field(default_factory=dict)
    op: str = "op"
    after: str = "after"

    def source(self, canonical: str) -> str:
        return self.renames.get(canonical, canonical)


def envelope_schema(
    fields: dict[str, T.DataType], names: FieldNames = FieldNames(), key: str = "id"
) -> T.StructType:
    """Declared envelope schema: ``after`` with the given fields, ``before`` with the key, ``op``.

    A delete carries no after-image; its key is read from ``before``.
    """
    after = T.StructType([T.StructField(names.source(n), t, True) for n, t in fields.items()])
    before = T.StructType([T.StructField(names.source(key), fields[key], True)])
    return T.StructType(
        [
            T.StructField("before", before, True),
            T.StructField(names.after, after, True),
            T.StructField(names.op, T.StringType(), True),
        ]
    )


def strict_json(text: Column, schema: T.StructType) -> Column:
    """Parse a text that is one JSON object and nothing else; anything else gives null.

    Spark's parser takes single quotes and ignores what follows a value. The text is therefore read as
    the first of two elements of an array. The second holds a hash of the text, so it is found
    in its place only if the text ends where its object ends.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(text).cast("string")
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("end_mark", T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end_mark":"'), mark, F.lit('"}]')), marked, options)
    one = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["end_mark"] == mark), F.get(p, F.lit(0))))
    return F.when(F.is_valid_utf8(text) & text.rlike(r"\}\s*$"), F.get(one, F.lit(0)))


def decode_envelope(
    records: DataFrame,
    fields: dict[str, T.DataType],
    value_col: str = "msg_value",
    keep: tuple[str, ...] = (),
    names: FieldNames = FieldNames(),
    key: str = "id",
) -> DataFrame:
    """Decode the JSON payload of each record into ``op`` plus typed after-fields.

    Returns the ``keep`` columns, ``op``, a ``decodable`` flag, ``key`` (the
    primary key from the after-image, else from ``before``, as deletes carry
    it) and one column per declared field (canonical names).  A value that is null, not valid
    UTF-8, not a JSON object, cut off, or without a top-level ``op`` (for
    instance wrapped in a ``{"schema", "payload"}`` object) is not decodable:
    its ``op`` and fields are null, and the row is kept.  A field of the wrong
    JSON type (an amount sent as a string) is null while the row survives.

    The parse sits inside a generator so the optimizer cannot copy the
    ``from_json`` call into later filters: each payload is parsed once.
    """
    schema = envelope_schema(fields, names, key)
    text = F.col(value_col).cast("string")
    parsed = strict_json(text, schema)
    exploded = records.select(
        *keep, F.inline_outer(F.array(F.struct(parsed.alias("env"))))
    )
    op = F.col(f"env.{names.op}")
    decodable = op.isNotNull()
    out = [F.col(k) for k in keep] + [
        F.when(decodable, op).alias("op"),
        decodable.alias("decodable"),
        F.when(
            decodable,
            F.coalesce(
                F.col(f"env.{names.after}.{names.source(key)}"), F.col(f"env.before.{names.source(key)}")
            ),
        ).alias("key"),
    ]
    for name in fields:
        out.append(F.when(decodable, F.col(f"env.{names.after}.{names.source(name)}")).alias(name))
    return exploded.select(*out)
