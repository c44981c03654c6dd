"""Change capture as DataFrame operators.

These build, from tables, what a log-based capture connector publishes:
keyed JSON envelopes per row, change events derived from two snapshots, and
routing of several tables' events to per-table topics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Timestamps inside envelopes: ISO-8601 in UTC with microseconds.
ISO_MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def encode_changes(rows: DataFrame, key: str = "id", op: str = "r") -> DataFrame:
    """Rows as keyed bare JSON envelopes ``{"after": {...}, "op": op}``.

    Decimals are sent as JSON numbers (doubles) and timestamps as ISO-8601
    UTC text; null fields are omitted.
    """
    image = [
        F.col(f.name).cast("double").alias(f.name)
        if f.dataType.typeName() == "decimal"
        else F.col(f.name)
        for f in rows.schema.fields
    ]
    envelope = F.struct(F.struct(*image).alias("after"), F.lit(op).alias("op"))
    return rows.select(
        F.col(key),
        F.to_json(F.struct(F.col(key))).alias("msg_key"),
        F.to_json(envelope, ISO_MICROS).alias("msg_value"),
    )


def capture_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Change events that turn ``old`` into ``new``, compared by primary key.

    ``c`` for keys only in ``new``, ``d`` for keys only in ``old``, ``u`` for
    keys in both whose other columns differ (null equals null).  Values are
    the new row's, null for ``d``.  With no ``old`` every row is a snapshot
    read ``r``.  Decimals come out as doubles.
    """
    fields = [c for c in new.columns if c != key]

    def out_col(c: str):
        typ = dict(new.dtypes)[c]
        col = F.col(f"n.{c}")
        return (col.cast("double") if typ.startswith("decimal") else col).alias(c)

    if old is None:
        return new.alias("n").select(F.lit("r").alias("op"), F.col(f"n.{key}").alias(key), *[out_col(c) for c in fields])
    o = old.select(key, *fields, F.lit(True).alias("_in")).alias("o")
    n = new.select(key, *fields, F.lit(True).alias("_in")).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    same = reduce(
        lambda acc, c: acc & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), fields, F.lit(True)
    )
    op = (
        F.when(F.col("o._in").isNull(), "c")
        .when(F.col("n._in").isNull(), "d")
        .when(~same, "u")
    )
    return joined.select(
        op.alias("op"),
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
        *[out_col(c) for c in fields],
    ).where(F.col("op").isNotNull())


def route_tables(
    changes: dict[str, DataFrame],
    prefix: str,
    include: list[str],
    schema: str = "public",
) -> DataFrame:
    """Events of the included tables with their topic ``<prefix>.<schema>.<table>``.

    ``changes`` maps a table name to its events (columns ``op`` and ``id``);
    ``include`` lists ``<schema>.<table>`` names.  Tables not listed are
    dropped before any of their rows are read.
    """
    kept = [t for t in changes if f"{schema}.{t}" in set(include)]
    parts = [
        changes[t].select(
            F.concat_ws(".", F.lit(prefix), F.lit(schema), F.lit(t)).alias("topic"), "op", "id"
        )
        for t in kept
    ]
    if not parts:
        raise ValueError("no table of the include list has changes")
    return reduce(DataFrame.unionByName, parts)
