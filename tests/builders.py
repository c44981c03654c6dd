"""Small hand-built change logs for tests.

All orders, customers, payloads and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from changeflow.sources.log import LOG_SCHEMA

UTC = dt.timezone.utc
ORDERS_TOPIC = "shopcdc.public.orders"


def ts(text: str) -> dt.datetime:
    """'2025-10-30 12:00:00' (UTC) -> aware datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def envelope(op, after=None, before=None, **extra) -> bytes:
    doc = {"before": before, "after": after, "source": {"table": "orders"}, "op": op, "ts_ms": 0}
    doc.update(extra)
    return json.dumps(doc).encode()


def order(op, oid, customer, amount, ordered_at, **fields) -> bytes:
    if op == "d":
        return envelope("d", None, {"id": oid})
    after = {"id": oid, "customer_id": customer, "amount": amount, "ordered_at": ordered_at}
    after.update(fields)
    return envelope(op, after)


def log_frame(spark, rows, topic: str = ORDERS_TOPIC, partition: int = 0):
    """rows: (offset, log_ts text, key id or None, value bytes or None)."""
    data = []
    for offset, when, key, value in rows:
        k = json.dumps({"id": key}).encode() if key is not None else b"{}"
        data.append((k, value, topic, partition, offset, ts(when), 0))
    return spark.createDataFrame(data, LOG_SCHEMA)


# Edge cases of the sales jobs, one record per row (times UTC on 2025-10-30
# unless a date is given): boundary, overlap, snapshot and update records
# that must be ignored, a delete, a null and a malformed payload, a null
# amount, an order whose day depends on the zone, a null time and a
# redelivered insert.
EDGE_RECORDS = [
    (0, "2025-10-30 12:00:00", 1, order("c", 1, 1, 100.10, "2025-10-30T12:00:00Z")),
    (1, "2025-10-30 12:05:31", 2, order("c", 2, 1, 50.25, "2025-10-30T12:05:30.123456Z")),
    (2, "2025-10-30 12:10:00", 3, order("c", 3, 2, 30.50, "2025-10-30T12:10:00Z")),
    (3, "2025-10-30 12:10:01", 4, order("r", 4, 2, 999.00, "2025-10-29T09:00:00Z")),
    (4, "2025-10-30 12:10:02", 1, order("u", 1, 1, 120.00, "2025-10-30T12:00:00Z")),
    (5, "2025-10-30 12:10:03", 2, order("d", 2, None, None, None)),
    (6, "2025-10-30 12:10:04", 2, None),
    (7, "2025-10-30 12:10:05", 9, b"{oops"),
    (8, "2025-10-30 12:20:00", 5, order("c", 5, 2, None, "2025-10-30T12:20:00Z")),
    (9, "2025-10-30 12:20:01", 6, order("c", 6, 3, 1500.00, "2025-10-31T01:30:00Z")),
    (10, "2025-10-30 12:20:02", 7, order("c", 7, 3, 10.00, None)),
    (11, "2025-10-30 12:20:03", 3, order("c", 3, 2, 30.50, "2025-10-30T12:10:00Z")),
]
