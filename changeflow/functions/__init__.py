"""Column-level helpers shared by the operators: envelope decoding, money and time."""

from changeflow.functions.envelope import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    FieldNames,
    decode_envelope,
    envelope_schema,
)
from changeflow.functions.money import cents, cents_to_double, cents_sum_to_double
from changeflow.functions.timefmt import (
    MINUTE,
    HOUR,
    DAY,
    day_in_zone,
    floor_to,
    iso_instant,
    utc_day,
)

__all__ = [
    "CUSTOMER_FIELDS",
    "ORDER_FIELDS",
    "FieldNames",
    "decode_envelope",
    "envelope_schema",
    "cents",
    "cents_to_double",
    "cents_sum_to_double",
    "MINUTE",
    "HOUR",
    "DAY",
    "day_in_zone",
    "floor_to",
    "iso_instant",
    "utc_day",
]
