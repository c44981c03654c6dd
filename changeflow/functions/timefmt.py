"""Time helpers that do not depend on the session time zone.

Calendar days, clock hours and window starts are computed from the epoch
microseconds of a timestamp, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO-8601 date-time that names its zone: a trailing "Z" or a numeric offset.
# Text without a zone designator is ambiguous and is not treated as an instant.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_instant(text: Column, strict: bool = False) -> Column:
    """Parse ISO-8601 text with ``Z`` or an offset into a timestamp.

    Anything else (no zone, junk, empty text, epoch numbers given as digits)
    becomes null; with ``strict=True`` an unparsable non-null value fails the
    query instead.
    """
    shaped = text.rlike(ISO_INSTANT_PATTERN)
    # Spark's parser wants seconds; ISO-8601 lets them be left out.
    text = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    if strict:
        return F.when(text.isNull(), F.lit(None).cast("timestamp")).otherwise(
            F.when(shaped, F.to_timestamp(text)).otherwise(
                F.raise_error(F.concat(F.lit("not an ISO-8601 instant: "), text))
            )
        )
    return F.when(shaped, F.try_to_timestamp(text))


def floor_to(ts: Column, unit_micros: int) -> Column:
    """Epoch-aligned floor of a timestamp to a whole unit (minute, hour, ...)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def floor_div(value: Column, unit: int) -> Column:
    """Exact integer floor of ``value / unit`` for 64-bit values."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY).cast("int"))


def day_in_zone(ts: Column, tz: str = "UTC") -> Column:
    """Calendar day of a timestamp as seen on the wall clock of zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_day(ts)
    local = F.from_utc_timestamp(ts, tz)
    return F.date_from_unix_date(floor_div(F.unix_micros(local), DAY).cast("int"))
