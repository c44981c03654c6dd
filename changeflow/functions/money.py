"""Money arithmetic in whole cents.

The feed sends amounts as JSON numbers (doubles).  Summing doubles drifts in
the last digits, so every total is summed as a 64-bit count of cents and only
turned back into a double at the end: exact to the cent and cheap in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Amount (double or decimal) as whole cents, rounded half-up.

    An amount too large for 64-bit cents (or not finite) becomes null rather
    than failing the job under ANSI casts.
    """
    return F.round(amount.cast("double") * F.lit(100.0)).try_cast("bigint")


def cents_to_double(c: Column) -> Column:
    """Whole cents back to a double amount."""
    # IEEE division is correctly rounded, so this is the double nearest the
    # exact decimal amount.
    return c.cast("double") / F.lit(100.0)


def cents_sum_to_double(c: Column) -> Column:
    """Sum of a cents column as a double; null when every input is null."""
    return cents_to_double(F.sum(c))
