"""Integer money arithmetic (cents) and display conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity, for either sign of ``b``
    (Spark's ``div`` truncates toward zero). NULL when ``b`` is 0.

    The remainder is moved to the divisor's sign, so ``a - r`` is an exact
    multiple of ``b`` and the decimal quotient is exact.
    """
    rem = a % b
    rem = F.when((rem != 0) & ((rem < 0) != (b < 0)), rem + b).otherwise(rem)
    exact = (a - rem).cast("decimal(38,0)")
    return F.when(b != 0, F.try_divide(exact, b.cast("decimal(38,0)")).cast("long"))


def cents_to_dollars(cents: Column) -> Column:
    """Exact dollars as decimal(18,2): 1999 -> 19.99, -7 -> -0.07."""
    return (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")
