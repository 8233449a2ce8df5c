"""Exact decimal money arithmetic.

Measures are stored as decimal(18,6). Sums stay exact and are rounded to
cents only where a report says so, half away from zero (Spark's ``round`` on
decimals), never banker's rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(38, 2)
HOURS_TOTAL = T.DecimalType(38, 6)
COST_TOTAL = T.DecimalType(38, 12)


def cents(c: Column | str) -> Column:
    """Round to two places, halves away from zero, typed decimal(38,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(CENTS)


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def cost(hours: Column | str, rate: Column | str) -> Column:
    """Exact product of an hour total and a rate total, decimal(38,12).

    Both operands have six decimal places, so the exact product needs twelve.
    Narrowing the operands to 20 and 17 digits keeps the product within
    Spark's 38-digit limit without the scale reduction Spark would otherwise
    apply; that allows up to 10^14 hours and a rate total up to 10^11 per
    (key, employee) pair, and values beyond fail loudly under ANSI mode.
    """
    hours = F.col(hours) if isinstance(hours, str) else hours
    rate = F.col(rate) if isinstance(rate, str) else rate
    return hours.cast(T.DecimalType(20, 6)) * rate.cast(T.DecimalType(17, 6))


def plus(a: Column | str, b: Column | str) -> Column:
    """Exact sum of two cost totals, decimal(38,12).

    Spark drops the last decimal of a sum of two decimal(38,12); operands of
    37 digits keep it.
    """
    wide = T.DecimalType(37, 12)
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast(wide) + b.cast(wide)


def weighted(value: Column | str, count: Column | str) -> Column:
    """Exact product of a money value and a row count.

    The value keeps up to twelve decimals (an exact cost) and 15 integer
    digits, the count ten digits, so the product stays exact within 38 digits.
    """
    value = F.col(value) if isinstance(value, str) else value
    count = F.col(count) if isinstance(count, str) else count
    return value.cast(T.DecimalType(27, 12)) * count.cast(T.DecimalType(10, 0))
