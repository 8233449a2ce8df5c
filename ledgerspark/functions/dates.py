"""Dates stored as text: only the exact form YYYY-MM-DD naming a real day counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(c: Column | str) -> Column:
    """The date a YYYY-MM-DD text names, or null for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def iso_month(c: Column | str) -> Column:
    """'YYYY-MM' of a valid date text, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(iso_date(c).isNotNull(), F.substring(c, 1, 7))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", d).cast("date")
