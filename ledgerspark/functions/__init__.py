"""Column expressions shared by the reports: money, dates, numbers and keys."""

from ledgerspark.functions.money import (
    cents, cost, weighted, zero_if_null, CENTS, HOURS_TOTAL, COST_TOTAL,
)
from ledgerspark.functions.dates import iso_date, iso_month, week_start
from ledgerspark.functions.text import normalize_key

__all__ = [
    "cents", "cost", "weighted", "zero_if_null", "CENTS", "HOURS_TOTAL", "COST_TOTAL",
    "iso_date", "iso_month", "week_start", "normalize_key",
]
