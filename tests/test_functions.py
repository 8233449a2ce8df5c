"""The strict text rules for dates, numbers and keys, on odd inputs."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.functions.dates import iso_date, iso_month, week_start
from ledgerspark.functions.money import cents
from ledgerspark.functions.text import _fold, normalize_key


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_iso_date_accepts_only_real_yyyy_mm_dd(spark):
    values = ["2024-02-29", "2023-02-29", "2024-2-3", " 2024-02-03", "2024-02-03T00:00",
              "03.02.2024", "unknown", "TBD", None, "２０２４-０２-０３", "2024-13-01"]
    got = one_column(spark, values, iso_date)
    assert got == [datetime.date(2024, 2, 29)] + [None] * 10


def test_month_and_week(spark):
    assert one_column(spark, ["2025-03-31", "bad"], iso_month) == ["2025-03", None]
    days = one_column(spark, ["2024-03-10", "2024-03-11"], lambda c: week_start(iso_date(c)))
    assert days == [datetime.date(2024, 3, 4), datetime.date(2024, 3, 11)]


def test_cents_rounds_half_away_from_zero(spark):
    got = one_column(spark, ["300.125", "-0.005", "1.005", "2.5"],
                     lambda c: cents(c.cast("decimal(18,6)")))
    assert got == [D("300.13"), D("-0.01"), D("1.01"), D("2.50")]


def test_key_and_label_folding(spark):
    assert one_column(spark, [" p-1 ", "P-1", "p-1 "], normalize_key) == ["P-1"] * 3
    assert _fold("  Field　 Services ") == "field services"
    assert _fold("STRASSE") == _fold("straße")
    assert _fold("Café") == _fold("Café")
