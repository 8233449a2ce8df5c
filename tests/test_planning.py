"""Dated rates, funded periods, forecasts and the dashboard's data model. All rows are made up."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest
from ledgerspark.operators import timelines
from ledgerspark.schema import EMPLOYEE_RATES, TABLE_SCHEMAS, Tables

D = Decimal


def day(text):
    return datetime.date.fromisoformat(text)


def tables(spark, **rows):
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), schema)
                     for name, schema in TABLE_SCHEMAS.items()})


def test_each_entry_meets_the_rate_of_its_day(spark):
    labor = [(1, "P", "e", "2025-01-31", D(1), None), (2, "P", "e", "2025-02-01", D(2), None),
             (3, "P", "e", "2025-02-01", None, None), (4, "P", "e", "2025-05-01", D(4), None),
             (5, "P", "x", "2025-05-01", D(8), None), (6, "P", "e", "May 1", D(8), None),
             (7, "P", None, "2025-05-01", D(8), None)]
    rates = [("e", "2025-02-01", D(10)), ("e", "2025-02-01", D(10)), ("e", "2025-04-01", None),
             ("e", "2025-06-01", D(20)), ("e", "soon", D(99)), ("idle", "2025-01-01", D(5))]
    got = timelines.employee_rate_history(spark.createDataFrame(labor, TABLE_SCHEMAS["labor"]),
                                          spark.createDataFrame(rates, EMPLOYEE_RATES))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("e", None, day("2025-01-31"), None, 1, D(1), None),
        ("e", day("2025-02-01"), day("2025-03-31"), D(10), 2, D(2), D(20)),
        ("e", day("2025-04-01"), day("2025-05-31"), None, 1, D(4), None),
        ("e", day("2025-06-01"), None, D(20), 0, D(0), D(0)),
        ("idle", day("2025-01-01"), None, D(5), 0, D(0), D(0)),
        ("x", None, None, None, 1, D(8), None)], key=str)


def test_overlapping_agreements_each_bear_the_cost(spark):
    t = tables(spark, employees=[("e", "E", "d", D(10))],
               labor=[(1, "P", "e", "2025-01-10", D(5), None), (2, "P", "e", "2025-02-10", D(6), None),
                      (3, "P", "e", "2025-03-10", D(-9), None), (4, "P", "e", "2025-04-10", D(9), None),
                      (5, "P", "?", "2025-05-10", D(9), None)],
               funding_agreements=[("A", "P", "Grant", D(100), "2025-01-01", "2025-12-31")] * 2
               + [("B", "P", "Grant", None, "2025-02-10", "2025-02-10"),
                  ("C", "P", "Grant", D(1), "2025-02-10", "open")])
    got = sorted((r["agreement_id"], r["month"], int(r["labor_cost"]), int(r["cumulative_cost"]),
                  int(r["funding_left"]), r["runs_out"])
                 for r in timelines.funding_coverage_by_month(t).collect())
    assert got == [("A", "2025-01", 50, 50, 50, False), ("A", "2025-02", 60, 110, -10, True),
                   ("A", "2025-03", -90, 20, 80, False), ("A", "2025-04", 90, 110, -10, False),
                   ("A", "2025-05", 0, 110, -10, False), ("B", "2025-02", 60, 60, -60, True)]


def plain_accuracy(costs):
    """Forecast errors by looping over every project and month; ``costs`` is {(project, month): cost}."""
    last = max(m for _, m in costs)
    out = []
    for window in (1, 3, 6, 12):
        tests = [(p, m) for p, m in costs
                 if min(k for q, k in costs if q == p) <= m - 11 and m + 3 <= last]
        forecast = [3 * sum(costs.get((p, m - i), 0) for i in range(window)) / window for p, m in tests]
        actual = [sum(costs.get((p, m + i), 0) for i in (1, 2, 3)) for p, m in tests]
        out.append((window, len(tests), sum(forecast), sum(actual),
                    sum(abs(a - b) for a, b in zip(forecast, actual))))
    return out


def test_forecasts_count_empty_months(spark):
    costs = defaultdict(int)
    labor = []
    for number, (project, months) in enumerate({"A": range(1, 25), "B": (1, 2, 9, 13, 14, 20),
                                                "C": (12, 24)}.items()):
        for m in months:
            hours = (m * 7 + number) % 11 + 1
            costs[project, m] += hours * 10
            labor.append((len(labor), project, "e", f"{2023 + (m - 1) // 12}-{(m - 1) % 12 + 1:02d}-05",
                          D(hours), None))
    t = tables(spark, labor=labor, employees=[("e", "E", "d", D(10))])
    got = timelines.project_burn_forecast_accuracy(t).collect()
    want = plain_accuracy(dict(costs))
    assert [tuple(r[:5]) for r in got] == [pytest.approx(w) for w in want]
    assert [r["best"] for r in got] == [w == min(want, key=lambda x: (x[4], x[0])) for w in want]
    assert got[0]["tests"] > 5 and got[0]["error_ratio"] == pytest.approx(want[0][4] / want[0][3])


def test_forecasts_without_any_labor(spark):
    got = timelines.project_burn_forecast_accuracy(tables(spark)).collect()
    assert [tuple(r) for r in got] == [(n, 0, 0, 0, 0, None, n == 1) for n in (1, 3, 6, 12)]
