"""Labor and funding rollups that the reports share.

Labor is the fact table and can be skewed (one project may hold a large
share of all entries), so no rollup shuffles raw labor rows by a key. Labor
meets employee rates either in a map-side broadcast join, when the rate table
provably fits the broadcast limit, or after it has been reduced per (key,
employee) by partial aggregation; either way the only shuffle of labor is of
partial aggregates, so a hot key becomes one row per task.

Employees may list an id more than once. Pairing a labor row with every
listing is equivalent to multiplying its hours by the number of listings and
its cost by the sum of their rates, so employees are first reduced to one row
per id; joins against that side can never multiply rows.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import COST_TOTAL, HOURS_TOTAL, cents, cost


def employee_rates(employees: DataFrame) -> DataFrame:
    """One row per employee_id: listings and the sum of their non-null rates."""
    return (employees.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.sum("hourly_rate").alias("rate_total")))


# The largest rate table that is broadcast unless the session sets a limit of its own: some
# 1.7 million employees. Shuffling labor to meet a larger one costs far more memory and disk.
BROADCAST_LIMIT = "128MB"
# Bytes a per-employee rate row takes besides its id: row header, listing
# count, rate total and the broadcast hash table's per-entry overhead.
_RATE_ROW_BYTES = 64
# Size bounds already measured, per employees DataFrame (several rollups of
# one report ask about the same table).
_SIZE_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def _byte_size(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    text = text.strip().lower()
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def rates_fit_broadcast(employees: DataFrame) -> bool:
    """Whether the per-employee rate table provably fits the broadcast limit.

    One aggregate over the employees table gives its row count and longest
    id; their product with a fixed per-row width bounds the rate table, which
    has at most one row per employees row. The limit is the session's
    ``spark.sql.autoBroadcastJoinThreshold`` (broadcasts off when negative),
    or ``BROADCAST_LIMIT`` where that is not set.
    """
    spark = employees.sparkSession
    limit = _byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT))
    if limit < 0:
        return False
    bound = _SIZE_BOUNDS.get(employees)
    if bound is None:
        rows, longest = employees.agg(
            F.count(F.lit(1)), F.coalesce(F.max(F.octet_length("employee_id")), F.lit(0))
        ).first()
        bound = rows * (longest + _RATE_ROW_BYTES)
        _SIZE_BOUNDS[employees] = bound
    return bound <= limit


def labor_totals(labor: DataFrame, employees: DataFrame, keys: list[str],
                 matched_only: bool = False) -> DataFrame:
    """Aggregate labor to ``keys`` with exact hours and cost.

    Output columns: the keys, ``rows`` (labor rows), ``pairs`` (labor rows
    times employee listings), ``hours`` (over rows), ``pair_hours`` (over
    pairs) and ``labor_cost`` (hours times rate over pairs, nulls skipped).
    With ``matched_only`` labor whose employee is unknown drops out, as in an
    inner join; otherwise it is kept once at no cost, as in a left join.

    When the rate table provably fits the broadcast limit, every labor row
    meets its rate in a map-side hash join and labor is shuffled once, as
    partial aggregates per key. Otherwise labor is first reduced per (key,
    employee) and only those partial totals meet the rates.
    """
    how = "inner" if matched_only else "left"
    listings = F.coalesce(F.col("listings"), F.lit(1))
    if rates_fit_broadcast(employees):
        rated = labor.join(F.broadcast(employee_rates(employees)), "employee_id", how)
        return (rated.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(listings).alias("pairs"),
                     F.sum("hours").cast(HOURS_TOTAL).alias("hours"),
                     F.sum(F.col("hours") * listings).cast(HOURS_TOTAL).alias("pair_hours"),
                     F.sum(cost("hours", "rate_total")).cast(COST_TOTAL).alias("labor_cost")))
    per_employee = (labor.groupBy(*keys, "employee_id")
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum("hours").alias("hours")))
    joined = per_employee.join(employee_rates(employees), "employee_id", how)
    return (joined.groupBy(*keys)
            .agg(F.sum("rows").alias("rows"),
                 F.sum(F.col("rows") * listings).alias("pairs"),
                 F.sum("hours").cast(HOURS_TOTAL).alias("hours"),
                 F.sum(F.col("hours") * listings).cast(HOURS_TOTAL).alias("pair_hours"),
                 F.sum(cost("hours", "rate_total")).cast(COST_TOTAL).alias("labor_cost")))


def labor_by_project(labor: DataFrame, employees: DataFrame) -> DataFrame:
    """Rounded hours and cost per labor project_id (the null id is one row).

    Each labor row is paired with every listing of its employee; a row with
    an unknown employee counts its hours once, at no cost.
    """
    totals = labor_totals(labor, employees, ["project_id"])
    return totals.select("project_id",
                         cents("pair_hours").alias("labor_hours"),
                         cents("labor_cost").alias("labor_cost"))


def funding_by_project(funding: DataFrame) -> DataFrame:
    """Rounded total funding per project_id named by an agreement."""
    return (funding.groupBy("project_id")
            .agg(cents(F.sum("amount")).alias("funding_amount")))


def project_labor_cost(labor: DataFrame, employees: DataFrame) -> DataFrame:
    """Exact labor cost per project over matched employees only.

    Labor of an unknown employee adds no cost whether it is dropped or kept
    without a rate, so this uses the same rollup as ``labor_by_project``, and
    a query combining both computes the labor aggregation once.
    """
    return labor_totals(labor, employees, ["project_id"]).select("project_id", "labor_cost")


LABOR_BY_PROJECT_SQL = """
SELECT l.project_id,
       CAST(ROUND(SUM(l.hours), 2) AS DECIMAL(38,2)) AS labor_hours,
       CAST(ROUND(SUM(CAST(l.hours AS DECIMAL(24,6)) * e.hourly_rate), 2) AS DECIMAL(38,2))
           AS labor_cost
FROM labor AS l LEFT JOIN employees AS e ON l.employee_id = e.employee_id
GROUP BY l.project_id
"""

FUNDING_BY_PROJECT_SQL = """
SELECT project_id, CAST(ROUND(SUM(amount), 2) AS DECIMAL(38,2)) AS funding_amount
FROM funding_agreements GROUP BY project_id
"""
