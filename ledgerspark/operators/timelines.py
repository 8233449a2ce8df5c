"""Labor against things that change over time: rates, funded periods and forecasts.

Labor is first added up per day or month, so the steps that put it in order
work on a calendar's days, however busy an employee or project is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import iso_date
from ledgerspark.functions.money import COST_TOTAL, HOURS_TOTAL, cents, cost, zero_if_null
from ledgerspark.operators.analytics import _COST, _ISO, _dated
from ledgerspark.operators.rollups import labor_totals
from ledgerspark.schema import Tables

BURN_WINDOWS = (1, 3, 6, 12)  # months of history behind a forecast
AHEAD = 3  # months forecast


def employee_rate_history(labor: DataFrame, employee_rates: DataFrame) -> DataFrame:
    """Entries, hours and cost under each dated rate of an employee.

    Rates and days of work share one timeline per employee, in which each day
    takes the latest rate before it. Labor before the first rate forms a row
    without ``effective_from``, which ends the day before that rate.
    """
    dated = (employee_rates.withColumn("effective_from", iso_date("effective_from"))
             .where(F.col("effective_from").isNotNull() & F.col("employee_id").isNotNull())
             .groupBy("employee_id", "effective_from").agg(F.max("hourly_rate").alias("hourly_rate")))
    following = F.lead("effective_from").over(
        Window.partitionBy("employee_id").orderBy("effective_from"))
    rates = dated.select("employee_id", F.col("effective_from").alias("day"),
                         F.struct("effective_from", F.date_sub(following, 1).alias("valid_to"),
                                  "hourly_rate").alias("rate"),
                         F.lit(0).cast("bigint").alias("entries"), F.lit(None).cast(HOURS_TOTAL).alias("hours"))
    worked = (_dated(labor).where(F.col("employee_id").isNotNull()).groupBy("employee_id", "day")
              .agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").cast(HOURS_TOTAL).alias("hours")))
    timeline = rates.unionByName(worked.withColumn("rate", F.lit(None)), allowMissingColumns=True)
    employee = Window.partitionBy("employee_id")
    # A rate comes before the work of its first day.
    so_far = (employee.orderBy("day", F.col("rate").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.date_sub(F.min("rate.effective_from").over(employee), 1)
    placed = (timeline.withColumn("held", F.last("rate", ignorenulls=True).over(so_far))
              .withColumn("valid_to", F.when(F.col("held").isNull(), first)
                          .otherwise(F.col("held.valid_to"))))
    totals = (placed.groupBy("employee_id", F.col("held.effective_from").alias("effective_from"),
                             "valid_to", F.col("held.hourly_rate").alias("hourly_rate"))
              .agg(F.sum("entries").alias("entries"),
                   zero_if_null(F.sum("hours")).cast(HOURS_TOTAL).alias("hours")))
    return totals.withColumn("labor_cost", cents(cost("hours", "hourly_rate")))


def funding_coverage_by_month(t: Tables) -> DataFrame:
    """Monthly labor cost within each agreement's funded period, and when the funding runs out."""
    agreements = (t.funding_agreements.dropDuplicates(["agreement_id"])
                  .select("agreement_id", "project_id", zero_if_null("amount").alias("amount"),
                          iso_date("start_date").alias("start"), iso_date("end_date").alias("end"))
                  .where("start IS NOT NULL AND end IS NOT NULL"))
    daily = (labor_totals(_dated(t.labor).where(F.col("project_id").isNotNull()), t.employees,
                          ["project_id", "day"]).select("project_id", "day", "labor_cost"))
    monthly = (agreements.join(daily, "project_id").where("day BETWEEN start AND end")
               .groupBy("agreement_id", "project_id", "amount",
                        F.date_format("day", "yyyy-MM").alias("month"))
               .agg(zero_if_null(F.sum("labor_cost")).cast(COST_TOTAL).alias("spent")))
    to_date = (Window.partitionBy("agreement_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = monthly.withColumn("total", F.sum("spent").over(to_date).cast(COST_TOTAL)).withColumn(
        "left", F.col("amount") - F.col("total"))
    overdrawn = F.count_if(F.col("left") < 0).over(to_date)
    return left.select("agreement_id", "project_id", "month", cents("spent").alias("labor_cost"),
                       cents("total").alias("cumulative_cost"), cents("left").alias("funding_left"),
                       ((F.col("left") < 0) & (overdrawn == 1)).alias("runs_out"))


def project_burn_forecast_accuracy(t: Tables) -> DataFrame:
    """How far run-rate forecasts of project cost were off, for several burn windows.

    Each project month with a full year of history and ``AHEAD`` later months is
    forecast from its average monthly cost; months without labor count as zero.
    """
    month = (F.year("day") * 12 + F.month("day")).alias("month")
    rows = _dated(t.labor).where(F.col("project_id").isNotNull()).select("*", month)
    monthly = labor_totals(rows, t.employees, ["project_id", "month"]).select(
        "project_id", "month", zero_if_null("labor_cost").cast("decimal(30,12)").alias("cost"))
    project = Window.partitionBy("project_id").orderBy("month")

    def total(first: int, last: int) -> Column:
        return zero_if_null(F.sum("cost").over(project.rangeBetween(first, last)))

    longest = max(BURN_WINDOWS)
    tested = (monthly.select("month", F.min("month").over(Window.partitionBy("project_id")).alias("first"),
                             total(1, AHEAD).alias("actual"),
                             *[total(1 - n, 0).alias(f"burn_{n}") for n in BURN_WINDOWS])
              .where((F.col("first") <= F.col("month") - (longest - 1))
                     & (F.col("month") + AHEAD <= monthly.agg(F.max("month")).scalar())))
    # Everything is kept as a multiple of 1 / ``longest``, so sums and comparisons stay exact.
    wide = "decimal(38,12)"
    scaled = {n: (F.col(f"burn_{n}") * (AHEAD * longest // n)).cast(wide) for n in BURN_WINDOWS}
    actual = (F.col("actual") * longest).cast(wide)
    sums = tested.agg(F.count(F.lit(1)).alias("tests"), F.sum(actual).alias("actual"),
                      *[F.sum(scaled[n]).alias(f"forecast_{n}") for n in BURN_WINDOWS],
                      *[F.sum(F.abs(scaled[n] - actual)).alias(f"error_{n}") for n in BURN_WINDOWS])
    sums = sums.select("tests", *[zero_if_null(c).alias(c) for c in sums.columns[1:]])
    rows = F.array(*[F.struct(F.lit(n).alias("window_months"), F.col(f"forecast_{n}").alias("forecast"),
                              F.col(f"error_{n}").alias("error")) for n in BURN_WINDOWS])
    best = F.array_min(F.transform(rows, lambda r: F.struct(r["error"], r["window_months"])))

    def amount(c: str) -> Column:
        return F.col(c).cast("double") / longest

    return (sums.select("tests", "actual", best["window_months"].alias("lowest"), F.inline(rows))
            .select("window_months", "tests", amount("forecast").alias("forecast_cost"),
                    amount("actual").alias("actual_cost"), amount("error").alias("absolute_error"),
                    F.when(F.col("actual") != 0, amount("error") / amount("actual")).alias("error_ratio"),
                    (F.col("window_months") == F.col("lowest")).alias("best")))


EMPLOYEE_RATE_HISTORY_SQL = f"""
WITH r AS (SELECT employee_id, {_ISO.format(c='effective_from')} AS effective_from,
                  MAX(hourly_rate) AS hourly_rate
           FROM employee_rates WHERE {_ISO.format(c='effective_from')} IS NOT NULL GROUP BY 1, 2),
v AS (SELECT *, CAST(LEAD(effective_from) OVER (PARTITION BY employee_id ORDER BY effective_from)
                     - INTERVAL 1 DAY AS DATE) AS valid_to FROM r),
l AS (SELECT employee_id, hours, {_ISO.format(c='work_date')} AS day FROM labor
      WHERE employee_id IS NOT NULL AND {_ISO.format(c='work_date')} IS NOT NULL),
held AS (SELECT v.employee_id, v.effective_from, v.valid_to, v.hourly_rate,
                COUNT(l.day) AS entries, SUM(l.hours) AS hours
         FROM v LEFT JOIN l ON l.employee_id = v.employee_id AND l.day >= v.effective_from
              AND (v.valid_to IS NULL OR l.day <= v.valid_to)
         GROUP BY 1, 2, 3, 4),
early AS (SELECT l.employee_id, NULL, CAST(f.first - INTERVAL 1 DAY AS DATE), NULL,
                 COUNT(*), SUM(l.hours)
          FROM l LEFT JOIN (SELECT employee_id, MIN(effective_from) AS first FROM r GROUP BY 1) AS f
               ON f.employee_id = l.employee_id
          WHERE f.first IS NULL OR l.day < f.first GROUP BY 1, 3)
SELECT employee_id, effective_from, valid_to, hourly_rate, entries,
       CAST(COALESCE(hours, 0) AS DECIMAL(38,6)) AS hours,
       CAST(ROUND(CAST(COALESCE(hours, 0) AS DECIMAL(20,6)) * hourly_rate, 2) AS DECIMAL(38,2))
           AS labor_cost
FROM (SELECT * FROM held UNION ALL SELECT * FROM early)
"""

FUNDING_COVERAGE_BY_MONTH_SQL = f"""
WITH a AS (SELECT DISTINCT agreement_id, project_id, COALESCE(amount, 0) AS amount,
                  {_ISO.format(c='start_date')} AS first, {_ISO.format(c='end_date')} AS last
           FROM funding_agreements),
l AS (SELECT a.agreement_id, a.project_id, a.amount, l.labor_id, l.employee_id, l.hours,
             strftime({_ISO.format(c='l.work_date')}, '%Y-%m') AS month
      FROM a JOIN labor AS l ON l.project_id = a.project_id
           AND {_ISO.format(c='l.work_date')} BETWEEN a.first AND a.last),
m AS (SELECT l.agreement_id, l.project_id, l.amount, l.month, COALESCE(SUM({_COST}), 0) AS spent
      FROM l LEFT JOIN employees AS e ON e.employee_id = l.employee_id GROUP BY 1, 2, 3, 4),
s AS (SELECT *, SUM(spent) OVER (PARTITION BY agreement_id ORDER BY month) AS total FROM m)
SELECT agreement_id, project_id, month, CAST(ROUND(spent, 2) AS DECIMAL(38,2)) AS labor_cost,
       CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS cumulative_cost,
       CAST(ROUND(amount - total, 2) AS DECIMAL(38,2)) AS funding_left,
       amount < total AND month = MIN(month) FILTER (WHERE amount < total)
           OVER (PARTITION BY agreement_id) AS runs_out
FROM s
"""

PROJECT_BURN_FORECAST_ACCURACY_SQL = f"""
WITH l AS (SELECT *, {_ISO.format(c='work_date')} AS day FROM labor
           WHERE project_id IS NOT NULL AND {_ISO.format(c='work_date')} IS NOT NULL),
m AS (SELECT l.project_id AS p, year(l.day) * 12 + month(l.day) AS m,
             CAST(COALESCE(SUM({_COST}), 0) AS DOUBLE) AS cost
      FROM l LEFT JOIN employees AS e ON e.employee_id = l.employee_id GROUP BY 1, 2),
w AS (SELECT UNNEST([1, 3, 6, 12]) AS n),
t AS (SELECT n, 3 * (SELECT SUM(cost) FROM m AS b WHERE b.p = a.p AND b.m BETWEEN a.m - n + 1 AND a.m) / n
                    AS forecast,
             COALESCE((SELECT SUM(cost) FROM m AS b WHERE b.p = a.p AND b.m BETWEEN a.m + 1 AND a.m + 3), 0)
                    AS actual
      FROM m AS a CROSS JOIN w
      WHERE (SELECT MIN(m) FROM m AS b WHERE b.p = a.p) <= a.m - 11 AND a.m + 3 <= (SELECT MAX(m) FROM m)),
s AS (SELECT w.n, COUNT(t.n) AS tests, COALESCE(SUM(forecast), 0) AS forecast_cost,
             COALESCE(SUM(actual), 0) AS actual_cost, COALESCE(SUM(ABS(forecast - actual)), 0) AS error
      FROM w LEFT JOIN t ON t.n = w.n GROUP BY 1)
SELECT n AS window_months, tests, forecast_cost, actual_cost, error AS absolute_error,
       error / NULLIF(actual_cost, 0) AS error_ratio,
       ROW_NUMBER() OVER (ORDER BY error, n) = 1 AS best
FROM s
"""
