"""Labor analytics over time and across departments.

All of them start by aggregating labor to the grain of the answer (with the
employee pre-aggregation of ``labor_totals``) and only then join projects,
so the large, skewed fact table never meets a dimension row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import iso_date, week_start
from ledgerspark.functions.money import COST_TOTAL, HOURS_TOTAL, cents, cost, zero_if_null
from ledgerspark.operators.rollups import labor_totals
from ledgerspark.schema import Tables


def _dated(labor: DataFrame) -> DataFrame:
    """Labor rows whose work_date is a valid date, with it parsed as ``day``."""
    return labor.withColumn("day", iso_date("work_date")).where(F.col("day").isNotNull())


def project_labor_by_month(t: Tables) -> DataFrame:
    """Monthly entries, hours and cost per labor project_id."""
    rows = (_dated(t.labor).where(F.col("project_id").isNotNull())
            .withColumn("month", F.date_format("day", "yyyy-MM")))
    return (labor_totals(rows, t.employees, ["project_id", "month"])
            .select("project_id", "month", F.col("rows").alias("entries"),
                    cents("hours").alias("hours"), cents("labor_cost").alias("labor_cost")))


def department_monthly_burn(t: Tables) -> DataFrame:
    """Monthly entries, hours and cost per project department.

    Labor is totalled per (project, month) first; each projects row of the
    project then contributes those totals once.
    """
    rows = _dated(t.labor).withColumn("month", F.date_format("day", "yyyy-MM"))
    totals = labor_totals(rows, t.employees, ["project_id", "month"])
    paired = totals.join(t.projects.select("project_id", "department"), "project_id")
    return (paired.groupBy("department", "month")
            .agg(F.sum("rows").alias("entries"),
                 cents(F.sum("hours")).alias("hours"),
                 cents(F.sum("labor_cost")).alias("labor_cost")))


def employee_weekly_hours(t: Tables) -> DataFrame:
    """Hours per employee and Monday-started week, with overtime above 40."""
    rows = _dated(t.labor).where(F.col("employee_id").isNotNull())
    weekly = (rows.groupBy("employee_id", week_start("day").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.sum("hours").cast(HOURS_TOTAL).alias("hours")))
    overtime = (F.when(F.col("hours").isNull(), F.lit(None))
                .when(F.col("hours") > 40, F.col("hours") - 40)
                .otherwise(F.lit(0))).cast(HOURS_TOTAL)
    return weekly.withColumn("overtime_hours", overtime)


def running_project_cost(t: Tables) -> DataFrame:
    """Daily labor cost per project with the cumulative cost to date.

    The running sum is a window over one project's *days*, not its entries,
    so even the busiest project is a short sequence per task.
    """
    rows = _dated(t.labor).where(F.col("project_id").isNotNull())
    daily = labor_totals(rows, t.employees, ["project_id", "day"])
    to_date = (Window.partitionBy("project_id").orderBy("work_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.select("project_id", F.col("day").alias("work_date"),
                         zero_if_null("hours").cast(HOURS_TOTAL).alias("daily_hours"),
                         zero_if_null("labor_cost").cast(COST_TOTAL).alias("daily_cost"))
            .withColumn("cumulative_cost", F.sum("daily_cost").over(to_date).cast(COST_TOTAL)))


def employee_project_hours(t: Tables) -> DataFrame:
    """Entries and rounded hours per (employee, project), nulls as values."""
    return (t.labor.groupBy("employee_id", "project_id")
            .agg(F.count(F.lit(1)).alias("entries"), cents(F.sum("hours")).alias("hours")))


def project_activity_span(t: Tables) -> DataFrame:
    """First and last work day, active days, staff and entries per project."""
    rows = (t.labor.where(F.col("project_id").isNotNull())
            .withColumn("day", iso_date("work_date")))
    return (rows.groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("employee_id").alias("distinct_employees"),
                 F.min("day").alias("first_work_date"),
                 F.max("day").alias("last_work_date"),
                 F.count_distinct("day").alias("active_days")))


def cross_department_labor(t: Tables) -> DataFrame:
    """Hours and cost employees charge to projects of another department."""
    pairs = (t.labor.groupBy("project_id", "employee_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("hours").alias("hours")))
    projects = t.projects.select("project_id", F.col("department").alias("project_department"))
    employees = t.employees.select("employee_id",
                                   F.col("department").alias("employee_department"),
                                   "hourly_rate")
    joined = (pairs.join(projects, "project_id").join(employees, "employee_id")
              .where(F.col("project_department").isNotNull()
                     & F.col("employee_department").isNotNull()
                     & (F.col("project_department") != F.col("employee_department"))))
    return (joined.groupBy("project_department", "employee_department")
            .agg(F.sum("rows").alias("entries"),
                 cents(F.sum("hours")).alias("hours"),
                 cents(F.sum(cost("hours", "hourly_rate"))).alias("labor_cost")))


def labor_outside_project_dates(t: Tables) -> DataFrame:
    """Entries dated before their project started or after it ended.

    Projects are hashed, so that the entries of a busy one need not be sorted in one task.
    """
    projects = (t.projects.select("project_id", "start_date", "end_date")
                .withColumn("start", iso_date("start_date"))
                .withColumn("end", iso_date("end_date"))
                .where(F.col("start").isNotNull() & F.col("end").isNotNull())
                .distinct())
    paired = _dated(t.labor).join(projects.hint("shuffle_hash"), "project_id")
    side = (F.when(F.col("day") < F.col("start"), F.lit("before_start"))
            .when(F.col("day") > F.col("end"), F.lit("after_end")))
    return (paired.withColumn("side", side).where(F.col("side").isNotNull())
            .select("labor_id", "project_id", "employee_id", "work_date", "hours",
                    "start_date", "end_date", "side")
            .distinct())


def labor_after_agreement_end(t: Tables) -> DataFrame:
    """Labor charged to a project after its latest agreement ended.

    Labor is totalled per day first, so a busy project meets its agreements as a few days.
    """
    ends = (t.funding_agreements.withColumn("end", iso_date("end_date"))
            .where(F.col("end").isNotNull())
            .groupBy("project_id").agg(F.max("end").alias("end")))
    daily = labor_totals(_dated(t.labor).where(F.col("project_id").isNotNull()), t.employees,
                         ["project_id", "day"])
    late = daily.join(ends, "project_id").where(F.col("day") > F.col("end"))
    return (late.groupBy("project_id", F.date_format("end", "yyyy-MM-dd").alias("agreement_end"))
            .agg(F.sum("rows").alias("entries"), cents(F.sum("hours")).alias("hours"),
                 cents(F.sum("labor_cost")).alias("labor_cost")))


def agreement_type_summary(t: Tables) -> DataFrame:
    """Agreements, funded projects and funding per agreement type."""
    known = t.projects.select("project_id").distinct().withColumn("known", F.lit(True))
    rows = t.funding_agreements.join(known, "project_id", "left")
    return (rows.groupBy("agreement_type")
            .agg(F.count(F.lit(1)).alias("agreements"),
                 F.count_distinct("project_id").alias("projects"),
                 cents(F.sum("amount")).alias("total_amount"),
                 F.count_if(F.col("amount") == 0).alias("zero_amount"),
                 F.count_if(F.col("known").isNull()).alias("unknown_project")))


_ISO = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_COST = "CAST(l.hours AS DECIMAL(24,6)) * e.hourly_rate"

PROJECT_LABOR_BY_MONTH_SQL = f"""
WITH l AS (SELECT *, strftime({_ISO.format(c='work_date')}, '%Y-%m') AS month FROM labor
           WHERE project_id IS NOT NULL AND {_ISO.format(c='work_date')} IS NOT NULL),
r AS (SELECT labor_id, project_id, month, hours, employee_id FROM l),
c AS (SELECT r.project_id, r.month, SUM({_COST.replace('l.', 'r.')}) AS cost
      FROM r JOIN employees AS e ON r.employee_id = e.employee_id GROUP BY 1, 2),
h AS (SELECT project_id, month, COUNT(*) AS entries, SUM(hours) AS hours FROM r GROUP BY 1, 2)
SELECT h.project_id, h.month, h.entries, CAST(ROUND(h.hours, 2) AS DECIMAL(38,2)) AS hours,
       CAST(ROUND(c.cost, 2) AS DECIMAL(38,2)) AS labor_cost
FROM h LEFT JOIN c ON h.project_id = c.project_id AND h.month = c.month
"""

DEPARTMENT_MONTHLY_BURN_SQL = f"""
WITH l AS (SELECT *, strftime({_ISO.format(c='work_date')}, '%Y-%m') AS month FROM labor
           WHERE {_ISO.format(c='work_date')} IS NOT NULL),
pl AS (SELECT p.department, l.month, l.hours, l.employee_id
       FROM l JOIN projects AS p ON l.project_id = p.project_id),
c AS (SELECT pl.department, pl.month,
             SUM(CAST(pl.hours AS DECIMAL(24,6)) * e.hourly_rate) AS cost
      FROM pl JOIN employees AS e ON pl.employee_id = e.employee_id GROUP BY 1, 2),
h AS (SELECT department, month, COUNT(*) AS entries, SUM(hours) AS hours FROM pl GROUP BY 1, 2)
SELECT h.department, h.month, h.entries, CAST(ROUND(h.hours, 2) AS DECIMAL(38,2)) AS hours,
       CAST(ROUND(c.cost, 2) AS DECIMAL(38,2)) AS labor_cost
FROM h LEFT JOIN c ON h.department IS NOT DISTINCT FROM c.department AND h.month = c.month
"""

EMPLOYEE_WEEKLY_HOURS_SQL = f"""
WITH w AS (SELECT employee_id, CAST(date_trunc('week', {_ISO.format(c='work_date')}) AS DATE)
                  AS week_start, hours
           FROM labor WHERE employee_id IS NOT NULL AND {_ISO.format(c='work_date')} IS NOT NULL)
SELECT employee_id, week_start, COUNT(*) AS entries,
       CAST(SUM(hours) AS DECIMAL(38,6)) AS hours,
       CAST(CASE WHEN SUM(hours) IS NULL THEN NULL WHEN SUM(hours) > 40 THEN SUM(hours) - 40
                 ELSE 0 END AS DECIMAL(38,6)) AS overtime_hours
FROM w GROUP BY 1, 2
"""

RUNNING_PROJECT_COST_SQL = f"""
WITH l AS (SELECT *, {_ISO.format(c='work_date')} AS day FROM labor
           WHERE project_id IS NOT NULL AND {_ISO.format(c='work_date')} IS NOT NULL),
h AS (SELECT project_id, day, SUM(hours) AS hours FROM l GROUP BY 1, 2),
c AS (SELECT l.project_id, l.day, SUM({_COST}) AS cost
      FROM l JOIN employees AS e ON l.employee_id = e.employee_id GROUP BY 1, 2),
d AS (SELECT h.project_id, h.day AS work_date,
             CAST(COALESCE(h.hours, 0) AS DECIMAL(38,6)) AS daily_hours,
             CAST(COALESCE(c.cost, 0) AS DECIMAL(38,12)) AS daily_cost
      FROM h LEFT JOIN c ON h.project_id = c.project_id AND h.day = c.day)
SELECT project_id, work_date, daily_hours, daily_cost,
       CAST(SUM(daily_cost) OVER (PARTITION BY project_id ORDER BY work_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,12))
           AS cumulative_cost
FROM d
"""

EMPLOYEE_PROJECT_HOURS_SQL = """
SELECT employee_id, project_id, COUNT(*) AS entries,
       CAST(ROUND(SUM(hours), 2) AS DECIMAL(38,2)) AS hours
FROM labor GROUP BY employee_id, project_id
"""

PROJECT_ACTIVITY_SPAN_SQL = f"""
SELECT project_id, COUNT(*) AS entries, COUNT(DISTINCT employee_id) AS distinct_employees,
       MIN({_ISO.format(c='work_date')}) AS first_work_date,
       MAX({_ISO.format(c='work_date')}) AS last_work_date,
       COUNT(DISTINCT {_ISO.format(c='work_date')}) AS active_days
FROM labor WHERE project_id IS NOT NULL GROUP BY project_id
"""

CROSS_DEPARTMENT_LABOR_SQL = f"""
SELECT p.department AS project_department, e.department AS employee_department,
       COUNT(*) AS entries, CAST(ROUND(SUM(l.hours), 2) AS DECIMAL(38,2)) AS hours,
       CAST(ROUND(SUM({_COST}), 2) AS DECIMAL(38,2)) AS labor_cost
FROM labor AS l JOIN projects AS p ON l.project_id = p.project_id
JOIN employees AS e ON l.employee_id = e.employee_id
WHERE p.department IS NOT NULL AND e.department IS NOT NULL AND p.department <> e.department
GROUP BY 1, 2
"""

LABOR_OUTSIDE_PROJECT_DATES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT l.labor_id, l.project_id, l.employee_id, l.work_date, l.hours, p.start_date, p.end_date,
         CASE WHEN {_ISO.format(c='l.work_date')} < {_ISO.format(c='p.start_date')}
              THEN 'before_start'
              WHEN {_ISO.format(c='l.work_date')} > {_ISO.format(c='p.end_date')}
              THEN 'after_end' END AS side
  FROM labor AS l JOIN projects AS p ON l.project_id = p.project_id
  WHERE {_ISO.format(c='l.work_date')} IS NOT NULL AND {_ISO.format(c='p.start_date')} IS NOT NULL
    AND {_ISO.format(c='p.end_date')} IS NOT NULL)
WHERE side IS NOT NULL
"""

LABOR_AFTER_AGREEMENT_END_SQL = f"""
WITH ends AS (SELECT project_id, MAX({_ISO.format(c='end_date')}) AS agreement_end
              FROM funding_agreements WHERE {_ISO.format(c='end_date')} IS NOT NULL
              GROUP BY project_id),
late AS (SELECT l.*, ends.agreement_end FROM labor AS l JOIN ends ON l.project_id = ends.project_id
         WHERE {_ISO.format(c='l.work_date')} > ends.agreement_end),
h AS (SELECT project_id, agreement_end, COUNT(*) AS entries, SUM(hours) AS hours
      FROM late GROUP BY 1, 2),
c AS (SELECT l.project_id, SUM({_COST}) AS cost
      FROM late AS l JOIN employees AS e ON l.employee_id = e.employee_id GROUP BY 1)
SELECT h.project_id, strftime(h.agreement_end, '%Y-%m-%d') AS agreement_end, h.entries,
       CAST(ROUND(h.hours, 2) AS DECIMAL(38,2)) AS hours,
       CAST(ROUND(c.cost, 2) AS DECIMAL(38,2)) AS labor_cost
FROM h LEFT JOIN c ON h.project_id = c.project_id
"""

AGREEMENT_TYPE_SUMMARY_SQL = """
SELECT fa.agreement_type, COUNT(*) AS agreements, COUNT(DISTINCT fa.project_id) AS projects,
       CAST(ROUND(SUM(fa.amount), 2) AS DECIMAL(38,2)) AS total_amount,
       CAST(COUNT_IF(fa.amount = 0) AS BIGINT) AS zero_amount,
       CAST(COUNT_IF(NOT EXISTS (SELECT 1 FROM projects AS p WHERE p.project_id = fa.project_id))
            AS BIGINT) AS unknown_project
FROM funding_agreements AS fa GROUP BY fa.agreement_type
"""
