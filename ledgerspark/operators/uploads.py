"""Parsing uploaded time-entry lines into labor rows.

A line is identified by (batch_id, line_no); the transport may deliver it
more than once, always as a whole copy. Hours arrive as typed text and are
parsed with the strict number rule of ``functions.numbers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numbers import is_number, parse_hours
from ledgerspark.operators.numbering import number_in_order

LINE_KEY = ["batch_id", "line_no"]
UPLOAD_COLUMNS = ["batch_id", "line_no", "received_at", "project_id", "employee_id",
                  "work_date", "hours", "notes"]
VALID_COLUMNS = ["batch_id", "line_no", "project_id", "employee_id", "work_date", "hours",
                 "notes"]


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per line with ``deliveries``, the number of copies received."""
    return (uploads.groupBy(*LINE_KEY)
            .agg(*[F.any_value(c).alias(c) for c in UPLOAD_COLUMNS[2:]],
                 F.count(F.lit(1)).alias("deliveries"))
            .select(*UPLOAD_COLUMNS, "deliveries"))


def _flag_known(lines: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    known_p = projects.select("project_id").distinct().withColumn("known_project", F.lit(True))
    known_e = employees.select("employee_id").distinct().withColumn("known_employee",
                                                                    F.lit(True))
    return lines.join(known_p, "project_id", "left").join(known_e, "employee_id", "left")


def line_reasons(lines: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Lines with ``reasons``, the sorted names of the rules each breaks."""
    flagged = _flag_known(lines, projects, employees)
    rules = [
        ("null_project_id", F.col("project_id").isNull()),
        ("null_employee_id", F.col("employee_id").isNull()),
        ("null_work_date", F.col("work_date").isNull()),
        ("bad_hours", ~is_number("hours")),
        ("unknown_project", F.col("project_id").isNotNull() & F.col("known_project").isNull()),
        ("unknown_employee",
         F.col("employee_id").isNotNull() & F.col("known_employee").isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules])))
    return flagged.withColumn("reasons", reasons).drop("known_project", "known_employee")


def typed_lines(checked: DataFrame) -> DataFrame:
    """Valid lines as typed labor fields (hours parsed to decimal(18,6))."""
    return (checked.where(F.size("reasons") == 0)
            .select("batch_id", "line_no", "project_id", "employee_id", "work_date",
                    parse_hours("hours").alias("hours"), "notes"))


def quarantined_lines(checked: DataFrame) -> DataFrame:
    return (checked.where(F.size("reasons") > 0)
            .select("batch_id", "line_no", "received_at", "hours", "reasons"))


def load_labor_upload(uploads: DataFrame, projects: DataFrame,
                      employees: DataFrame) -> DataFrame:
    """Valid lines, once each, typed."""
    return typed_lines(line_reasons(distinct_lines(uploads), projects, employees))


def check_numeric_uploads(uploads: DataFrame) -> DataFrame:
    """Distinct non-null hours texts that are not valid numbers, with row counts."""
    return (uploads.where(F.col("hours").isNotNull() & ~is_number("hours"))
            .groupBy(F.col("hours").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def highest_labor_id(labor: DataFrame) -> int:
    """The largest labor_id issued so far, 0 for an empty table (one scalar)."""
    value = labor.agg(F.max("labor_id")).first()[0]
    return int(value or 0)


def number_labor_entries(uploads: DataFrame, labor: DataFrame) -> DataFrame:
    """Entry numbers for distinct lines, continuing after the highest labor_id."""
    lines = uploads.select(*LINE_KEY).distinct()
    return number_in_order(lines, LINE_KEY, highest_labor_id(labor), "labor_id")


def upload_batch_summary(uploads: DataFrame, projects: DataFrame,
                         employees: DataFrame) -> DataFrame:
    """Deliveries, lines, redeliveries, valid lines and arrival span per batch."""
    per_line = (uploads.groupBy(*LINE_KEY)
                .agg(*[F.any_value(c).alias(c) for c in UPLOAD_COLUMNS[3:]],
                     F.count(F.lit(1)).alias("deliveries"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at")))
    checked = line_reasons(per_line, projects, employees)
    return (checked.groupBy("batch_id")
            .agg(F.sum("deliveries").alias("deliveries"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("deliveries") > 1).alias("redelivered_lines"),
                 F.count_if(F.size("reasons") == 0).alias("valid_lines"),
                 F.min("first_received_at").alias("first_received_at"),
                 F.max("last_received_at").alias("last_received_at"),
                 F.max("line_no").alias("max_line_no")))


_VALID_NUMBER_SQL = """(regexp_full_match(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g'),
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
     AND abs(try_cast(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g') AS DECIMAL(38,24)))
         < 1000000000000)"""

CHECK_NUMERIC_UPLOADS_SQL = f"""
SELECT hours AS value, COUNT(*) AS row_count FROM labor_uploads
WHERE hours IS NOT NULL AND NOT COALESCE({_VALID_NUMBER_SQL.format(c='hours')}, FALSE)
GROUP BY hours
"""

_LINES_SQL = f"""
SELECT DISTINCT batch_id, line_no, received_at, project_id, employee_id, work_date, hours, notes,
       COALESCE({_VALID_NUMBER_SQL.format(c='hours')}, FALSE) AS number_ok,
       project_id IN (SELECT project_id FROM projects) AS known_project,
       employee_id IN (SELECT employee_id FROM employees) AS known_employee
FROM labor_uploads"""

LOAD_LABOR_UPLOAD_SQL = f"""
SELECT batch_id, line_no, project_id, employee_id, work_date,
       CAST(ROUND(CAST(regexp_replace(hours, '^[ \\t]+|[ \\t]+$', '', 'g') AS DECIMAL(38,24)), 6)
            AS DECIMAL(18,6)) AS hours, notes
FROM ({_LINES_SQL})
WHERE project_id IS NOT NULL AND employee_id IS NOT NULL AND work_date IS NOT NULL
  AND number_ok AND known_project AND known_employee
"""

NUMBER_LABOR_ENTRIES_SQL = """
SELECT batch_id, line_no,
       (SELECT COALESCE(MAX(labor_id), 0) FROM labor)
       + ROW_NUMBER() OVER (ORDER BY batch_id, line_no) AS labor_id
FROM (SELECT DISTINCT batch_id, line_no FROM labor_uploads)
"""

UPLOAD_BATCH_SUMMARY_SQL = f"""
WITH d AS (SELECT batch_id, line_no, COUNT(*) AS deliveries, MIN(received_at) AS first_at,
                  MAX(received_at) AS last_at
           FROM labor_uploads GROUP BY 1, 2),
v AS (SELECT DISTINCT batch_id, line_no FROM ({LOAD_LABOR_UPLOAD_SQL}))
SELECT d.batch_id, CAST(SUM(d.deliveries) AS BIGINT) AS deliveries, COUNT(*) AS lines,
       CAST(COUNT_IF(d.deliveries > 1) AS BIGINT) AS redelivered_lines,
       CAST(COUNT_IF(v.line_no IS NOT NULL) AS BIGINT) AS valid_lines,
       CAST(timezone('UTC', MIN(d.first_at)) AS TIMESTAMP) AS first_received_at,
       CAST(timezone('UTC', MAX(d.last_at)) AS TIMESTAMP) AS last_received_at,
       MAX(d.line_no) AS max_line_no
FROM d LEFT JOIN v ON d.batch_id = v.batch_id AND d.line_no = v.line_no
GROUP BY d.batch_id
"""
