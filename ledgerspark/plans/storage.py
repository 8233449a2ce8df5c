"""Store, export and append jobs over a folder of input tables.

Each job writes into a fresh folder under the work root (the cluster's
``spark.checkpoint.dir``) unless given a folder, and returns a DataFrame that
describes or re-reads what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import checks, reports, uploads
from ledgerspark.plans import ledger, store
from ledgerspark.schema import Tables, read_uploads
from ledgerspark.session import new_run_dir
from ledgerspark.sources.csv import READ_OPTIONS, write_single_csv

# The hint keeps the entries of a busy project from being sorted in one task.
DEFAULT_STATEMENT = """
SELECT /*+ SHUFFLE_HASH(p) */ p.department, COUNT(DISTINCT p.project_id) AS projects, SUM(l.hours) AS hours
FROM projects AS p JOIN labor AS l ON p.project_id = l.project_id
GROUP BY p.department
"""


def publish_snapshot(spark: SparkSession, tables_dir: str,
                     store_root: str | None = None) -> DataFrame:
    """Stage, validate and publish the four tables as one snapshot."""
    store_root = store_root or new_run_dir(spark, "store")
    tables = Tables.read(spark, tables_dir, strict=True)
    result = store.SnapshotStore(spark, store_root).publish(tables)
    return store.publish_summary(spark, result)


def readiness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the four tables in ``tables_dir`` exist and each holds a row."""
    base = tables_dir.rstrip("/")
    return store.readiness(spark, {t: f"{base}/{t}.parquet" for t in
                                   ("projects", "employees", "labor", "funding_agreements")})


def rebuild_and_reconcile(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Rebuild the store from the inputs and export the reconciliation reports."""
    work_dir = work_dir or new_run_dir(spark, "rebuild")
    return store.rebuild_and_reconcile(spark, Tables.read(spark, tables_dir, strict=True),
                                       f"{work_dir}/store", f"{work_dir}/output")


def refresh_and_analyze(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Initialize or refresh the store and export the analysis reports."""
    work_dir = work_dir or new_run_dir(spark, "refresh")
    return store.refresh_and_analyze(spark, Tables.read(spark, tables_dir, strict=True),
                                     f"{work_dir}/store", f"{work_dir}/output")


def export_report_csv(spark: SparkSession, tables_dir: str,
                      path: str | None = None) -> DataFrame:
    """Export the project reconciliation as one CSV file and read it back."""
    path = path or f"{new_run_dir(spark, 'export')}/reconciliation_summary.csv"
    write_single_csv(reports.project_reconciliation(Tables.read(spark, tables_dir)), path)
    return spark.read.options(**READ_OPTIONS).csv(path)


def ad_hoc_sql(spark: SparkSession, tables_dir: str,
               statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run a SELECT over the four tables registered as views."""
    return store.ad_hoc_sql(spark, Tables.read(spark, tables_dir), statement)


def _ledger(spark: SparkSession, tables_dir: str, work_dir: str):
    """The tables, the ledger and the valid lines; each run checks the lines in its own folder."""
    t = Tables.read(spark, tables_dir)
    book = ledger.LaborLedger(spark, f"{work_dir}/labor", t.labor)
    run = f"{work_dir}/runs/{uuid.uuid4().hex}"
    uploads.line_reasons(uploads.distinct_lines(read_uploads(spark, tables_dir)),
                         t.projects, t.employees).write.parquet(f"{run}/checked_uploads")
    checked = spark.read.parquet(f"{run}/checked_uploads")
    uploads.quarantined_lines(checked).write.parquet(f"{run}/quarantine")
    return t, book, uploads.typed_lines(checked)


def append_labor_upload(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Append valid uploaded lines to labor once, with consecutive labor_ids."""
    work_dir = work_dir or new_run_dir(spark, "append")
    _, book, valid = _ledger(spark, tables_dir, work_dir)
    _, appended = book.append(valid)
    return appended


def merge_project_rollup(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Append uploads, then merge what the stored rollup lacks, and only that, into it."""
    work_dir = work_dir or new_run_dir(spark, "rollup")
    t, book, valid = _ledger(spark, tables_dir, work_dir)
    rollup = ledger.ProjectRollup(spark, f"{work_dir}/rollup")
    rollup.initialize(t.labor, t.employees)
    book.append(valid)
    rollup.merge_pending(book, t.employees)
    return rollup.read()


# Reference SQL for DuckDB over the same input tables: what each job reports.

_COUNTS_SQL = """
    SELECT 'projects' AS table_name, 1 AS position, COUNT(*) AS row_count FROM projects
    UNION ALL SELECT 'employees', 2, COUNT(*) FROM employees
    UNION ALL SELECT 'funding_agreements', 3, COUNT(*) FROM funding_agreements
    UNION ALL SELECT 'labor', 4, COUNT(*) FROM labor"""

READINESS_CHECK_SQL = f"""
SELECT table_name, TRUE AS present, row_count, BOOL_AND(row_count > 0) OVER () AS ready
FROM ({_COUNTS_SQL})
ORDER BY CASE table_name WHEN 'projects' THEN 1 WHEN 'employees' THEN 2 WHEN 'labor' THEN 3
         ELSE 4 END
"""

PUBLISH_SNAPSHOT_SQL = f"""
WITH v AS ({checks.VALIDATE_TABLES_SQL}),
n AS ({_COUNTS_SQL})
SELECT n.table_name, n.row_count AS input_rows,
       CAST(COUNT(v.table_name) AS BIGINT) AS violation_rows,
       (SELECT COUNT(*) FROM v) = 0 AS published
FROM n LEFT JOIN v ON v.table_name = n.table_name
GROUP BY n.table_name, n.position, n.row_count ORDER BY n.position
"""

_OUTCOME_SQL = f"""
    SELECT (SELECT COUNT(*) FROM ({checks.VALIDATE_TABLES_SQL})) AS violations,
           CAST((SELECT SUM(row_count) FROM ({_COUNTS_SQL})) AS BIGINT) AS total_rows"""

_GROUPS_SQL = "(SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {source}))"

REBUILD_AND_RECONCILE_SQL = f"""
WITH o AS ({_OUTCOME_SQL})
SELECT 'violations' AS output, TRUE AS written, violations AS row_count FROM o
UNION ALL
SELECT 'snapshot', violations = 0, CASE WHEN violations = 0 THEN total_rows END FROM o
UNION ALL
SELECT 'reconciliation_summary', violations = 0,
       CASE WHEN violations = 0 THEN (SELECT COUNT(*) FROM projects) END FROM o
UNION ALL
SELECT 'dashboard', violations = 0,
       CASE WHEN violations = 0 THEN {_GROUPS_SQL.format(cols='department', source='projects')}
       END FROM o
"""

REFRESH_AND_ANALYZE_SQL = f"""
WITH o AS ({_OUTCOME_SQL})
SELECT 'violations' AS output, TRUE AS written, violations AS row_count FROM o
UNION ALL
SELECT 'snapshot', violations = 0, CASE WHEN violations = 0 THEN total_rows END FROM o
UNION ALL
SELECT 'missing_funding_projects', violations = 0,
       CASE WHEN violations = 0 THEN (SELECT COUNT(*) FROM projects AS p WHERE NOT EXISTS
            (SELECT 1 FROM funding_agreements AS f WHERE f.project_id = p.project_id)) END
FROM o
UNION ALL
SELECT 'employee_labor_costs', violations = 0,
       CASE WHEN violations = 0 THEN {_GROUPS_SQL.format(
           cols='e.employee_id, e.employee_name, e.department',
           source='labor AS l JOIN employees AS e ON l.employee_id = e.employee_id')} END
FROM o
UNION ALL
SELECT 'department_summary', violations = 0,
       CASE WHEN violations = 0 THEN {_GROUPS_SQL.format(cols='department', source='projects')}
       END FROM o
"""

EXPORT_REPORT_CSV_SQL = f"""
SELECT NULLIF(project_id, '') AS project_id, NULLIF(project_name, '') AS project_name,
       NULLIF(department, '') AS department, NULLIF(status, '') AS status,
       CAST(budget AS VARCHAR) AS budget, CAST(funding_amount AS VARCHAR) AS funding_amount,
       CAST(labor_hours AS VARCHAR) AS labor_hours, CAST(labor_cost AS VARCHAR) AS labor_cost,
       CAST(funding_gap AS VARCHAR) AS funding_gap, funding_status
FROM ({reports.PROJECT_RECONCILIATION_SQL})
"""

AD_HOC_SQL_SQL = DEFAULT_STATEMENT
