"""Report jobs over a folder holding ``<table>.parquet`` for each input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import reports, rollups
from ledgerspark.schema import Tables


def project_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: one row per project with funding, labor and gap."""
    return reports.project_reconciliation(Tables.read(spark, tables_dir))


def department_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard feed: department totals of per-project rounded values."""
    return reports.department_dashboard(Tables.read(spark, tables_dir))


def missing_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects without an agreement, budget as stored."""
    return reports.missing_funding(Tables.read(spark, tables_dir))


def missing_funding_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects without an agreement, budget rounded to cents."""
    return reports.missing_funding(Tables.read(spark, tables_dir), round_budget=True)


def unfunded_labor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects with labor but no agreement."""
    return reports.unfunded_labor(Tables.read(spark, tables_dir))


def employee_labor_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor cost per employee, highest first."""
    return reports.employee_labor_cost(Tables.read(spark, tables_dir))


def employee_labor_cost_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor cost per employee with the employee's own department."""
    return reports.employee_labor_cost(Tables.read(spark, tables_dir), with_department=True)


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department totals with labor rounded once, at the end."""
    return reports.department_summary(Tables.read(spark, tables_dir))


def department_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department totals with labor rounded per project first."""
    return reports.department_summary(Tables.read(spark, tables_dir), round_per_project=True)


def labor_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded labor hours and cost per labor project_id."""
    t = Tables.read(spark, tables_dir)
    return rollups.labor_by_project(t.labor, t.employees)


def funding_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded funding per agreement project_id."""
    return rollups.funding_by_project(Tables.read(spark, tables_dir).funding_agreements)


def over_budget_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose labor cost exceeds their budget."""
    return reports.over_budget_projects(Tables.read(spark, tables_dir))


def funding_shortfall_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded projects whose funding is below budget."""
    return reports.funding_shortfall_projects(Tables.read(spark, tables_dir))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation totals per project status."""
    return reports.status_summary(Tables.read(spark, tables_dir))


def owner_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation totals per project owner."""
    return reports.owner_portfolio(Tables.read(spark, tables_dir))


def top_projects_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five costliest projects per department."""
    return reports.top_projects_per_department(Tables.read(spark, tables_dir))


def report_variance_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three department reports side by side."""
    return reports.report_variance_by_department(Tables.read(spark, tables_dir))


def funding_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each funded project's funding used by its labor."""
    return reports.funding_utilization(Tables.read(spark, tables_dir))


def idle_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects with no labor."""
    return reports.idle_projects(Tables.read(spark, tables_dir))


def idle_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with no labor."""
    return reports.idle_employees(Tables.read(spark, tables_dir))
