"""Data-quality and analytics jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import analytics, checks, quality, repairs
from ledgerspark.schema import Tables
from ledgerspark.session import new_run_dir
from ledgerspark.sources import fs


def validate_tables(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Every not-null, primary-key, unique and foreign-key violation.

    They are written as ``<out_dir>/violations`` (a fresh folder by default) and read back.
    """
    path = f"{out_dir or new_run_dir(spark, 'validate')}/violations"
    checks.validate_tables(Tables.read(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts in required columns."""
    return checks.check_not_null(Tables.read(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated key values."""
    return checks.check_primary_key(Tables.read(spark, tables_dir))


def check_unique_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects with more than one agreement row."""
    return checks.check_unique_agreement(Tables.read(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to projects or employees that do not exist."""
    return checks.check_foreign_keys(Tables.read(spark, tables_dir))


def quarantine_labor_rows(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Split labor into a quarantine table and a clean labor table.

    Both are written under ``out_dir`` (a fresh folder under the work root by
    default) from one computation of the rule breaks; the quarantined entries
    are returned as read back.
    """
    t = Tables.read(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    rows = quality.labor_rule_breaks(t).persist()
    try:
        rows.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
        (rows.where(F.size("reasons") == 0).drop("reasons", "copies")
         .write.parquet(f"{out_dir}/labor_clean"))
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def repair_labor_entries(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Correct misspelt ids, drop entries submitted twice and publish the repaired labor.

    ``<out_dir>/repaired`` gets the tables ``labor``, ``removed`` (with the
    labor_id kept in an entry's place) and ``replaced`` (old and new ids). They
    are written elsewhere first and appear together, or not at all.
    """
    out_dir = out_dir or new_run_dir(spark, "repair")
    staging = new_run_dir(spark, "repair-staging")
    t = Tables.read(spark, tables_dir)
    quality.key_variant_matches(t).write.parquet(f"{staging}/matches")
    matches = spark.read.parquet(f"{staging}/matches")
    repairs.repaired_labor(t, matches).write.parquet(f"{staging}/entries")
    repaired = spark.read.parquet(f"{staging}/entries")
    repairs.removed_entries(repaired).write.parquet(f"{staging}/out/removed")
    repairs.replaced_ids(repaired).write.parquet(f"{staging}/out/replaced")
    repairs.kept_entries(repaired).write.parquet(f"{staging}/out/labor")
    fs.mkdirs(spark, out_dir)
    published = fs.rename(spark, f"{staging}/out", f"{out_dir}/repaired")
    fs.delete_own(spark, staging)
    if not published:
        raise FileExistsError(f"{out_dir}/repaired exists already")
    return spark.read.parquet(f"{out_dir}/repaired/labor")


def duplicate_labor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries submitted more than once under different labor_ids."""
    return quality.duplicate_labor_entries(Tables.read(spark, tables_dir))


def negative_labor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction entries with negative hours."""
    return quality.negative_labor_entries(Tables.read(spark, tables_dir))


def key_variant_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested parent keys for orphan labor keys."""
    return quality.key_variant_matches(Tables.read(spark, tables_dir))


def employee_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees listed with conflicting rates."""
    return quality.employee_rate_conflicts(Tables.read(spark, tables_dir))


def department_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department spellings that split the department reports."""
    return quality.department_variants(Tables.read(spark, tables_dir))


def employee_overbooked_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee days over 24 hours."""
    return quality.employee_overbooked_days(Tables.read(spark, tables_dir))


def project_labor_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly burn per project."""
    return analytics.project_labor_by_month(Tables.read(spark, tables_dir))


def department_monthly_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly burn per project department."""
    return analytics.department_monthly_burn(Tables.read(spark, tables_dir))


def employee_weekly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly hours and overtime per employee."""
    return analytics.employee_weekly_hours(Tables.read(spark, tables_dir))


def running_project_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and cumulative cost per project."""
    return analytics.running_project_cost(Tables.read(spark, tables_dir))


def employee_project_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing matrix: entries and hours per employee and project."""
    return analytics.employee_project_hours(Tables.read(spark, tables_dir))


def project_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity span per project."""
    return analytics.project_activity_span(Tables.read(spark, tables_dir))


def cross_department_labor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor charged across departments."""
    return analytics.cross_department_labor(Tables.read(spark, tables_dir))


def labor_outside_project_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries outside their project's dates."""
    return analytics.labor_outside_project_dates(Tables.read(spark, tables_dir))


def labor_after_agreement_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor after the project's latest agreement ended."""
    return analytics.labor_after_agreement_end(Tables.read(spark, tables_dir))


def agreement_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement counts and funding per agreement type."""
    return analytics.agreement_type_summary(Tables.read(spark, tables_dir))
