"""Repairing labor: misspelt ids are corrected and entries submitted twice are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.quality import KEY_VARIANT_MATCHES_SQL, key_variant_matches
from ledgerspark.schema import Tables

CONTENT = ["project_id", "employee_id", "work_date", "hours", "notes"]


def repaired_labor(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    """Every entry with its corrected ids, and the entry that is kept in its place.

    ``raw_project_id`` and ``raw_employee_id`` are the ids before the repair.
    ``kept_id`` is the lowest labor_id among entries that are then equal in all
    other columns (null equals null), ``removed_entries`` the number of others.
    ``matches`` is the result of ``key_variant_matches`` if it has been written: the
    planner then knows its size and need not shuffle labor to correct the ids.
    """
    entries = t.labor
    matches = key_variant_matches(t) if matches is None else matches
    for column in ("project_id", "employee_id"):
        fixes = matches.where(F.col("column_name") == column).select(
            F.col("raw_value").alias(f"raw_{column}"), "matched_value")
        entries = (entries.withColumnRenamed(column, f"raw_{column}")
                   .join(fixes, f"raw_{column}", "left")
                   .withColumn(column, F.coalesce("matched_value", f"raw_{column}"))
                   .drop("matched_value"))
    # Labor moves once: copies of an entry and entries submitted twice are equal in
    # these columns, so both meet in the same partition.
    equal = Window.partitionBy(*CONTENT)
    return (entries.repartition(*CONTENT).distinct()
            .withColumn("kept_id", F.min("labor_id").over(equal))
            .withColumn("removed_entries", F.count(F.lit(1)).over(equal) - 1))


def replaced_ids(repaired: DataFrame) -> DataFrame:
    """Each corrected id of an entry with its old and new value."""
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("old_value"),
                                 F.col(c).alias("new_value")) for c in ("project_id", "employee_id")])
    return (repaired.select("labor_id", F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def removed_entries(repaired: DataFrame) -> DataFrame:
    """Entries dropped as submitted twice, with the labor_id kept in their place."""
    return repaired.where("labor_id <> kept_id").select("labor_id", "kept_id", *CONTENT)


def kept_entries(repaired: DataFrame) -> DataFrame:
    """The repaired labor table."""
    own = [~F.col(f"raw_{c}").eqNullSafe(F.col(c)) for c in ("project_id", "employee_id")]
    return repaired.where("labor_id = kept_id").select(
        "labor_id", *CONTENT, (own[0] | own[1]).alias("repaired"), "removed_entries")


REPAIR_LABOR_ENTRIES_SQL = f"""
WITH k AS ({KEY_VARIANT_MATCHES_SQL}),
r AS (SELECT l.labor_id, COALESCE(p.matched_value, l.project_id) AS project_id,
             COALESCE(e.matched_value, l.employee_id) AS employee_id, l.work_date, l.hours, l.notes,
             p.matched_value IS NOT NULL OR e.matched_value IS NOT NULL AS repaired
      FROM (SELECT DISTINCT * FROM labor) AS l
      LEFT JOIN k AS p ON p.column_name = 'project_id' AND p.raw_value = l.project_id
      LEFT JOIN k AS e ON e.column_name = 'employee_id' AND e.raw_value = l.employee_id)
SELECT *, COUNT(*) OVER (PARTITION BY project_id, employee_id, work_date, hours, notes) - 1
          AS removed_entries
FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY project_id, employee_id, work_date, hours, notes
                                  ORDER BY labor_id) = 1
"""
