"""Approximate answers that trade a bounded error for much less work.

* distinct employees per department: one sketch per project, built where the
  rows are read, and merged per department;
* hours quantiles per employee: Spark's mergeable percentile sketch, whose
  answer is always one of the input values;
* heavy-hitter projects: counted exactly, since one count per project is
  small after partial aggregation;
* audit sample: an independent draw per row from a hash of the seed and the
  row's place in its file, taken on the scan before any join, so only sampled
  rows are joined and the way Spark splits the files does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schema import Tables

# Base-2 logarithm of the distinct-count sketch's size: a relative standard
# deviation below 1%; the allowed error is 5%.
DISTINCT_LOG_SIZE = 14
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters hold at least this share of all rows.
HEAVY_SHARE = 0.01
# The audit sample draws one of this many numbers for each row.
DRAWS = 1_000_000_000


def approx_distinct_employees_by_department(t: Tables) -> DataFrame:
    sketches = (t.labor.where(F.col("project_id").isNotNull()).groupBy("project_id")
                .agg(F.hll_sketch_agg("employee_id", DISTINCT_LOG_SIZE).alias("sketch")))
    return (sketches.join(t.projects.select("project_id", "department"), "project_id")
            .groupBy("department")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("estimated_employees")))


def approx_hours_quantiles(t: Tables) -> DataFrame:
    rows = t.labor.where(F.col("employee_id").isNotNull() & F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("employee_id", "entries",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_heavy_hitter_projects(t: Tables, share: float = HEAVY_SHARE) -> DataFrame:
    """Projects holding at least ``share`` of all labor rows, with exact counts."""
    least = share * t.labor.count()
    return (t.labor.where(F.col("project_id").isNotNull())
            .groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least)
            .select("project_id", F.col("n").cast("double").alias("estimated_rows")))


def audit_sample_labor(t: Tables, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A share of all labor rows with their department; ``t.labor`` must be read from files."""
    department = (t.projects.groupBy("project_id")
                  .agg(F.min("department").alias("department")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"),
                  F.lit(DRAWS))
    sample = t.labor.where(draw < int(fraction * DRAWS))
    return (sample.join(department, "project_id", "left")
            .select("department", "labor_id", "project_id", "employee_id", "work_date",
                    "hours", "notes"))
