"""How jobs are laid out for tables far larger than those of the tests. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.operators import analytics
from ledgerspark.operators.rollups import rates_fit_broadcast
from ledgerspark.plans import storage, store
from ledgerspark.schema import LABOR, TABLE_SCHEMAS, Tables, read_table
from ledgerspark.session import TASK_SIZES


def no_rows(spark):
    return Tables(**{name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()})


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_labor_is_totalled_before_it_meets_agreements(spark):
    plan = plan_of(analytics.labor_after_agreement_end(no_rows(spark)))
    assert "sum(hours" in plan[plan.index("Join Inner"):]


def test_entries_of_a_busy_project_are_not_sorted(spark):
    assert "strategy=shuffle_hash" in plan_of(analytics.labor_outside_project_dates(no_rows(spark)))


def test_rates_of_many_employees_are_broadcast(spark):
    session = spark.newSession()
    employees = session.range(200_000).select(F.format_string("E-%08d", "id").alias("employee_id"))
    assert rates_fit_broadcast(employees)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    assert not rates_fit_broadcast(employees)


def test_default_statement_does_not_sort_a_busy_project(spark):
    assert "strategy=shuffle_hash" in plan_of(
        store.ad_hoc_sql(spark, no_rows(spark), storage.DEFAULT_STATEMENT))


def test_reading_tables_bounds_the_rows_of_a_task(spark, scratch):
    spark.createDataFrame([], LABOR).write.parquet(f"{scratch}/labor")
    fresh, sized = spark.newSession(), spark.newSession()
    files = "spark.sql.files.maxPartitionBytes"
    sized.conf.set(files, "64m")
    for session in (fresh, sized):
        read_table(session, f"{scratch}/labor", LABOR)
    assert {k: fresh.conf.get(k) for k in TASK_SIZES} == TASK_SIZES
    assert sized.conf.get(files) == "64m"


def test_groups_of_a_large_table_are_spread_over_more_tasks(spark, scratch):
    """A shuffle has as many tasks as its size asks for, not only the session's eight partitions."""
    session = spark.newSession()
    for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{key}", "16k")
    session.range(400_000).select(F.col("id").alias("labor_id")).write.parquet(f"{scratch}/labor")
    counts = read_table(session, f"{scratch}/labor", LABOR).groupBy("labor_id").count()
    assert counts.select(F.spark_partition_id()).distinct().count() > 8
