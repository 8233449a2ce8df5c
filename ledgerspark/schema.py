"""Fixed schemas of the stored tables and a bundle of their DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.session import bound_tasks

MONEY = T.DecimalType(18, 6)

PROJECTS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("budget", MONEY),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("hourly_rate", MONEY),
])

LABOR = T.StructType([
    T.StructField("labor_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("work_date", T.StringType()),
    T.StructField("hours", MONEY),
    T.StructField("notes", T.StringType()),
])

FUNDING_AGREEMENTS = T.StructType([
    T.StructField("agreement_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("agreement_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

# Raw uploaded time-entry lines: everything but the line identity is text.
LABOR_UPLOADS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("work_date", T.StringType()),
    T.StructField("hours", T.StringType()),
    T.StructField("notes", T.StringType()),
])

# Hourly rates by the day from which they apply.
EMPLOYEE_RATES = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("effective_from", T.StringType()),
    T.StructField("hourly_rate", MONEY),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "employees": EMPLOYEES,
    "funding_agreements": FUNDING_AGREEMENTS,
    "labor": LABOR,
}

# The four stored tables, parents before children.
STORE_TABLES = ("projects", "employees", "funding_agreements", "labor")

# Columns the stored schema declares required (everything but labor.notes).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if not (name == "labor" and f.name == "notes"))
    for name, schema in TABLE_SCHEMAS.items()
}

PRIMARY_KEYS = {
    "projects": "project_id",
    "employees": "employee_id",
    "funding_agreements": "agreement_id",
    "labor": "labor_id",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and cast them to the fixed schema.

    A missing column raises an error naming it; extra columns are ignored.
    Casting a column to the type it already has is removed by the optimizer,
    so this costs nothing on well-typed input and keeps column pruning intact.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               strict: bool = False) -> DataFrame:
    """Read a Parquet table in the fixed schema.

    By default the schema is declared to the reader, which then skips schema
    discovery and reads only the columns a query uses. ``strict`` reads the
    file's own schema first and binds it by name, so a missing column fails
    at once; loads use it before anything is published.

    The session's tasks are sized for these tables (see ``bound_tasks``).
    """
    bound_tasks(spark)
    if strict:
        return conform(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The four reconciliation tables as DataFrames."""

    projects: DataFrame
    employees: DataFrame
    labor: DataFrame
    funding_agreements: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, strict: bool = False) -> "Tables":
        """Read ``<folder>/<table>.parquet`` for the four tables (see ``read_table``)."""
        folder = folder.rstrip("/")
        return cls(**{
            name: read_table(spark, f"{folder}/{name}.parquet", schema, strict)
            for name, schema in TABLE_SCHEMAS.items()
        })

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORE_TABLES}


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/labor_uploads.parquet`` with the all-text line schema."""
    return read_table(spark, f"{folder.rstrip('/')}/labor_uploads.parquet", LABOR_UPLOADS)
