"""An all-or-nothing snapshot store for the four tables, and the two pipelines.

Layout under the store root::

    snapshots/<n>/<table>/         Parquet files of snapshot n
    snapshots/<n>/exports/         the snapshot's reports as CSV files
    snapshots/<n>/_PUBLISHED       marker written last; holds counts and the
                                   highest labor_id issued so far
    violations/<n>/                violations found when snapshot n was staged

A load stages all four tables as snapshot n, validates the staged copy and
writes the marker only if nothing is violated. Readers use the newest
snapshot that has a marker, so the four tables become visible together or
not at all and a failed load leaves the previous snapshot current. Reports are
part of the snapshot, so the same marker makes them current. Copies of them for
other readers are replaced afterwards; a run that was stopped there is put
right by the next one. This is a folder convention for one writer at a time, not
a table format.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import checks, reports
from ledgerspark.schema import STORE_TABLES, TABLE_SCHEMAS, Tables, conform, read_table
from ledgerspark.sources import fs
from ledgerspark.sources.csv import read_csv_tables, write_csv_files

MARKER = "_PUBLISHED"

OUTPUT_SCHEMA = "output string, written boolean, row_count bigint"
READINESS_SCHEMA = "table_name string, present boolean, row_count bigint, ready boolean"
PUBLISH_SCHEMA = "table_name string, input_rows bigint, violation_rows bigint, published boolean"


@dataclass
class PublishResult:
    snapshot: int
    published: bool
    input_rows: dict[str, int] = field(default_factory=dict)
    violation_rows: dict[str, int] = field(default_factory=dict)
    violations: int = 0
    export_rows: dict[str, int] = field(default_factory=dict)


Report = Callable[[Tables], DataFrame]


class SnapshotStore:
    """Numbered, marker-published snapshots of the four tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/snapshots")
                      if n.isdigit())

    def current(self) -> int | None:
        """Number of the newest published snapshot, or None."""
        for n in reversed(self._numbers()):
            if fs.exists(self.spark, f"{self.root}/snapshots/{n}/{MARKER}"):
                return n
        return None

    def marker(self, n: int) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.root}/snapshots/{n}/{MARKER}"))

    def table_path(self, n: int, table: str) -> str:
        return f"{self.root}/snapshots/{n}/{table}"

    def export_path(self, n: int, name: str) -> str:
        return f"{self.root}/snapshots/{n}/exports/{name}.csv"

    def deliver(self, output_dir: str) -> None:
        """Replace ``<output_dir>/<name>.csv`` by the current snapshot's reports."""
        n = self.current()
        names = self.marker(n).get("exports", {}) if n is not None else {}
        staging = f"{output_dir}/.delivery-{uuid.uuid4().hex}"
        try:
            for name in names:
                fs.join_files(self.spark, "", [self.export_path(n, name)], f"{staging}/{name}.csv")
            for name in names:
                fs.replace_file(self.spark, f"{staging}/{name}.csv", f"{output_dir}/{name}.csv")
        finally:
            if names:
                fs.delete_own(self.spark, staging)

    def tables(self) -> Tables | None:
        """The tables of the current snapshot."""
        n = self.current()
        if n is None:
            return None
        return Tables(**{t: read_table(self.spark, self.table_path(n, t), TABLE_SCHEMAS[t])
                         for t in STORE_TABLES})

    def highest_labor_id(self) -> int:
        """The highest labor_id any published snapshot has issued (0 if none)."""
        n = self.current()
        return int(self.marker(n).get("max_labor_id", 0)) if n is not None else 0

    def readiness(self) -> DataFrame:
        """Whether all four tables are published and each holds a row."""
        n = self.current()
        paths = {t: (self.table_path(n, t) if n is not None else None) for t in STORE_TABLES}
        return readiness(self.spark, paths)

    def create_tables(self) -> int:
        """Publish four empty tables if the store has no snapshot; keep any existing one."""
        current = self.current()
        if current is not None:
            return current
        return self.publish(empty_tables(self.spark), load="create").snapshot

    def publish(self, tables: Tables, load: str = "load",
                found_before: DataFrame | None = None,
                exports: dict[str, Report] | None = None) -> PublishResult:
        """Stage, validate and (if clean) publish the tables as a new snapshot.

        ``load`` names the kind of load (initialize, refresh, rebuild) in the
        snapshot's marker. ``found_before`` holds violations that reading the
        input has found; they are written and counted with the others.
        ``exports`` are reports over the new tables, written as CSV files by name.
        """
        used = self._numbers() + [int(v) for v in
                                  fs.list_names(self.spark, f"{self.root}/violations")
                                  if v.isdigit()]
        n = max(used) + 1 if used else 1
        try:
            result = self._stage(n, tables, load, found_before, exports or {})
        except BaseException:
            fs.delete_own(self.spark, f"{self.root}/snapshots/{n}")
            raise
        if not result.published:
            fs.delete_own(self.spark, f"{self.root}/snapshots/{n}")
        return result

    def _stage(self, n: int, tables: Tables, load: str,
               found_before: DataFrame | None, exports: dict[str, Report]) -> PublishResult:
        previous = self.current()
        for table, df in tables.as_dict().items():
            conform(df, TABLE_SCHEMAS[table]).write.parquet(self.table_path(n, table))
        staged = Tables(**{t: read_table(self.spark, self.table_path(n, t), TABLE_SCHEMAS[t])
                           for t in STORE_TABLES})
        violations_path = f"{self.root}/violations/{n}"
        violations = checks.validate_tables(staged)
        if found_before is not None:
            violations = violations.unionByName(found_before)
        violations.write.parquet(violations_path)
        found = self.spark.read.parquet(violations_path)
        by_table = {r["table_name"]: r["n"] for r in
                    found.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        counts = _row_counts(staged)
        result = PublishResult(n, False, counts,
                               {t: int(by_table.get(t, 0)) for t in STORE_TABLES},
                               int(sum(by_table.values())))
        if result.violations:
            return result
        highest = staged.labor.agg(F.max("labor_id")).first()[0] or 0
        if previous is not None and load != "rebuild":
            # Numbering never goes back, even after a refresh without labor;
            # only a rebuild, which discards the stored state, starts over.
            highest = max(highest, self.marker(previous).get("max_labor_id", 0))
        written = write_csv_files(self.spark, {self.export_path(n, name): report(staged)
                                               for name, report in exports.items()})
        result.export_rows = dict(zip(exports, written))
        fs.write_text(self.spark, f"{self.root}/snapshots/{n}/{MARKER}",
                      json.dumps({"rows": counts, "max_labor_id": int(highest),
                                  "load": load, "exports": result.export_rows}))
        result.published = True
        return result


RECONCILIATION_EXPORTS: dict[str, Report] = {
    "reconciliation_summary": reports.project_reconciliation,
    "powerbi_dashboard_data": reports.department_dashboard,
}
ANALYSIS_EXPORTS: dict[str, Report] = {
    "missing_funding_projects": partial(reports.missing_funding, round_budget=True),
    "employee_labor_costs": partial(reports.employee_labor_cost, with_department=True),
    "department_summary": partial(reports.department_summary, round_per_project=True),
}


def _row_counts(t: Tables) -> dict[str, int]:
    """Row counts of the four tables in one job."""
    frames = [df.select(F.lit(name).alias("table_name")) for name, df in t.as_dict().items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    got = {r["table_name"]: r["n"] for r in
           union.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(got.get(name, 0)) for name in STORE_TABLES}


def readiness(spark: SparkSession, paths: dict[str, str | None]) -> DataFrame:
    """One row per table: present, row count, and ready for all four."""
    rows = []
    for table in ("projects", "employees", "labor", "funding_agreements"):
        path = paths.get(table)
        present = bool(path) and fs.exists(spark, path)
        count = spark.read.parquet(path).count() if present else None
        rows.append((table, present, count))
    ready = all(p and c for _, p, c in rows)
    return spark.createDataFrame([(t, p, c, ready) for t, p, c in rows], READINESS_SCHEMA)


def publish_summary(spark: SparkSession, result: PublishResult) -> DataFrame:
    """The publish outcome as one row per table."""
    return spark.createDataFrame(
        [(t, result.input_rows.get(t), result.violation_rows.get(t, 0), result.published)
         for t in STORE_TABLES], PUBLISH_SCHEMA)


def rebuild_and_reconcile(spark: SparkSession, tables: Tables, store_root: str,
                          output_dir: str, found_before: DataFrame | None = None) -> DataFrame:
    """Load, validate and publish a snapshot, then export the two reports.

    Writes ``reconciliation_summary.csv`` (the project reconciliation) and
    ``powerbi_dashboard_data.csv`` (the department dashboard) only when the
    snapshot was published; both become current together with it.
    """
    store = SnapshotStore(spark, store_root)
    store.deliver(output_dir)  # in case an earlier run was stopped before it had
    result = store.publish(tables, "rebuild", found_before, RECONCILIATION_EXPORTS)
    outputs = [("violations", True, result.violations)]
    if not result.published:
        outputs += [("snapshot", False, None), ("reconciliation_summary", False, None),
                    ("dashboard", False, None)]
        return spark.createDataFrame(outputs, OUTPUT_SCHEMA)
    store.deliver(output_dir)
    outputs.append(("snapshot", True, sum(result.input_rows.values())))
    outputs += [(name, True, result.export_rows[file]) for name, file in
                (("reconciliation_summary", "reconciliation_summary"),
                 ("dashboard", "powerbi_dashboard_data"))]
    return spark.createDataFrame(outputs, OUTPUT_SCHEMA)


def refresh_and_analyze(spark: SparkSession, tables: Tables, store_root: str,
                        output_dir: str, found_before: DataFrame | None = None) -> DataFrame:
    """Initialize or fully replace the store, then export the three analysis reports.

    The readiness check decides whether this load initializes the store or
    refreshes it; either way it is a whole new snapshot, so rows absent from
    the input disappear and an empty input table loads any number of times.
    """
    store = SnapshotStore(spark, store_root)
    store.deliver(output_dir)
    ready = all(r["ready"] for r in store.readiness().collect())
    result = store.publish(tables, "refresh" if ready else "initialize", found_before,
                           ANALYSIS_EXPORTS)
    outputs = [("violations", True, result.violations)]
    if not result.published:
        outputs.append(("snapshot", False, None))
        outputs += [(n, False, None) for n in ANALYSIS_EXPORTS]
        return spark.createDataFrame(outputs, OUTPUT_SCHEMA)
    store.deliver(output_dir)
    outputs.append(("snapshot", True, sum(result.input_rows.values())))
    outputs += [(name, True, n) for name, n in result.export_rows.items()]
    return spark.createDataFrame(outputs, OUTPUT_SCHEMA)


def rebuild_from_csv(spark: SparkSession, csv_folder: str, store_root: str,
                     output_dir: str) -> DataFrame:
    """Rebuild from ``<table>.csv`` files: labor is numbered afresh from 1.

    Measures that are not numbers are violations like any other.
    """
    tables, numeric = read_csv_tables(spark, csv_folder, first_labor_id=0)
    return rebuild_and_reconcile(spark, tables, store_root, output_dir, numeric)


def refresh_from_csv(spark: SparkSession, csv_folder: str, store_root: str,
                     output_dir: str) -> DataFrame:
    """Refresh from ``<table>.csv`` files; labor numbering continues after the
    highest labor_id the store has issued."""
    first = SnapshotStore(spark, store_root).highest_labor_id()
    tables, numeric = read_csv_tables(spark, csv_folder, first_labor_id=first)
    return refresh_and_analyze(spark, tables, store_root, output_dir, numeric)


def ad_hoc_sql(spark: SparkSession, tables: Tables, statement: str) -> DataFrame:
    """Run a caller's SELECT over the tables, registered as temporary views."""
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def empty_tables(spark: SparkSession) -> Tables:
    """Four empty tables in the fixed schemas."""
    return Tables(**{t: spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in STORE_TABLES})


__all__ = ["SnapshotStore", "PublishResult", "readiness", "publish_summary",
           "rebuild_and_reconcile", "refresh_and_analyze", "rebuild_from_csv",
           "refresh_from_csv", "ad_hoc_sql", "empty_tables"]
