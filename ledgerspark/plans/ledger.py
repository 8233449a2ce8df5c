"""Appending uploaded time entries to labor exactly once, and an incremental rollup.

``LaborLedger`` keeps the labor table as a base table plus committed append
folders. Each append folder holds the appended labor rows *and* the
(batch_id, line_no) they came from, so the rows and the record of applied
lines are written in one step: a folder is written under a temporary name
and renamed into place to commit. If another writer took the number first, the
lines are numbered again behind its rows. A rerun skips lines already committed; a
run stopped before its rename left nothing visible, and rerunning it numbers
the same lines the same way, because numbering depends only on the committed
state and the line order.

``ProjectRollup`` stores per-project labor totals in hash buckets. Each
numbered version has a marker that lists the appends merged into it and, for
every bucket, the version whose files hold it. A merge reads and rewrites only
the buckets of projects in the batch (a union and a group-by, so the null
project id merges like any other key); the files of all other buckets stay as
they are. Merging an append twice is a no-op, and readers keep reading the
previous version until the new marker exists. A run that stopped between append and merge loses
nothing: the next one merges every committed append that the marker lacks.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import COST_TOTAL, HOURS_TOTAL, zero_if_null
from ledgerspark.operators.numbering import number_in_order
from ledgerspark.operators.rollups import labor_totals
from ledgerspark.operators.uploads import LINE_KEY, highest_labor_id
from ledgerspark.schema import LABOR, conform
from ledgerspark.sources import fs

LABOR_NAMES = [f.name for f in LABOR.fields]
APPENDED_COLUMNS = LABOR_NAMES + LINE_KEY


class LaborLedger:
    """Labor as a base table plus committed, numbered append folders."""

    def __init__(self, spark: SparkSession, root: str, base_labor: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = conform(base_labor, LABOR)

    def committed(self) -> list[int]:
        """Numbers of the committed appends, in order."""
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/appends")
                      if n.isdigit())

    def appends(self) -> DataFrame | None:
        """All committed appended rows with their source lines and append number."""
        frames = [self.spark.read.parquet(f"{self.root}/appends/{k}")
                  .select(*APPENDED_COLUMNS).withColumn("append_no", F.lit(k))
                  for k in self.committed()]
        if not frames:
            return None
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def labor(self) -> DataFrame:
        appended = self.appends()
        if appended is None:
            return self.base
        return self.base.unionByName(appended.select(*LABOR_NAMES))

    def append(self, valid_lines: DataFrame) -> tuple[int | None, DataFrame]:
        """Append lines not applied before; returns (append number, appended rows)."""
        while True:
            committed = self.committed()
            k = (committed[-1] + 1) if committed else 1
            appended = self.appends()
            new = valid_lines
            if appended is not None:
                new = new.join(appended.select(*LINE_KEY), LINE_KEY, "left_anti")
            numbered = number_in_order(new, LINE_KEY, highest_labor_id(self.labor()), "labor_id")
            tmp = f"{self.root}/appends/_tmp-{uuid.uuid4().hex}"
            numbered.select(*APPENDED_COLUMNS).write.parquet(tmp)
            written = self.spark.read.parquet(tmp).select(*APPENDED_COLUMNS)
            if written.isEmpty():
                fs.delete_own(self.spark, tmp)
                return None, self.spark.createDataFrame([], written.schema)
            if fs.rename(self.spark, tmp, f"{self.root}/appends/{k}"):
                return k, (self.spark.read.parquet(f"{self.root}/appends/{k}")
                           .select(*APPENDED_COLUMNS))
            fs.delete_own(self.spark, tmp)


def rollup_of(labor: DataFrame, employees: DataFrame) -> DataFrame:
    """Per labor project_id: entries (rows), exact hours and exact cost."""
    totals = labor_totals(labor, employees, ["project_id"])
    return totals.select("project_id", F.col("rows").alias("entries"),
                         zero_if_null("hours").cast(HOURS_TOTAL).alias("hours"),
                         zero_if_null("labor_cost").cast(COST_TOTAL).alias("labor_cost"))


class ProjectRollup:
    """Versioned per-project labor totals, merged incrementally.

    ``buckets`` is fixed when the rollup is first computed; size it so that one
    bucket's projects make a file of a convenient size.
    """

    MARKER = "_COMMITTED"
    SCHEMA = ("project_id string, entries bigint, hours decimal(38,6), "
              "labor_cost decimal(38,12)")

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _versions(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/versions")
                      if n.isdigit()
                      and fs.exists(self.spark, f"{self.root}/versions/{n}/{self.MARKER}"))

    def current(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def _marker(self) -> dict:
        v = self.current()
        if v is None:
            return {"merged": [], "count": self.buckets, "buckets": {}}
        return json.loads(fs.read_text(self.spark, f"{self.root}/versions/{v}/{self.MARKER}"))

    def merged_appends(self) -> list[int]:
        return self._marker()["merged"]

    def files(self) -> dict[str, str]:
        """The folder that holds each bucket of the current version."""
        return {b: f"{self.root}/versions/{v}/bucket={b}"
                for b, v in self._marker()["buckets"].items()}

    def read(self, buckets: list[str] | None = None) -> DataFrame:
        """The whole rollup, or only some of its buckets."""
        paths = [p for b, p in self.files().items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    @staticmethod
    def _bucket(count: int) -> Column:
        return F.pmod(F.xxhash64("project_id"), F.lit(count)).cast("int").alias("bucket")

    def _publish(self, df: DataFrame, merged: list[int]) -> None:
        """Write the given projects' buckets and keep the files of all others."""
        marker = self._marker()
        # Number past every folder, marked or not: a run that stopped before
        # writing its marker left a folder that no reader will ever use.
        existing = [int(n) for n in fs.list_names(self.spark, f"{self.root}/versions")
                    if n.isdigit()]
        v = max(existing) + 1 if existing else 0
        path = f"{self.root}/versions/{v}"
        (df.select("*", self._bucket(marker["count"])).repartition("bucket")
         .write.partitionBy("bucket").parquet(path))
        written = [n.split("=", 1)[1] for n in fs.list_names(self.spark, path)
                   if n.startswith("bucket=")]
        fs.write_text(self.spark, f"{path}/{self.MARKER}", json.dumps(
            {"merged": merged, "count": marker["count"],
             "buckets": marker["buckets"] | {b: v for b in written}}))

    def initialize(self, labor: DataFrame, employees: DataFrame) -> None:
        """Compute the rollup from all labor, once."""
        if self.current() is None:
            self._publish(rollup_of(labor, employees), [])

    def merge(self, append_no: int | None, appended: DataFrame, employees: DataFrame) -> None:
        """Add one append's totals; an append merged before is skipped."""
        if append_no is not None and append_no not in self.merged_appends():
            self._add(appended, [append_no], employees)

    def merge_pending(self, book: LaborLedger, employees: DataFrame) -> None:
        """Add the totals of every committed append that is not merged yet."""
        merged = self.merged_appends()
        pending = [k for k in book.committed() if k not in merged]
        if pending:
            self._add(book.appends().where(F.col("append_no").isin(pending)), pending, employees)

    def _add(self, appended: DataFrame, numbers: list[int], employees: DataFrame) -> None:
        delta = rollup_of(appended.select(*LABOR_NAMES), employees)
        touched = [str(r[0]) for r in
                   appended.select(self._bucket(self._marker()["count"])).distinct().collect()]
        combined = (self.read(touched).unionByName(delta).groupBy("project_id")
                    .agg(F.sum("entries").alias("entries"),
                         F.sum("hours").cast(HOURS_TOTAL).alias("hours"),
                         F.sum("labor_cost").cast(COST_TOTAL).alias("labor_cost")))
        self._publish(combined, self.merged_appends() + numbers)


_VALID_LINES_SQL = """
SELECT DISTINCT batch_id, line_no, project_id, employee_id, work_date,
       CAST(ROUND(CAST(regexp_replace(hours, '^[ \\t]+|[ \\t]+$', '', 'g') AS DECIMAL(38,24)), 6)
            AS DECIMAL(18,6)) AS hours, notes
FROM labor_uploads
WHERE project_id IS NOT NULL AND employee_id IS NOT NULL AND work_date IS NOT NULL
  AND project_id IN (SELECT project_id FROM projects)
  AND employee_id IN (SELECT employee_id FROM employees)
  AND regexp_full_match(regexp_replace(hours, '^[ \\t]+|[ \\t]+$', '', 'g'),
                        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND abs(try_cast(regexp_replace(hours, '^[ \\t]+|[ \\t]+$', '', 'g') AS DECIMAL(38,24)))
      < 1000000000000"""

APPEND_LABOR_UPLOAD_SQL = f"""
SELECT (SELECT COALESCE(MAX(labor_id), 0) FROM labor)
       + ROW_NUMBER() OVER (ORDER BY batch_id, line_no) AS labor_id,
       project_id, employee_id, work_date, hours, notes, batch_id, line_no
FROM ({_VALID_LINES_SQL})
"""

MERGE_PROJECT_ROLLUP_SQL = f"""
WITH all_labor AS (
  SELECT project_id, employee_id, hours FROM labor
  UNION ALL
  SELECT project_id, employee_id, hours FROM ({_VALID_LINES_SQL})),
h AS (SELECT project_id, COUNT(*) AS entries, SUM(hours) AS hours
      FROM all_labor GROUP BY project_id),
c AS (SELECT l.project_id, SUM(CAST(l.hours AS DECIMAL(24,6)) * e.hourly_rate) AS cost
      FROM all_labor AS l JOIN employees AS e ON l.employee_id = e.employee_id
      GROUP BY l.project_id)
SELECT h.project_id, h.entries, CAST(COALESCE(h.hours, 0) AS DECIMAL(38,6)) AS hours,
       CAST(COALESCE(c.cost, 0) AS DECIMAL(38,12)) AS labor_cost
FROM h LEFT JOIN c ON h.project_id IS NOT DISTINCT FROM c.project_id
"""
