"""Snapshot publishing, the two pipelines, exports and the labor append ledger."""

from __future__ import annotations

import os
from decimal import Decimal as D

from conftest import data_dir
from ledgerspark.operators import uploads
from ledgerspark.plans import ledger, storage
from ledgerspark.schema import Tables, read_uploads


def outputs(df):
    return {r["output"]: (r["written"], r["row_count"]) for r in df.collect()}


def test_append_is_exactly_once_and_rollup_merge_is_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables.read(spark, folder)
    checked = uploads.line_reasons(uploads.distinct_lines(read_uploads(spark, folder)),
                                   t.projects, t.employees)
    valid = uploads.typed_lines(checked)
    book = ledger.LaborLedger(spark, f"{scratch}/labor", t.labor)
    rollup = ledger.ProjectRollup(spark, f"{scratch}/rollup")
    rollup.initialize(book.labor(), t.employees)
    base = t.labor.agg({"labor_id": "max"}).first()[0]
    k, appended = book.append(valid)
    ids = sorted(r["labor_id"] for r in appended.collect())
    assert ids == list(range(base + 1, base + 1 + valid.count()))
    rollup.merge(k, appended, t.employees)
    merged = {r["project_id"]: r for r in rollup.read().collect()}
    rollup.merge(k, appended, t.employees)
    assert {r["project_id"]: r for r in rollup.read().collect()} == merged
    k2, again = book.append(valid)
    assert k2 is None and again.count() == 0
    assert book.labor().count() == t.labor.count() + len(ids)
    full = {r["project_id"]: r for r in ledger.rollup_of(book.labor(), t.employees).collect()}
    assert set(full) == set(merged)
    for key, row in full.items():
        assert (row["entries"], row["hours"], row["labor_cost"]) == (
            merged[key]["entries"], merged[key]["hours"], merged[key]["labor_cost"])


def test_merge_rewrites_only_the_buckets_of_its_projects(spark, scratch):
    import glob

    from ledgerspark.schema import LABOR
    t = Tables.read(spark, data_dir("sf0.001"))
    rollup = ledger.ProjectRollup(spark, f"{scratch}/rollup", buckets=8)
    rollup.initialize(t.labor, t.employees)
    before = rollup.files()
    assert len(before) == 8
    names = {b: sorted(glob.glob(f"{p}/*")) for b, p in before.items()}
    one = t.projects.first()["project_id"]
    # Made-up entries: one of a stored project, one without a project.
    batch = spark.createDataFrame([(10**9, one, "nobody", None, D(2), None),
                                   (10**9 + 1, None, "nobody", None, D(3), None)], LABOR)
    rollup.merge(1, batch, t.employees)
    after = rollup.files()
    changed = {b for b in after if after[b] != before[b]}
    assert 1 <= len(changed) <= 2
    assert all(sorted(glob.glob(f"{after[b]}/*")) == names[b] for b in set(after) - changed)
    want = ledger.rollup_of(t.labor.unionByName(batch), t.employees).collect()
    assert sorted(map(tuple, rollup.read().collect()), key=str) == sorted(map(tuple, want), key=str)


def test_interrupted_append_leaves_nothing_visible(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables.read(spark, folder)
    book = ledger.LaborLedger(spark, f"{scratch}/labor", t.labor)
    # A run that stopped after writing its rows but before committing them.
    os.makedirs(f"{scratch}/labor/appends/_tmp-stopped")
    assert book.labor().count() == t.labor.count()
    assert book.appends() is None


def test_export_report_csv_round_trip(spark, scratch):
    folder = data_dir("sf0.001")
    back = storage.export_report_csv(spark, folder, path=f"{scratch}/r.csv")
    t = Tables.read(spark, folder)
    assert back.count() == t.projects.count()
    first = back.first()
    assert first["project_id"] == sorted(r[0] for r in t.projects.select("project_id").collect())[0]
    assert D(first["labor_cost"]) >= 0


def test_strict_read_fails_on_missing_column(spark, scratch):
    import pytest

    from ledgerspark.schema import Tables as T
    folder = data_dir("sf0.001")
    target = f"{scratch}/tables"
    for name in ("projects", "employees", "funding_agreements", "labor"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "labor":
            df = df.drop("notes")
        df.write.parquet(f"{target}/{name}.parquet")
    with pytest.raises(ValueError, match="notes"):
        T.read(spark, target, strict=True)


def test_rollup_skips_a_version_left_without_marker(spark, scratch):
    import os
    folder = data_dir("sf0.001")
    t = Tables.read(spark, folder)
    rollup = ledger.ProjectRollup(spark, f"{scratch}/rollup")
    # A run that stopped after writing version 0 but before marking it.
    os.makedirs(f"{scratch}/rollup/versions/0")
    rollup.initialize(t.labor, t.employees)
    assert rollup.current() == 1 and rollup.read().count() > 0


def test_append_and_merge_jobs_can_run_again(spark, scratch):
    folder, work = data_dir("sf0.001"), f"{scratch}/w"
    t = Tables.read(spark, folder)
    # The first run appends and stops before the rollup is merged.
    first = storage.append_labor_upload(spark, folder, work)
    assert first.count() > 0
    assert storage.append_labor_upload(spark, folder, work).count() == 0
    book = ledger.LaborLedger(spark, f"{work}/labor", t.labor)
    want = sorted(map(tuple, ledger.rollup_of(book.labor(), t.employees).collect()), key=str)
    for _ in range(2):
        rollup = storage.merge_project_rollup(spark, folder, work)
        assert sorted(map(tuple, rollup.collect()), key=str) == want


def test_two_writers_append_each_line_once(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    folder = data_dir("sf0.001")
    t = Tables.read(spark, folder)
    valid = uploads.typed_lines(uploads.line_reasons(
        uploads.distinct_lines(read_uploads(spark, folder)), t.projects, t.employees))
    books = [ledger.LaborLedger(spark, f"{scratch}/labor", t.labor) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        numbers = [k for k, _ in pool.map(lambda book: book.append(valid), books)]
    assert sorted(numbers, key=str) == [1, None]
    assert books[0].appends().count() == valid.count()
