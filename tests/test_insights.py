"""Approximate, graph and scoring queries against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from conftest import data_dir
from ledgerspark.operators import approx, graph
from ledgerspark.schema import  LABOR, Tables


@pytest.fixture(scope="module")
def odd(spark):
    return Tables.read(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def labor_rows(odd):
    return odd.labor.collect()


def test_distinct_employees_within_five_percent(odd, labor_rows):
    dept_of = defaultdict(list)
    for p in odd.projects.collect():
        dept_of[p["project_id"]].append(p["department"])
    exact = defaultdict(set)
    for r in labor_rows:
        for d in dept_of.get(r["project_id"], []):
            exact[d].add(r["employee_id"])
    got = {r["department"]: r["estimated_employees"]
           for r in approx.approx_distinct_employees_by_department(odd).collect()}
    assert set(got) == set(exact)
    for d, ids in exact.items():
        n = len(ids - {None})
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_are_values_near_the_exact_rank(odd, labor_rows):
    by_emp = defaultdict(list)
    for r in labor_rows:
        if r["employee_id"] is not None and r["hours"] is not None:
            by_emp[r["employee_id"]].append(float(r["hours"]))
    for row in approx.approx_hours_quantiles(odd).collect():
        values = sorted(by_emp[row["employee_id"]])
        n = len(values)
        assert row["entries"] == n and row["p50"] <= row["p90"]
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window


def test_heavy_hitters_are_exactly_the_hot_projects(odd, labor_rows):
    n = len(labor_rows)
    counts = Counter(r["project_id"] for r in labor_rows if r["project_id"] is not None)
    got = {r["project_id"]: r["estimated_rows"]
           for r in approx.approx_heavy_hitter_projects(odd).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    may = {p for p, c in counts.items() if c >= 0.009 * n}
    assert must <= set(got) <= may
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_audit_sample_is_repeatable_and_near_one_percent(odd, labor_rows):
    first = approx.audit_sample_labor(odd).collect()
    again = approx.audit_sample_labor(odd).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    n = len(labor_rows)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    smallest = {}
    for p in odd.projects.collect():
        if p["department"] is not None:
            cur = smallest.get(p["project_id"])
            dept = p["department"]
            smallest[p["project_id"]] = dept if cur is None else min(cur, dept)
    for r in first:
        assert r["department"] == smallest.get(r["project_id"])


def test_audit_sample_ignores_how_files_are_split(spark):
    def sample():
        rows = approx.audit_sample_labor(Tables.read(spark, data_dir("sf0.01"))).collect()
        return sorted(map(str, rows))

    whole = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_clusters_match_union_find(odd, labor_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_emp = defaultdict(set)
    for r in labor_rows:
        if r["project_id"] is not None:
            parent.setdefault(r["project_id"], r["project_id"])
            if r["employee_id"] is not None:
                by_emp[r["employee_id"]].add(r["project_id"])
    for projects in by_emp.values():
        first, *rest = sorted(projects)
        for p in rest:
            a, b = find(first), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r["project_id"]: (r["cluster_id"], r["cluster_size"])
           for r in graph.connected_projects(odd.labor).collect()}
    assert got == want


def test_clusters_on_a_chain(spark):
    # A made-up chain P1-E1-P2-E2-P3 ... needs several rounds to settle.
    rows = []
    for i in range(1, 12):
        rows.append((i, f"P{i:02d}", f"E{i:02d}", "2025-01-01", D("1"), None))
        rows.append((100 + i, f"P{i + 1:02d}", f"E{i:02d}", "2025-01-01", D("1"), None))
    rows.append((500, "Q01", None, "2025-01-01", D("1"), None))
    labor = spark.createDataFrame(rows, LABOR)
    got = {r["project_id"]: (r["cluster_id"], r["cluster_size"])
           for r in graph.connected_projects(labor).collect()}
    assert got["P12"] == ("P01", 12) and got["Q01"] == ("Q01", 1)


def test_staff_on_the_same_projects_add_no_links(spark, monkeypatch):
    rows = [(i, f"P{i % 3}", f"E{i // 3}", None, None, None) for i in range(300)]
    seen = []
    components = graph.connected_components
    monkeypatch.setattr(graph, "connected_components",
                        lambda links: seen.append(links.distinct().count()) or components(links))
    got = graph.connected_projects(spark.createDataFrame(rows, LABOR)).collect()
    assert sorted(map(tuple, got)) == [("P0", "P0", 3), ("P1", "P0", 3), ("P2", "P0", 3)]
    assert seen == [3]
