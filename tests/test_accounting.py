"""Budgets by month, accounting months, funding drawn down and repaired labor. All rows are made up."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal as D

from ledgerspark.operators import repairs
from ledgerspark.schema import TABLE_SCHEMAS, Tables


def tables(spark, **rows):
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), schema)
                     for name, schema in TABLE_SCHEMAS.items()})


def project(name, budget, start, end):
    return (name, "Made up", "O", "Ops", "Active", budget, start, end)


def plain_drawdown(costs, agreements):
    """Charge entry by entry; ``costs`` in labor_id order, ``agreements`` oldest first."""
    out, total = defaultdict(D), defaultdict(D)
    for labor_id, project_id, cost in costs:
        before, total[project_id] = total[project_id], total[project_id] + cost
        low, left = D(0), cost
        for agreement_id, owner, amount in agreements:
            if owner == project_id:
                borne = [min(max(c - low, D(0)), amount) for c in (before, total[project_id])]
                out[labor_id, agreement_id] += borne[1] - borne[0]
                left -= borne[1] - borne[0]
                low += amount
        out[labor_id, None] += left
    return {k: v for k, v in out.items() if v}


def test_repair_is_complete_and_stable(spark):
    rows = [(1, " p ", "e", "d", D(1), None), (2, "P", "e", "d", D(1), None), (3, "P", "E ", "d", D(1), None),
            (3, "P", "E ", "d", D(1), None), (4, "?", "e", "d", D(1), None), (5, None, None, None, None, None),
            (6, None, None, None, None, None), (7, "P", "e", "d", D(1), "")]
    t = tables(spark, labor=rows, projects=[project("P", None, None, None)], employees=[("e", "E", "d", None)])
    repaired = repairs.repaired_labor(t)
    kept = repairs.kept_entries(repaired)
    assert sorted((r["labor_id"], r["project_id"], r["repaired"], r["removed_entries"]) for r in kept.collect()) == [
        (1, "P", True, 2), (4, "?", False, 0), (5, None, False, 1), (7, "P", False, 0)]
    assert sorted((r["labor_id"], r["kept_id"]) for r in repairs.removed_entries(repaired).collect()) == [
        (2, 1), (3, 1), (6, 5)]
    assert sorted(map(tuple, repairs.replaced_ids(repaired).collect())) == [
        (1, "project_id", " p ", "P"), (3, "employee_id", "E ", "e")]
    again = repairs.repaired_labor(replace(t, labor=kept.select(*t.labor.columns)))
    assert repairs.removed_entries(again).count() == repairs.replaced_ids(again).count() == 0
