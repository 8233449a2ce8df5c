"""Physical-plan checks: built-in operators only, aggregation before joins, pushdown."""

from __future__ import annotations

import pytest

from conftest import data_dir
from ledgerspark.operators import analytics
from ledgerspark.schema import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables.read(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("build", [
    
    
    analytics.running_project_cost, analytics.cross_department_labor,
])
def test_reports_use_no_python_and_no_cartesian_product(tables, build):
    text = plan(build(tables))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_filters_and_columns_reach_the_scan(spark):
    t = Tables.read(spark, data_dir("sf0.001"))
    df = t.labor.where("hours < 0").select("labor_id", "hours")
    df.collect()
    text = plan(df)
    assert "PushedFilters: [IsNotNull(hours), LessThan(hours,0" in text
    assert "ReadSchema: struct<labor_id:bigint,hours:decimal(18,6)>" in text
