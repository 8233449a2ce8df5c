"""The command-line runner and the job list it serves."""

from __future__ import annotations

import os

from conftest import data_dir
from ledgerspark.__main__ import main


def test_runner_writes_a_csv(spark, scratch, capsys):
    target = os.path.join(scratch, "missing.csv")
    assert main(["missing_funding_export", data_dir("sf0.001"), "--output", target,
                 "--csv"]) == 0
    with open(target, encoding="utf-8") as fh:
        assert fh.readline().strip() == "project_id,project_name,department,status,budget"
    assert "rows written" in capsys.readouterr().out
