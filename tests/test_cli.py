"""The command line lists every report and runs one into a Parquet folder."""

from __future__ import annotations

import os

from tallyspark.__main__ import main
from tallyspark.plans.catalog import CATALOG


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(CATALOG)


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "by_direction")
    assert main(["run", "students_by_direction", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_report", sf0001]) == 2
