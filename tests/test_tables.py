"""Tables of jobs: the rows of a run appear together or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.tables import JobTables


def test_a_failed_run_stays_invisible(spark, scratch):
    schemas = {"a": spark.range(1).schema, "b": spark.range(1).schema}
    tables = JobTables(spark, scratch, schemas)
    assert tables.read("a").count() == 0 and tables.latest("a").columns == ["id"]
    assert tables.finish({"a": spark.range(3), "b": spark.range(2)}) == 1
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("write failed"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        tables.finish({"a": spark.range(10), "b": broken})
    fresh = JobTables(spark, scratch, schemas)
    assert fresh.read("a").count() == 3 and fresh.read("b").count() == 2


def test_runs_add_up_and_the_last_one_can_stand_alone(spark, scratch):
    tables = JobTables(spark, scratch, {"a": spark.range(1).schema, "b": spark.range(1).schema})
    tables.finish({"a": spark.range(1)})
    tables.finish({"b": spark.range(4)})
    assert tables.finish({"a": spark.range(7)}) == 3
    assert tables.read("a").count() == 8 and tables.latest("a").count() == 7 and tables.latest("b").count() == 4
