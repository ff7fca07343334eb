"""Tables that jobs keep, as Parquet folders partitioned by run.

A job adds its rows to each table under the id of its run. When all are written, it lists the run in
the table ``runs``, and readers join to that table. So the rows of a run that failed half-way are
never seen, all tables of a run appear together, and stored rows are never rewritten.

One job at a time may write to a folder, since new ids continue the stored ones.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.functions.ids import next_id
from tallyspark.schemas import RUNS

DAY = "day"


class JobTables:
    """The typed tables of one folder; a table that no run has written yet is empty.

    A table with a column ``day`` is partitioned by it too, so that a filter on it reads those days only.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, StructType]):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schemas = {name: StructType([*schema.fields, StructField("run", StringType())]) for name, schema in schemas.items()}

    def _write(self, name: str, rows: DataFrame, mode: str = "append") -> None:
        schema = self.schemas[name]
        rows = rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))
        rows.write.mode(mode).partitionBy(*(c for c in (DAY, "run") if c in schema.names)).parquet(f"{self.folder}/{name}")

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _read(self, name: str, last_only: bool) -> DataFrame:
        runs = self._stored("runs", RUNS).where(F.array_contains("tables", name))
        if last_only:
            runs = runs.where(F.col("number") == runs.agg(F.max("number")).scalar())
        schema = self.schemas[name]
        return self._stored(name, schema).join(runs.select("run"), "run", "left_semi").select(*schema.names[:-1])

    def read(self, name: str) -> DataFrame:
        """The rows that all finished runs added."""
        return self._read(name, last_only=False)

    def latest(self, name: str) -> DataFrame:
        """The rows of the last finished run that wrote the table: for tables that each run writes anew."""
        return self._read(name, last_only=True)

    def finish(self, tables: dict[str, DataFrame]) -> int:
        """Write all tables of a run, then list it as finished. Returns the number of the run.

        The folder's other tables are created empty where they are missing.
        """
        run = uuid.uuid4().hex
        others = [name for name in self.schemas if name not in tables]
        with ThreadPoolExecutor(max_workers=4) as pool:
            done = [pool.submit(self._write, name, rows.withColumn("run", F.lit(run))) for name, rows in tables.items()]
            done += [pool.submit(self._write, name, self.spark.createDataFrame([], self.schemas[name]), "ignore") for name in others]
            for part in done:
                part.result()
        number = next_id(self._stored("runs", RUNS), "number")
        self.spark.createDataFrame([(run, number, list(tables))], RUNS).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        return number
