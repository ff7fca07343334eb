"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``).

    Known tables are read with their declared schema so that column pruning and filter
    pushdown reach the Parquet scan without a schema-inference pass.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` at ``path`` as a stream with its declared schema.

    ``path`` may be a folder that receives new Parquet files or a single Parquet file
    (read through a one-file glob, as the file source only lists folders and globs).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
