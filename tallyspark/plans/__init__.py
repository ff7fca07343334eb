"""Jobs and reports over a data folder: each takes ``(spark, base_dir)``.

``base_dir`` holds one Parquet table per name (``<base_dir>/<table>.parquet``). Report
functions return lazy DataFrames; job functions also write their outputs under the
session's shared folder (``spark.checkpoint.dir``).
"""
