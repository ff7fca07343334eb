"""Dense, repeatable integer ids for new rows, assigned without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize, shared_dir

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def assign_dense_ids(df: DataFrame, order: list[str | Column], id_col: str, start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order`` (a unique sort key).

    The rows are range-partitioned on ``order`` and sorted within each partition; each row
    takes its position inside its partition plus the number of rows in all earlier
    partitions. Only the per-partition counts (one row per partition) are combined in one
    place, so no task ever holds all rows, and the ids do not depend on how the input was
    partitioned.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, and a shuffled input has no fixed row
    # order, so the numbered rows are materialised once (reliably, in the shared
    # checkpoint folder) and both the counts and the numbering read that one copy.
    ranged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_pid", F.shiftright("_mid", _PID_SHIFT))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(id_col, F.lit(start) + F.col("_off") + F.col("_pos"))
            .drop("_mid", "_pid", "_pos", "_off"))


def next_id(df: DataFrame, col: str) -> int:
    """One past the largest stored ``col`` (1 for an empty table): a single scalar."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) + 1 if row and row["m"] is not None else 1
