"""Daily revenue, cart-line validation and attempt scoring over arriving records.

Each stream writes only what a micro-batch changed, as a partition of its table named after the batch.
A batch that runs again after a crash replaces its partition, so nothing counts twice, and a run
without new records writes nothing. Readers take the latest row of each key, or add the batches up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import assessments as Q
from tallyspark.operators import checkout as C
from tallyspark.operators import sales as S
from tallyspark.session import job_dir, shared_dir
from tallyspark.sources.tables import read_stream, read_table, table_path

DAILY = "day date, lines bigint, revenue double, batch bigint"
LINE_STATUS = ("cart_id bigint, line_no bigint, id_product bigint, quantity double, status string, in_cart boolean, "
               "batch bigint")
COUNTED = "log_id bigint, position bigint, value bigint, batch bigint"


def _drain(stream: DataFrame, root: str, schema: str, output_mode: str, build: Callable[[DataFrame], DataFrame],
           on_batch: Callable[[int], None] | None) -> DataFrame:
    """Read all that has arrived and write ``build(batch)`` of each batch; all rows written so far.

    ``on_batch(batch_id)`` is called after a batch is written (for progress reporting); an error raised
    there stops the stream before the batch is marked done, so the next run does it again.
    """
    spark, table = stream.sparkSession, f"{root}/changes"
    shared_dir(spark)
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (build(batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))
        if on_batch is not None:
            on_batch(batch_id)

    (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schema).parquet(table)


def _latest(changes: DataFrame, *keys: str) -> DataFrame:
    """Of each key the row that the last batch wrote."""
    fields = [column for column in changes.columns if column not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*fields), "batch").alias("_last")).select(*keys, "_last.*")


# Daily revenue -------------------------------------------------------------------------

def daily_revenue_stream(spark: SparkSession, sale_items_path: str, receipts: DataFrame, products: DataFrame,
                         root: str, max_files_per_trigger: int | None = None,
                         on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Keep per-day lines and revenue current while sale lines arrive.

    Re-sent copies are dropped with streaming de-duplication on ``id_sale`` (state kept
    per id); each batch's new lines are joined to the static receipts and products and
    aggregated per day, and the result sums those per-batch figures. A late line
    still counts on its receipt's day.
    """
    feed = read_stream(spark, sale_items_path, "sale_items", max_files_per_trigger).dropDuplicates(["id_sale"])

    def per_day(batch: DataFrame) -> DataFrame:
        return (S.sale_lines(batch, receipts, products).groupBy("day")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))

    return (_drain(feed, root, DAILY, "append", per_day, on_batch).groupBy("day")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).orderBy("day"))


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_daily_revenue", base_dir)
    return daily_revenue_stream(spark, table_path(base_dir, "sale_items"), read_table(spark, base_dir, "receipts"),
                                read_table(spark, base_dir, "products"), root)


# Cart validation ---------------------------------------------------------------------------

def cart_validation_stream(spark: SparkSession, cart_events_path: str, products: DataFrame, root: str,
                           max_files_per_trigger: int | None = None,
                           on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Validate net cart lines continuously; removes cancel a line whenever they arrive.

    A streaming aggregate per ``(cart_id, line_no)`` keeps the winning add and whether a
    remove was seen; each batch validates and writes the lines it changed.
    """
    events = read_stream(spark, cart_events_path, "cart_events", max_files_per_trigger)
    is_add = F.col("action") == "add"
    state = events.groupBy("cart_id", "line_no").agg(
        F.min(F.when(is_add, F.struct("ts", "id_product", F.col("quantity").isNull().alias("_q_missing"),
                                      "quantity"))).alias("_add"),
        F.max((F.col("action") == "remove").cast("int")).alias("_removed"))

    def validate(batch: DataFrame) -> DataFrame:
        lines = batch.select("cart_id", "line_no", "_add.id_product", "_add.quantity", "_add.ts",
                             (F.col("_add").isNotNull() & (F.col("_removed") == 0)).alias("in_cart"))
        return C.validate_cart_lines(lines, products).select(
            "cart_id", "line_no", "id_product", "quantity", "status", "in_cart")

    return _latest(_drain(state, root, LINE_STATUS, "update", validate, on_batch), "cart_id", "line_no").filter(
        "in_cart").drop("in_cart")


def stream_cart_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_cart_validation", base_dir)
    return cart_validation_stream(spark, table_path(base_dir, "cart_events"), read_table(spark, base_dir, "products"),
                                  root)


# Attempt scoring ---------------------------------------------------------------------------

def attempt_scoring_stream(spark: SparkSession, answers_path: str, logs: DataFrame, questions: DataFrame,
                           root: str, max_files_per_trigger: int | None = None,
                           on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Keep the counted answer of every (attempt, position) current and score from it.

    A streaming aggregate keeps the earliest click (then smaller value) per position,
    however late it arrives; each batch writes the positions it changed. Scores are the
    complete attempts over the latest counted answers.
    """
    answers = read_stream(spark, answers_path, "answers", max_files_per_trigger)
    state = answers.groupBy("log_id", "position").agg(F.min(F.struct("ts", "value")).alias("_first"))
    changes = _drain(state, root, COUNTED, "update",
                     lambda batch: batch.select("log_id", "position", "_first.value"), on_batch)
    return Q.score_attempts(Q.progress_from_counted(logs, _latest(changes, "log_id", "position"), questions))


def stream_attempt_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_attempt_scoring", base_dir)
    return attempt_scoring_stream(spark, table_path(base_dir, "answers"), read_table(spark, base_dir, "test_logs"),
                                  read_table(spark, base_dir, "questions"), root)
