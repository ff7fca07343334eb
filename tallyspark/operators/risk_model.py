"""Predict the risk level of unfinished questionnaire attempts from their partial answers.

Training data are the complete attempts: for every prefix length ``a`` of an attempt
(positions ``1..a``) the prefix sum is paired with the attempt's final risk level. The
model is the empirical distribution of final levels per ``(test, a, prefix sum)`` - a
table bounded by tests x questions x attainable sums, broadcast after a size check. An unfinished
attempt takes the most frequent level of its ``(test, answered, partial sum)`` cell;
where no complete attempt had that cell, its partial sum is scaled to the full test
(``sum * n / answered``) and banded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.bands import risk_level
from tallyspark.functions.joins import broadcast_if_small


def prefix_examples(progress: DataFrame, counted: DataFrame) -> DataFrame:
    """``test_id, answered, partial, risk`` for every prefix (0..n-1) of each complete attempt."""
    complete = progress.filter(F.col("complete")).select("log_id", "test_id", "n_questions", "total_points")
    label, _ = risk_level(F.col("total_points"))
    running = Window.partitionBy("log_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    steps = (counted.join(complete, "log_id")
             .filter((F.col("position") >= 1) & (F.col("position") <= F.col("n_questions")))
             .select("test_id", (F.col("position") - 1).alias("answered"),
                     F.coalesce(F.sum("value").over(running), F.lit(0)).alias("partial"),
                     label.alias("risk")))
    return steps


def train(examples: DataFrame) -> DataFrame:
    """Most frequent final level per ``(test_id, answered, partial)`` with its share."""
    counts = examples.groupBy("test_id", "answered", "partial", "risk").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("test_id", "answered", "partial").agg(
        F.max(F.struct("n", F.col("risk"))).alias("_top"), F.sum("n").alias("_total"))
    return best.select("test_id", "answered", "partial", F.col("_top.risk").alias("predicted_risk"),
                       (F.col("_top.n") / F.col("_total")).alias("confidence"), F.col("_total").alias("support"))


def predict(unfinished: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted level of each attempt (``log_id, test_id, answered, n_questions, partial``)."""
    hit = unfinished.join(broadcast_if_small(model), ["test_id", "answered", "partial"], "left")
    scaled = F.when(F.col("answered") > 0,
                    F.round(F.col("partial") * F.col("n_questions") / F.col("answered")))
    fallback, _ = risk_level(scaled)
    return hit.select(
        "log_id", "test_id", "answered", "n_questions", F.col("partial").alias("partial_points"),
        F.coalesce("predicted_risk", F.when(scaled.isNotNull(), fallback)).alias("predicted_risk"),
        F.when(F.col("predicted_risk").isNotNull(), F.col("confidence")).alias("confidence"),
        F.when(F.col("predicted_risk").isNotNull(), "lookup").when(scaled.isNotNull(), "scaled").alias("method"))


def unfinished_attempts(progress: DataFrame) -> DataFrame:
    return (progress.filter(~F.col("complete"))
            .select("log_id", "test_id", "answered", "n_questions", F.col("total_points").alias("partial")))
