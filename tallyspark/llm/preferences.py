"""Preference examples from chosen and rejected conversations.

Both conversations of a pair usually start with the same turns. That longest common prefix
is rendered once, as the prompt; what follows on either side is rendered as a completion,
with spans that mark the assistant's own words. Only those are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_SPANS = "array<struct<start:int,end:int>>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))), "")


def _learned_spans(turns: Column) -> Column:
    """Where the assistant's texts stand in the rendered turns, as start and end characters."""
    def add(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(_header(turn))
        end = (start + F.length(turn["text"])).cast("int")
        own = F.array(F.struct(start.cast("int").alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("length"),
                        F.when(turn["role"] == ASSISTANT, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("length"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation id of either side.

    Columns: ``conv_id``, ``shared_turns``, ``prompt``, ``chosen``, ``chosen_spans``,
    ``rejected`` and ``rejected_spans``. Turns go by number; turns with equal numbers go by
    role and text, and fully repeated ones count once. Null roles and texts count as
    empty. A side without turns gives an empty completion, as do equal conversations. Turns
    without a conversation id are left out; other columns are ignored.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("conv_id"), F.lit(name).alias("side"),
            F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said"))

    def turns_of(name: str) -> Column:
        own = F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said"))))
        return F.transform(own, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = side(chosen, "c").unionAll(side(rejected, "r")).groupBy("conv_id").agg(turns_of("c"), turns_of("r"))
    both = F.arrays_zip("c", "r")
    differs = F.array_position(F.transform(both, lambda t: t["c"].eqNullSafe(t["r"])), False)
    pairs = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size(both)).cast("int"))
    rest = {name: F.slice(name, F.col("shared") + 1, F.size(name) + 1) for name in ("c", "r")}
    return pairs.select(
        "conv_id", F.col("shared").alias("shared_turns"), _rendered(F.slice("c", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest["c"]).alias("chosen"), _learned_spans(rest["c"]).alias("chosen_spans"),
        _rendered(rest["r"]).alias("rejected"), _learned_spans(rest["r"]).alias("rejected_spans"))
