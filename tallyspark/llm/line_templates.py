"""Boilerplate lines by log templates, in DataFrame functions only.

Lines are parsed as log parsers do: a tree of fixed depth leads from the number of tokens
over the leading tokens to a template, in which fields with digits are variable. Long lines
have two templates, each with one half of the rest left open, so that a changing name or
title doesn't hide the boilerplate around it. Lines shorter than the tree is deep have all
their tokens as their template, if any is a word: braces, rules and lone numbers recur
everywhere without being boilerplate.

A template is boilerplate when it recurs in several texts between different surroundings.
Boilerplate often has many lines, so the surroundings of a line are the nearest lines before
and after it that don't recur; blank lines don't count. Equal texts count as one. Texts with
hardly a line of their own are copies of each other, which are a matter for near-duplicate
removal: they don't make a line boilerplate, but lose it when other texts do. All documents lose
the same lines, the first one too, so that copies of a document stay copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

LEADING_TOKENS = 4
MIN_DOCUMENTS = 5
#: Texts that share all but this part of themselves agree to 0.75, as near duplicates do.
MIN_OWN_SHARE = 1 / 7


def line_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that isn't blank, with its one or two templates ``first`` and ``second``.

    ``copy`` is a hash of the whole text, ``line`` the line's place in it and ``place`` the
    same without blank lines, ``share`` the line's part of the text; ``before`` and ``after``
    are hashes of the lines next to it.
    """
    lines = F.split(text_col, "\n")
    depth = F.lit(LEADING_TOKENS)
    filled = F.filter(F.transform(lines, lambda own, k: F.struct(k.alias("line"), own.alias("own"))),
                      lambda line: line["own"].rlike(r"\S"))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("copy"), filled.alias("filled"),
                    (F.octet_length(text_col) - F.size(lines) + 1).alias("bytes"))
            .select("doc_id", "copy", "bytes", F.posexplode(F.arrays_zip(
                F.col("filled"), F.slice("filled.own", F.lit(2), F.size("filled")).alias("after"),
                F.concat(F.array(F.lit("")), F.col("filled.own")).alias("before"))).alias("place", "three"))
            .where("three.filled is not null")
            .select("doc_id", "copy", "place", F.col("three.filled.line").alias("line"),
                    (F.octet_length("three.filled.own") / F.col("bytes")).alias("share"),
                    F.hash("three.before").alias("before"), F.hash("three.after").alias("after"),
                    F.trim(F.regexp_replace("three.filled.own", r"\S*\d\S*", "<*>")).alias("fixed"))
            .withColumn("tokens", F.split("fixed", r"\s+")).withColumn("n", F.size("tokens"))
            .where((F.col("n") >= depth) | F.col("fixed").rlike(r"\p{L}")))
    lead = F.slice("tokens", F.lit(1), depth)
    half = F.greatest(F.floor((F.col("n") - depth) / 2).cast("int"), F.lit(0))
    long = F.col("n") > 2 * LEADING_TOKENS
    return rows.select(
        "doc_id", "copy", "place", "line", "share", "before", "after",
        F.when(long, F.xxhash64("n", lead, F.slice("tokens", depth + 1, half), F.lit("first")))
        .otherwise(F.xxhash64("tokens")).alias("first"),
        F.when(long, F.xxhash64("n", lead, F.slice("tokens", depth + half + 1, F.col("n")), F.lit("second"))).alias("second"))


def _surroundings(recurring: DataFrame) -> DataFrame:
    """``template``, ``before``, ``after``: the lines around the runs of recurring lines that
    hold the template, in texts with enough lines of their own."""
    text = Window.partitionBy("copy")
    run = Window.partitionBy("copy", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (recurring.groupBy("copy", "place").agg(
                F.min("template").alias("low"), F.max("template").alias("high"),
                *(F.min(name).alias(name) for name in ("share", "before", "after")))
            .withColumn("run", F.col("place") - F.row_number().over(text.orderBy("place")))
            .withColumn("shared", F.sum("share").over(text))
            .withColumn("before", F.first("before").over(run)).withColumn("after", F.last("after").over(run))
            .where(1 - F.col("shared") >= MIN_OWN_SHARE)
            .select(F.explode(F.array("low", "high")).alias("template"), "before", "after").distinct())


def drop_boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``; all rows and columns stay.

    Null and empty texts stay as they are. Equal texts lose the same lines, whatever their ids, and
    count as one document. A text may end up empty.
    """
    lines = materialize(line_templates(docs, id_col, text_col))
    lines = lines.withColumn("template", F.explode(F.array("first", "second"))).where("template is not null").drop("first", "second")
    often = lines.groupBy("template").agg(
        F.count(F.lit(1)).alias("n"), F.min("copy").alias("low"), F.max("copy").alias("high")
    ).where((F.col("n") >= min_documents) & (F.col("low") < F.col("high"))).select("template")
    often = materialize(lines.join(often, "template"))
    known = (often.select("template", "copy").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("texts"))
             .where(F.col("texts") >= min_documents).select("template"))
    recurring = often.join(known, "template")
    boilerplate = (_surroundings(recurring).groupBy("template").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_documents).select("template"))
    dropped = (recurring.join(boilerplate, "template")
               .groupBy("doc_id", "copy").agg(F.collect_set("line").alias("lines")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    text = F.col("row").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("lines", k)), "\n")
    text = F.when(F.col("lines").isNull(), text).otherwise(kept)
    # The id takes part in the join so that copies of one text are spread over all tasks.
    return (rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("copy")), "left")
            .select(*((text if name == text_col else F.col("row").getField(name)).alias(name) for name in docs.columns)))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the boilerplate lines of the whole table."""
    return drop_boilerplate_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
