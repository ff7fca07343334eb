"""Prepare the documents table for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the columns
of ``docs``; the last one returns their token ids. Documents are rows of doc_id, text, lang,
source and n_chars. Every stage works on all that the stage before it kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import chunk_encoding, decontamination, line_templates, near_duplicates, toxicity
from tallyspark.session import shared_dir


def _keyed(docs: DataFrame, key: Column) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row under a name that no other column has, and that name."""
    name = "key"
    while name in docs.columns:
        name = f"_{name}"
    return docs.withColumn(name, key), name


def _without(docs: DataFrame, rejected: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected(docs, key column)`` names in its column doc_id.

    A row's key is a hash of its id and text, so rows without an id are judged like all others.
    """
    keyed, key = _keyed(docs, F.xxhash64("doc_id", "text"))
    out = rejected(keyed, key).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(out, key, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; insults are learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out())
    insults = toxicity.learn_insults(docs, labels)
    return _without(docs, lambda keyed, key: toxicity.score_toxicity(keyed, insults, key).where(
        F.col("score") >= toxicity.THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return line_templates.drop_boilerplate_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id come last in their group; of rows that repeat an id one stays.
    """
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed, key = _keyed(docs, F.coalesce(F.col("doc_id").cast("long"), last))
    copies = near_duplicates.near_duplicate_groups(keyed, key).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(copies, key, "left_anti").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda keyed, key: decontamination.find_benchmark_items(keyed, items, key))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ids with the end id, and the text decoded from them."""
    return chunk_encoding.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again.

    The stages' tables go to a new folder for each run under the session's shared folder.
    """
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
