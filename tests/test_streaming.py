"""Streaming jobs end where the batch reports end, across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of
from tallyspark.operators import assessments as Q
from tallyspark.operators import checkout as C
from tallyspark.operators import sales as S
from tallyspark.sources.tables import read_table
from tallyspark.streaming import feeds


def _split(spark, base, name, folder, parts=3):
    """Copy a table into ``parts`` files of a feed folder, in row order."""
    df = read_table(spark, base, name).withColumn("_n", F.monotonically_increasing_id())
    bounds = df.agg(F.min("_n"), F.max("_n")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        part = df.filter((F.col("_n") >= lo) & (F.col("_n") < lo + step)).drop("_n")
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_folder(scratch, name):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    return folder


def _publish(paths, feed, upto):
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(feed, os.path.basename(p) + ".parquet")):
                os.link(os.path.join(p, f), os.path.join(feed, os.path.basename(p) + ".parquet"))


def test_daily_revenue_stream_survives_restart(spark, sf001, scratch):
    paths = _split(spark, sf001, "sale_items", os.path.join(scratch, "parts"))
    feed = _feed_folder(scratch, "feed")
    receipts, products = read_table(spark, sf001, "receipts"), read_table(spark, sf001, "products")
    root = os.path.join(scratch, "job")
    _publish(paths, feed, 1)
    feeds.daily_revenue_stream(spark, feed, receipts, products, root, max_files_per_trigger=1)
    _publish(paths, feed, 3)
    got = feeds.daily_revenue_stream(spark, feed, receipts, products, root, max_files_per_trigger=1)
    want = S.daily_revenue_all_days(S.sale_lines(read_table(spark, sf001, "sale_items"), receipts, products))
    assert_same_rows(rows_of(got), rows_of(want.select("day", "lines", "revenue")))
    again = feeds.daily_revenue_stream(spark, feed, receipts, products, root, max_files_per_trigger=1)
    assert_same_rows(rows_of(again), rows_of(got))


def test_cart_validation_stream_matches_batch(spark, sf001, scratch):
    paths = _split(spark, sf001, "cart_events", os.path.join(scratch, "parts"))
    feed = _feed_folder(scratch, "feed")
    products = read_table(spark, sf001, "products")
    root = os.path.join(scratch, "job")
    _publish(paths, feed, 2)
    feeds.cart_validation_stream(spark, feed, products, root, max_files_per_trigger=1)
    _publish(paths, feed, 3)
    got = feeds.cart_validation_stream(spark, feed, products, root, max_files_per_trigger=1)
    want = C.cart_line_status(C.net_cart(read_table(spark, sf001, "cart_events")), products)
    assert_same_rows(rows_of(got), rows_of(want))


def test_attempt_scoring_stream_matches_batch(spark, sf001, scratch):
    paths = _split(spark, sf001, "answers", os.path.join(scratch, "parts"))
    feed = _feed_folder(scratch, "feed")
    logs, questions = read_table(spark, sf001, "test_logs"), read_table(spark, sf001, "questions")
    root = os.path.join(scratch, "job")
    _publish(paths, feed, 1)
    feeds.attempt_scoring_stream(spark, feed, logs, questions, root, max_files_per_trigger=1)
    _publish(paths, feed, 3)
    got = feeds.attempt_scoring_stream(spark, feed, logs, questions, root, max_files_per_trigger=1)
    want = Q.score_attempts(Q.attempt_progress(logs, read_table(spark, sf001, "answers"), questions))
    assert_same_rows(rows_of(got), rows_of(want))


def test_a_batch_replayed_after_a_crash_is_not_counted_twice(spark, sf001, scratch):
    import pytest

    paths = _split(spark, sf001, "sale_items", os.path.join(scratch, "parts"))
    feed = _feed_folder(scratch, "feed")
    receipts, products = read_table(spark, sf001, "receipts"), read_table(spark, sf001, "products")
    root = os.path.join(scratch, "job")
    _publish(paths, feed, 3)

    def crash_after_second_batch(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated executor loss after the batch was written")

    with pytest.raises(Exception):
        feeds.daily_revenue_stream(spark, feed, receipts, products, root, max_files_per_trigger=1,
                                   on_batch=crash_after_second_batch)
    got = feeds.daily_revenue_stream(spark, feed, receipts, products, root, max_files_per_trigger=1)
    want = S.daily_revenue_all_days(S.sale_lines(read_table(spark, sf001, "sale_items"), receipts, products))
    assert_same_rows(rows_of(got), rows_of(want.select("day", "lines", "revenue")))
