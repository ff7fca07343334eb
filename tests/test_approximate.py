"""Approximate reports stay within their error allowances of exact computations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from tallyspark.operators import sales as S
from tallyspark.plans import assessments as PA
from tallyspark.plans import retail
from tallyspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_products_per_day(spark, folder):
    base = os.path.join(data_root(), folder)
    approx = {r["day"]: r["products"] for r in retail.approx_distinct_products_per_day(spark, base).collect()}
    items, receipts = read_table(spark, base, "sale_items"), read_table(spark, base, "receipts")
    exact = {r["day"]: r["n"] for r in items.join(receipts, "id_check")
             .groupBy(F.to_date("created_at").alias("day")).agg(F.countDistinct("id_product").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values: list[float], q: float, estimate: float) -> bool:
    """Some position of ``estimate`` in the sorted values is within 1% of n of q*n."""
    values = sorted(values)
    n = len(values)
    below = sum(v < estimate for v in values)
    upto = sum(v <= estimate for v in values)
    target = q * n
    return below - 0.01 * n <= target <= upto + 0.01 * n


def test_receipt_total_quantiles(spark, sf001):
    got = {r["month"]: r for r in retail.approx_receipt_total_quantiles(spark, sf001).collect()}
    per_receipt = S.receipt_summary(retail.lines(spark, sf001)).select("month", "total").collect()
    by_month: dict = {}
    for r in per_receipt:
        by_month.setdefault(r["month"], []).append(r["total"])
    assert got.keys() == by_month.keys()
    for month, totals in by_month.items():
        assert got[month]["receipts"] == len(totals)
        assert _rank_ok(totals, 0.5, got[month]["p50"]) and _rank_ok(totals, 0.9, got[month]["p90"])


def test_score_percentiles_by_department(spark, sf001):
    got = {r["department"]: r for r in PA.approx_score_percentiles_by_department(spark, sf001).collect()}
    scores: dict = {}
    for r in PA.results(spark, sf001).filter(F.col("department").isNotNull()).select("department", "total_points").collect():
        scores.setdefault(r["department"], []).append(r["total_points"])
    assert got.keys() == scores.keys()
    for dept, values in scores.items():
        assert got[dept]["n"] == len(values)
        assert _rank_ok(values, 0.5, got[dept]["p50"]) and _rank_ok(values, 0.9, got[dept]["p90"])


def test_top_products_counts_are_exact(spark, sf001):
    got = [(r["id_product"], r["lines"]) for r in retail.approx_top_products(spark, sf001).collect()]
    items = read_table(spark, sf001, "sale_items").dropDuplicates(["id_sale"])
    exact = sorted(((r["id_product"], r["n"]) for r in items.groupBy("id_product").agg(F.count("*").alias("n")).collect()),
                   key=lambda x: (-x[1], x[0]))[:20]
    assert got == exact
