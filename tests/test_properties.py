"""Properties that hold whatever the data: totals agree, counts add up, ids do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.functions.ids import assign_dense_ids
from tallyspark.operators import assessments as Q
from tallyspark.operators import sales as S
from tallyspark.plans import assessments as PA
from tallyspark.plans import retail
from tallyspark.sources.tables import read_table


def test_product_lines_of_a_day_sum_to_the_day_total(spark, sf001):
    for day in ["2025-03-14", "2025-07-01", "2025-12-31", "2025-01-01"]:
        by_product = retail.daily_revenue_by_product(spark, sf001, day).agg(F.sum("total_sum")).first()[0] or 0.0
        total = retail.daily_revenue_total(spark, sf001, day).first()["revenue"]
        assert abs(by_product - total) < 1e-6


def test_all_days_revenue_equals_the_sum_of_single_days(spark, sf001):
    days = retail.daily_revenue_all_days(spark, sf001).orderBy(F.desc("revenue")).limit(3).collect()
    for row in days:
        total = retail.daily_revenue_total(spark, sf001, row["day"]).first()["revenue"]
        assert abs(total - row["revenue"]) < 1e-6


def test_histogram_counts_sum_to_scored_attempts(spark, sf001):
    scored = PA.scored(spark, sf001)
    assert Q.score_histogram(scored).agg(F.sum("count")).first()[0] == scored.count()


def test_risk_mix_counts_every_result_with_a_department(spark, sf001):
    results = PA.results(spark, sf001)
    mix = Q.department_risk_mix(results).agg(F.sum(F.col("normal") + F.col("at_risk") + F.col("needs_talk"))).first()[0]
    assert mix == results.filter(F.col("department").isNotNull()).count()


def test_dense_ids_do_not_depend_on_input_partitioning(spark, sf001):
    receipts = read_table(spark, sf001, "receipts").select("id_check", "created_at")
    a = assign_dense_ids(receipts.repartition(3), ["created_at", "id_check"], "n", start=100, partitions=5)
    b = assign_dense_ids(receipts.repartition(11, "id_check"), ["created_at", "id_check"], "n", start=100, partitions=7)
    rows_a = sorted((r["id_check"], r["n"]) for r in a.collect())
    rows_b = sorted((r["id_check"], r["n"]) for r in b.collect())
    assert rows_a == rows_b
    assert sorted(n for _, n in rows_a) == list(range(100, 100 + receipts.count()))


def test_reports_survive_repartitioning(spark, sf001):
    items = read_table(spark, sf001, "sale_items")
    receipts = read_table(spark, sf001, "receipts")
    products = read_table(spark, sf001, "products")
    one = S.daily_revenue_all_days(S.sale_lines(items, receipts, products))
    other = S.daily_revenue_all_days(S.sale_lines(items.repartition(13), receipts.repartition(5), products))
    got = {r["day"]: (r["receipts"], r["lines"], round(r["revenue"], 6)) for r in one.collect()}
    again = {r["day"]: (r["receipts"], r["lines"], round(r["revenue"], 6)) for r in other.collect()}
    assert got == again


def test_dense_ids_for_empty_and_lopsided_inputs(spark):
    empty = spark.createDataFrame([], "k long")
    assert assign_dense_ids(empty, ["k"], "n", start=5).count() == 0
    lopsided = spark.range(0, 1000).union(spark.range(10_000, 10_003)).withColumnRenamed("id", "k")
    got = sorted((r["k"], r["n"]) for r in assign_dense_ids(lopsided, ["k"], "n", start=1, partitions=6).collect())
    assert [n for _, n in got] == list(range(1, 1004))
    assert [k for k, _ in got] == sorted(k for k, _ in got)
