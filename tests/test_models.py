"""Forecast against a brute-force recount; risk prediction against held-out attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.bands import risk_level
from tallyspark.operators import assessments as Q
from tallyspark.operators import forecast as Fc
from tallyspark.operators import risk_model as M
from tallyspark.operators import sales as S
from tallyspark.sources.tables import read_table


def test_forecast_matches_a_plain_recount(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ["sale_items", "receipts", "products"]}
    lines = S.sale_lines(t["sale_items"], t["receipts"], t["products"])
    as_of = Fc.last_sale_day(t["sale_items"], t["receipts"])
    daily = Fc.daily_quantities(t["sale_items"], Fc.history(t["receipts"], as_of))
    got = {r["id_product"]: (r["forecast_qty"], r["last_week_qty"])
           for r in Fc.forecast_next_week(daily, t["products"], as_of).collect()}
    want = {r["id_product"]: [0.0, 0.0, 0.0, 0.0] for r in t["products"].collect()}
    for r in lines.select("id_product", "day", "quantity").collect():
        age = (as_of - r["day"]).days
        if 0 <= age < 28:
            want[r["id_product"]][age // 7] += r["quantity"]
    assert got.keys() == want.keys()
    for pid, weeks in want.items():
        forecast = sum(w * q for w, q in zip(Fc.WEEK_WEIGHTS, weeks))
        assert abs(got[pid][0] - forecast) < 1e-6 and abs(got[pid][1] - weeks[0]) < 1e-6


def test_forecast_of_steady_sales_is_a_week_of_them(spark):
    day0 = dt.date(2025, 3, 31)
    daily = spark.createDataFrame([(1, day0 - dt.timedelta(days=i), 2.0) for i in range(40)],
                                  "id_product long, day date, qty double")
    products = spark.createDataFrame([(1, "Хлеб"), (2, "Соль")], "id_product long, name_product string")
    rows = {r["id_product"]: r["forecast_qty"] for r in Fc.forecast_next_week(daily, products, day0).collect()}
    assert abs(rows[1] - 14.0) < 1e-9 and rows[2] == 0.0


def test_risk_prediction_beats_the_majority_level_on_held_out_attempts(spark, sf001):
    logs, answers, questions = (read_table(spark, sf001, n) for n in ["test_logs", "answers", "questions"])
    counted = Q.counted_answers(answers)
    prog = Q.progress_from_counted(logs, counted, questions).cache()
    held = F.abs(F.hash("log_id")) % 5 == 0
    train_prog = prog.filter(~held)
    model = M.train(M.prefix_examples(train_prog, counted))
    # Held-out complete attempts, cut after a pseudo-random number of answers.
    test = (prog.filter(held & F.col("complete"))
            .withColumn("cut", (F.abs(F.hash("log_id", F.lit(7))) % F.col("n_questions")).cast("bigint")))
    label, _ = risk_level(F.col("total_points"))
    prefix = (counted.join(test.select("log_id", "cut"), "log_id").filter(F.col("position") <= F.col("cut"))
              .groupBy("log_id").agg(F.sum("value").alias("partial")))
    cut = (test.join(prefix, "log_id", "left")
           .select("log_id", "test_id", F.col("cut").alias("answered"), "n_questions",
                   F.coalesce("partial", F.lit(0)).alias("partial"), label.alias("truth")))
    pred = M.predict(cut.drop("truth"), model).join(cut.select("log_id", "truth"), "log_id")
    n = pred.count()
    assert n > 50
    accuracy = pred.filter(F.col("predicted_risk") == F.col("truth")).count() / n
    majority = cut.groupBy("truth").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority
