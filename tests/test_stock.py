"""Catalogue maintenance and cart-quantity rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from tallyspark import schemas as T
from tallyspark.operators import assessments as Q
from tallyspark.operators import checkout as C
from tallyspark.operators import stock


def _products(spark):
    return spark.createDataFrame([(1, "Пакет", 5.0, 1, 100.0), (2, "Сахар", 80.0, 2, 3.0)], T.PRODUCTS)


def test_add_products_parses_and_numbers_new_rows(spark):
    raw = spark.createDataFrame(
        [(3, "Соль", "25.5", "2", "10"), (1, "  Мука ", "40", "2", "1e1"), (2, "", "1", "1", "1"),
         (4, "Чай", "nan", "1", "1"), (5, "Кофе", "300", "x", "1"), (6, "Рис", "1,5", "1", "1"),
         (7, "Лук", "-3", "77", "-2")],
        "row_no long, name string, price string, id_category string, quantity string")
    merged, rejected = stock.add_products(_products(spark), raw, 3)
    new = sorted((r["id_product"], r["name_product"], r["price"], r["id_category"], r["stock"])
                 for r in merged.filter("id_product >= 3").collect())
    assert new == [(3, "Мука", 40.0, 2, 10.0), (4, "Соль", 25.5, 2, 10.0), (5, "Лук", -3.0, 77, -2.0)]
    assert sorted((r["row_no"], r["reason"]) for r in rejected.collect()) == [
        (2, "empty_name"), (4, "bad_price"), (5, "bad_category"), (6, "bad_price")]


def test_restock_adds_known_quantities_and_rejects_the_rest(spark):
    deliveries = spark.createDataFrame(
        [(1, "2", "5"), (2, " 2 ", "-1.5"), (3, "9", "1"), (4, "1", "много"), (5, "abc", "1"), (6, "2", "inf")],
        "row_no long, id_product string, quantity string")
    updated, rejected = stock.restock(_products(spark), deliveries)
    assert sorted((r["id_product"], r["stock"]) for r in updated.collect()) == [(1, 100.0), (2, 6.5)]
    assert sorted((r["row_no"], r["reason"]) for r in rejected.collect()) == [
        (3, "unknown_product"), (4, "bad_quantity"), (5, "unknown_product"), (6, "bad_quantity")]


def test_cart_quantities_only_accept_finite_positive_numbers(spark):
    ts = dt.datetime(2025, 5, 1, 9, 0, 0)
    # Quantities as typed at a till, including malformed ones.
    typed = ["0", "-1", "x", "nan", "1.5", "1,5", "inf", "", "  2 ", "1e1", None]
    events = spark.createDataFrame([(1, i + 1, "add", 2, q, ts) for i, q in enumerate(typed)]
                                   + [(1, 99, "remove", 2, None, ts), (1, 5, "add", 2, "1.5", ts)], T.CART_EVENTS)
    checked = {r["line_no"]: r["status"] for r in C.validate_cart_lines(C.net_cart(events), _products(spark)).collect()}
    assert checked == {1: "non_positive", 2: "non_positive", 3: "bad_quantity", 4: "bad_quantity", 5: "ok",
                       6: "bad_quantity", 7: "bad_quantity", 8: "bad_quantity", 9: "ok", 10: "over_stock",
                       11: "bad_quantity"}


def test_add_questions_needs_a_known_test_and_text(spark):
    questions = spark.createDataFrame([(1, 1, "Тест А", "Вопрос 1"), (2, 1, "Тест А", "Вопрос 2")], T.QUESTIONS)
    new = spark.createDataFrame([(1, "Тест А", "Новый"), (2, "Тест Б", "Другой"), (3, "Тест А", "  ")],
                                "row_no long, test_name string, quest_text string")
    added, rejected = Q.add_questions(questions, new, 3)
    assert [(r["id_quest"], r["test_id"], r["quest_text"]) for r in added.collect()] == [(3, 1, "Новый")]
    assert sorted((r["row_no"], r["reason"]) for r in rejected.collect()) == [(2, "unknown_test"), (3, "empty_text")]


def test_quantities_print_as_shortest_plain_decimals(spark):
    from pyspark.sql import functions as F

    from tallyspark.functions.numbers import shortest_text

    values = [2.0, 1.25, 0.1, 10.0, 0.0005, 12345678.0, 1e-5, 3.0000000000000004, -1.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "q double")
    got = [r[0] for r in df.select(shortest_text(F.col("q"))).collect()]
    assert got[:7] == [repr(v) for v in values[:6]] + ["1.0E-5"]
    assert got[7:] == ["3.0000000000000004", "-1.5", "0.0"]
