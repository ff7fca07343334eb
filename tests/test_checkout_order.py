"""Checkout in time order agrees with a plain sequential walk over the carts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest

from oracle import data_root
from tallyspark import schemas as T
from tallyspark.operators import checkout as C
from tallyspark.sources.tables import read_table


def _parse(text):
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def brute_force(net_rows, products):
    """Line by line, in exact decimals."""
    stock = {p["id_product"]: Decimal(repr(p["stock"])) for p in products}
    carts = {}
    for r in net_rows:
        carts.setdefault(r["cart_id"], []).append(r)
    order = sorted(carts, key=lambda c: (max(r["ts"] for r in carts[c]), c))
    out = {}
    for c in order:
        start = dict(stock)
        for r in sorted(carts[c], key=lambda r: r["line_no"]):
            q = _parse(r["quantity"])
            p = r["id_product"]
            if p not in stock:
                out[(c, r["line_no"])] = (None, "no_product")
            elif q is None:
                out[(c, r["line_no"])] = (start[p], "bad_quantity")
            elif q <= 0:
                out[(c, r["line_no"])] = (start[p], "non_positive")
            elif Decimal(repr(q)) > start[p]:
                out[(c, r["line_no"])] = (start[p], "over_stock")
            else:
                out[(c, r["line_no"])] = (start[p], "ok")
                stock[p] -= Decimal(repr(q))
    return {key: (None if before is None else float(before), status) for key, (before, status) in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_order_matches_sequential_walk(spark, folder):
    base = os.path.join(data_root(), folder)
    net = C.net_cart(read_table(spark, base, "cart_events"))
    products = read_table(spark, base, "products")
    got = {(r["cart_id"], r["line_no"]): (r["stock_before"], r["status"])
           for r in C.checkout_in_time_order(net, products).collect()}
    want = brute_force(net.collect(), products.collect())
    assert got.keys() == want.keys()
    for k, (before, status) in want.items():
        g_before, g_status = got[k]
        assert g_status == status, (k, got[k], want[k])
        assert (before is None and g_before is None) or abs(before - g_before) < 1e-6


def test_later_cart_sees_stock_left_by_earlier_cart(spark):
    ts = dt.datetime(2025, 2, 1, 10, 0, 0)
    products = spark.createDataFrame([(1, "Молоко", 80.0, 2, 5.0)], T.PRODUCTS)
    events = spark.createDataFrame(
        [(1, 1, "add", 1, "3", ts), (1, 2, "add", 1, "2", ts),
         (2, 1, "add", 1, "1", ts + dt.timedelta(minutes=1)),
         (3, 1, "add", 9, "1", ts + dt.timedelta(minutes=2))], T.CART_EVENTS)
    rows = {(r["cart_id"], r["line_no"]): (r["stock_before"], r["status"])
            for r in C.checkout_in_time_order(C.net_cart(events), products).collect()}
    assert rows == {(1, 1): (5.0, "ok"), (1, 2): (5.0, "ok"), (2, 1): (0.0, "over_stock"), (3, 1): (None, "no_product")}


def test_hot_product_across_small_batches_matches_sequential_walk(spark):
    ts = dt.datetime(2025, 3, 1, 8, 0, 0)
    products = spark.createDataFrame([(1, "Пакет", 5.0, 1, 7.5), (2, "Хлеб", 40.0, 2, -1.0)], T.PRODUCTS)
    typed = ["1", "2", "x", "0.5", "3", "-1", "2", "1", "4", "0.25"]
    rows = []
    for cart in range(60):
        for line in range(1 + cart % 3):
            q = typed[(cart + line) % len(typed)]
            rows.append((cart, line + 1, "add", 1 if (cart + line) % 4 else 2, q,
                         ts + dt.timedelta(minutes=cart, seconds=line)))
    events = spark.createDataFrame(rows, T.CART_EVENTS)
    net = C.net_cart(events)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = {(r["cart_id"], r["line_no"]): (r["stock_before"], r["status"])
               for r in C.checkout_in_time_order(net, products).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(net.collect(), products.collect())
    assert got.keys() == want.keys()
    for k, (before, status) in want.items():
        assert got[k][1] == status, (k, got[k], want[k])
        assert (before is None and got[k][0] is None) or abs(before - got[k][0]) < 1e-9


def test_stock_after_time_order_matches_the_walk(spark, sf001):
    net = C.net_cart(read_table(spark, sf001, "cart_events"))
    products = read_table(spark, sf001, "products")
    want = {p["id_product"]: p["stock"] for p in products.collect()}
    sold = {}
    lines = {(r["cart_id"], r["line_no"]): r for r in net.collect()}
    for key, (_, status) in brute_force(net.collect(), products.collect()).items():
        if status == "ok":
            r = lines[key]
            sold[r["id_product"]] = sold.get(r["id_product"], 0.0) + _parse(r["quantity"])
    statuses = C.checkout_in_time_order(net, products)
    got = {r["id_product"]: r["stock_after"] for r in C.stock_after_time_order(products, statuses).collect()}
    assert got.keys() == want.keys()
    for pid, stock in want.items():
        assert abs(got[pid] - (stock - sold.get(pid, 0.0))) < 1e-6


@pytest.mark.parametrize("partitions,stock,typed", [
    (7, 40.0, ["1", "2", "x", "0.5", "3", "-1", "2", "1", "4", "0.25", "45"]),
    (29, 900.0, ["0.1", "0.2", "0.7", "1", "3", "100", "260", "0.3"]),  # sells out slowly
    (29, 1e30, ["1e29", "3e29", "1e-9", "7", "2e15"]),
    (13, 0.3, ["0.1", "0.2", "0.4", "1e-12"]),
])
def test_product_that_spans_partitions_matches_sequential_walk(spark, partitions, stock, typed):
    pick = random.Random(partitions)
    start = dt.datetime(2025, 3, 1, 8)
    products = spark.createDataFrame([(1, "Пакет", 5.0, 1, stock), (2, "Хлеб", 40.0, 2, 3.0), (3, "Сок", 9.0, 2, 64.0)], T.PRODUCTS)
    rows = [(cart, line, "add", pick.choice((1, 1, 1, 2, 3)), pick.choice(typed), start + dt.timedelta(minutes=pick.randrange(600)))
            for cart in range(700) for line in range(pick.randrange(1, 5))]
    net = C.net_cart(spark.createDataFrame(rows, T.CART_EVENTS))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r["cart_id"], r["line_no"]): (r["stock_before"], r["status"])
               for r in C.checkout_in_time_order(net, products).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == brute_force(net.collect(), products.collect())
