"""Jobs run again after their input changed; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from tallyspark import schemas as T
from tallyspark.operators.ordered_checkout import checkout_in_time_order
from tallyspark.plans import intake, jobs, retail
from tallyspark.plans.tables import JobTables
from tallyspark.session import job_dir

NOON = dt.datetime(2025, 5, 1, 12)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _shop(spark, folder, products, carts):
    _write(spark, folder, "products", products, T.PRODUCTS)
    _write(spark, folder, "cart_events", carts, T.TABLES["cart_events"])
    _write(spark, folder, "receipts", [(7, NOON, 1)], T.RECEIPTS)
    _write(spark, folder, "sale_items", [(9, 7, 1, 1.0)], T.SALE_ITEMS)


def test_checkout_takes_new_prices_products_and_carts(spark, scratch):
    first = [(1, 1, "add", 1, "2", NOON), (2, 1, "add", 5, "1", NOON)]
    _shop(spark, scratch, [(1, "Чай", 10.0, 1, 5.0)], first)
    assert [r["total"] for r in jobs.checkout_carts(spark, scratch).collect()] == [20.0]
    later = [*first, (3, 1, "add", 1, "1", NOON), (4, 1, "add", 6, "1", NOON)]
    _shop(spark, scratch, [(1, "Чай", 99.0, 1, 5.0), (6, "Сок", 3.0, 1, 4.0)], later)
    for _ in range(2):  # the second of these runs adds nothing
        totals = {r["cart_id"]: r["total"] for r in jobs.checkout_carts(spark, scratch).collect()}
        assert totals == {1: 20.0, 3: 99.0, 4: 3.0}
        stock = {r["id_product"]: r["stock"] for r in jobs.decrement_stock(spark, scratch).collect()}
        assert stock == {1: 2.0, 6: 3.0}
    store = JobTables(spark, job_dir(spark, "checkout_store", scratch), jobs.CHECKOUT_TABLES)
    rejected = [(r["cart_id"], r["status"]) for r in store.read("rejected_cart_lines").collect()]
    assert rejected == [(2, "no_product")]


def test_orphan_lines_follow_the_tables(spark, scratch):
    _shop(spark, scratch, [(2, "Сок", 3.0, 1, 4.0)], [(1, 1, "add", 1, "2", NOON)])
    assert jobs.orphan_sale_lines(spark, scratch).count() == 1
    _shop(spark, scratch, [(1, "Чай", 10.0, 1, 5.0)], [(1, 1, "add", 1, "2", NOON)])
    assert jobs.orphan_sale_lines(spark, scratch).count() == 0


def test_progress_is_stored_without_new_scores(spark, scratch):
    logs = spark.createDataFrame([(1, 1, 1, NOON)], T.TABLES["test_logs"])
    questions = spark.createDataFrame([(1, 1, "Тест", "Да?"), (2, 1, "Тест", "Нет?")], T.TABLES["questions"])
    answers = spark.createDataFrame([(1, 1, 3, NOON)], T.TABLES["answers"])
    assert jobs.scoring_run(spark, logs, answers, questions, scratch) == 0
    assert JobTables(spark, scratch, jobs.SCORING_TABLES).latest("attempt_progress").count() == 1


def test_paths_with_a_scheme_do_not_depend_on_the_working_folder(spark, monkeypatch):
    before = job_dir(spark, "x", "s3a://bucket/data")
    monkeypatch.chdir("/tmp")
    assert job_dir(spark, "x", "s3a://bucket/data") == before


def test_a_hair_above_the_stock_is_over_stock(spark):
    lines = spark.createDataFrame([(1, 1, 1, "5.00000000001", NOON), (2, 1, 1, "5", NOON)],
                                  "cart_id long, line_no long, id_product long, quantity string, ts timestamp_ntz")
    products = spark.createDataFrame([(1, "Чай", 1.0, 1, 5.0)], T.PRODUCTS)
    out = checkout_in_time_order(lines, products)
    assert {r["cart_id"]: r["status"] for r in out.collect()} == {1: "over_stock", 2: "ok"}


def _sales(spark, scratch, stock, quantities):
    """A shop with one product, and a cart for each quantity in the order of time."""
    carts = [(k, 1, "add", 1, q, NOON + dt.timedelta(minutes=k)) for k, q in enumerate(quantities)]
    return [spark.createDataFrame(rows, schema) for rows, schema in (
        (carts, T.CART_EVENTS), ([(1, "Чай", 10.0, 1, stock)], T.PRODUCTS), ([(7, NOON, 1)], T.RECEIPTS),
        ([(9, 7, 1, 1.0)], T.SALE_ITEMS))]


def test_two_checkouts_sell_what_one_sells(spark, scratch):
    for stock, quantities, sold in [(0.3, ["0.1", "0.2"], [0.1, 0.2]), (5.0, ["4.99999999999", "0.00000000001", "1"], [4.99999999999, 1e-11])]:
        carts, *shop = _sales(spark, scratch, stock, quantities)
        for upto in (1, len(quantities)):
            root = f"{scratch}/{stock}-{upto}"
            for run in ([carts] if upto > 1 else [carts.filter("cart_id = 0"), carts]):
                jobs.checkout(spark, run, *shop, root, validate=jobs.C.validate_in_time_order)
            store = JobTables(spark, root, jobs.CHECKOUT_TABLES)
            assert [r["quantity"] for r in store.read("sale_items").orderBy("id_sale").collect()] == sold
            assert store.latest("products").first()["stock"] == 0.0


def test_reports_count_checked_out_sales_and_read_one_day(spark, scratch):
    _shop(spark, scratch, [(1, "Чай", 10.0, 1, 5.0)], [(1, 1, "add", 1, "2", NOON), (2, 1, "add", 1, "1", NOON + dt.timedelta(days=1))])
    root = job_dir(spark, "checkout_store", scratch)
    assert jobs.create_receipts(spark, scratch).count() == 2
    day = "2025-05-01"
    assert retail.daily_revenue_total(spark, scratch, day).first()[0] == 10.0
    assert retail.daily_revenue_total(spark, scratch, day, shop=root).first()[0] == 30.0
    assert [tuple(r)[1:] for r in retail.daily_revenue_all_days(spark, scratch, shop=root).collect()] == [(2, 2, 30.0), (1, 1, 10.0)]
    assert [r["receipts"] for r in retail.cashier_daily_totals(spark, scratch, shop=root).collect()] == [2, 1]
    read = jobs.checked_out_lines(spark, root, spark.read.parquet(f"{scratch}/products.parquet"), day)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_takings_of_stored_and_new_sales(spark, scratch):
    _shop(spark, scratch, [(1, "Чай", 10.0, 1, 5.0)], [(1, 1, "add", 1, "2", NOON), (2, 1, "add", 1, "9", NOON)])
    for _ in range(2):
        assert [tuple(r) for r in jobs.till_close_run(spark, scratch).collect()] == [(NOON.date(), 2, 1, 2, 30.0, 20.0)]


def test_stock_is_balanced_over_several_runs(spark, scratch):
    entries = [(1, "delivery", 1, None, None, None, "0.2"), (2, "new", None, "Сок", "3", "1", "4"), (3, "delivery", 9, None, None, None, "1"),
               (4, "delivery", 2, None, None, None, "-1")]
    carts, products, *stored = _sales(spark, scratch, 0.1, ["0.3", "0.1", "7"])
    juice = spark.createDataFrame([(50, 1, "add", 2, "3", NOON)], T.CART_EVENTS)
    warehouse = spark.createDataFrame(entries, T.WAREHOUSE_ENTRIES)
    for run in (carts, carts.unionAll(juice), carts.unionAll(juice)):
        out = intake.balance_stock(spark, warehouse, run, products, *stored, scratch)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0.1, 0.2, 0.3, 7.1, 0.0), (2, 0.0, 3.0, 3.0, 0.0, 0.0)]
