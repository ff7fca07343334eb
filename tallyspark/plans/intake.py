"""Jobs that take in typed-in entries: test requests, questions, warehouse rows, a shop's workbook.

Each job keeps what it took in its tables, by the entry's ``row_no`` or the row's key, and skips it
when it runs again. New ids continue those of the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas as T
from tallyspark.functions.ids import assign_dense_ids, next_id
from tallyspark.operators import assessments as Q
from tallyspark.operators import loading as L
from tallyspark.operators import stock
from tallyspark.operators.checkout import stock_left, validate_in_time_order
from tallyspark.plans.jobs import CHECKOUT_TABLES, checkout_tables
from tallyspark.plans.tables import JobTables
from tallyspark.session import job_dir, materialize
from tallyspark.sources.tables import read_table


REQUEST_TABLES = {"test_logs_added": T.LOGGED_REQUESTS}
QUESTION_TABLES = {"tests": T.TESTS, "tests_added": T.TESTS, "questions_added": T.NEW_QUESTIONS}
WAREHOUSE_TABLES = {"products": T.PRODUCTS, "products_added": T.NEW_PRODUCTS, "deliveries_added": T.DELIVERIES,
                    "rejected_entries": T.REJECTED_ENTRIES}


def _finish_filled(store: JobTables, tables: dict[str, DataFrame]) -> None:
    """Add the tables that have rows."""
    filled = {name: rows for name, rows in tables.items() if not rows.isEmpty()}
    if filled:
        store.finish(filled)


def log_requests(spark: SparkSession, requests: DataFrame, staff: DataFrame, questions: DataFrame, logs: DataFrame,
                 store_root: str) -> DataFrame:
    """Log an attempt for every request that names a known person and test; all attempts logged so far."""
    store = JobTables(spark, store_root, REQUEST_TABLES)
    logged = store.read("test_logs_added")
    fresh = requests.join(logged.select("row_no"), "row_no", "left_anti")
    first = next_id(logs.select("id_log").unionByName(logged.select("id_log")), "id_log")
    new = Q.log_attempts(Q.resolve_attempts(fresh, staff, questions), questions, first)
    _finish_filled(store, {"test_logs_added": new})
    return store.read("test_logs_added")


def resolve_attempt_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name) for name in ("attempt_requests", "staff", "questions", "test_logs")]
    return log_requests(spark, *tables, job_dir(spark, "request_store", base_dir))


def add_question_sheet(spark: SparkSession, entries: DataFrame, questions: DataFrame, logs: DataFrame,
                       store_root: str) -> DataFrame:
    """Add the tests that ``entries`` name first, and its questions; all questions added so far.

    Names and texts count exactly as typed. A name without question text still makes a test.
    """
    store = JobTables(spark, store_root, QUESTION_TABLES)
    added = store.read("questions_added")
    tests = (Q.test_catalog(questions).select("test_id", "test_name")
             .unionByName(store.read("tests_added")))
    by_name = tests.groupBy("test_name").agg(F.min("test_id").alias("test_id"))
    named = entries.filter("test_name != ''").join(added.select("row_no"), "row_no", "left_anti")
    unseen = (named.groupBy("test_name").agg(F.min("row_no").alias("_first"))
              .join(by_name, "test_name", "left_anti"))
    used = tests.select("test_id").unionByName(logs.select("test_id"))
    new_tests = assign_dense_ids(unseen, ["_first"], "test_id", start=next_id(used, "test_id")).select(
        "test_id", "test_name")
    typed = named.filter("quest_text != ''").join(by_name.unionByName(new_tests), "test_name")
    first = next_id(questions.select("id_quest").unionByName(added.select("id_quest")), "id_quest")
    new = assign_dense_ids(typed, ["row_no"], "id_quest", start=first).select(*T.NEW_QUESTIONS.fieldNames())
    _finish_filled(store, {"tests": tests.unionByName(new_tests), "tests_added": new_tests, "questions_added": new})
    return store.read("questions_added")


def import_question_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name) for name in ("question_entries", "questions", "test_logs")]
    added = add_question_sheet(spark, *tables, job_dir(spark, "question_store", base_dir))
    return added.select("row_no", "id_quest", "test_id", "test_name", "quest_text")


def warehouse_tables(store: JobTables, entries: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The tables to write once the entries are taken in that ``store`` does not have yet.

    New products come first, then deliveries. ``products`` is the catalogue with the stock after all
    entries so far; ``rejected_entries`` lists this run's rejected ones with their reason.
    """
    added, delivered = store.read("products_added"), store.read("deliveries_added")
    fresh = entries.join(added.select("row_no").unionByName(delivered.select("row_no")), "row_no", "left_anti")
    first = next_id(products.select("id_product").unionByName(added.select("id_product")), "id_product")
    new, bad_products = stock.new_products(fresh, first)
    new = materialize(new)
    catalogue = products.unionByName(added.unionByName(new).drop("row_no"))
    checked = materialize(stock.checked_deliveries(fresh, catalogue))
    accepted = checked.filter("reason is null").drop("reason")
    bad_deliveries = checked.filter("reason is not null").select("row_no", "reason")
    return {"products": stock.stock_after_deliveries(catalogue, delivered.unionByName(accepted)),
            "products_added": new, "deliveries_added": accepted,
            "rejected_entries": bad_products.unionByName(bad_deliveries)}


def take_in_warehouse_entries(spark: SparkSession, entries: DataFrame, products: DataFrame,
                              store_root: str) -> DataFrame:
    """Add new products, then deliveries; the catalogue with the stock after all entries so far."""
    store = JobTables(spark, store_root, WAREHOUSE_TABLES)
    store.finish(warehouse_tables(store, entries, products))
    return store.latest("products")


def warehouse_intake_run(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name) for name in ("warehouse_entries", "products")]
    return take_in_warehouse_entries(spark, *tables, job_dir(spark, "warehouse_store", base_dir))


def balance_stock(spark: SparkSession, entries: DataFrame, cart_events: DataFrame, products: DataFrame, receipts: DataFrame,
                  sale_items: DataFrame, store_root: str) -> DataFrame:
    """Take in warehouse entries, check out all carts in time order on that stock, and balance it.

    All outputs of both appear together; entries and carts taken before count once. Per product:
    the ``opening`` stock, what was ``received``, ``sold`` and ``refused`` for want of stock in all runs
    so far, and the ``closing`` stock.
    """
    store = JobTables(spark, store_root, WAREHOUSE_TABLES | CHECKOUT_TABLES)
    taken = warehouse_tables(store, entries, products)
    supplied = materialize(taken["products"])
    _, sales = checkout_tables(store, cart_events, supplied, receipts, sale_items, validate=validate_in_time_order)
    store.finish(taken | {"products": stock_left(supplied, store.latest("sold"))} | sales)
    received = (store.read("products_added").select("id_product", F.col("stock").alias("quantity"))
                .unionByName(store.read("deliveries_added").select("id_product", "quantity")))
    refused = store.read("rejected_cart_lines").filter("status = 'over_stock'")
    return stock.balance(products, received, store.latest("sold"), refused)


def stock_balance_run(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name)
              for name in ("warehouse_entries", "cart_events", "products", "receipts", "sale_items")]
    return balance_stock(spark, *tables, job_dir(spark, "stock_balance", base_dir))


def load_shop_sheets(spark: SparkSession, workbook: DataFrame, store_root: str) -> DataFrame:
    """Load a shop's six sheets into typed tables, the first valid row per key; which rows are stored."""
    store = JobTables(spark, store_root, T.SHOP_SHEETS)
    fresh = {}
    for name, schema in T.SHOP_SHEETS.items():
        key = schema.fieldNames()[0]
        stored = store.read(name)
        rows = L.first_valid_sheet_rows(workbook.filter(F.col("sheet") == name), schema)
        fresh[name] = rows.join(stored.select(key), key, "left_anti")
    _finish_filled(store, fresh)
    loaded = [store.read(name).select(F.lit(name).alias("table_name"), F.col(schema.fieldNames()[0]).alias("id"),
                                              "row_no") for name, schema in T.SHOP_SHEETS.items()]
    return reduce(DataFrame.unionByName, loaded)


def load_shop_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_shop_sheets(spark, read_table(spark, base_dir, "shop_workbook"), job_dir(spark, "shop_store", base_dir))
