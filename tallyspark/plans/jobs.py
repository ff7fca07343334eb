"""Jobs that load, check out, score and export, each adding to the tables of a folder.

Every job takes that folder as an argument and is safe to rerun: a rerun over the same input
adds nothing. The functions of ``(spark, base_dir)`` run a job over a data folder, with its tables
kept under the session's shared folder, and return its result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tallyspark import schemas as T
from tallyspark.functions.ids import assign_dense_ids, next_id
from tallyspark.functions.joins import task_parts
from tallyspark.functions.numbers import exact_plus, exact_total
from tallyspark.operators import assessments as Q
from tallyspark.operators import checkout as C
from tallyspark.operators import loading as L
from tallyspark.operators import sales as S
from tallyspark.plans.tables import JobTables
from tallyspark.session import job_dir, materialize
from tallyspark.sources.tables import read_table
from tallyspark.sources.workbook import read_sheet_positional

ACADEMIC_TABLES = {
    "student": T.STUDENT,
    "direction": T.DIRECTION,
    "level_of_education": T.LEVEL_OF_EDUCATION,
    "types_of_training": T.TYPES_OF_TRAINING,
}
REJECTED_STUDENTS = {"student_rejects": T.REJECTED_STUDENTS}
LOOKUP_KEYS = {"direction": "id_direction", "level_of_education": "id_level", "types_of_training": "id_type"}


# Academic load -------------------------------------------------------------------------

def _student_rejects(sheet: DataFrame) -> DataFrame:
    """Rows that the load does not take, with their workbook where the sheet comes from several."""
    rows = L.rejected_rows(sheet)
    if isinstance(sheet.schema["sheet_row"].dataType, StructType):
        return rows.select("sheet_row.*", "id_student", "reason")
    return rows.withColumn("source_file", F.lit(None))


def load_academic_sheets(spark: SparkSession, sheets: dict[str, DataFrame], store_root: str) -> dict[str, int]:
    """Load the student sheet and lookup sheets into the store; stored rows win.

    The typed tables are created when missing; blank-key rows are skipped, rows missing
    required fields are quarantined, the first valid row per key is taken and only keys
    not yet stored are added. Returns the number of rows added per table; nothing is
    published when nothing is new.
    """
    store = JobTables(spark, store_root, ACADEMIC_TABLES | REJECTED_STUDENTS)
    sheet = sheets["student"]
    incoming = {"student": L.loaded_students(sheet)}
    for name, key in LOOKUP_KEYS.items():
        cols = tuple(ACADEMIC_TABLES[name].fieldNames())
        order = "sheet_row" if "sheet_row" in sheets[name].columns else key
        incoming[name] = L.first_valid_per_key(sheets[name], key, order, cols, cols)
    fresh = {}
    for name, rows in incoming.items():
        key = "id_student" if name == "student" else LOOKUP_KEYS[name]
        stored = store.read(name)
        fresh[name] = rows.join(stored.select(key), key, "left_anti").select(*stored.columns)
    # One job counts the new rows of all four tables.
    tagged = None
    for name, rows in fresh.items():
        part = rows.select(F.lit(name).alias("table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    added = {r["table"]: r["n"] for r in tagged.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    if added:
        store.finish({name: fresh[name] for name in added} | {"student_rejects": _student_rejects(sheet)})
    return added


def load_academic_workbooks(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Load a folder of workbooks, one sheet per academic table; returns the stored students.

    Columns are taken by position from row two. Of rows that repeat a key the first counts, by
    file name, then row. Empty text and scores that are not finite count as empty cells.
    """
    place = F.struct("source_file", "sheet_row")
    sheets = {}
    for name, schema in ACADEMIC_TABLES.items():
        rows = read_sheet_positional(spark, folder, name, schema).withColumn("sheet_row", place).drop("source_file")
        for field in schema:
            cell = F.col(field.name)
            if field.dataType == StringType():
                rows = rows.withColumn(field.name, F.nullif(cell, F.lit("")))
            elif field.dataType == DoubleType():
                rows = rows.withColumn(field.name, F.when(F.abs(cell) < float("inf"), cell))
        sheets[name] = rows
    load_academic_sheets(spark, sheets, store_root)
    return JobTables(spark, store_root, ACADEMIC_TABLES).read("student")


def load_student_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the academic load over a data folder's sheets and return the stored students."""
    root = job_dir(spark, "academic_store", base_dir)
    sheets = {name: read_table(spark, base_dir, name) for name in ACADEMIC_TABLES}
    load_academic_sheets(spark, sheets, root)
    return JobTables(spark, root, ACADEMIC_TABLES).read("student")


def rejected_student_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the student sheet rows the load does not take to a quarantine table and return it."""
    root = job_dir(spark, "student_quarantine", base_dir)
    store = JobTables(spark, root, REJECTED_STUDENTS)
    store.finish({"student_rejects": _student_rejects(read_table(spark, base_dir, "student"))})
    return store.latest("student_rejects").drop("source_file")


# Retail quarantine ----------------------------------------------------------------------

def orphan_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write sale lines with a missing receipt or product to a quarantine table and return it."""
    root = job_dir(spark, "sale_quarantine", base_dir)
    store = JobTables(spark, root, {"orphan_sale_lines": T.ORPHAN_SALE_LINES})
    rows = S.orphan_sale_lines(read_table(spark, base_dir, "sale_items"), read_table(spark, base_dir, "receipts"),
                               read_table(spark, base_dir, "products"))
    store.finish({"orphan_sale_lines": rows})
    return store.latest("orphan_sale_lines")


# Checkout --------------------------------------------------------------------------------

CHECKOUT_TABLES = {
    "receipts": T.RECEIPTS,
    "sale_items": T.CHECKED_OUT_LINES,
    "checked_out_carts": T.CHECKED_OUT_CARTS,
    "rejected_cart_lines": T.CART_LINE_STATUS,
    "products": T.PRODUCTS,
    "sold": T.SOLD,
    "last_ids": T.LAST_IDS,
}


def checkout_tables(store: JobTables, cart_events: DataFrame, products: DataFrame, receipts: DataFrame,
                    sale_items: DataFrame, cashier: int = C.DEFAULT_CASHIER,
                    validate: Callable[[DataFrame, DataFrame], DataFrame] = C.validate_cart_lines,
                    ) -> tuple[int, dict[str, DataFrame]]:
    """Check out every cart that ``store`` has not: how many, and the rows to add to its tables.

    ``products`` gives names, prices and the stock before any of these sales. Each run stores how much
    of every product is sold so far, in exact decimals; the next one starts from that balance and reads
    no earlier sales. The carts' net lines are validated, each cart with an accepted line gets a receipt
    and each accepted line a sale line, stored by day, and rejected lines are quarantined.
    ``validate`` gives the net lines their status: each against the stored stock, or
    ``C.validate_in_time_order``. ``receipts`` and ``sale_items`` are the stored tables the new ids continue.
    """
    sold = store.latest("sold")
    pending = cart_events.join(store.read("checked_out_carts").select("cart_id"), "cart_id", "left_anti")
    checked = materialize(validate(C.net_cart(pending), C.exact_stock_left(products, sold)))
    known = store.read("rejected_cart_lines").select("cart_id", "line_no")
    rejected = materialize(checked.filter(F.col("status") != "ok").join(known, ["cart_id", "line_no"], "left_anti"))
    if C.ok_lines(checked).isEmpty():
        return 0, {} if rejected.isEmpty() else {"rejected_cart_lines": rejected}
    last = store.latest("last_ids")
    first_check = next_id(receipts.select("id_check").unionByName(last.select("id_check")), "id_check")
    carts = materialize(C.create_receipts(checked, first_check, cashier))
    first_sale = next_id(sale_items.select("id_sale").unionByName(last.select("id_sale")), "id_sale")
    items = materialize(C.append_sale_items(checked, carts, first_sale))
    now = C.ok_lines(checked).groupBy("id_product").agg(exact_total(F.col("quantity")).alias("now"))
    sold = materialize(sold.join(now, "id_product", "full").select(
        "id_product", exact_plus(F.coalesce("sold", F.lit("0")), F.coalesce("now", F.lit("0"))).alias("sold")))
    return carts.count(), {
        "receipts": carts,
        # Numbered in order of time, so that each task holds a few days only and writes few files.
        "sale_items": items.withColumn("day", F.to_date("created_at")),
        "checked_out_carts": carts,
        "rejected_cart_lines": rejected,
        "products": C.stock_left(products, sold),
        "sold": sold,
        "last_ids": items.agg(F.max("id_check").alias("id_check"), F.max("id_sale").alias("id_sale")),
    }


def checkout(spark: SparkSession, cart_events: DataFrame, products: DataFrame, receipts: DataFrame,
             sale_items: DataFrame, store_root: str, cashier: int = C.DEFAULT_CASHIER,
             validate: Callable[[DataFrame, DataFrame], DataFrame] = C.validate_cart_lines) -> int:
    """Check out all new carts as in :func:`checkout_tables`; returns how many.

    All outputs appear together, and a rerun on the same events adds nothing.
    """
    store = JobTables(spark, store_root, CHECKOUT_TABLES)
    n_carts, tables = checkout_tables(store, cart_events, products, receipts, sale_items, cashier, validate)
    if tables:
        store.finish(tables)
    return n_carts


def _checked_out(spark: SparkSession, base_dir: str) -> JobTables:
    root = job_dir(spark, "checkout_store", base_dir)
    checkout(spark, *(read_table(spark, base_dir, name) for name in ("cart_events", "products", "receipts", "sale_items")), root)
    return JobTables(spark, root, CHECKOUT_TABLES)


def checkout_time_order_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check out all carts in time order, each on the stock earlier carts left; the lines sold."""
    root = job_dir(spark, "time_order_checkout_store", base_dir)
    tables = [read_table(spark, base_dir, name) for name in ("cart_events", "products", "receipts", "sale_items")]
    checkout(spark, *tables, root, validate=C.validate_in_time_order)
    return JobTables(spark, root, CHECKOUT_TABLES).read("sale_items").select(
        "id_sale", "id_check", "cart_id", "line_no", "created_at", "id_cashier", "id_product", "quantity")


def checkout_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the batch checkout over a data folder and return the checked-out carts."""
    return _checked_out(spark, base_dir).read("checked_out_carts")


def create_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts the checkout appended, one per checked-out cart."""
    return checkout_carts(spark, base_dir).select("cart_id", "id_check", "created_at", "id_cashier")


def append_sale_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines the checkout appended."""
    return _checked_out(spark, base_dir).read("sale_items").select("id_sale", "id_check", "id_product", "quantity")


def decrement_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current products with the stock that all checkouts so far have left."""
    return C.stock_left(read_table(spark, base_dir, "products"), _checked_out(spark, base_dir).latest("sold"))


def till_close_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check out all carts in time order; the takings of every day from stored and new sales."""
    root = job_dir(spark, "till_close", base_dir)
    tables = [read_table(spark, base_dir, name) for name in ("cart_events", "products", "receipts", "sale_items")]
    checkout(spark, *tables, root, validate=C.validate_in_time_order)
    _, products, receipts, sale_items = tables
    return S.daily_takings(S.sale_lines(sale_items, receipts, products, task_parts(sale_items)), checked_out_lines(spark, root, products))


def checked_out_lines(spark: SparkSession, store_root: str, products: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The lines that checkouts added, like those of ``S.sale_lines``. Of one day, only its partition is read."""
    lines = JobTables(spark, store_root, CHECKOUT_TABLES).read("sale_items")
    return S.priced_lines(lines if day is None else lines.filter(F.col("day") == F.lit(str(day)).cast("date")), products)


def checked_out_receipts(spark: SparkSession, store_root: str) -> DataFrame:
    """The receipts that checkouts added."""
    return JobTables(spark, store_root, CHECKOUT_TABLES).read("receipts")


def validate_cart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every net line; non-ok lines are written to a quarantine table."""
    root = job_dir(spark, "cart_quarantine", base_dir)
    store = JobTables(spark, root, {"rejected_cart_lines": T.CART_LINE_STATUS})
    checked = C.cart_line_status(C.net_cart(read_table(spark, base_dir, "cart_events")),
                                 read_table(spark, base_dir, "products"))
    store.finish({"rejected_cart_lines": checked.filter(F.col("status") != "ok")})
    return checked


# Staff roster import ---------------------------------------------------------------------

ROSTER_TABLES = {"departments": T.DEPARTMENTS, "employees": T.EMPLOYEES}


def import_roster(spark: SparkSession, staff: DataFrame, store_root: str) -> bool:
    """Normalise the roster into departments and employees, only when not loaded before.

    The password column of a roster is never carried. Returns whether it loaded.
    """
    store = JobTables(spark, store_root, ROSTER_TABLES)
    if not store.read("employees").isEmpty():
        return False
    departments = materialize(Q.build_departments(staff))
    employees = Q.import_staff_roster(staff, departments)
    store.finish({"departments": departments, "employees": employees})
    return True


def import_staff_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "roster_store", base_dir)
    import_roster(spark, read_table(spark, base_dir, "staff"), root)
    return JobTables(spark, root, ROSTER_TABLES).read("employees")


# Scoring run -----------------------------------------------------------------------------

SCORING_TABLES = {"mental_scores": T.MENTAL_SCORES, "attempt_progress": T.ATTEMPT_PROGRESS}


def scoring_run(spark: SparkSession, logs: DataFrame, answers: DataFrame, questions: DataFrame,
                store_root: str) -> int:
    """Score every complete attempt not scored before; store scores and progress.

    Attempts of tests without questions are skipped. New scores get dense ``id_score``
    values after the stored ones, in ``log_id`` order. Returns the number scored.
    """
    store = JobTables(spark, store_root, SCORING_TABLES)
    stored = store.read("mental_scores")
    progress = materialize(Q.attempt_progress(Q.open_attempts(logs, questions), answers, questions))
    fresh = Q.score_attempts(progress).join(stored.select("log_id"), "log_id", "left_anti")
    fresh = assign_dense_ids(fresh, ["log_id"], "id_score", start=next_id(stored, "id_score"))
    count = fresh.count()
    store.finish({"attempt_progress": progress} | ({"mental_scores": fresh} if count else {}))
    return count


def assessment_scoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the scoring job over a data folder; scores with status and advice."""
    root = job_dir(spark, "scoring_store", base_dir)
    scoring_run(spark, read_table(spark, base_dir, "test_logs"), read_table(spark, base_dir, "answers"),
                read_table(spark, base_dir, "questions"), root)
    scores = JobTables(spark, root, SCORING_TABLES).read("mental_scores")
    return Q.advice_for_scores(scores, Q.advice_bands(spark)).select("log_id", "total_points", "status",
                                                                      "advice_text")
