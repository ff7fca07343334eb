"""Jobs that write: reruns add nothing, stock is conserved, reports hold what they should."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from oracle import rows_of
from tallyspark import schemas as T
from tallyspark.operators import checkout as C
from tallyspark.operators.loading import loaded_students
from tallyspark.plans import exports, jobs
from tallyspark.plans.tables import JobTables
from tallyspark.sources.tables import read_table


def test_student_load_is_idempotent(spark, sf001, scratch):
    sheets = {n: read_table(spark, sf001, n) for n in jobs.ACADEMIC_TABLES}
    first = jobs.load_academic_sheets(spark, sheets, scratch)
    assert first["student"] > 0 and first["direction"] == 40
    store = JobTables(spark, scratch, jobs.ACADEMIC_TABLES)
    assert jobs.load_academic_sheets(spark, sheets, scratch) == {}
    assert rows_of(store.read("student")) == rows_of(loaded_students(sheets["student"]))


def test_stored_rows_win_and_invalid_rows_never_shadow(spark, scratch):
    sheet = spark.createDataFrame(
        [(1, 0, 0, 0, None, "A", None, 4.0, 1), (1, 0, 0, 0, "S1", "A", None, 3.0, 2),
         (1, 0, 0, 0, "S2", "B", "P", 5.0, 3), (None, None, None, None, None, None, None, None, 4)],
        T.STUDENT_SHEET)
    empty = {n: spark.createDataFrame([], s) for n, s in jobs.ACADEMIC_TABLES.items() if n != "student"}
    jobs.load_academic_sheets(spark, {"student": sheet, **empty}, scratch)
    later = spark.createDataFrame([(1, 0, 0, 0, "S9", "Z", None, 2.0, 1), (2, 0, 0, 0, "S2", "B", None, 4.5, 2)],
                                  T.STUDENT_SHEET)
    jobs.load_academic_sheets(spark, {"student": later, **empty}, scratch)
    got = rows_of(JobTables(spark, scratch, jobs.ACADEMIC_TABLES).read("student").select("id_student", "surname", "average_score"))
    assert got == [(1, "S1", 3.0), (2, "S2", 4.5)]


def test_checkout_conserves_stock_and_reruns_add_nothing(spark, sf001, scratch):
    t = {n: read_table(spark, sf001, n) for n in ["cart_events", "products", "receipts", "sale_items"]}
    n = jobs.checkout(spark, t["cart_events"], t["products"], t["receipts"], t["sale_items"], scratch)
    assert n > 0
    store = JobTables(spark, scratch, jobs.CHECKOUT_TABLES)
    assert jobs.checkout(spark, t["cart_events"], t["products"], t["receipts"], t["sale_items"], scratch) == 0
    receipts = store.read("receipts")
    items = store.read("sale_items")
    assert receipts.count() == n
    before = t["products"].agg(F.sum("stock")).first()[0]
    after = store.latest("products").agg(F.sum("stock")).first()[0]
    sold = items.agg(F.sum("quantity")).first()[0]
    assert abs(before - after - sold) < 1e-6
    max_check = t["receipts"].agg(F.max("id_check")).first()[0]
    ids = sorted(r[0] for r in receipts.select("id_check").collect())
    assert ids == list(range(max_check + 1, max_check + 1 + n))
    max_sale = t["sale_items"].agg(F.max("id_sale")).first()[0]
    sale_ids = sorted(r[0] for r in items.select("id_sale").collect())
    assert sale_ids == list(range(max_sale + 1, max_sale + 1 + len(sale_ids)))


def test_repeated_lines_can_oversell(spark, scratch):
    products = spark.createDataFrame([(1, "Хлеб", 10.0, 1, 5.0)], T.PRODUCTS)
    events = spark.createDataFrame(
        [(1, 1, "add", 1, "3", _ts("2025-02-01 10:00:00")), (1, 2, "add", 1, "3", _ts("2025-02-01 10:00:01"))],
        T.CART_EVENTS)
    empty_r = spark.createDataFrame([], T.RECEIPTS)
    empty_s = spark.createDataFrame([], T.SALE_ITEMS)
    jobs.checkout(spark, events, products, empty_r, empty_s, scratch)
    assert JobTables(spark, scratch, jobs.CHECKOUT_TABLES).latest("products").first()["stock"] == -1.0


def _ts(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


def test_scoring_run_scores_once(spark, sf001, scratch):
    t = {n: read_table(spark, sf001, n) for n in ["test_logs", "answers", "questions"]}
    n = jobs.scoring_run(spark, t["test_logs"], t["answers"], t["questions"], scratch)
    assert n > 0
    assert jobs.scoring_run(spark, t["test_logs"], t["answers"], t["questions"], scratch) == 0
    scores = JobTables(spark, scratch, jobs.SCORING_TABLES).read("mental_scores")
    assert sorted(r[0] for r in scores.select("id_score").collect()) == list(range(1, n + 1))


def test_roster_loads_only_once(spark, sf001, scratch):
    staff = read_table(spark, sf001, "staff")
    assert jobs.import_roster(spark, staff, scratch) is True
    assert jobs.import_roster(spark, staff, scratch) is False
    employees = JobTables(spark, scratch, jobs.ROSTER_TABLES).read("employees")
    assert "password" not in employees.columns
    assert employees.count() == staff.count()


def test_daily_report_for_empty_day_has_header_and_zero_total(spark, sf001, scratch):
    rows = exports.daily_sales_report(spark, sf001, "2025-01-01", out_dir=scratch)
    assert rows.count() == 0
    text = _read_text(scratch)
    assert text[0].endswith("2025-01-01") and text[-1] == "Итого: 0.00" and len(text) == 2


def test_daily_report_lines(spark, sf001, scratch):
    rows = exports.daily_sales_report(spark, sf001, "2025-03-14", out_dir=scratch)
    text = _read_text(scratch)
    assert len(text) == rows.count() + 2
    total = rows.agg(F.sum("total_sum")).first()[0]
    assert text[-1] == f"Итого: {total:.2f}"


def test_academic_report_book_has_every_section(spark, sf0001, scratch):
    exports.academic_report_export(spark, sf0001, out_dir=scratch)
    text = "\n".join(_read_text(scratch))
    for title in exports.SECTION_TITLES.values():
        assert title in text


def _read_text(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "text-*", "part-*"))):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_assessment_report_writes_nothing_without_scores(spark, sf0001, scratch):
    import shutil

    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in ["test_logs", "questions", "staff"]:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    spark.createDataFrame([], T.ANSWERS).write.parquet(os.path.join(folder, "answers.parquet"))
    out = os.path.join(scratch, "report")
    named = exports.assessment_report_export(spark, folder, out_dir=out)
    assert named.count() == 0
    assert not os.path.exists(out)


def test_assessment_report_writes_histogram_and_departments(spark, sf0001, scratch):
    named = exports.assessment_report_export(spark, sf0001, out_dir=scratch)
    store = JobTables(spark, scratch, T.REPORT_TABLES)
    assert store.latest("named_scores").count() == named.count() and not store.latest("department_stress").isEmpty()
    assert store.latest("score_histogram").agg(F.sum("count")).first()[0] >= named.count()
