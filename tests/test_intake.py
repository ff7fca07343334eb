"""Taking in typed-in entries, twice; all entries are made up for the test."""

from __future__ import annotations

import datetime as dt

from tallyspark import schemas as T
from tallyspark.operators import assessments as Q
from tallyspark.plans import intake, jobs
from tallyspark.plans.tables import JobTables

NOON = dt.datetime(2025, 5, 1, 12)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_warehouse_entries_count_once(spark, scratch):
    products = spark.createDataFrame([(1, "Чай", 10.0, 1, 0.1)], T.PRODUCTS)
    entries = [(1, "delivery", 2, None, None, None, "1"), (2, "delivery", 1, None, None, None, " 0.2 "),
               (3, "new", None, " ", "1e1", "-7", "2"), (4, "new", None, "Сок", "1,5", "1", "2"),
               (5, "new", None, "", "1", "1", "1"), (6, "delivery", 9, None, None, None, "1"),
               (7, "delivery", 1, None, None, None, "nan"), (8, None, 1, None, None, None, "1")]
    want = [(1, "Чай", 10.0, 1, 0.3), (2, " ", 10.0, -7, 3.0)]
    for _ in range(2):
        frame = spark.createDataFrame(entries, T.WAREHOUSE_ENTRIES)
        assert _rows(intake.take_in_warehouse_entries(spark, frame, products, scratch)) == want
        rejected = JobTables(spark, scratch, intake.WAREHOUSE_TABLES).latest("rejected_entries")
        assert _rows(rejected) == [(4, "bad_price"), (5, "empty_name"), (6, "unknown_product"), (7, "bad_quantity")]
    later = spark.createDataFrame([*entries, (9, "delivery", 2, None, None, None, "-1")], T.WAREHOUSE_ENTRIES)
    assert _rows(intake.take_in_warehouse_entries(spark, later, products, scratch))[1][4] == 2.0


def test_question_sheet_adds_tests_and_questions_once(spark, scratch):
    questions = spark.createDataFrame([(5, 1, "Стресс", "Да?")], T.QUESTIONS)
    logs = spark.createDataFrame([(1, 1, 7, NOON)], T.TEST_LOGS)
    entries = [(1, "Сон", ""), (2, "Стресс", " "), (3, "Сон", "Спите?"), (4, "", "Нет?"), (5, "Отдых", None)]
    for _ in range(2):
        added = intake.add_question_sheet(spark, spark.createDataFrame(entries, T.QUESTION_ENTRIES), questions, logs, scratch)
        assert _rows(added) == [(2, 6, 1, "Стресс", " "), (3, 7, 8, "Сон", "Спите?")]
        assert _rows(JobTables(spark, scratch, intake.QUESTION_TABLES).latest("tests")) == [(1, "Стресс"), (8, "Сон"), (9, "Отдых")]


def test_later_requests_continue_the_log(spark, scratch):
    staff = spark.createDataFrame([(3, "Анна", None, None), (2, "Анна", None, None)], T.STAFF)
    questions = spark.createDataFrame([(1, 4, "Стресс", "Да?")], T.QUESTIONS)
    logs = spark.createDataFrame([(10, 1, 4, NOON)], T.TEST_LOGS)
    requests = [(1, "Анна", "Стресс", NOON), (2, "анна", "Стресс", NOON), (3, None, "Стресс", NOON)]
    for more in ([], [(4, "Анна", "Стресс", NOON)]):
        frame = spark.createDataFrame([*requests, *more], T.ATTEMPT_REQUESTS)
        logged = intake.log_requests(spark, frame, staff, questions, logs, scratch)
    assert _rows(logged) == [(1, 11, 2, 4, NOON), (4, 12, 2, 4, NOON)]


def test_first_valid_sheet_row_wins(spark, scratch):
    rows = [(1, "categories", ["1", None]), (2, "categories", [" 1 ", "Чай"]), (3, "categories", ["1", "Сок"]),
            (4, "receipts", ["2", "вчера", "1.0"]), (5, "receipts", ["2", "вчера", "1"]), (6, "sale_items", ["1", "1", "1"])]
    for _ in range(2):
        loaded = intake.load_shop_sheets(spark, spark.createDataFrame(rows, T.SHOP_WORKBOOK), scratch)
        assert _rows(loaded) == [("categories", 1, 2), ("receipts", 2, 5)]


def test_time_ordered_checkout_sells_what_earlier_carts_left(spark, scratch):
    later = NOON + dt.timedelta(hours=1)
    carts = [(1, 1, "add", 1, "4", later), (2, 1, "add", 1, "3", NOON), (2, 2, "add", 1, "2", NOON),
             (3, 1, "add", 1, "x", NOON)]
    for name, rows, schema in [("products", [(1, "Чай", 10.0, 1, 5.0)], T.PRODUCTS), ("receipts", [(7, NOON, 1)], T.RECEIPTS),
                               ("cart_events", carts, T.CART_EVENTS), ("sale_items", [(9, 7, 1, 1.0)], T.SALE_ITEMS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    for _ in range(2):
        sold = _rows(jobs.checkout_time_order_receipts(spark, scratch))
        assert sold == [(10, 8, 2, 1, NOON, 1, 1, 3.0), (11, 8, 2, 2, NOON, 1, 1, 2.0)]


def test_risk_rises_against_the_previous_attempt(spark):
    staff = spark.createDataFrame([(1, None, None, None)], T.STAFF)
    days = [NOON + dt.timedelta(days=d) for d in range(4)]
    scored = spark.createDataFrame([(1, 1, 1, days[0], 15), (2, 1, 1, days[1], 16), (3, 1, 1, days[2], 30), (4, 1, 1, days[3], 31),
                                    (5, 2, 1, days[0], 1), (6, 2, 1, days[1], 40)],
                                   "log_id long, emp_id long, test_id long, date_passed timestamp_ntz, total_points long")
    rose = Q.risk_escalations(scored, staff).select("id_log", "previous_points", "previous_risk", "risk")
    assert _rows(rose) == [(2, 15, "Норма", "В зоне риска"), (4, 30, "В зоне риска", "НУЖНА БЕСЕДА")]
