"""Declared schemas of the stored tables.

Reading with a declared schema skips footer inference and fails fast on drift.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Academic records
STUDENT_SHEET = _schema(
    ("id_student", LongType()), ("id_level", LongType()), ("id_direction", LongType()),
    ("id_type", LongType()), ("surname", StringType()), ("name", StringType()),
    ("patronymic", StringType()), ("average_score", DoubleType()), ("sheet_row", LongType()),
)
STUDENT = StructType([f for f in STUDENT_SHEET.fields if f.name != "sheet_row"])
REJECTED_STUDENTS = _schema(("sheet_row", LongType()), ("id_student", LongType()), ("reason", StringType()),
                            ("source_file", StringType()))
DIRECTION = _schema(("id_direction", LongType()), ("name_direction", StringType()))
LEVEL_OF_EDUCATION = _schema(("id_level", LongType()), ("name_level", StringType()))
TYPES_OF_TRAINING = _schema(("id_type", LongType()), ("name_type", StringType()))

# Retail
PRODUCTS = _schema(
    ("id_product", LongType()), ("name_product", StringType()), ("price", DoubleType()),
    ("id_category", LongType()), ("stock", DoubleType()),
)
RECEIPTS = _schema(("id_check", LongType()), ("created_at", TimestampNTZType()), ("id_cashier", LongType()))
SALE_ITEMS = _schema(
    ("id_sale", LongType()), ("id_check", LongType()), ("id_product", LongType()), ("quantity", DoubleType()),
)
CHECKED_OUT_LINES = StructType([*SALE_ITEMS.fields, StructField("cart_id", LongType()), StructField("line_no", LongType()),
                                *RECEIPTS.fields[1:], StructField("day", DateType())])
ORPHAN_SALE_LINES = StructType([*SALE_ITEMS.fields[:3], StructField("reason", StringType())])
LAST_IDS = _schema(("id_check", LongType()), ("id_sale", LongType()))
# What is sold of each product since the stock was taken, as decimal text.
SOLD = _schema(("id_product", LongType()), ("sold", StringType()))
CART_EVENTS = _schema(
    ("cart_id", LongType()), ("line_no", LongType()), ("action", StringType()),
    ("id_product", LongType()), ("quantity", StringType()), ("ts", TimestampNTZType()),
)
CHECKED_OUT_CARTS = _schema(
    ("cart_id", LongType()), ("id_check", LongType()), ("created_at", TimestampNTZType()),
    ("id_cashier", LongType()), ("n_lines", LongType()), ("total", DoubleType()),
)
CART_LINE_STATUS = _schema(
    ("cart_id", LongType()), ("line_no", LongType()), ("id_product", LongType()),
    ("quantity", DoubleType()), ("status", StringType()),
)

# Staff questionnaires
STAFF = _schema(
    ("id_emp", LongType()), ("full_name", StringType()), ("position", StringType()), ("department", StringType()),
)
QUESTIONS = _schema(
    ("id_quest", LongType()), ("test_id", LongType()), ("test_name", StringType()), ("quest_text", StringType()),
)
TEST_LOGS = _schema(
    ("id_log", LongType()), ("emp_id", LongType()), ("test_id", LongType()), ("date_passed", TimestampNTZType()),
)
ANSWERS = _schema(("log_id", LongType()), ("position", LongType()), ("value", LongType()), ("ts", TimestampNTZType()))
DEPARTMENTS = _schema(("id_dept", LongType()), ("title", StringType()))
EMPLOYEES = _schema(
    ("id_emp", LongType()), ("full_name", StringType()), ("position", StringType()), ("dept_id", LongType()),
)
MENTAL_SCORES = _schema(
    ("id_score", LongType()), ("log_id", LongType()), ("total_points", LongType()), ("status", StringType()),
)
ATTEMPT_PROGRESS = _schema(
    ("log_id", LongType()), ("answered", LongType()), ("n_questions", LongType()),
    ("percent", IntegerType()), ("complete", BooleanType()),
)
RECOMMENDATIONS = _schema(
    ("id_rec", LongType()), ("min_score", LongType()), ("max_score", LongType()), ("advice_text", StringType()),
)


# Typed-in entries that jobs take in
ATTEMPT_REQUESTS = _schema(("row_no", LongType()), ("full_name", StringType()), ("test_name", StringType()),
                           ("ts", TimestampNTZType()))
LOGGED_REQUESTS = StructType([ATTEMPT_REQUESTS["row_no"], *TEST_LOGS.fields])
QUESTION_ENTRIES = _schema(("row_no", LongType()), ("test_name", StringType()), ("quest_text", StringType()))
TESTS = _schema(("test_id", LongType()), ("test_name", StringType()))
NEW_QUESTIONS = StructType([QUESTION_ENTRIES["row_no"], *QUESTIONS.fields])
WAREHOUSE_ENTRIES = _schema(
    ("row_no", LongType()), ("action", StringType()), ("id_product", LongType()), ("name_product", StringType()),
    ("price", StringType()), ("id_category", StringType()), ("quantity", StringType()),
)
NEW_PRODUCTS = StructType([WAREHOUSE_ENTRIES["row_no"], *PRODUCTS.fields])
REJECTED_ENTRIES = _schema(("row_no", LongType()), ("reason", StringType()))
DELIVERIES = _schema(("row_no", LongType()), ("id_product", LongType()), ("quantity", DoubleType()))
SHOP_WORKBOOK = StructType([StructField("row_no", LongType()), StructField("sheet", StringType()),
                            StructField("cells", ArrayType(StringType()))])
_ROW = ("row_no", LongType())
# The sheets of a shop's workbook: the typed cells by position, the key first, then the row they came from.
SHOP_SHEETS = {
    "categories": _schema(("id_category", LongType()), ("name_category", StringType()), _ROW),
    "jobs_titles": _schema(("id_job_title", LongType()), ("name_job_title", StringType()), _ROW),
    "employees": _schema(("id_employee", LongType()), ("name", StringType()), ("surname", StringType()),
                         ("id_job_title", LongType()), _ROW),
    "products": _schema(("id_product", LongType()), ("name_product", StringType()), ("price", DoubleType()),
                        ("id_category", LongType()), ("stock", DoubleType()), _ROW),
    "receipts": _schema(("id_check", LongType()), ("created_at", StringType()), ("id_cashier", LongType()), _ROW),
    "sale_items": StructType([*SALE_ITEMS.fields, StructField(*_ROW)]),
}
# Written reports: text files, and the tables behind the printed assessment report.
REPORT_FILES = _schema(("report", StringType()), ("path", StringType()))
REPORT_TABLES = {
    "named_scores": _schema(("id_log", LongType()), ("full_name", StringType()), ("total_points", LongType())),
    "score_histogram": _schema(("bin", IntegerType()), ("low", DoubleType()), ("high", DoubleType()), ("count", LongType())),
    "department_stress": _schema(("title", StringType()), ("avg_score", DoubleType()), ("colour", StringType())),
}

# Finished runs of jobs and the tables that each wrote.
RUNS = _schema(("run", StringType()), ("number", LongType()), ("tables", ArrayType(StringType())))

TABLES = {
    "attempt_requests": ATTEMPT_REQUESTS,
    "question_entries": QUESTION_ENTRIES,
    "warehouse_entries": WAREHOUSE_ENTRIES,
    "shop_workbook": SHOP_WORKBOOK,
    "student": STUDENT_SHEET,
    "direction": DIRECTION,
    "level_of_education": LEVEL_OF_EDUCATION,
    "types_of_training": TYPES_OF_TRAINING,
    "products": PRODUCTS,
    "receipts": RECEIPTS,
    "sale_items": SALE_ITEMS,
    "cart_events": CART_EVENTS,
    "staff": STAFF,
    "questions": QUESTIONS,
    "test_logs": TEST_LOGS,
    "answers": ANSWERS,
}

__all__ = ["TABLES", "DateType"] + [n for n in dir() if n.isupper()]
