"""Workbook folders read back as typed rows with their load order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tallyspark import schemas as T
from tallyspark.operators.loading import loaded_students
from tallyspark.plans.jobs import ACADEMIC_TABLES, REJECTED_STUDENTS, load_academic_workbooks
from tallyspark.plans.tables import JobTables
from tallyspark.sources.workbook import ROSTER_FALLBACKS, read_sheet_by_header, read_sheet_positional
from xlsx_writer import write_workbook

STUDENT_COLUMNS = StructType([f for f in T.STUDENT_SHEET.fields if f.name != "sheet_row"])


def test_positional_sheet_round_trip_with_odd_cells(spark, scratch):
    header = ["id", "level", "direction", "type", "surname", "name", "patronymic", "score"]
    write_workbook(os.path.join(scratch, "a.xlsx"), {
        "student": [header, [1, 0, 3, 1, "Иванов", "Иван", None, 4.5],
                    [None, None, None, None, None, None, None, None],
                    [2, 1, 99, 2, "Петров ", "ПЁТР", "Петрович", "5"],
                    [1, 0, 3, 1, "Иванов", "Иван", "Иванович", 3.0],
                    [3, "x", 3, 1, "Сидоров", None, None, "abc"]],
        "direction": [["id", "name"], [3, "прикладная математика"]],
    })
    write_workbook(os.path.join(scratch, "b.xlsx"), {"student": [header, [4, 2, 3, 1, "Орлов", "Олег", None, 2.0]]})
    rows = read_sheet_positional(spark, scratch, "student", STUDENT_COLUMNS)
    got = sorted(((os.path.basename(r["source_file"]), r["sheet_row"], r["id_student"], r["id_level"], r["surname"],
                   r["patronymic"], r["average_score"]) for r in rows.collect()), key=repr)
    assert got == sorted([
        ("a.xlsx", 2, 1, 0, "Иванов", None, 4.5),
        ("a.xlsx", 3, None, None, None, None, None),
        ("a.xlsx", 4, 2, 1, "Петров ", "Петрович", 5.0),
        ("a.xlsx", 5, 1, 0, "Иванов", "Иванович", 3.0),
        ("a.xlsx", 6, 3, None, "Сидоров", None, None),
        ("b.xlsx", 2, 4, 2, "Орлов", None, 2.0),
    ], key=repr)
    loaded = loaded_students(rows)
    assert sorted(r["id_student"] for r in loaded.collect()) == [1, 2, 4]


def test_folder_of_workbooks_loads_once_and_names_what_it_rejects(spark, scratch):
    header = ["id", "level", "direction", "type", "surname", "name", "patronymic", "score"]
    lookups = {name: [["id", "name"], [1, name]] for name in ACADEMIC_TABLES if name != "student"}
    books, store = os.path.join(scratch, "books"), os.path.join(scratch, "store")
    os.mkdir(books)
    write_workbook(os.path.join(books, "b.xlsx"), {"student": [
        header, [1, 1, 1, 1, "Later", "Ann", None, 3.0], [2, 1, 1, 1, "Lee", "Bo", None, 4.0]]} | lookups)
    write_workbook(os.path.join(books, "a.xlsx"), {"student": [
        header, [3, 1, 1, 1, None, "Cy", None, 3.0], [1, 1, 1, 1, "First", "Ann", None, 5.0]]} | lookups)
    for _ in range(2):
        loaded = load_academic_workbooks(spark, books, store).collect()
        assert sorted((r["id_student"], r["surname"]) for r in loaded) == [(1, "First"), (2, "Lee")]
    rejects = JobTables(spark, store, REJECTED_STUDENTS).read("student_rejects").collect()
    assert sorted((os.path.basename(r["source_file"]), r["sheet_row"], r["id_student"], r["reason"]) for r in rejects) == [
        ("a.xlsx", 2, 3, "missing_required"), ("b.xlsx", 2, 1, "duplicate_key")]


def test_roster_by_header_uses_position_when_name_column_is_missing(spark, scratch):
    schema = StructType([StructField("full_name", StringType()), StructField("position", StringType()),
                         StructField("department", StringType())])
    write_workbook(os.path.join(scratch, "with_names.xlsx"), {
        "Employees": [["department", "full_name", "position"], ["Склад", "Анна", "кладовщик"], ["Склад ", None, "водитель"]]})
    write_workbook(os.path.join(scratch, "no_names.xlsx"), {
        "Employees": [["position", "department"], ["бухгалтер", "Бухгалтерия"]]})
    rows = read_sheet_by_header(spark, scratch, "Employees", schema, ROSTER_FALLBACKS)
    got = sorted(((r["full_name"], r["position"], r["department"]) for r in rows.collect()), key=repr)
    assert got == sorted([("Анна", "кладовщик", "Склад"), (None, "водитель", "Склад "),
                          ("бухгалтер", "бухгалтер", "Бухгалтерия")], key=repr)


def test_date_serials_become_timestamps(spark, scratch):
    schema = StructType([StructField("id", LongType()), StructField("at", TimestampNTZType()),
                         StructField("v", DoubleType())])
    write_workbook(os.path.join(scratch, "t.xlsx"), {"s": [["id", "at", "v"], [1, 45730.5, 1.5], [2, "2025-03-14 10:00:00", "n/a"]]})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "Europe/Moscow"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = sorted((r["id"], r["at"], r["v"]) for r in read_sheet_positional(spark, scratch, "s", schema).collect())
            assert got == [(1, dt.datetime(2025, 3, 14, 12, 0), 1.5), (2, dt.datetime(2025, 3, 14, 10, 0), None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
