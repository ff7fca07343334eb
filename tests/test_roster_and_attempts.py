"""Dimensions, test names, attempt requests and role views on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from tallyspark import schemas as T
from tallyspark.operators import assessments as Q
from tallyspark.operators.loading import get_or_create_dimension


def test_dimension_keeps_stored_ids_and_numbers_new_names_by_first_appearance(spark):
    dim = spark.createDataFrame([(1, "Склад")], "id_dept long, title string")
    rows = spark.createDataFrame([(5, "Бухгалтерия"), (2, "Склад"), (3, "Склад "), (4, None), (1, "Бухгалтерия")],
                                 "id_emp long, department string")
    grown, keyed = get_or_create_dimension(dim, rows, "department", "id_dept", "title", "id_emp", 2)
    assert sorted(tuple(r) for r in grown.collect()) == [(1, "Склад"), (2, "Бухгалтерия"), (3, "Склад ")]
    assert sorted((r["id_emp"], r["id_dept"]) for r in keyed.collect()) == [(1, 2), (2, 1), (3, 3), (4, None), (5, 2)]


def test_add_tests_skips_blank_and_known_names(spark):
    tests = spark.createDataFrame([(1, "Стресс")], "id_test long, test_name string")
    names = spark.createDataFrame([(1, "Стресс"), (2, "  "), (3, "Выгорание"), (4, "Выгорание")],
                                  "row_no long, test_name string")
    assert sorted(tuple(r) for r in Q.add_tests(tests, names, 2).collect()) == [(1, "Стресс"), (2, "Выгорание")]


def test_requests_resolve_to_the_first_namesake_and_open_only_tests_with_questions(spark):
    staff = spark.createDataFrame([(4, "Иванов И.", "кассир", "Склад"), (2, "Иванов И.", "водитель", "Склад"),
                                   (3, "Петров П.", None, None)], T.STAFF)
    questions = spark.createDataFrame([(1, 1, "Стресс", "q1"), (2, 1, "Стресс", "q2")], T.QUESTIONS)
    ts = dt.datetime(2025, 7, 1, 9, 0, 0)
    # Sign-in requests made up for the test.
    requests = spark.createDataFrame([(1, "Иванов И.", "Стресс", ts), (2, "Никто", "Стресс", ts),
                                      (3, "Петров П.", "Без вопросов", ts), (4, "Петров П.", "Стресс", ts)],
                                     "row_no long, full_name string, test_name string, ts timestamp_ntz")
    resolved = Q.resolve_attempts(requests, staff, questions)
    got = sorted((r["row_no"], r["emp_id"], r["test_id"]) for r in resolved.collect())
    assert got == [(1, 2, 1), (2, None, 1), (3, 3, None), (4, 3, 1)]
    logs = sorted(tuple(r) for r in Q.log_attempts(resolved, questions, 10).collect())
    assert logs == [(1, 10, 2, 1, ts), (4, 11, 3, 1, ts)]


def test_role_views_are_projections(spark):
    results = spark.createDataFrame([(1, "Анна", "Склад", "кладовщик", "Стресс", 12, dt.datetime(2025, 7, 1))],
                                    "id_log long, full_name string, department string, position string, "
                                    "test_name string, total_points long, date_passed timestamp_ntz")
    assert Q.results_for_role(results, "psychologist").columns == list(Q.ROLE_COLUMNS["psychologist"])
    assert Q.results_for_role(results, "manager").columns == ["id_log", "full_name", "test_name", "date_passed"]
