"""Report rules on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark import schemas as T
from tallyspark.operators import academic as A
from tallyspark.operators import assessments as Q
from tallyspark.operators import sales as S
from tallyspark.operators.loading import loaded_students, rejected_rows


def _sheet(spark, rows):
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)], T.STUDENT_SHEET)


def _dims(spark):
    direction = spark.createDataFrame([(1, "прикладная математика"), (2, "прикладная математика"), (3, "физика")],
                                      T.DIRECTION)
    forms = spark.createDataFrame([(1, "очное"), (2, "заочное"), (4, "заочное")], T.TYPES_OF_TRAINING)
    levels = spark.createDataFrame([(0, "бакалавриат"), (1, "магистратура"), (9, "аспирантура")],
                                   T.LEVEL_OF_EDUCATION)
    return direction, forms, levels


def test_first_valid_row_wins_and_every_row_is_accounted_for(spark):
    sheet = _sheet(spark, [(1, 0, 1, 1, None, "A", None, 4.0), (1, 0, 1, 1, "S", "A", None, 3.0),
                           (1, 0, 1, 1, "S", "B", None, 5.0), (None, None, None, None, None, None, None, None),
                           (2, 0, 1, 1, "T", "C", None, None)])
    loaded = loaded_students(sheet).collect()
    assert [(r["id_student"], r["name"], r["average_score"]) for r in loaded] == [(1, "A", 3.0)]
    reasons = sorted((r["sheet_row"], r["reason"]) for r in rejected_rows(sheet).collect())
    assert reasons == [(1, "missing_required"), (3, "duplicate_key"), (4, "blank_key"), (5, "missing_required")]


def test_unmatched_lookups_count_only_in_the_total(spark):
    direction, forms, _ = _dims(spark)
    students = loaded_students(_sheet(spark, [(1, 0, None, 1, "A", "A", None, 4.0), (2, 0, 1, 1, "B", "B", None, 4.0),
                                              (3, 0, 99, 1, "C", "C", None, 4.0)]))
    assert A.student_count(students).first()[0] == 3
    assert [tuple(r) for r in A.students_by_direction(students, direction).collect()] == [("прикладная математика", 1)]


def test_equal_names_merge_for_directions_but_not_for_forms(spark):
    direction, forms, _ = _dims(spark)
    students = loaded_students(_sheet(spark, [(1, 0, 1, 2, "A", "A", None, 4.0), (2, 0, 2, 4, "B", "B", None, 4.0)]))
    assert [tuple(r) for r in A.students_by_direction(students, direction).collect()] == [("прикладная математика", 2)]
    assert sorted(tuple(r) for r in A.students_by_form(students, forms).collect()) == [(2, "заочное", 1), (4, "заочное", 1)]


def test_namesakes_count_students_and_group_null_patronymics(spark):
    students = loaded_students(_sheet(spark, [(1, 0, 1, 1, "A", "N", None, 4.0), (2, 0, 1, 1, "A", "N", None, 4.0),
                                              (3, 0, 1, 1, "A", "N", None, 4.0), (4, 0, 1, 1, "B", "N", None, 4.0),
                                              (5, 0, 1, 1, "A ", "N", None, 4.0)]))
    assert A.shared_surname_count(students).first()[0] == 3
    assert [tuple(r) for r in A.full_namesakes(students).collect()] == [("A", "N", None, 3)]


def test_grade_bands_put_scores_above_five_in_the_second_band(spark):
    scores = [5.1, 5.0, 4.0, 3.99, 3.0, 2.99]
    students = loaded_students(_sheet(spark, [(i, 0, 1, 1, "S", "N", None, s) for i, s in enumerate(scores)]))
    tiers = {r["average_score"]: r["stip"] for r in A.stipend_tiers(students).collect()}
    assert [tiers[s] for s in scores] == ["Обычная стипендия", "Повышенная стипендия", "Обычная стипендия",
                                          "Только социальная стипендия", "Только социальная стипендия", "Нет стипендии"]
    counts = [tuple(r) for r in A.grade_category_counts(students).collect()]
    assert counts == [("Отличник", 1), ("Хорошист", 2), ("Троечник", 2), ("Двоечник", 1)]


def test_best_student_keeps_one_per_name_and_best_per_form_keeps_ties(spark):
    direction, forms, _ = _dims(spark)
    students = loaded_students(_sheet(spark, [(7, 0, 1, 1, "A", "A", None, 5.0), (3, 0, 2, 1, "B", "B", None, 5.0),
                                              (4, 0, 3, 1, "C", "C", None, 2.0)]))
    best = [tuple(r) for r in A.best_student_per_direction(students, direction).collect()]
    assert best == [("прикладная математика", 3, "B", "B", 5.0), ("физика", 4, "C", "C", 2.0)]
    per_form = sorted(r["id_student"] for r in A.best_students_per_form(students, forms).collect())
    assert per_form == [3, 7]


def test_means_round_half_away_from_zero_exactly(spark):
    _, _, levels = _dims(spark)
    students = loaded_students(_sheet(spark, [(1, 0, 1, 1, "A", "A", None, 3.45), (2, 0, 1, 1, "B", "B", None, 3.5),
                                              (3, 1, 1, 1, "C", "C", None, 2.675)]))
    means = {r["id_level"]: r["avg_score"] for r in A.avg_score_by_level(students, levels).collect()}
    assert means == {0: 3.48, 1: 2.68}


def test_scholarship_takes_top_k_by_score_then_id(spark):
    direction, forms, _ = _dims(spark)
    rows = [(i, 0, 1 + i % 2, 1, f"S{i}", "N", None, 4.0 + (i % 3) / 10) for i in range(1, 12)]
    students = loaded_students(_sheet(spark, rows))
    top = [(r["place"], r["id_student"]) for r in A.scholarship_top_k(students, direction, forms).collect()]
    assert top == [(1, 2), (2, 5), (3, 8), (4, 11), (5, 1)]


def test_a_day_without_receipts_has_no_rows_and_zero_revenue(spark):
    receipts = spark.createDataFrame([(1, dt.datetime(2025, 3, 14, 23, 59, 59), 3)], T.RECEIPTS)
    products = spark.createDataFrame([(1, "Пакет", 5.0, 1, 10.0), (2, "Пакет", 7.0, 1, 10.0)], T.PRODUCTS)
    items = spark.createDataFrame([(1, 1, 1, 2.0), (1, 1, 1, 2.0), (2, 1, 2, -1.0), (3, 9, 1, 1.0), (4, 1, 5, 1.0)],
                                  T.SALE_ITEMS)
    day = S.sale_lines(items, S.receipts_on(receipts, "2025-03-14"), products)
    assert [tuple(r) for r in S.daily_revenue_by_product(day).collect()] == [("Пакет", 1.0, 3.0)]
    assert S.daily_revenue_total(day).first()[0] == 3.0
    empty = S.sale_lines(items, S.receipts_on(receipts, "2025-01-01"), products)
    assert empty.count() == 0 and S.daily_revenue_total(empty).first()[0] == 0.0


def _attempts(spark, answers, n_questions=3, test_id=1):
    questions = spark.createDataFrame([(i, test_id, "Тест", f"q{i}") for i in range(1, n_questions + 1)], T.QUESTIONS)
    logs = spark.createDataFrame([(10, 1, test_id, dt.datetime(2025, 6, 1))], T.TEST_LOGS)
    ans = spark.createDataFrame(answers, T.ANSWERS)
    return Q.attempt_progress(logs, ans, questions)


def test_two_answers_of_three_are_66_percent_and_unscored(spark):
    t = dt.datetime(2025, 6, 1, 10, 0, 0)
    prog = _attempts(spark, [(10, 1, 5, t), (10, 2, 4, t), (10, 7, 5, t)]).first()
    assert (prog["answered"], prog["percent"], prog["complete"]) == (2, 66, False)


def test_the_earliest_click_counts(spark):
    t = dt.datetime(2025, 6, 1, 10, 0, 0)
    later = t + dt.timedelta(seconds=5)
    prog = _attempts(spark, [(10, 1, 5, later), (10, 1, 1, t), (10, 2, 4, t), (10, 2, 2, t), (10, 3, 3, t),
                             (10, 3, 3, t)]).first()
    assert prog["complete"] and prog["total_points"] == 1 + 2 + 3


def test_advice_bands_are_inclusive_and_leave_scores_above_100_without_advice(spark):
    scores = spark.createDataFrame([(i, p) for i, p in enumerate([15, 16, 30, 31, 100, 101])],
                                   "log_id long, total_points long")
    advice = {r["total_points"]: r["advice_text"] for r in Q.advice_for_scores(scores, Q.advice_bands(spark)).collect()}
    assert advice == {15: "Все в порядке.", 16: "Рекомендуем отдых.", 30: "Рекомендуем отдых.",
                      31: "Высокий уровень стресса!", 100: "Высокий уровень стресса!", 101: None}


def test_histogram_keeps_empty_bins_and_widens_a_single_value(spark):
    def hist(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_id long, total_points long")
        return [(r["bin"], r["count"]) for r in Q.score_histogram(df).collect()]

    assert hist([0, 2, 10]) == [(0, 1), (1, 1), (2, 0), (3, 0), (4, 1)]
    assert hist([7, 7]) == [(0, 0), (1, 0), (2, 2), (3, 0), (4, 0)]
    assert hist([]) == []


def test_department_mean_of_30_5_is_red_while_a_person_at_30_is_at_risk(spark):
    results = spark.createDataFrame([(1, "A", "Склад", 30), (2, "B", "Склад", 31)],
                                    "id_log long, full_name string, department string, total_points long")
    row = Q.department_stress(results).first()
    assert (row["avg_score"], row["colour"]) == (30.5, "red")
    risks = {r["total_points"]: r["colour"] for r in Q.classify_risk(results).collect()}
    assert risks == {30: "yellow", 31: "red"}


def test_wide_bands_use_the_range_join_with_the_same_answers(spark):
    scores = spark.createDataFrame([(1, 5), (2, 500_000), (3, -1)], "log_id long, total_points long")
    bands = spark.createDataFrame([(2, 0, 1_000_000, "широкая"), (1, 0, 10, "узкая")],
                                  "id_rec long, min_score long, max_score long, advice_text string")
    got = {r["log_id"]: r["advice_text"] for r in Q.advice_for_scores(scores, bands).collect()}
    assert got == {1: "узкая", 2: "широкая", 3: None}


def test_day_filter_does_not_depend_on_the_session_time_zone(spark):
    receipts = spark.createDataFrame([(1, dt.datetime(2025, 3, 14, 0, 0, 0), 1), (2, dt.datetime(2025, 3, 14, 23, 59, 59), 1),
                                      (3, dt.datetime(2025, 3, 15, 0, 0, 0), 1), (4, dt.datetime(2025, 3, 13, 23, 59, 59), 1)],
                                     T.RECEIPTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "Asia/Vladivostok", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(r[0] for r in S.receipts_on(receipts, "2025-03-14").select("id_check").collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
