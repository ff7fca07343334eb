"""Academic reports over the student sheet of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import academic as A
from tallyspark.operators.loading import drop_blank_keys as _drop_blank_keys
from tallyspark.operators.loading import loaded_students, record_conflicts, rejected_rows
from tallyspark.sources.tables import read_table


def students(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaded_students(read_table(spark, base_dir, "student"))


def _dims(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "direction"), read_table(spark, base_dir, "level_of_education"),
            read_table(spark, base_dir, "types_of_training"))


def student_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.student_count(students(spark, base_dir))


def students_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.students_by_direction(students(spark, base_dir), read_table(spark, base_dir, "direction"))


def students_by_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.students_by_form(students(spark, base_dir), read_table(spark, base_dir, "types_of_training"))


def score_stats_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.score_stats_by_direction(students(spark, base_dir), read_table(spark, base_dir, "direction"))


def avg_score_by_direction_level_form(spark: SparkSession, base_dir: str) -> DataFrame:
    d, lv, f = _dims(spark, base_dir)
    return A.avg_score_by_direction_level_form(students(spark, base_dir), d, lv, f)


def scholarship_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    d, _, f = _dims(spark, base_dir)
    return A.scholarship_top_k(students(spark, base_dir), d, f)


def shared_surname_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.shared_surname_count(students(spark, base_dir))


def full_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.full_namesakes(students(spark, base_dir))


def grade_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.grade_category_counts(students(spark, base_dir))


def stipend_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.stipend_tiers(students(spark, base_dir))


def best_student_per_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.best_student_per_direction(students(spark, base_dir), read_table(spark, base_dir, "direction"))


def best_students_per_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.best_students_per_form(students(spark, base_dir), read_table(spark, base_dir, "types_of_training"))


def students_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.students_by_level(students(spark, base_dir), read_table(spark, base_dir, "level_of_education"))


def avg_score_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.avg_score_by_level(students(spark, base_dir), read_table(spark, base_dir, "level_of_education"))


def drop_blank_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student sheet rows with a filled id, as read (before any validation)."""
    return _drop_blank_keys(read_table(spark, base_dir, "student"))


def rejected_student_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student sheet rows the load does not take, with the reason (no quarantine write)."""
    return rejected_rows(read_table(spark, base_dir, "student"))


REPORTS = {
    "student_count": student_count,
    "students_by_direction": students_by_direction,
    "students_by_form": students_by_form,
    "score_stats_by_direction": score_stats_by_direction,
    "avg_score_by_direction_level_form": avg_score_by_direction_level_form,
    "scholarship_top_k": scholarship_top_k,
    "shared_surname_count": shared_surname_count,
    "full_namesakes": full_namesakes,
    "grade_category_counts": grade_category_counts,
    "stipend_tiers": stipend_tiers,
    "best_student_per_direction": best_student_per_direction,
    "best_students_per_form": best_students_per_form,
    "students_by_level": students_by_level,
    "avg_score_by_level": avg_score_by_level,
}


def students_with_missing_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    d, lv, f = _dims(spark, base_dir)
    return A.students_with_missing_lookups(students(spark, base_dir), d, lv, f)


def student_record_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_conflicts(read_table(spark, base_dir, "student"))
