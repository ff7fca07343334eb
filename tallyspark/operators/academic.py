"""Academic reports over the loaded student table and its three lookups.

``students`` is the loaded table (see :func:`tallyspark.operators.loading.loaded_students`).
Lookups (fields of study, levels, study forms) are small dimension tables read straight
from their files; the planner broadcasts them by their file size (and would fall back to
a sort-merge join for a large one), so the reports aggregate the student table without
shuffling it again for a join. Names are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.bands import grade_category, stipend_tier
from tallyspark.functions.numbers import exact_sum, half_up_mean_2dp

# Default scholarship order: applied mathematics, full-time study, five places.
SCHOLARSHIP_DIRECTION = "прикладная математика"
SCHOLARSHIP_FORM = "очное"


def _mean_2dp(col: str = "average_score"):
    return exact_sum(F.col(col)).alias("_sum"), F.count(col).alias("_n")


def _finish_mean(df: DataFrame, name: str = "avg_score") -> DataFrame:
    return df.withColumn(name, half_up_mean_2dp(F.col("_sum"), F.col("_n"))).drop("_sum", "_n")


def student_count(students: DataFrame) -> DataFrame:
    """All loaded students, whatever their lookup ids."""
    return students.agg(F.count(F.lit(1)).alias("count_students"))


def students_by_direction(students: DataFrame, direction: DataFrame) -> DataFrame:
    """Headcount per field-of-study name; ids sharing a name merge."""
    return (students.join(direction, "id_direction")
            .groupBy("name_direction").agg(F.count(F.lit(1)).alias("count_students"))
            .orderBy(F.desc("count_students"), "name_direction"))


def students_by_form(students: DataFrame, forms: DataFrame) -> DataFrame:
    """Headcount per study-form id, shown with its name; equal names stay separate."""
    return (students.join(forms, "id_type")
            .groupBy("id_type", "name_type").agg(F.count(F.lit(1)).alias("count_students"))
            .orderBy("id_type"))


def score_stats_by_direction(students: DataFrame, direction: DataFrame) -> DataFrame:
    """Highest, lowest and mean (half-up, two places) score per field-of-study name."""
    agg = (students.join(direction, "id_direction").groupBy("name_direction")
           .agg(F.max("average_score").alias("max_score"), F.min("average_score").alias("min_score"),
                *_mean_2dp()))
    return _finish_mean(agg).orderBy("name_direction")


def avg_score_by_direction_level_form(students: DataFrame, direction: DataFrame, levels: DataFrame,
                                      forms: DataFrame) -> DataFrame:
    """Mean score per observed (field, level, form) name triple; no subtotals."""
    joined = (students.join(direction, "id_direction")
              .join(levels, "id_level")
              .join(forms, "id_type"))
    agg = joined.groupBy("name_direction", "name_level", "name_type").agg(*_mean_2dp())
    return _finish_mean(agg).orderBy("name_direction", "name_level", "name_type")


def scholarship_top_k(students: DataFrame, direction: DataFrame, forms: DataFrame,
                      direction_name: str = SCHOLARSHIP_DIRECTION, form_name: str = SCHOLARSHIP_FORM,
                      k: int = 5) -> DataFrame:
    """The best ``k`` students of one field and form by score, then id, numbered from 1."""
    dirs = direction.filter(F.col("name_direction") == direction_name)
    frms = forms.filter(F.col("name_type") == form_name)
    top = (students.join(dirs, "id_direction").join(frms, "id_type")
           .orderBy(F.desc("average_score"), F.asc("id_student")).limit(k))
    # The window runs over at most k rows left by the limit.
    place = F.row_number().over(Window.orderBy(F.desc("average_score"), F.asc("id_student")))
    return top.select(place.cast("int").alias("place"), "id_student", "surname", "name", "patronymic",
                      "average_score", "name_direction", "name_type").orderBy("place")


def shared_surname_count(students: DataFrame) -> DataFrame:
    """Students (not surnames) whose exact surname is held by at least two students."""
    per_name = students.groupBy("surname").agg(F.count(F.lit(1)).alias("n"))
    return per_name.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                        .cast("bigint").alias("students_with_duplicates"))


def full_namesakes(students: DataFrame) -> DataFrame:
    """Every (surname, name, patronymic) held by two or more students; null patronymics group."""
    return (students.groupBy("surname", "name", "patronymic").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1)
            .orderBy(F.desc("count"), "surname", "name", "patronymic"))


def grade_category_counts(students: DataFrame) -> DataFrame:
    """Students per grade category, ordered by each category's lowest score, descending."""
    return (students.groupBy(grade_category(F.col("average_score")).alias("category"))
            .agg(F.count(F.lit(1)).alias("count_students"), F.min("average_score").alias("_low"))
            .orderBy(F.desc("_low")).drop("_low"))


def stipend_tiers(students: DataFrame) -> DataFrame:
    """Stipend tier of every loaded student."""
    return students.select("id_student", "name", "surname", "average_score",
                           stipend_tier(F.col("average_score")).alias("stip"))


def best_student_per_direction(students: DataFrame, direction: DataFrame) -> DataFrame:
    """Per field-of-study name, the student with the top score; ties go to the lowest id."""
    best = F.min(F.struct((-F.col("average_score")).alias("_neg"), F.col("id_student"),
                          F.col("surname"), F.col("name"), F.col("average_score"))).alias("_b")
    return (students.join(direction, "id_direction").groupBy("name_direction").agg(best)
            .select("name_direction", "_b.id_student", "_b.surname", "_b.name", "_b.average_score")
            .orderBy("name_direction"))


def best_students_per_form(students: DataFrame, forms: DataFrame) -> DataFrame:
    """Per study-form id, every student holding that form's top score (ties kept).

    The per-form maximum is a tiny aggregate joined back by broadcast, instead of a rank
    window that would funnel each form (a handful of keys) into a single task.
    """
    matched = students.join(forms, "id_type")
    top = matched.groupBy("id_type").agg(F.max("average_score").alias("average_score"))
    # One row per matched study form: bounded by the study-form table.
    return (matched.join(F.broadcast(top), ["id_type", "average_score"])
            .select("id_type", "name_type", "id_student", "surname", "name", "average_score")
            .orderBy("name_type", "id_type", "id_student"))


def students_by_level(students: DataFrame, levels: DataFrame) -> DataFrame:
    """Headcount per education level id with its name, largest first."""
    counts = students.groupBy("id_level").agg(F.count(F.lit(1)).alias("count_students"))
    return (counts.join(levels, "id_level")
            .select("id_level", "name_level", "count_students")
            .orderBy(F.desc("count_students"), "id_level"))


def avg_score_by_level(students: DataFrame, levels: DataFrame) -> DataFrame:
    """Mean score (half-up, two places) per education level id, ordered by that mean."""
    means = _finish_mean(students.groupBy("id_level").agg(*_mean_2dp()))
    return (means.join(levels, "id_level")
            .select("id_level", "name_level", "avg_score")
            .orderBy(F.desc("avg_score"), "id_level"))


def students_with_missing_lookups(students: DataFrame, direction: DataFrame, levels: DataFrame,
                                  forms: DataFrame) -> DataFrame:
    """Loaded students whose field, level or form id is null or names no lookup row.

    Flags say which lookups are missing; these students are absent from the joined reports.
    """
    d = direction.select("id_direction", F.lit(True).alias("_d"))
    lv = levels.select("id_level", F.lit(True).alias("_l"))
    f = forms.select("id_type", F.lit(True).alias("_f"))
    joined = (students.join(d, "id_direction", "left").join(lv, "id_level", "left")
              .join(f, "id_type", "left"))
    return (joined.select("id_student", "surname", "name", "id_direction", "id_level", "id_type",
                          F.col("_d").isNull().alias("missing_direction"), F.col("_l").isNull().alias("missing_level"),
                          F.col("_f").isNull().alias("missing_form"))
            .filter("missing_direction OR missing_level OR missing_form"))
