"""Text and dataset exports: the daily sales report, the academic report book and the
data behind the printed assessment report."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbers import format_2dp
from tallyspark.operators import assessments as Q
from tallyspark.operators import sales as S
from tallyspark.plans import academic
from tallyspark.plans import assessments as PA
from tallyspark.plans.retail import REPORT_DAY, lines
from tallyspark.plans.tables import JobTables
from tallyspark.schemas import REPORT_FILES, REPORT_TABLES
from tallyspark.session import job_dir, materialize
from tallyspark.sources.tables import read_table


def write_text(lines_df: DataFrame, order: list[str], path: str) -> None:
    """Write a ``text`` column as a text report in ``order``.

    The lines are range-partitioned and sorted, so the part files, read in name order,
    are the report in order; no task holds a whole report (the stipend section alone
    has a line per student).
    """
    lines_df.orderBy(*order).select("text").write.mode("errorifexists").text(path)


def _list_report(spark: SparkSession, out: str, report: str, path: str) -> None:
    """Add a finished text report to the table ``reports`` of its folder."""
    tables = JobTables(spark, out, {"reports": REPORT_FILES})
    tables.finish({"reports": spark.createDataFrame([(report, path)], REPORT_FILES)})


def _cell(col: Column, width: int, left: bool = False) -> Column:
    text = F.coalesce(col.cast("string"), F.lit(""))
    return F.format_string(f"%{'-' if left else ''}{width}s", text)


# Daily sales report ------------------------------------------------------------------------

def daily_sales_text(rows: DataFrame, day: dt.date | str) -> DataFrame:
    """Report lines: a header with the day, one line per product name, then the total."""
    day = str(day)
    head = rows.sparkSession.createDataFrame([(0, 0.0, "", f"Отчет о продажах за {day}")],
                                             "part int, k double, name string, text string")
    body = rows.select(F.lit(1).alias("part"), (-F.col("total_sum")).alias("k"), F.col("name_product").alias("name"),
                       F.concat(_cell(F.col("name_product"), 40, left=True), F.lit(" "),
                                _cell(format_2dp(F.col("total_qty")), 12), F.lit(" "),
                                _cell(format_2dp(F.col("total_sum")), 14)).alias("text"))
    total = rows.agg(F.coalesce(F.sum("total_sum"), F.lit(0.0)).alias("t")).select(
        F.lit(2).alias("part"), F.lit(0.0).alias("k"), F.lit("").alias("name"),
        F.concat(F.lit("Итого: "), format_2dp(F.col("t"))).alias("text"))
    return head.unionByName(body).unionByName(total)


def daily_sales_report(spark: SparkSession, base_dir: str, day: dt.date | str = REPORT_DAY,
                       out_dir: str | None = None, shop: str | None = None) -> DataFrame:
    """Per product name lines of one day with the day's total; writes the text report.

    With ``shop``, the sales that checkouts added there count too. An empty day writes only the header and a 0.00 total.
    """
    rows = materialize(S.daily_sales_report(lines(spark, base_dir, day, shop)))
    out = out_dir or job_dir(spark, "daily_sales_report", base_dir)
    path = f"{out}/text-{day}-{uuid.uuid4().hex[:8]}"
    write_text(daily_sales_text(rows, day), ["part", "k", "name"], path)
    _list_report(spark, out, f"daily sales {day}", path)
    return rows


# Academic report book ----------------------------------------------------------------------

SECTION_TITLES = {
    "student_count": "Количество студентов",
    "students_by_direction": "Студенты по направлениям",
    "students_by_form": "Студенты по формам обучения",
    "score_stats_by_direction": "Баллы по направлениям",
    "avg_score_by_direction_level_form": "Средний балл по направлению, уровню и форме",
    "scholarship_top_k": "Кандидаты на повышенную стипендию",
    "shared_surname_count": "Студенты с повторяющейся фамилией",
    "full_namesakes": "Полные тезки",
    "grade_category_counts": "Категории успеваемости",
    "stipend_tiers": "Стипендии",
    "best_student_per_direction": "Лучший студент направления",
    "best_students_per_form": "Лучшие студенты по формам обучения",
    "students_by_level": "Студенты по уровням образования",
    "avg_score_by_level": "Средний балл по уровням образования",
}


SEPARATOR = " | "


def report_lines(df: DataFrame, section: int, title: str, width: int = 24) -> DataFrame:
    """Fixed-width text lines of one report: title, column header, one line per row.

    Columns are parted by ``SEPARATOR``, which also ends a value longer than its column.
    Doubles print with two decimals; nulls print as empty cells.
    """
    cells = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "double":
            col = format_2dp(col)
        cells.append(_cell(col, width, left=True))
    body = df.select(F.lit(section).alias("section"), F.monotonically_increasing_id().alias("_k"),
                     F.concat_ws(SEPARATOR, *cells).alias("text"))
    spark = df.sparkSession
    header = SEPARATOR.join(f"{name:<{width}}" for name in df.columns)
    top = spark.range(2).select(F.lit(section).alias("section"), (F.col("id") - 2).alias("_k"),
                                F.when(F.col("id") == 0, F.lit(title)).otherwise(F.lit(header)).alias("text"))
    return top.unionByName(body.select(F.col("section").cast("int"), "_k", "text"))


def academic_report_book(students: DataFrame, direction: DataFrame, levels: DataFrame,
                         forms: DataFrame) -> DataFrame:
    """All fourteen academic reports as fixed-width lines: ``section, line_key, text``."""
    from tallyspark.operators import academic as A

    reports = {
        "student_count": A.student_count(students),
        "students_by_direction": A.students_by_direction(students, direction),
        "students_by_form": A.students_by_form(students, forms),
        "score_stats_by_direction": A.score_stats_by_direction(students, direction),
        "avg_score_by_direction_level_form": A.avg_score_by_direction_level_form(students, direction, levels, forms),
        "scholarship_top_k": A.scholarship_top_k(students, direction, forms),
        "shared_surname_count": A.shared_surname_count(students),
        "full_namesakes": A.full_namesakes(students),
        "grade_category_counts": A.grade_category_counts(students),
        "stipend_tiers": A.stipend_tiers(students),
        "best_student_per_direction": A.best_student_per_direction(students, direction),
        "best_students_per_form": A.best_students_per_form(students, forms),
        "students_by_level": A.students_by_level(students, levels),
        "avg_score_by_level": A.avg_score_by_level(students, levels),
    }
    parts = None
    for i, (name, df) in enumerate(reports.items()):
        part = report_lines(df, i, SECTION_TITLES[name])
        parts = part if parts is None else parts.unionByName(part)
    return parts.withColumnRenamed("_k", "line_key")


def academic_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the fourteen academic reports and write them as one fixed-width text report."""
    # The loaded table feeds fourteen reports: materialise it once in the shared folder.
    students = materialize(academic.students(spark, base_dir))
    dims = [read_table(spark, base_dir, n) for n in ("direction", "level_of_education", "types_of_training")]
    book = materialize(academic_report_book(students, *dims))
    out = out_dir or job_dir(spark, "academic_report", base_dir)
    path = f"{out}/text-{uuid.uuid4().hex[:8]}"
    write_text(book, ["section", "line_key"], path)
    _list_report(spark, out, "academic reports", path)
    return book


# Assessment report ---------------------------------------------------------------------------

def assessment_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named scores behind the printed report; writes the histogram and department summary.

    Nothing is written when no attempt is scored.
    """
    scored = materialize(PA.scored(spark, base_dir))
    results = materialize(Q.assessment_results(scored, read_table(spark, base_dir, "staff")))
    named = results.select("id_log", "full_name", "total_points")
    if not scored.isEmpty():
        JobTables(spark, out_dir or job_dir(spark, "assessment_report", base_dir), REPORT_TABLES).finish({
            "named_scores": named,
            "score_histogram": Q.score_histogram(scored),
            "department_stress": Q.department_stress(results),
        })
    return named
