"""Staff stress questionnaires: roster, tests, attempts, scoring and analysis.

An *attempt* is a ``test_logs`` row; its test has ``n`` questions (rows of
``questions``). For each position ``1..n`` the earliest answer click (then the smaller
value) counts; other clicks are ignored. An attempt is *complete* when every position
has a counted answer, and its score is the sum of the counted values. Only complete
attempts are scored.

The question bank is a small lookup: tables derived from it (tests and their question
counts) are broadcast by the planner from the bank's file size. Answer clicks (the
largest table) are reduced per ``(log_id, position)`` map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.bands import ADVICE_BANDS, department_colour, risk_level
from tallyspark.functions.ids import assign_dense_ids
from tallyspark.functions.joins import broadcast_if_small
from tallyspark.functions.numbers import strip_text

DONE = "Done"


# Roster -------------------------------------------------------------------------------

def build_departments(staff: DataFrame, departments: DataFrame | None = None, first_id: int = 1) -> DataFrame:
    """Distinct non-null department texts (exact), numbered by first appearance (by id_emp).

    With a stored ``departments`` table, only unseen titles are added, from ``first_id``.
    """
    from tallyspark.operators.loading import get_or_create_dimension

    if departments is None:
        departments = staff.sparkSession.createDataFrame([], "id_dept long, title string")
    grown, _ = get_or_create_dimension(departments, staff, "department", "id_dept", "title", "id_emp", first_id)
    return grown


def import_staff_roster(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees pointing at their department id; duplicate people stay separate rows.

    The department table is broadcast after a bounded size check, so a department holding
    a large share of the staff does not pile up in one join partition.
    """
    dims = departments.select(F.col("title").alias("department"), F.col("id_dept").alias("dept_id"))
    return (staff.join(broadcast_if_small(dims), "department", "left")
            .select("id_emp", "full_name", "position", "dept_id"))


def list_staff_names(staff: DataFrame) -> DataFrame:
    """Names offered for sign-in: every roster row, nulls and repeats included."""
    return staff.select("id_emp", "full_name")


def resolve_staff_names(staff: DataFrame) -> DataFrame:
    """Each distinct full name with its smallest employee id and number of namesakes."""
    return (staff.filter(F.col("full_name").isNotNull()).groupBy("full_name")
            .agg(F.min("id_emp").alias("id_emp"), F.count(F.lit(1)).alias("namesakes")))


# Tests and questions --------------------------------------------------------------------

def test_catalog(questions: DataFrame) -> DataFrame:
    """Tests with questions: name of the lowest question id, and question count."""
    return (questions.groupBy("test_id")
            .agg(F.min(F.struct("id_quest", "test_name")).alias("_first"), F.count(F.lit(1)).alias("n_questions"))
            .select("test_id", F.col("_first.test_name").alias("test_name"), "n_questions"))


def questions_for_test(questions: DataFrame) -> DataFrame:
    """Each test's questions numbered from 1 in stored (id) order."""
    pos = F.row_number().over(Window.partitionBy("test_id").orderBy("id_quest"))
    return questions.select("test_id", pos.cast("int").alias("position"), "id_quest", "quest_text")


def add_questions(questions: DataFrame, new: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Attach ``new`` rows (``row_no, test_name, quest_text``) to tests named by name.

    Rows naming an unknown test or with empty text are rejected. Accepted rows get dense
    question ids from ``first_id`` in ``row_no`` order. Returns (added, rejected).
    """
    names = (test_catalog(questions).select("test_id", "test_name"))
    text = strip_text(F.col("quest_text"))
    tagged = (new.join(names, "test_name", "left")
              .withColumn("reason", F.when(text.isNull() | (text == ""), "empty_text")
                          .when(F.col("test_id").isNull(), "unknown_test")))
    accepted = tagged.filter(F.col("reason").isNull())
    added = assign_dense_ids(accepted, ["row_no"], "id_quest", start=first_id).select(
        "id_quest", "test_id", "test_name", "quest_text")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("row_no", "test_name", "quest_text", "reason")
    return added, rejected


def add_tests(tests: DataFrame, names: DataFrame, first_id: int) -> DataFrame:
    """Add non-empty test names (``row_no, test_name``) not yet in ``tests`` (``id_test, test_name``).

    New tests get dense ids from ``first_id`` in order of first appearance.
    """
    from tallyspark.operators.loading import get_or_create_dimension

    clean = names.filter(strip_text(F.col("test_name")) != "")
    grown, _ = get_or_create_dimension(tests, clean, "test_name", "id_test", "test_name", "row_no", first_id)
    return grown


def resolve_attempts(requests: DataFrame, staff: DataFrame, questions: DataFrame) -> DataFrame:
    """Turn attempt requests (``row_no, full_name, test_name, ts``) into ``emp_id, test_id``.

    A full name resolves to the smallest employee id holding it (the first namesake), a
    test name to the smallest test id holding it. Requests naming an unknown person or test get nulls.
    """
    people = resolve_staff_names(staff).select("full_name", F.col("id_emp").alias("emp_id"))
    tests = test_catalog(questions).groupBy("test_name").agg(F.min("test_id").alias("test_id"))
    return (requests.join(people, "full_name", "left").join(tests, "test_name", "left")
            .select("row_no", "full_name", "test_name", "ts", "emp_id", "test_id"))


def log_attempts(resolved: DataFrame, questions: DataFrame, first_id: int) -> DataFrame:
    """New attempt log rows for resolved requests whose test has questions.

    Each attempt is stamped at its start (the request time) and gets a dense ``id_log``
    from ``first_id`` in request order. Requests that did not resolve, or name a test
    without questions, open nothing.
    """
    tests = questions.select("test_id").distinct()
    ok = (resolved.filter(F.col("emp_id").isNotNull() & F.col("test_id").isNotNull())
          .join(tests, "test_id", "left_semi"))
    return (assign_dense_ids(ok, ["row_no"], "id_log", start=first_id)
            .select("row_no", "id_log", "emp_id", "test_id", F.col("ts").alias("date_passed")))


def open_attempts(logs: DataFrame, questions: DataFrame) -> DataFrame:
    """Attempts whose test has at least one question (others could not be opened)."""
    tests = questions.select("test_id").distinct()
    return logs.join(tests, "test_id", "left_semi").select("id_log", "emp_id", "test_id", "date_passed")


# Scoring ------------------------------------------------------------------------------

def counted_answers(answers: DataFrame) -> DataFrame:
    """Per ``(log_id, position)`` the click that counts: earliest ts, then smaller value."""
    first = F.min(F.struct("ts", "value")).alias("_first")
    return (answers.groupBy("log_id", "position").agg(first)
            .select("log_id", "position", F.col("_first.value").alias("value")))


def attempt_progress(logs: DataFrame, answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Every attempt of a test with questions: answered positions, completeness and points.

    Columns: ``log_id, emp_id, test_id, date_passed, test_name, n_questions, answered,
    percent, complete, total_points`` (points only count the answered positions).
    """
    return progress_from_counted(logs, counted_answers(answers), questions)


def progress_from_counted(logs: DataFrame, counted: DataFrame, questions: DataFrame) -> DataFrame:
    """Attempt progress from already counted answers (one ``value`` per log and position)."""
    tests = test_catalog(questions)
    attempts = (logs.join(tests, "test_id")
                .select(F.col("id_log").alias("log_id"), "emp_id", "test_id", "date_passed", "test_name",
                        "n_questions"))
    counted = (counted
               .join(attempts.select("log_id", "n_questions"), "log_id")
               .filter((F.col("position") >= 1) & (F.col("position") <= F.col("n_questions"))))
    per_log = counted.groupBy("log_id").agg(F.count(F.lit(1)).alias("answered"), F.sum("value").alias("total_points"))
    progress = attempts.join(per_log, "log_id", "left").withColumn(
        "answered", F.coalesce("answered", F.lit(0)).cast("bigint"))
    return progress.select(
        "log_id", "emp_id", "test_id", "date_passed", "test_name", "n_questions", "answered",
        F.expr("CAST((answered * 100) div n_questions AS INT)").alias("percent"),
        ((F.col("n_questions") > 0) & (F.col("answered") == F.col("n_questions"))).alias("complete"),
        F.coalesce("total_points", F.lit(0)).cast("bigint").alias("total_points"),
    )


def scored_attempts(progress: DataFrame) -> DataFrame:
    """Complete attempts with their score, start time, employee and test."""
    return progress.filter(F.col("complete")).drop("answered", "percent", "complete")


def score_attempts(progress: DataFrame) -> DataFrame:
    """``log_id, total_points, status`` for every complete attempt (status ``Done``)."""
    return scored_attempts(progress).select("log_id", "total_points", F.lit(DONE).alias("status"))


def advice_bands(spark: SparkSession, bands=ADVICE_BANDS) -> DataFrame:
    """The advice band table ``id_rec, min_score, max_score, advice_text``."""
    return spark.createDataFrame(list(bands), "id_rec long, min_score long, max_score long, advice_text string")


def advice_for_scores(scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Scores with the advice of the inclusive band holding them; null outside all bands.

    The lowest ``id_rec`` wins where bands overlap. The bands are a small parameter table: they
    are looked up once per distinct score, and that result is joined back.
    """
    totals = scores.select("total_points").distinct()
    held = F.col("total_points").between(F.col("min_score"), F.col("max_score"))
    advice = (totals.join(bands, held).groupBy("total_points")
              .agg(F.min_by("advice_text", "id_rec").alias("advice_text")))
    return scores.join(advice, "total_points", "left")


def assessment_results(scored: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per scored attempt of a known employee, with name, department and test."""
    return (scored.join(staff.select(F.col("id_emp").alias("emp_id"), "full_name", "department", "position"),
                        "emp_id")
            .select(F.col("log_id").alias("id_log"), "full_name", "department", "position", "test_name",
                    "total_points", "date_passed", "emp_id", "test_id"))


def classify_risk(results: DataFrame) -> DataFrame:
    label, colour = risk_level(F.col("total_points"))
    return results.select("id_log", "full_name", "total_points", label.alias("risk"), colour.alias("colour"))


def results_for_manager(results: DataFrame) -> DataFrame:
    """The manager's view: name, test and date only. A projection, not access control."""
    return results_for_role(results, "manager")


# Columns each role sees in the results table. A projection for display, not access control.
ROLE_COLUMNS = {
    "psychologist": ("id_log", "full_name", "department", "position", "test_name", "total_points", "date_passed"),
    "manager": ("id_log", "full_name", "test_name", "date_passed"),
}


def results_for_role(results: DataFrame, role: str) -> DataFrame:
    """The results columns shown to ``role`` (psychologist: all; manager: name, test, date)."""
    return results.select(*ROLE_COLUMNS[role])


def follow_up_list(results: DataFrame, talk: int = 31) -> DataFrame:
    """Results that call for a personal talk, one row per such attempt."""
    label, _ = risk_level(F.col("total_points"), talk=talk)
    return results.filter(F.col("total_points") >= talk).select("id_log", "full_name", label.alias("risk"))


def score_histogram(scores: DataFrame, bins: int = 5) -> DataFrame:
    """``bins`` equal-width bins of scores over their observed range; empty bins kept.

    Scores are first counted per distinct value (bounded by the score range); the range
    is a one-row aggregate read through scalar subqueries. Equal minimum and maximum
    widen to +-0.5; the maximum falls in the last bin; no scores give no rows.
    """
    per_value = scores.groupBy("total_points").agg(F.count(F.lit(1)).alias("n"))
    lo_raw, hi_raw = F.col("_lo"), F.col("_hi")
    same = lo_raw == hi_raw
    stats = (per_value.agg(F.min("total_points").cast("double").alias("_lo"),
                           F.max("total_points").cast("double").alias("_hi"))
             .select(F.when(same, lo_raw - 0.5).otherwise(lo_raw).alias("lo"),
                     ((F.when(same, hi_raw + 0.5).otherwise(hi_raw) - F.when(same, lo_raw - 0.5).otherwise(lo_raw))
                      / bins).alias("width")))
    lo, width = stats.select("lo").scalar(), stats.select("width").scalar()
    binned = per_value.withColumn(
        "bin", F.least(F.floor((F.col("total_points") - lo) / width), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("bin").agg(F.sum("n").alias("count"))
    frame = stats.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "width")
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("low"),
                    (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("high"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def department_stress(results: DataFrame) -> DataFrame:
    """Unrounded mean score per department (each attempt weighs once), with its colour."""
    means = (results.filter(F.col("department").isNotNull()).groupBy(F.col("department").alias("title"))
             .agg(F.avg("total_points").alias("avg_score")))
    return means.withColumn("colour", department_colour(F.col("avg_score"))).orderBy(F.desc("avg_score"), "title")


def department_risk_mix(results: DataFrame, talk: int = 31, risk: int = 16) -> DataFrame:
    """Per department, results in each risk level (normal, at risk, needs a talk)."""
    p = F.col("total_points")
    return (results.filter(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count(F.when(p < risk, 1)).alias("normal"),
                 F.count(F.when((p >= risk) & (p < talk), 1)).alias("at_risk"),
                 F.count(F.when(p >= talk, 1)).alias("needs_talk"))
            .orderBy("department"))


def attempts_per_employee(logs: DataFrame, progress: DataFrame) -> DataFrame:
    """Per employee: attempts started, attempts scored and the latest score (by start, then id)."""
    scored = progress.filter(F.col("complete")).select(
        F.col("log_id").alias("id_log"), F.lit(True).alias("_scored"), "total_points")
    joined = logs.select("id_log", "emp_id", "date_passed").join(scored, "id_log", "left")
    latest = F.max(F.when(F.col("_scored"), F.struct("date_passed", "id_log", "total_points"))).alias("_last")
    return (joined.groupBy("emp_id")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count("_scored").alias("scored"), latest)
            .select("emp_id", "attempts", "scored", F.col("_last.total_points").alias("last_points")))


def monthly_score_trend(scored: DataFrame) -> DataFrame:
    """Scored attempts and unrounded mean score per test and month of the start."""
    return (scored.groupBy("test_id", F.trunc("date_passed", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("scored"), F.avg("total_points").alias("avg_points"))
            .orderBy("test_id", "month"))


def incomplete_attempts(progress: DataFrame) -> DataFrame:
    """Opened but unfinished attempts (including those without answers), with progress."""
    return (progress.filter(~F.col("complete"))
            .select("log_id", "emp_id", "test_id", "answered", "n_questions"))


def repeat_high_risk_staff(results: DataFrame, talk: int = 31) -> DataFrame:
    """Employees with two or more results calling for a talk."""
    return (results.filter(F.col("total_points") >= talk)
            .groupBy(F.col("emp_id").alias("id_emp")).agg(F.max("full_name").alias("full_name"),
                                                          F.count(F.lit(1)).alias("talks"))
            .filter(F.col("talks") >= 2))


def double_clicked_answers(answers: DataFrame) -> DataFrame:
    """Positions answered more than once in an attempt, with rows and distinct values."""
    return (answers.groupBy("log_id", "position")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("value").alias("distinct_values"))
            .filter(F.col("rows") >= 2))


def approx_score_percentiles_by_department(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department: scored attempts and approximate median / 90th percentile score."""
    q = F.percentile_approx("total_points", [0.5, 0.9], accuracy)
    return (results.filter(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("department", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def test_completion_rates(progress: DataFrame) -> DataFrame:
    """Per test: attempts opened, attempts completed, completion share and mean percent."""
    return (progress.groupBy("test_id", "test_name")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("complete"), 1)).alias("completed"),
                 F.avg("percent").alias("avg_percent"))
            .withColumn("completion_rate", F.col("completed") / F.col("attempts"))
            .select("test_id", "test_name", "attempts", "completed", "completion_rate", "avg_percent")
            .orderBy("test_id"))


def question_item_analysis(logs: DataFrame, answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Mean answer of each question and its correlation with the rest of its test.

    Only complete attempts count. The correlation is that of the counted value with the sum of
    the attempt's other values; null when either never varies. The moments are exact whole
    numbers, so a constant is recognised as one.
    """
    attempts = (logs.join(test_catalog(questions).select("test_id", "n_questions"), "test_id")
                .select(F.col("id_log").alias("log_id"), "test_id", "n_questions"))
    # An attempt has at most as many counted answers as its test has questions.
    attempt = Window.partitionBy("log_id")
    complete = (counted_answers(answers).join(attempts, "log_id")
                .filter(F.col("position").between(1, F.col("n_questions")))
                .withColumn("_n", F.count(F.lit(1)).over(attempt))
                .withColumn("rest", F.sum("value").over(attempt) - F.col("value"))
                .filter(F.col("_n") == F.col("n_questions")))

    def total(col):
        return F.sum(col.cast("decimal(18,0)"))

    x, y = F.col("value"), F.col("rest")
    sums = complete.groupBy("test_id", "position").agg(
        F.count(F.lit(1)).alias("attempts"), F.avg("value").alias("avg_value"), total(x).alias("x"),
        total(y).alias("y"), total(x * x).alias("xx"), total(y * y).alias("yy"), total(x * y).alias("xy"))

    def spread(product, a, b):
        return (F.col("attempts") * F.col(product) - F.col(a) * F.col(b)).cast("double")

    varies = (spread("xx", "x", "x") > 0) & (spread("yy", "y", "y") > 0)
    correlation = F.when(varies, spread("xy", "x", "y") / F.sqrt(spread("xx", "x", "x")) / F.sqrt(spread("yy", "y", "y")))
    return (questions_for_test(questions).join(sums, ["test_id", "position"])
            .select("id_quest", "test_id", "position", "attempts", "avg_value", correlation.alias("rest_correlation")))


def risk_escalations(scored: DataFrame, staff: DataFrame) -> DataFrame:
    """Scored attempts whose risk level is above that of the person's previous attempt at the test."""
    earlier = Window.partitionBy("emp_id", "test_id").orderBy("date_passed", "log_id")
    pairs = scored.withColumn("previous_points", F.lag("total_points").over(earlier))
    risk, _ = risk_level(F.col("total_points"))
    previous, _ = risk_level(F.col("previous_points"))
    # More points never mean a lower level, so a different level with more points is a higher one.
    rose = pairs.filter((F.col("total_points") > F.col("previous_points")) & (risk != previous))
    return (rose.join(staff.select(F.col("id_emp").alias("emp_id"), "full_name"), "emp_id")
            .select(F.col("log_id").alias("id_log"), "emp_id", "full_name", "test_id", "previous_points",
                    previous.alias("previous_risk"), "total_points", risk.alias("risk")))


def score_standing(scored: DataFrame) -> DataFrame:
    """The percentile of every scored attempt among all of its test, equal scores sharing theirs.

    Attempts are counted per test and score first, so the running count is over a test's few scores.
    """
    counts = scored.groupBy("test_id", "total_points").agg(F.count(F.lit(1)).alias("n"))
    test = Window.partitionBy("test_id")
    below = F.coalesce(F.sum("n").over(test.orderBy("total_points").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("test_id", "total_points", (100 * (below + F.col("n") / 2) / F.sum("n").over(test)).alias("percentile"))
    return scored.join(places, ["test_id", "total_points"]).select(
        F.col("log_id").alias("id_log"), "emp_id", "test_id", "total_points", "percentile")


def answer_patterns(logs: DataFrame, answers: DataFrame, questions: DataFrame) -> DataFrame:
    """How long every finished attempt took, and its longest row of equal answers.

    ``seconds`` runs from the start of the attempt to its last counted answer.
    """
    tests = questions.groupBy("test_id").agg(F.count(F.lit(1)).alias("n_questions"))
    counted = answers.groupBy("log_id", "position").agg(F.min(F.struct("ts", "value")).alias("first"))
    attempts = logs.join(tests, "test_id").select("id_log", "test_id", "n_questions", "date_passed")
    given = (counted.join(attempts, F.col("log_id") == F.col("id_log"))
             .filter(F.col("position").between(F.lit(1), F.col("n_questions")))
             .groupBy("id_log", "test_id", "n_questions", "date_passed")
             .agg(F.sort_array(F.collect_list(F.struct("position", "first.value"))).alias("row"), F.max("first.ts").alias("last"))
             .filter(F.size("row") == F.col("n_questions")))
    start = F.struct(F.lit(None).cast("bigint").alias("value"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def follow(state, answer):
        run = F.when(answer["value"] == state["value"], state["run"] + 1).otherwise(1)
        return F.struct(answer["value"].alias("value"), run.alias("run"), F.greatest(state["longest"], run).alias("longest"))

    longest = F.aggregate("row", start, follow, lambda state: state["longest"])
    return given.select("id_log", "test_id", "n_questions", longest.cast("bigint").alias("longest_run"),
                        F.timestamp_diff("SECOND", F.col("date_passed"), F.col("last")).alias("seconds"))
