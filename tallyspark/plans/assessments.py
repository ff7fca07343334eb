"""Questionnaire reports over the roster, question bank, attempts and answer clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import assessments as Q
from tallyspark.operators import risk_model as M
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.attempt_progress(_t(spark, base_dir, "test_logs"), _t(spark, base_dir, "answers"),
                              _t(spark, base_dir, "questions"))


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.scored_attempts(progress(spark, base_dir))


def results(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.assessment_results(scored(spark, base_dir), _t(spark, base_dir, "staff"))


def question_item_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.question_item_analysis(_t(spark, base_dir, "test_logs"), _t(spark, base_dir, "answers"),
                                    _t(spark, base_dir, "questions"))


def risk_escalations(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.risk_escalations(scored(spark, base_dir), _t(spark, base_dir, "staff"))


def build_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.build_departments(_t(spark, base_dir, "staff"))


def list_staff_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.list_staff_names(_t(spark, base_dir, "staff"))


def resolve_staff_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.resolve_staff_names(_t(spark, base_dir, "staff"))


def test_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.test_catalog(_t(spark, base_dir, "questions"))


def questions_for_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.questions_for_test(_t(spark, base_dir, "questions"))


def open_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.open_attempts(_t(spark, base_dir, "test_logs"), _t(spark, base_dir, "questions"))


def attempt_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress(spark, base_dir).select("log_id", "answered", "n_questions", "percent", "complete")


def score_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.score_attempts(progress(spark, base_dir))


def advice_for_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = scored(spark, base_dir).select("log_id", "total_points")
    return Q.advice_for_scores(scores, Q.advice_bands(spark)).select("log_id", "total_points", "advice_text")


def assessment_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results(spark, base_dir).select("id_log", "full_name", "department", "position", "test_name",
                                           "total_points", "date_passed")


def classify_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.classify_risk(results(spark, base_dir))


def results_for_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.results_for_manager(results(spark, base_dir))


def follow_up_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.follow_up_list(results(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.score_histogram(scored(spark, base_dir))


def department_stress(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.department_stress(results(spark, base_dir))


def department_risk_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.department_risk_mix(results(spark, base_dir))


def attempts_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.attempts_per_employee(_t(spark, base_dir, "test_logs"), progress(spark, base_dir))


def monthly_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.monthly_score_trend(scored(spark, base_dir))


def incomplete_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.incomplete_attempts(progress(spark, base_dir))


def repeat_high_risk_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.repeat_high_risk_staff(results(spark, base_dir))


def double_clicked_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.double_clicked_answers(_t(spark, base_dir, "answers"))


def approx_score_percentiles_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_score_percentiles_by_department(results(spark, base_dir))


def assessment_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named scores behind the printed report (no files written)."""
    return results(spark, base_dir).select("id_log", "full_name", "total_points")


def assessment_scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores with status and advice (no files written)."""
    scores = Q.score_attempts(progress(spark, base_dir))
    return Q.advice_for_scores(scores, Q.advice_bands(spark)).select("log_id", "total_points", "status",
                                                                      "advice_text")


def stress_risk_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted risk level of every unfinished attempt, trained on the complete ones."""
    answers = _t(spark, base_dir, "answers")
    counted = Q.counted_answers(answers)
    prog = Q.progress_from_counted(_t(spark, base_dir, "test_logs"), counted, _t(spark, base_dir, "questions"))
    # The model is small; materialise it once so its size check and the join read one copy.
    model = materialize(M.train(M.prefix_examples(prog, counted)))
    return M.predict(M.unfinished_attempts(prog), model)


def test_completion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.test_completion_rates(progress(spark, base_dir))


def score_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.score_standing(scored(spark, base_dir))


def answer_pattern_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.answer_patterns(*(_t(spark, base_dir, n) for n in ("test_logs", "answers", "questions")))
