"""Plan checks: pruning and pushdown reach the scan, Python stays out of the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyspark.plans import academic, assessments, jobs, retail


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [
    academic.students_by_direction, academic.score_stats_by_direction, academic.best_students_per_form,
    retail.daily_revenue_all_days, retail.cashier_daily_totals, jobs.validate_cart_lines,
    assessments.score_attempts, assessments.department_stress, assessments.score_histogram,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_run_without_python_udfs(spark, sf001, report):
    text = plan_text(report(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_one_day_report_pushes_the_day_into_the_receipt_scan(spark, sf001):
    text = plan_text(retail.daily_revenue_by_product(spark, sf001, "2025-03-14"))
    receipt_scans = [block for block in text.split("Scan parquet") if "receipts.parquet" in block]
    assert receipt_scans and all("GreaterThanOrEqual(created_at" in b and "LessThan(created_at" in b
                                 for b in receipt_scans)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(retail.daily_revenue_total(spark, sf001, "2025-03-14"))
    product_scans = [block for block in text.split("Scan parquet") if "products.parquet" in block]
    assert product_scans and all("stock" not in b.split("ReadSchema:")[1].splitlines()[0] for b in product_scans)


def test_lookups_are_broadcast(spark, sf001):
    text = plan_text(academic.avg_score_by_direction_level_form(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 3
