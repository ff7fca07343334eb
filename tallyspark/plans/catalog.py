"""Every report and job of the library by name, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import academic, assessments, exports, intake, jobs, retail
from tallyspark.streaming import feeds

Job = Callable[[SparkSession, str], DataFrame]

CATALOG: dict[str, Job] = {
    **academic.REPORTS,
    "students_with_missing_lookups": academic.students_with_missing_lookups,
    "drop_blank_keys": academic.drop_blank_keys,
    "load_student_records": jobs.load_student_records,
    "rejected_student_rows": jobs.rejected_student_rows,
    "academic_report_export": exports.academic_report_export,
    "product_catalog": retail.product_catalog,
    "low_stock_top_k": retail.low_stock_top_k,
    "stock_value_by_category": retail.stock_value_by_category,
    "daily_revenue_by_product": retail.daily_revenue_by_product,
    "daily_revenue_total": retail.daily_revenue_total,
    "daily_sales_report": exports.daily_sales_report,
    "daily_revenue_all_days": retail.daily_revenue_all_days,
    "revenue_by_category_month": retail.revenue_by_category_month,
    "cashier_daily_totals": retail.cashier_daily_totals,
    "basket_size_stats": retail.basket_size_stats,
    "hourly_sales_profile": retail.hourly_sales_profile,
    "returns_by_product": retail.returns_by_product,
    "duplicate_sale_lines": retail.duplicate_sale_lines,
    "orphan_sale_lines": jobs.orphan_sale_lines,
    "products_never_sold": retail.products_never_sold,
    "approx_distinct_products_per_day": retail.approx_distinct_products_per_day,
    "approx_receipt_total_quantiles": retail.approx_receipt_total_quantiles,
    "approx_top_products": retail.approx_top_products,
    "product_abc_classes": retail.product_abc_classes,
    "products_bought_together": retail.products_bought_together,
    "checkout_time_order_receipts": jobs.checkout_time_order_receipts,
    "warehouse_intake_run": intake.warehouse_intake_run,
    "stock_balance_run": intake.stock_balance_run,
    "till_close_run": jobs.till_close_run,
    "reorder_plan": retail.reorder_plan,
    "score_standing": assessments.score_standing,
    "answer_pattern_checks": assessments.answer_pattern_checks,
    "student_record_conflicts": academic.student_record_conflicts,
    "load_shop_workbook": intake.load_shop_workbook,
    "demand_forecast_by_product": retail.demand_forecast_by_product,
    "net_cart": retail.net_cart,
    "validate_cart_lines": jobs.validate_cart_lines,
    "price_cart_lines": retail.price_cart_lines,
    "receipt_totals": retail.receipt_totals,
    "cart_rejects_by_status": retail.cart_rejects_by_status,
    "checkout_carts": jobs.checkout_carts,
    "create_receipts": jobs.create_receipts,
    "append_sale_items": jobs.append_sale_items,
    "decrement_stock": jobs.decrement_stock,
    "checkout_carts_in_time_order": retail.checkout_carts_in_time_order,
    "stock_after_checkout_in_time_order": retail.stock_after_checkout_in_time_order,
    "stream_daily_revenue": feeds.stream_daily_revenue,
    "stream_cart_validation": feeds.stream_cart_validation,
    "import_staff_roster": jobs.import_staff_roster,
    "build_departments": assessments.build_departments,
    "list_staff_names": assessments.list_staff_names,
    "resolve_staff_names": assessments.resolve_staff_names,
    "test_catalog": assessments.test_catalog,
    "questions_for_test": assessments.questions_for_test,
    "open_attempts": assessments.open_attempts,
    "attempt_progress": assessments.attempt_progress,
    "score_attempts": assessments.score_attempts,
    "advice_for_scores": assessments.advice_for_scores,
    "assessment_results": assessments.assessment_results,
    "classify_risk": assessments.classify_risk,
    "results_for_manager": assessments.results_for_manager,
    "follow_up_list": assessments.follow_up_list,
    "score_histogram": assessments.score_histogram,
    "department_stress": assessments.department_stress,
    "department_risk_mix": assessments.department_risk_mix,
    "attempts_per_employee": assessments.attempts_per_employee,
    "monthly_score_trend": assessments.monthly_score_trend,
    "incomplete_attempts": assessments.incomplete_attempts,
    "repeat_high_risk_staff": assessments.repeat_high_risk_staff,
    "double_clicked_answers": assessments.double_clicked_answers,
    "approx_score_percentiles_by_department": assessments.approx_score_percentiles_by_department,
    "test_completion_rates": assessments.test_completion_rates,
    "question_item_analysis": assessments.question_item_analysis,
    "risk_escalations": assessments.risk_escalations,
    "resolve_attempt_requests": intake.resolve_attempt_requests,
    "import_question_sheet": intake.import_question_sheet,
    "stress_risk_prediction": assessments.stress_risk_prediction,
    "assessment_report_export": exports.assessment_report_export,
    "assessment_scoring_run": jobs.assessment_scoring_run,
    "stream_attempt_scoring": feeds.stream_attempt_scoring,
}
