"""Reports over large sales tables deal their rows into tasks by row count, with the same results."""

from __future__ import annotations

import pytest

from tallyspark import schemas
from tallyspark.functions import joins
from tallyspark.plans import jobs, retail

REPORTS = [
    retail.product_abc_classes,
    jobs.orphan_sale_lines,
    retail.hourly_sales_profile,
    retail.revenue_by_category_month,
    retail.products_bought_together,
    retail.approx_receipt_total_quantiles,
    retail.basket_size_stats,
    retail.daily_revenue_all_days,
    jobs.till_close_run,
    retail.cashier_daily_totals,
    retail.approx_top_products,
    retail.demand_forecast_by_product,
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    days = "timestamp_ntz'2025-03-01 08:00:00' + make_interval(0, 0, 0, cast(id % 30 as int), cast(id % 9 as int))"
    tables = {
        "products": spark.range(50).selectExpr("id as id_product", "concat('p', id) as name_product", "id % 7 * 0.5 as price",
                                               "id % 4 as id_category", "100.0 as stock"),
        "receipts": spark.range(200).selectExpr("id as id_check", f"{days} as created_at", "id % 3 as id_cashier"),
        # Receipts and products beyond the stored ones; every tenth line is there twice.
        "sale_items": spark.range(1100).selectExpr("id % 1000 as id_sale", "id % 1000 % 203 as id_check",
                                                   "if(id % 1000 % 3 = 0, 1, id % 1000 % 51) as id_product",
                                                   "cast(id % 1000 % 5 - 1 as double) as quantity"),
        "cart_events": spark.range(6).selectExpr("id as cart_id", "1L as line_no", "'add' as action", "id as id_product", "'2' as quantity",
                                                 f"{days} as ts"),
    }
    for name, rows in tables.items():
        rows.select(*(rows[f.name].cast(f.dataType) for f in schemas.TABLES[name])).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_large_tables_are_dealt_by_row_count(spark, shop, report, monkeypatch):
    asked = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *keys: asked.append(n) or repartition(df, n, *keys))
    whole = sorted(map(str, report(spark, shop).collect()))
    assert 37 not in asked
    monkeypatch.setattr(joins, "TASK_ROWS", 30)
    monkeypatch.setattr(joins, "LOOKUP_ROWS", 10)
    assert sorted(map(str, report(spark, shop).collect())) == whole
    assert 37 in asked and whole
