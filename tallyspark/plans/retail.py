"""Retail reports and checkout over the till tables of a data folder.

Sales reports also count the sales of a checkout when they are given ``shop``, the folder that
``jobs.checkout`` keeps its tables in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.joins import broadcast_if_small, task_parts
from tallyspark.operators import assortment as A
from tallyspark.operators import forecast as Fc
from tallyspark.operators import checkout as C
from tallyspark.operators import sales as S
from tallyspark.plans.jobs import checked_out_lines, checked_out_receipts
from tallyspark.sources.tables import read_table

# Day shown by the daily reports when no day is given.
REPORT_DAY = dt.date(2025, 3, 14)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def lines(spark: SparkSession, base_dir: str, day: dt.date | str | None = None, shop: str | None = None) -> DataFrame:
    """Valid sale lines of one day or of all; with the sales that checkouts added to ``shop``."""
    receipts = _t(spark, base_dir, "receipts")
    if day is not None:
        # One day of receipts is broadcast when a bounded count shows it is small, so the
        # sale lines are filtered in place instead of shuffled.
        receipts = broadcast_if_small(S.receipts_on(receipts, day))
    products, items = _t(spark, base_dir, "products"), _t(spark, base_dir, "sale_items")
    stored = S.sale_lines(items, receipts, products, task_parts(items) if day is None else 1)
    return stored if shop is None else stored.unionByName(checked_out_lines(spark, shop, products, day))


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.product_catalog(_t(spark, base_dir, "products"))


def low_stock_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return S.low_stock_top_k(_t(spark, base_dir, "products"), k)


def stock_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.stock_value_by_category(_t(spark, base_dir, "products"))


def daily_revenue_by_product(spark: SparkSession, base_dir: str, day: dt.date | str = REPORT_DAY,
                             shop: str | None = None) -> DataFrame:
    return S.daily_revenue_by_product(lines(spark, base_dir, day, shop))


def daily_revenue_total(spark: SparkSession, base_dir: str, day: dt.date | str = REPORT_DAY,
                        shop: str | None = None) -> DataFrame:
    return S.daily_revenue_total(lines(spark, base_dir, day, shop))


def daily_sales_report_rows(spark: SparkSession, base_dir: str, day: dt.date | str = REPORT_DAY,
                            shop: str | None = None) -> DataFrame:
    return S.daily_sales_report(lines(spark, base_dir, day, shop))


def daily_revenue_all_days(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    return S.daily_revenue_all_days(lines(spark, base_dir, shop=shop))


def revenue_by_category_month(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    return S.revenue_by_category_month(lines(spark, base_dir, shop=shop))


def cashier_daily_totals(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    receipts = _t(spark, base_dir, "receipts")
    if shop is not None:
        receipts = receipts.unionByName(checked_out_receipts(spark, shop))
    return S.cashier_daily_totals(receipts, lines(spark, base_dir, shop=shop))


def basket_size_stats(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    return S.basket_size_stats(lines(spark, base_dir, shop=shop))


def duplicate_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.duplicate_sale_lines(_t(spark, base_dir, "sale_items"))


def products_never_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.products_never_sold(_t(spark, base_dir, "products"), _t(spark, base_dir, "sale_items"))


def approx_distinct_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_distinct_products_per_day(_t(spark, base_dir, "sale_items"), _t(spark, base_dir, "receipts"))


def approx_receipt_total_quantiles(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    return S.approx_receipt_total_quantiles(lines(spark, base_dir, shop=shop))


def approx_top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return S.top_products_by_lines(_t(spark, base_dir, "sale_items"), k)


# Cart checkout ----------------------------------------------------------------------

def checked_cart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    net = C.net_cart(_t(spark, base_dir, "cart_events"))
    return C.validate_cart_lines(net, _t(spark, base_dir, "products"))


def net_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.net_cart(_t(spark, base_dir, "cart_events"))


def price_cart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.price_cart_lines(checked_cart_lines(spark, base_dir))


def receipt_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.receipt_totals(checked_cart_lines(spark, base_dir))


def checkout_carts_in_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    net = C.net_cart(_t(spark, base_dir, "cart_events"))
    return C.checkout_in_time_order(net, _t(spark, base_dir, "products"))


def demand_forecast_by_product(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Next-week quantity per product from the daily sales up to ``as_of`` (default: last sale day)."""
    items, receipts = _t(spark, base_dir, "sale_items"), _t(spark, base_dir, "receipts")
    as_of = as_of or Fc.last_sale_day(items, receipts) or dt.date.today()
    daily = Fc.daily_quantities(items, Fc.history(receipts, as_of))
    return Fc.forecast_next_week(daily, _t(spark, base_dir, "products"), as_of)


def product_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.product_abc_classes(*(_t(spark, base_dir, n) for n in ("sale_items", "receipts", "products")))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.products_bought_together(*(_t(spark, base_dir, n) for n in ("sale_items", "receipts", "products")))


def returns_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    # Copies of a line are identical, so returns can be picked at the scan.
    returned = _t(spark, base_dir, "sale_items").filter("quantity < 0")
    receipts = _t(spark, base_dir, "receipts")
    return S.returns_by_product(S.sale_lines(returned, receipts, _t(spark, base_dir, "products"), task_parts(receipts)))


def hourly_sales_profile(spark: SparkSession, base_dir: str, shop: str | None = None) -> DataFrame:
    return S.hourly_sales_profile(lines(spark, base_dir, shop=shop))


def cart_rejects_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.rejects_by_status(checked_cart_lines(spark, base_dir))


def stock_after_checkout_in_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product stock once every cart is checked out in time order."""
    products = _t(spark, base_dir, "products")
    return C.stock_after_time_order(products, checkout_carts_in_time_order(spark, base_dir))


def reorder_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.reorder_plan(*(_t(spark, base_dir, n) for n in ("sale_items", "receipts", "products")))
