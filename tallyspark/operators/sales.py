"""Sales reports over receipts, sale lines and the product catalogue.

A *sale line* is a ``sale_items`` row counted once per ``id_sale`` (re-sent copies are
identical), kept only when its receipt and its product exist. Its amount is the
product's current price times the quantity (returns are negative quantities).

Plan shape: lines are joined to products first (broadcast when small, else sort-merge with
adaptive skew splitting for a hot product) and then to receipts on ``id_check``. Copies of one
id share their receipt, so the de-duplication on ``(id_check, id_sale)`` and the figures per
receipt reuse that join's partitioning: the fact table is shuffled once, or twice when
products outgrow a broadcast. Large tables are dealt into parts of bounded row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.joins import dealt, lookup, task_parts


def _day_bounds(day: dt.date | str) -> tuple[Column, Column]:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    # Wall-clock bounds built from text, so neither the session nor the machine time zone
    # can shift the day.
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"),
            F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))


def receipts_on(receipts: DataFrame, day: dt.date | str) -> DataFrame:
    """Receipts stamped on ``day``, as a half-open range filter that reaches the scan."""
    lo, hi = _day_bounds(day)
    return receipts.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))


def sale_lines(sale_items: DataFrame, receipts: DataFrame, products: DataFrame, parts: int = 1) -> DataFrame:
    """Valid sale lines with receipt time, cashier, product name, category and amount.

    ``parts`` is the number of tasks that lines meet receipts in (1: left to Spark).
    """
    items = sale_items.select("id_sale", "id_check", "id_product", "quantity")
    known = products.select("id_product", "name_product", "price", "id_category")
    priced = items.join(lookup(known) if parts > 1 else known, "id_product")
    with_receipt = dealt(priced, parts, "id_check").join(
        dealt(receipts.select("id_check", "created_at", "id_cashier"), parts, "id_check"), "id_check")
    return _with_amounts(with_receipt.dropDuplicates(["id_check", "id_sale"]))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.select(
        "id_sale", "id_check", "id_product", "quantity", "created_at", "id_cashier", "name_product",
        "price", "id_category",
        F.to_date("created_at").alias("day"),
        (F.col("price") * F.col("quantity")).alias("amount"),
    )


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Like :func:`sale_lines`, for lines that are stored once and with their receipt's columns."""
    return _with_amounts(lines.join(products.select("id_product", "name_product", "price", "id_category"), "id_product"))


def daily_revenue_by_product(lines: DataFrame) -> DataFrame:
    """Quantity and revenue per product name (ids sharing a name merge), revenue first."""
    return (lines.groupBy("name_product")
            .agg(F.sum("quantity").alias("total_qty"), F.sum("amount").alias("total_sum"))
            .orderBy(F.desc("total_sum"), "name_product"))


def daily_revenue_total(lines: DataFrame) -> DataFrame:
    """Total revenue of the given lines; 0.0 when there are none."""
    return lines.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


def daily_sales_report(lines: DataFrame) -> DataFrame:
    """Per product name lines of one day with the day's total repeated on every row."""
    per_name = lines.groupBy("name_product").agg(F.sum("quantity").alias("total_qty"),
                                                 F.sum("amount").alias("total_sum"))
    day_total = lines.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).scalar()
    return per_name.withColumn("day_total", day_total).orderBy(F.desc("total_sum"), "name_product")


def receipt_summary(lines: DataFrame) -> DataFrame:
    """One row per receipt with lines: day, month, cashier, line count and total.

    Lines arrive partitioned by ``id_check`` from the receipt join, so this aggregate
    adds no shuffle.
    """
    return (lines.groupBy("id_check", "created_at", "id_cashier")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"))
            .withColumn("day", F.to_date("created_at"))
            .withColumn("month", F.trunc("created_at", "month")))


def daily_revenue_all_days(lines: DataFrame) -> DataFrame:
    """Receipts, lines and revenue for every day with sales."""
    return (receipt_summary(lines).groupBy("day")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
                 F.sum("total").alias("revenue"))
            .orderBy("day"))


def daily_takings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Receipts, lines and revenue of every day from stored and newly checked-out lines together."""
    per_receipt = receipt_summary(stored).withColumn("new", F.lit(False)).unionByName(
        receipt_summary(new).withColumn("new", F.lit(True)))
    return per_receipt.groupBy("day").agg(
        F.count(F.lit(1)).alias("receipts"), F.count(F.when(F.col("new"), 1)).alias("new_receipts"),
        F.sum("lines").alias("lines"), F.sum("total").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("new"), F.col("total"))), F.lit(0.0)).alias("new_revenue")).orderBy("day")


def revenue_by_category_month(lines: DataFrame) -> DataFrame:
    """Sold quantity and revenue per product category and calendar month."""
    return (lines.groupBy("id_category", F.trunc("created_at", "month").alias("month"))
            .agg(F.sum("quantity").alias("qty"), F.sum("amount").alias("revenue"))
            .orderBy("id_category", "month"))


def cashier_daily_totals(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts (with or without lines) and takings per cashier and day."""
    keys = ["id_cashier", "day"]
    counts = (receipts.select("id_cashier", F.to_date("created_at").alias("day"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("receipts")))
    takings = lines.groupBy(*keys).agg(F.sum("amount").alias("revenue"))
    return (counts.join(takings, keys, "left")
            .select("id_cashier", "day", "receipts", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
            .orderBy("id_cashier", "day"))


def basket_size_stats(lines: DataFrame) -> DataFrame:
    """Per day: receipts with lines, mean lines per receipt and mean receipt total."""
    return (receipt_summary(lines).groupBy("day")
            .agg(F.count(F.lit(1)).alias("receipts"), F.avg("lines").alias("avg_lines"),
                 F.avg("total").alias("avg_total"))
            .orderBy("day"))


def duplicate_sale_lines(sale_items: DataFrame) -> DataFrame:
    """Sale line ids exported more than once, with the number of copies."""
    ids = dealt(sale_items.select("id_sale"), task_parts(sale_items), "id_sale")
    return (ids.groupBy("id_sale").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2).orderBy("id_sale"))


def orphan_sale_lines(sale_items: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines (each id once) whose receipt or product is missing, with the reason."""
    parts = task_parts(sale_items)
    items = dealt(sale_items.select("id_sale", "id_check", "id_product"), parts, "id_check")
    r = dealt(receipts.select("id_check"), parts, "id_check").withColumn("_has_receipt", F.lit(True))
    p = lookup(products.select("id_product", F.lit(True).alias("_has_product")))
    joined = items.join(r, "id_check", "left").dropDuplicates(["id_check", "id_sale"]).join(p, "id_product", "left")
    no_r = F.col("_has_receipt").isNull()
    no_p = F.col("_has_product").isNull()
    reason = F.when(no_r & no_p, "both").when(no_r, "no_receipt").when(no_p, "no_product")
    return (joined.select("id_sale", "id_check", "id_product", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def products_never_sold(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Catalogue products that appear in no sale line at all.

    The sold ids are reduced to distinct values (map-side, so a hot product costs one
    row per partition) before the anti join.
    """
    sold = sale_items.select("id_product").distinct()
    return (products.join(sold, "id_product", "left_anti")
            .select("id_product", "name_product", "stock").orderBy("id_product"))


def product_catalog(products: DataFrame) -> DataFrame:
    """All products with price and stock, zero and negative stock included."""
    return products.select("id_product", "name_product", "price", "stock")


def low_stock_top_k(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest stocks, ties by id (a top-k, planned as a per-partition heap)."""
    return (products.select("id_product", "name_product", "stock")
            .orderBy(F.asc("stock"), F.asc("id_product")).limit(k))


def stock_value_by_category(products: DataFrame) -> DataFrame:
    """Products, stock on hand and its value (price x stock) per category."""
    return (products.groupBy("id_category")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("stock").alias("stock"),
                 F.sum(F.col("price") * F.col("stock")).alias("stock_value"))
            .orderBy("id_category"))


def approx_distinct_products_per_day(sale_items: DataFrame, receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per day (HyperLogLog++, relative error ``rsd``).

    Re-sent copies do not change a distinct count, so no de-duplication is needed.
    """
    parts = task_parts(sale_items)
    days = receipts.select("id_check", F.to_date("created_at").alias("day"))
    lines = dealt(sale_items.select("id_check", "id_product"), parts, "id_check").join(dealt(days, parts, "id_check"), "id_check")
    return (lines.groupBy("day").agg(F.approx_count_distinct("id_product", rsd).alias("products"))
            .orderBy("day"))


def approx_receipt_total_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: receipts with lines and approximate median / 90th percentile of totals."""
    per_receipt = receipt_summary(lines)
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (per_receipt.groupBy("month").agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
            .select("month", "receipts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
            .orderBy("month"))


def top_products_by_lines(sale_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on the most sale lines (each id once), ties by id.

    Counts are exact: a grouped count combines map-side, so a product on a tenth of all
    lines still reduces to one partial row per partition; exact counts meet any error
    allowance an estimate would.
    """
    unique = dealt(sale_items.select("id_sale", "id_product"), task_parts(sale_items), "id_sale").dropDuplicates(["id_sale"])
    return (unique.groupBy("id_product").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("lines"), F.asc("id_product")).limit(k))


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Returned lines (negative quantities) per product: count, quantity and value refunded."""
    returned = lines.filter(F.col("quantity") < 0)
    return (returned.groupBy("id_product", "name_product")
            .agg(F.count(F.lit(1)).alias("return_lines"), (-F.sum("quantity")).alias("returned_qty"),
                 (-F.sum("amount")).alias("refunded"))
            .orderBy(F.desc("refunded"), "id_product"))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Receipts, lines and revenue per hour of the day over all days, for till staffing."""
    per_receipt = (lines.groupBy("id_check", "created_at")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    return (per_receipt.groupBy(F.hour("created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("n").alias("lines"), F.sum("total").alias("revenue"))
            .orderBy("hour"))
