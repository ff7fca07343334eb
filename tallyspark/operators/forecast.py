"""Next-week demand per product from its daily sales, for restocking.

The forecast for the seven days after ``as_of`` is a weighted sum of the quantities sold
in each of the last four weeks (most recent week weighted most). Days without sales
count as zero, so a product that stopped selling decays towards zero. One grouped pass
over the daily sales does the work; every catalogue product gets a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.joins import dealt, task_parts

# Weights of the last four weeks, most recent first; they sum to 1.
WEEK_WEIGHTS = (0.4, 0.3, 0.2, 0.1)


def history(receipts: DataFrame, as_of: dt.date, weeks: int = len(WEEK_WEIGHTS)) -> DataFrame:
    """Receipts of the ``weeks`` weeks up to ``as_of``, as a range filter that reaches the scan."""
    first, after = (F.lit(f"{as_of + dt.timedelta(days=d)} 00:00:00").cast("timestamp_ntz") for d in (1 - 7 * weeks, 1))
    return receipts.filter((F.col("created_at") >= first) & (F.col("created_at") < after))


def daily_quantities(sale_items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Quantity sold per product and day (returns net out, re-sent lines count once).

    The lines are summed per product and day where the receipt join left them, before they
    meet the catalogue, so a product on a tenth of all lines sends one row per task and day.
    """
    days = receipts.select("id_check", F.to_date("created_at").alias("day"))
    parts = task_parts(sale_items)
    lines = (dealt(sale_items.select("id_sale", "id_check", "id_product", "quantity"), parts, "id_check")
             .join(dealt(days, parts, "id_check"), "id_check")
             .dropDuplicates(["id_check", "id_sale"]))
    return lines.groupBy("id_product", "day").agg(F.sum("quantity").alias("qty"))


def forecast_next_week(daily: DataFrame, products: DataFrame, as_of: dt.date,
                       weights: tuple[float, ...] = WEEK_WEIGHTS) -> DataFrame:
    """Per product: last week's quantity, the weighted forecast and the days with sales.

    ``as_of`` is the last day of history; week ``w`` covers days ``as_of - 7w - 6`` to
    ``as_of - 7w``.
    """
    horizon = 7 * len(weights)
    age = F.datediff(F.lit(as_of), F.col("day"))
    recent = daily.filter((age >= 0) & (age < horizon)).withColumn("_week", F.floor(age / 7).cast("int"))
    sums = [F.sum(F.when(F.col("_week") == w, F.col("qty")).otherwise(0.0)).alias(f"_w{w}")
            for w in range(len(weights))]
    per_product = recent.groupBy("id_product").agg(*sums, F.count(F.lit(1)).alias("history_days"))
    forecast = sum((F.col(f"_w{w}") * weights[w] for w in range(len(weights))), F.lit(0.0))
    return (products.select("id_product", "name_product").join(per_product, "id_product", "left")
            .select("id_product", "name_product", F.lit(as_of).alias("as_of"),
                    F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
                    F.coalesce(F.col("_w0"), F.lit(0.0)).alias("last_week_qty"),
                    F.coalesce(forecast, F.lit(0.0)).alias("forecast_qty"))
            .orderBy(F.desc("forecast_qty"), "id_product"))


def last_sale_day(sale_items: DataFrame, receipts: DataFrame) -> dt.date | None:
    """The latest day with sale lines (a single value)."""
    parts = task_parts(sale_items)
    sold = dealt(receipts, parts, "id_check").join(dealt(sale_items.select("id_check"), parts, "id_check"), "id_check", "left_semi")
    return sold.agg(F.max(F.to_date("created_at")).alias("d")).first()["d"]
