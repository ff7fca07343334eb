"""Till checkout as set-based jobs over the cart event feed.

A cart is built from ``cart_events``: an ``add`` row opens line ``(cart_id, line_no)``
and a ``remove`` row with the same cart and line number cancels it, whenever it
arrives. Identical repeated rows count once; if a line was added several times the
earliest add (then the smallest product id) holds. Net lines are validated against the
catalogue and the stored stock, priced at the current price, and turned into receipts,
sale lines and new stock levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import assign_dense_ids
from tallyspark.functions.numbers import exact_difference, exact_total, format_2dp, parse_decimal_text, shortest_text
# Checkout in time order, where each cart sees the stock left by the earlier ones.
from tallyspark.operators.ordered_checkout import checkout_in_time_order

__all__ = ["checkout_in_time_order"]

STATUS_ORDER = ("no_product", "bad_quantity", "non_positive", "over_stock", "ok")
DEFAULT_CASHIER = 1


def net_cart(cart_events: DataFrame) -> DataFrame:
    """Lines left after removals: ``cart_id, line_no, id_product, quantity, ts``.

    One aggregate per ``(cart_id, line_no)`` finds the winning add and whether any remove
    names the line; repeated identical rows cannot change either, so they need no
    separate de-duplication pass.
    """
    is_add = F.col("action") == "add"
    # Ties on (ts, id_product) prefer a typed quantity over a missing one.
    add = F.min(F.when(is_add, F.struct("ts", "id_product", F.col("quantity").isNull().alias("_q_missing"),
                                        "quantity"))).alias("_add")
    removed = F.max((F.col("action") == "remove").cast("int")).alias("_removed")
    lines = cart_events.groupBy("cart_id", "line_no").agg(add, removed)
    return (lines.filter(F.col("_add").isNotNull() & (F.col("_removed") == 0))
            .select("cart_id", "line_no", "_add.id_product", "_add.quantity", "_add.ts"))


def _pre_status(product_known, qty):
    return (F.when(~product_known, "no_product")
            .when(qty.isNull(), "bad_quantity")
            .when(qty <= 0, "non_positive"))


def validate_cart_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Status of each net line, first match in :data:`STATUS_ORDER`.

    Each line is checked alone against the product's stored stock. Adds the parsed
    ``quantity`` (null when unparsable), ``price``, ``name_product`` and ``stock``.
    """
    p = products.select("id_product", "name_product", "price", "stock", F.lit(True).alias("_known"))
    joined = lines.withColumnRenamed("quantity", "quantity_text").join(p, "id_product", "left")
    joined = joined.withColumn("quantity", parse_decimal_text(F.col("quantity_text")))
    known = F.col("_known").isNotNull()
    status = F.coalesce(_pre_status(known, F.col("quantity")),
                        F.when(F.col("quantity") > F.col("stock").cast("double"), "over_stock").otherwise("ok"))
    return joined.withColumn("status", status).drop("_known")


def validate_in_time_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Like :func:`validate_cart_lines`, each cart against the stock that earlier carts left."""
    keys = ["cart_id", "line_no"]
    return (checkout_in_time_order(lines, products).join(lines.select(*keys, "ts"), keys)
            .join(products.select("id_product", "name_product", "price"), "id_product", "left"))


def cart_line_status(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The public view of validation: one row per net line."""
    return validate_cart_lines(lines, products).select("cart_id", "line_no", "id_product", "quantity", "status")


def ok_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("status") == "ok")


def price_cart_lines(checked: DataFrame) -> DataFrame:
    """Amount of each accepted line at the current price; repeated products stay separate."""
    return ok_lines(checked).select(
        "cart_id", "line_no", "id_product", "name_product", "quantity", "price",
        (F.col("price") * F.col("quantity")).alias("line_total"))


def checkout_times(checked: DataFrame) -> DataFrame:
    """Carts with at least one accepted line, their checkout time (latest net-line ts),
    accepted line count and total."""
    is_ok = F.col("status") == "ok"
    return (checked.groupBy("cart_id")
            .agg(F.max("ts").alias("created_at"),
                 F.count(F.when(is_ok, F.lit(1))).alias("n_lines"),
                 F.sum(F.when(is_ok, F.col("price") * F.col("quantity"))).alias("total"))
            .filter(F.col("n_lines") > 0))


def create_receipts(checked: DataFrame, first_id: int, cashier: int = DEFAULT_CASHIER) -> DataFrame:
    """One new receipt per cart with accepted lines, ids dense from ``first_id`` in order of
    checkout time, then cart id."""
    carts = checkout_times(checked)
    numbered = assign_dense_ids(carts, ["created_at", "cart_id"], "id_check", start=first_id)
    return numbered.select("cart_id", "id_check", "created_at", F.lit(cashier).cast("bigint").alias("id_cashier"),
                           "n_lines", "total")


def append_sale_items(checked: DataFrame, receipts: DataFrame, first_id: int) -> DataFrame:
    """Sale lines of accepted cart lines under their new receipt ids; ids dense from
    ``first_id`` by receipt id then line number. No price is stored; the cart line is."""
    lines = ok_lines(checked).select("cart_id", "line_no", "id_product", "quantity")
    with_check = lines.join(receipts.select("cart_id", "id_check", "created_at", "id_cashier"), "cart_id")
    numbered = assign_dense_ids(with_check, ["id_check", "line_no"], "id_sale", start=first_id)
    return numbered.select("id_sale", "id_check", "id_product", "quantity", "cart_id", "line_no", "created_at", "id_cashier")


def decrement_stock(products: DataFrame, checked: DataFrame) -> DataFrame:
    """Products with the accepted quantities subtracted (no floor at zero)."""
    return stock_after_sales(products, ok_lines(checked))


def stock_after_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with the quantities of ``lines`` (``id_product``, ``quantity``) subtracted."""
    return stock_left(products, lines.groupBy("id_product").agg(exact_total(F.col("quantity")).alias("sold")))


def exact_stock_left(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Products with the stock, as decimal text, that the exact totals ``id_product, sold`` leave."""
    left = exact_difference(F.col("stock"), F.coalesce("sold", F.lit("0")))
    return (products.join(sold, "id_product", "left")
            .select("id_product", "name_product", "price", "id_category", left.alias("stock")))


def stock_left(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Like :func:`exact_stock_left`, with the stock as a number."""
    return exact_stock_left(products, sold).withColumn("stock", F.col("stock").cast("double"))


def receipt_totals(checked: DataFrame) -> DataFrame:
    """Printed receipt per cart: one text per accepted line in line order, and the total.

    A line reads ``name — quantity шт. × price = amount руб.`` with two-decimal money.
    """
    ok = ok_lines(checked)
    amount = F.col("price") * F.col("quantity")
    text = F.concat(F.col("name_product"), F.lit(" — "), shortest_text(F.col("quantity")), F.lit(" шт. × "),
                    format_2dp(F.col("price")), F.lit(" = "), format_2dp(amount), F.lit(" руб."))
    grouped = ok.groupBy("cart_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("line_no"), text.alias("t")))).alias("_lines"),
        F.sum(amount).alias("total"))
    return grouped.select("cart_id", F.array_join(F.transform("_lines", lambda x: x["t"]), "\n").alias("details"),
                          "total")


def rejects_by_status(checked: DataFrame) -> DataFrame:
    """Rejected net cart lines per day of the line's add and status, for till input quality."""
    return (checked.filter(F.col("status") != "ok")
            .groupBy(F.to_date("ts").alias("day"), "status").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy("day", "status"))


def stock_after_time_order(products: DataFrame, statuses: DataFrame) -> DataFrame:
    """Products with stock after the carts taken in time order (accepted lines subtracted)."""
    sold = (statuses.filter(F.col("status") == "ok").groupBy("id_product")
            .agg(exact_total(F.col("quantity")).alias("_sold"), F.count(F.lit(1)).alias("ok_lines")))
    return (products.join(sold, "id_product", "left")
            .select("id_product", "name_product", F.col("stock").alias("stock_before"),
                    F.coalesce("ok_lines", F.lit(0)).cast("bigint").alias("ok_lines"),
                    exact_difference(F.col("stock"), F.coalesce("_sold", F.lit("0"))).cast("double").alias("stock_after")))
