"""Catalogue maintenance: new products from typed-in rows, and stock deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import assign_dense_ids
from tallyspark.functions.numbers import exact_difference, exact_plus, exact_total, parse_decimal_text, parse_integer_text, strip_text

def add_products(products: DataFrame, raw: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Add raw rows ``row_no, name, price, id_category, quantity`` (all text) as products.

    A row needs a non-empty name, a finite decimal price, an integer category and a finite
    decimal quantity; signs, repeated names and unknown categories are not checked.
    Accepted rows get dense ids from ``first_id`` in ``row_no`` order.
    Returns (products with the new rows, rejected rows with a reason).
    """
    name = strip_text(F.col("name"))
    price = parse_decimal_text(F.col("price"))
    category = parse_integer_text(F.col("id_category"))
    quantity = parse_decimal_text(F.col("quantity"))
    reason = (F.when(F.col("name").isNull() | (name == ""), "empty_name")
              .when(price.isNull(), "bad_price")
              .when(category.isNull(), "bad_category")
              .when(quantity.isNull(), "bad_quantity"))
    tagged = raw.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "row_no", name.alias("name_product"), price.alias("price"), category.alias("id_category"),
        quantity.alias("stock"))
    added = assign_dense_ids(accepted, ["row_no"], "id_product", start=first_id)
    merged = products.unionByName(added.select(*products.columns))
    rejected = tagged.filter(F.col("reason").isNotNull()).select("row_no", "name", "price", "id_category",
                                                                  "quantity", "reason")
    return merged, rejected


def restock(products: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add delivered quantities (``row_no, id_product, quantity`` as text) to known products.

    Quantities may be negative (corrections). Rows naming an unknown or unparsable id, or
    with a quantity that is not a finite number, are rejected. Several deliveries of one
    product add up. Returns (products with new stock, rejected rows with a reason).
    """
    parsed = deliveries.select("row_no", F.col("id_product").alias("id_text"), F.col("quantity").alias("qty_text"),
                               parse_integer_text(F.col("id_product")).alias("id_product"),
                               parse_decimal_text(F.col("quantity")).alias("qty"))
    known = parsed.join(products.select("id_product", F.lit(True).alias("_known")), "id_product", "left")
    reason = (F.when(F.col("id_product").isNull() | F.col("_known").isNull(), "unknown_product")
              .when(F.col("qty").isNull(), "bad_quantity"))
    tagged = known.withColumn("reason", reason)
    delivered = (tagged.filter(F.col("reason").isNull()).groupBy("id_product")
                 .agg(exact_total(F.col("qty")).alias("_delivered")))
    updated = (products.join(delivered, "id_product", "left")
               .select("id_product", "name_product", "price", "id_category",
                       exact_plus(F.col("stock"), F.coalesce("_delivered", F.lit("0"))).cast("double").alias("stock")))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        "row_no", F.col("id_text").alias("id_product"), F.col("qty_text").alias("quantity"), "reason")
    return updated, rejected


def new_products(entries: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Products of the ``new`` rows of warehouse entries, with their ``row_no``; and the rejected rows.

    A row needs a name, which is kept as typed, a finite decimal price and quantity and a whole
    category number. Ids are dense from ``first_id`` in ``row_no`` order.
    """
    typed = entries.filter("action = 'new'").select(
        "row_no", "name_product", parse_decimal_text(F.col("price")).alias("price"),
        parse_integer_text(F.col("id_category")).alias("id_category"),
        parse_decimal_text(F.col("quantity")).alias("stock"))
    reason = (F.when(F.coalesce("name_product", F.lit("")) == "", "empty_name")
              .when(F.col("price").isNull(), "bad_price")
              .when(F.col("id_category").isNull(), "bad_category")
              .when(F.col("stock").isNull(), "bad_quantity"))
    tagged = typed.withColumn("reason", reason)
    added = assign_dense_ids(tagged.filter("reason is null"), ["row_no"], "id_product", start=first_id)
    return (added.select("row_no", "id_product", "name_product", "price", "id_category", "stock"),
            tagged.filter("reason is not null").select("row_no", "reason"))


def checked_deliveries(entries: DataFrame, products: DataFrame) -> DataFrame:
    """``delivery`` rows of warehouse entries: ``row_no, id_product, quantity`` and why a row is rejected."""
    known = products.select("id_product", F.lit(True).alias("_known")).distinct()
    return (entries.filter("action = 'delivery'")
            .select("row_no", "id_product", parse_decimal_text(F.col("quantity")).alias("quantity"))
            .join(known, "id_product", "left")
            .select("row_no", "id_product", "quantity",
                    F.when(F.col("_known").isNull(), "unknown_product")
                    .when(F.col("quantity").isNull(), "bad_quantity").alias("reason")))


def stock_after_deliveries(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Products with the delivered quantities added, in exact decimals."""
    sums = deliveries.groupBy("id_product").agg(exact_total(F.col("quantity")).alias("_sum"))
    return (products.join(sums, "id_product", "left")
            .select("id_product", "name_product", "price", "id_category",
                    exact_plus(F.col("stock"), F.coalesce("_sum", F.lit("0"))).cast("double").alias("stock")))


def balance(products: DataFrame, received: DataFrame, sold: DataFrame, refused: DataFrame) -> DataFrame:
    """Opening stock, quantities received, sold and refused, and closing stock of every product.

    ``received`` and ``refused`` are lines of ``id_product, quantity``; ``sold`` has totals. Products
    that only ``received`` knows open with nothing.
    """
    def total(lines: DataFrame, name: str) -> DataFrame:
        return lines.groupBy("id_product").agg(exact_total(F.col("quantity")).alias(name))

    none = F.lit("0")
    moved = (products.select("id_product", F.col("stock").cast("string").alias("opening"))
             .join(total(received, "received"), "id_product", "full").join(sold, "id_product", "left")
             .join(total(refused, "refused"), "id_product", "left")
             .select("id_product", *(F.coalesce(c, none).alias(c) for c in ("opening", "received", "sold", "refused"))))
    closing = exact_difference(exact_plus(F.col("opening"), F.col("received")), F.col("sold"))
    return moved.withColumn("closing", closing).select(
        "id_product", *(F.col(c).cast("double").alias(c) for c in ("opening", "received", "sold", "refused", "closing")))
