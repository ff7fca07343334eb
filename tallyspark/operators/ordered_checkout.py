"""Checkout in time order, also for products whose sales no single task could follow.

Carts are taken in order of their latest net-line ts, then cart id. A line is checked against the
stock at the start of its cart: the stored stock minus the accepted quantities of all earlier
carts; lines of one cart do not see each other.

The lines are sorted by product and cart and cut into partitions, so a popular product spans
several of them. Each partition can be walked on its own once the stock that it starts with is
known. To find it, a partition is summed up by size class, where class ``k`` holds quantities from
``2**k`` up to ``2**(k+1)``. While a product's stock is in class ``k`` itself, all smaller quantities
are accepted and all larger ones rejected, and one of its own class that is accepted takes the stock
out of the class. So the sums tell the stock after a partition unless the stock leaves its class
there. Only then are its lines walked to find out. As the stock never rises, this happens at most
once per class: the number of such walks grows with the logarithm of the stock, not with the sales.

Stock is counted in exact decimals of any size; a stored number counts as its shortest text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_decimal_text
from tallyspark.session import materialize

# Digits enough to add any two finite doubles without rounding.
EXACT = Context(prec=1200)

_LINE = "cart_id long, line_no long, id_product long, quantity double, stock_before double, status string"


@dataclass
class _Shelf:
    """The stock of one product while its carts pass."""

    stock: Decimal
    cart: tuple | None = None
    at_start: Decimal = Decimal(0)

    def take(self, cart: tuple, quantity: float, status: str | None) -> str:
        """The status of a line; ``status`` is given if it was rejected without regard to the stock."""
        if cart != self.cart:
            self.cart, self.at_start = cart, self.stock
        if status is not None:
            return status
        amount = Decimal(repr(quantity))
        if amount > self.at_start:
            return "over_stock"
        self.stock = EXACT.subtract(self.stock, amount)
        return "ok"


def _rows(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    return zip(pdf["id_product"].tolist(), zip(pdf["_cart_ts"].tolist(), pdf["cart_id"].tolist()),
               pdf["quantity"].tolist(), pdf["_rejected"].tolist(), *(pdf[c].tolist() for c in columns))


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The status of every line and the stock its cart started with."""
    product, shelf = None, None
    for pdf in batches:
        before, status = [], []
        for line_product, cart, quantity, rejected, start in _rows(pdf, "_start"):
            if line_product != product:
                product, shelf = line_product, _Shelf(Decimal(start))
            status.append(shelf.take(cart, quantity, rejected))
            before.append(float(shelf.at_start))
        yield pdf[["cart_id", "line_no", "id_product", "quantity"]].assign(
            stock_before=before, status=pd.Series(status, index=pdf.index, dtype=object))


def _left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stock that each product has after its lines."""
    shelves: dict[int, _Shelf] = {}
    for pdf in batches:
        for product, cart, quantity, rejected, start in _rows(pdf, "_start"):
            if product not in shelves:
                shelves[product] = _Shelf(Decimal(start))
            shelves[product].take(cart, quantity, rejected)
    yield pd.DataFrame({"id_product": list(shelves), "left": [str(shelf.stock) for shelf in shelves.values()]}, dtype=object)


def _size(stock: Decimal) -> int:
    """The class of a positive stock: the largest ``k`` with ``2**k`` at most that stock."""
    k = math.frexp(float(stock))[1] - 1
    return k - 1 if EXACT.power(Decimal(2), k) > stock else k


@dataclass
class _Piece:
    """What the lines of a product in one partition take from a stock, by size class."""

    sums: dict[int, Decimal] = field(default_factory=dict)
    #: The smallest starting stock from which a quantity of the class itself is accepted.
    fits: dict[int, Decimal] = field(default_factory=dict)

    def smaller(self, size: int) -> Decimal:
        total = Decimal(0)
        for k, amount in self.sums.items():
            if k < size:
                total = EXACT.add(total, amount)
        return total

    def after(self, stock: Decimal) -> Decimal | None:
        """The stock after these lines, or None if it leaves its class among them."""
        if stock <= 0:
            return stock
        size = _size(stock)
        if size in self.fits and self.fits[size] <= stock:
            return None
        left = EXACT.subtract(stock, self.smaller(size))
        return left if left > 0 and _size(left) == size else None


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per product and size class: ``sums`` and ``fits`` of its :class:`_Piece`."""
    pieces: dict[tuple[int, int], _Piece] = {}
    cart, waiting = None, []
    for pdf in batches:
        for product, line_cart, quantity, rejected, part in _rows(pdf, "_part"):
            if rejected is not None:
                continue
            if (product, line_cart) != cart:
                for piece, size, amount in waiting:  # a cart's own lines do not see each other
                    piece.sums[size] = EXACT.add(piece.sums.get(size, Decimal(0)), amount)
                cart, waiting = (product, line_cart), []
            piece = pieces.setdefault((product, part), _Piece())
            amount = Decimal(repr(quantity))
            size = math.frexp(quantity)[1] - 1
            needed = EXACT.add(amount, piece.smaller(size))
            piece.fits[size] = min(needed, piece.fits.get(size, needed))
            waiting.append((piece, size, amount))
    for piece, size, amount in waiting:
        piece.sums[size] = EXACT.add(piece.sums.get(size, Decimal(0)), amount)
    yield pd.DataFrame(
        [(*key, size, str(piece.sums[size]), str(piece.fits[size])) for key, piece in pieces.items() for size in piece.sums],
        columns=["id_product", "_part", "size", "sum", "fit"], dtype=object)


def _starting_stocks(known: DataFrame) -> list[tuple[int, int, str]]:
    """``id_product``, ``_part`` and starting stock for the products that span several partitions.

    A boundary between partitions splits at most one product, so there are fewer than two pieces
    for each partition, and the driver can follow them.
    """
    extent = (known.groupBy("id_product").agg(F.min("_part").alias("low"), F.max("_part").alias("high"),
                                              F.first("_start").alias("start")).where("low < high").collect())
    if not extent:
        return []
    spark = known.sparkSession
    spanning = F.broadcast(spark.createDataFrame([(r["id_product"],) for r in extent], "id_product long"))
    lines = known.join(spanning, "id_product", "left_semi")
    pieces: dict[tuple[int, int], _Piece] = {}
    # Of two partitions only the first has to be walked, which needs no sums.
    summed = {r["id_product"] for r in extent if r["high"] - r["low"] > 1}
    sums = (lines.where(F.col("id_product").isin(list(summed)))
            .mapInPandas(_sum_up, "id_product long, _part int, size int, sum string, fit string").collect() if summed else [])
    for r in sums:
        piece = pieces.setdefault((r["id_product"], r["_part"]), _Piece())
        piece.sums[r["size"]], piece.fits[r["size"]] = Decimal(r["sum"]), Decimal(r["fit"])

    starts: dict[tuple[int, int], Decimal] = {}
    at = {r["id_product"]: (r["low"], Decimal(r["start"])) for r in extent}
    last = {r["id_product"]: r["high"] for r in extent}
    while at:
        leaving = {}
        for product, (part, stock) in at.items():
            while part <= last[product]:
                starts[product, part] = stock
                after = pieces.get((product, part), _Piece()).after(stock) if product in summed else None
                if after is None:
                    leaving[product] = part
                    break
                part, stock = part + 1, after
        leaving = {product: part for product, part in leaving.items() if part < last[product]}
        if not leaving:
            break
        here = F.broadcast(spark.createDataFrame(
            [(product, part, str(starts[product, part])) for product, part in leaving.items()],
            "id_product long, _part int, _start string"))
        left = (lines.where(F.col("_part").isin(list(set(leaving.values())))).drop("_start")
                .join(here, ["id_product", "_part"]).mapInPandas(_left_over, "id_product long, left string").collect())
        at = {r["id_product"]: (leaving[r["id_product"]] + 1, Decimal(r["left"])) for r in left}
    return [(product, part, str(stock)) for (product, part), stock in starts.items()]


def checkout_in_time_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Status and starting stock of every net line when carts check out in time order.

    ``lines`` are net cart lines (``cart_id, line_no, id_product, quantity, ts``); the stock in
    ``products`` is a number or its decimal text, and null counts as none. The result has
    ``cart_id, line_no, id_product, quantity, stock_before, status`` with the statuses
    ``no_product``, ``bad_quantity``, ``non_positive``, ``over_stock``, ``ok``.
    """
    order = lines.groupBy("cart_id").agg(F.max("ts").alias("_cart_ts"))
    shelf = products.select("id_product", F.coalesce(F.col("stock").cast("string"), F.lit("0")).alias("_start"))
    quantity = F.col("quantity")
    rows = (lines.join(order, "cart_id").join(shelf, "id_product", "left")
            .select("cart_id", "line_no", "id_product", parse_decimal_text(quantity).alias("quantity"), "_cart_ts", "_start")
            .withColumn("_rejected", F.when(quantity.isNull(), "bad_quantity").when(quantity <= 0, "non_positive")))
    unknown = rows.where("_start is null").select(
        "cart_id", "line_no", "id_product", "quantity", F.lit(None).cast("double").alias("stock_before"),
        F.lit("no_product").alias("status"))
    keys = ["id_product", "_cart_ts", "cart_id"]
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = materialize(rows.where("_start is not null").repartitionByRange(partitions, *keys)
                        .sortWithinPartitions(*keys, "line_no").withColumn("_part", F.spark_partition_id()))
    starts = _starting_stocks(known)
    if starts:
        table = F.broadcast(lines.sparkSession.createDataFrame(starts, "id_product long, _part int, _own string"))
        known = (known.join(table, ["id_product", "_part"], "left")
                 .withColumn("_start", F.coalesce("_own", "_start")))
    return known.mapInPandas(_walk, _LINE).unionByName(unknown)
