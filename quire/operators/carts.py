"""Carts: consolidation, pricing, admission, order ids and placed orders.

Placing carts is a function from the old store to new tables plus one outcome
per cart line. The result equals typing the carts one at a time in
``cart_seq`` order: a cart belongs to the customer of its lowest line, an
unknown customer loses the whole cart, an unknown book loses its line, and
stock admission is the ordered per-ISBN fold of ``quire.operators.fold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import full_match, zero_pad8
from quire.operators.fold import fold_cart_lines
from quire.operators.lookups import distinct_cart_lines
from quire.operators.running import with_running
from quire.schema import MONEY
from quire.session import checkpointed
from quire.store import STORE_RULE_SQL, Store

# Reference statements (DuckDB dialect).
CONSOLIDATE_CARTS_SQL = """
SELECT cart_seq, isbn, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS line_count,
       min(line_no) AS first_line_no
FROM (SELECT DISTINCT cart_seq, line_no, customer_id, isbn, quantity FROM cart_line)
GROUP BY cart_seq, isbn
"""
PRICE_CARTS_SQL = "WITH" + STORE_RULE_SQL + """
SELECT l.cart_seq, CAST(sum(l.quantity * coalesce(b.unit_price, 0)) AS DECIMAL(18,2)) AS charge
FROM (SELECT DISTINCT cart_seq, line_no, isbn, quantity FROM cart_line) l
LEFT JOIN clean_book b USING (isbn)
GROUP BY l.cart_seq
"""

# Width of the cart_seq ranges numbered together when assigning order ids.
ID_BUCKET = 1 << 20
LAST_ORDER_NUMBER = 99_999_999


def consolidate_carts(cart_line: DataFrame) -> DataFrame:
    """One row per cart and distinct ISBN: summed quantity, line count, first line."""
    return (distinct_cart_lines(cart_line).groupBy("cart_seq", "isbn")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count("*").alias("line_count"),
                 F.min("line_no").alias("first_line_no")))


def _price_or_zero(col: str = "unit_price") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast(MONEY))


def price_carts(store: Store, cart_line: DataFrame) -> DataFrame:
    """Each cart's charge: sum of quantity x unit price over all its lines,
    unknown books and NULL prices counting 0, exact to the cent."""
    lines = distinct_cart_lines(cart_line).select("cart_seq", "isbn", "quantity")
    priced = lines.join(store.book.select("isbn", "unit_price"), "isbn", "left")
    return (priced.groupBy("cart_seq")
            .agg(F.sum(F.col("quantity") * _price_or_zero()).cast(MONEY).alias("charge")))


def cart_lines_with_customer(cart_line: DataFrame) -> DataFrame:
    """Distinct cart lines, each tagged with its cart's customer (lowest line_no)."""
    cart = Window.partitionBy("cart_seq")
    return (distinct_cart_lines(cart_line)
            .select("cart_seq", "line_no", "isbn", "quantity",
                    F.min_by("customer_id", "line_no").over(cart).alias("customer_id")))


def admit_cart_lines(store: Store, cart_line: DataFrame, strict: bool = False,
                     hot_lines: int | None = None, chunk_lines: int | None = None) -> DataFrame:
    """Decide every cart line; first match wins.

    ``unknown_customer`` (whole cart), ``unknown_book``, ``bad_quantity``
    (strict only: quantity <= 0), ``insufficient_stock``, else ``applied``.
    Returns cart_seq, line_no, customer_id, isbn, quantity, outcome and
    stock_before (the stock the line was judged against). ISBNs with more
    than ``hot_lines`` lines are admitted in parallel chunks (default: the
    fold's threshold). The lines are stored with what the store says about
    them, since the fold reads them several times.
    """
    lines = cart_lines_with_customer(cart_line)
    customers = store.customer_account.select("customer_id", F.lit(True).alias("_cust"))
    books = store.book.select("isbn", F.col("no_of_copies").alias("stock"),
                              F.lit(True).alias("_book"))
    pre = (F.when(F.col("_cust").isNull(), "unknown_customer")
           .when(F.col("_book").isNull(), "unknown_book"))
    events = checkpointed(
        lines.join(customers, "customer_id", "left").join(books, "isbn", "left")
        .select("cart_seq", "line_no", "customer_id", "isbn", "quantity", "stock", pre.alias("pre")))
    split = {k: v for k, v in (("hot_lines", hot_lines), ("chunk_lines", chunk_lines)) if v}
    bad = F.lit(strict) & (F.col("quantity") <= 0)
    # A line without a quantity takes no stock but shows what there is.
    decided = fold_cart_lines(events.withColumn("quantity", F.when(bad, None).otherwise(F.col("quantity"))),
                              strict, **split)
    outcome = (F.when(bad & ~F.col("outcome").startswith("unknown"), "bad_quantity")
               .otherwise(F.col("outcome")))
    return (events.drop("pre", "stock").join(decided, ["cart_seq", "line_no"])
            .select("cart_seq", "line_no", "customer_id", "isbn", "quantity", outcome.alias("outcome"),
                    "stock_before"))


def highest_order_number(book_order: DataFrame) -> F.Column:
    """Scalar: the highest order id made of exactly 8 ASCII digits, or -1."""
    numeric = book_order.filter(full_match(F.col("order_id"), "[0-9]{8}"))
    return F.coalesce(numeric.agg(F.max(F.col("order_id").cast("long"))).scalar(), F.lit(-1))


def assign_order_ids(admitted: DataFrame, book_order: DataFrame) -> DataFrame:
    """Consecutive 8-digit ids, in cart_seq order, for carts with an applied line.

    Ids continue from the highest numeric stored id (or start at 00000000).
    Carts are numbered inside bounded cart_seq ranges and each range is offset
    by the placed carts of all earlier ranges, so no step ranks every cart in
    one task. Fails when an id would pass 99999999.
    """
    placed = (admitted.filter(F.col("outcome") == "applied").select("cart_seq").distinct()
              .withColumn("_bucket", F.floor(F.col("cart_seq") / F.lit(ID_BUCKET)).cast("long")))
    counts = placed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("cart_seq")
    number = (highest_order_number(book_order) + F.col("_offset")
              + F.row_number().over(within))
    checked = F.when(number > LAST_ORDER_NUMBER,
                     F.raise_error(F.lit("order ids exhausted: an id would exceed 99999999"))
                     ).otherwise(number)
    return (placed.join(offsets, "_bucket")
            .select("cart_seq", zero_pad8(checked.cast("long")).alias("order_id")))


def placed_order_headers(store: Store, admitted: DataFrame, ids: DataFrame,
                         as_of) -> DataFrame:
    """New order headers: dated ``as_of``, status 'N', charged quantity x price
    over the cart's applied lines (NULL price reads 0), for the cart's customer."""
    applied = admitted.filter(F.col("outcome") == "applied")
    priced = applied.join(store.book.select("isbn", "unit_price"), "isbn", "left")
    charges = (priced.groupBy("cart_seq")
               .agg(F.sum(F.col("quantity") * _price_or_zero()).cast(MONEY).alias("charge"),
                    F.first("customer_id").alias("customer_id")))
    return (ids.join(charges, "cart_seq")
            .select("order_id", F.lit(as_of).cast("date").alias("order_date"),
                    F.lit("N").alias("shipping_status"), "charge", "customer_id"))


def placed_order_lines(admitted: DataFrame, ids: DataFrame) -> DataFrame:
    """New order lines: one per new order and ISBN, repeated ISBNs of a cart merged."""
    applied = admitted.filter(F.col("outcome") == "applied")
    return (applied.join(ids, "cart_seq").groupBy("order_id", "isbn")
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))


def applied_quantities(admitted: DataFrame) -> DataFrame:
    """Copies taken per ISBN by applied cart lines (negative lines give back)."""
    return (admitted.filter(F.col("outcome") == "applied").groupBy("isbn")
            .agg(F.sum("quantity").cast("bigint").alias("placed")))


def stock_after_orders(store: Store, admitted: DataFrame) -> DataFrame:
    """Every book's stock before and after the placed carts (NULL stays NULL)."""
    taken = applied_quantities(admitted)
    return (store.book.join(taken, "isbn", "left")
            .select("isbn", F.col("no_of_copies").alias("no_of_copies_before"),
                    (F.col("no_of_copies") - F.coalesce("placed", F.lit(0)))
                    .cast("bigint").alias("no_of_copies")))


def line_outcomes(admitted: DataFrame, ids: DataFrame) -> DataFrame:
    """Per cart line: its outcome and its cart's new order id (NULL if none)."""
    return (admitted.join(ids, "cart_seq", "left")
            .select("cart_seq", "line_no", "outcome", "order_id"))


def unmet_demand(store: Store, admitted: DataFrame) -> DataFrame:
    """Books with cart lines refused for lack of stock, and what would have served all.

    ``extra_copies`` is the least addition to a book's stock with which every
    line of it by a known customer is applied. All lines then take their copies,
    so each must fit what the carts before its own leave: the need of a cart is
    its largest line plus all quantities of earlier carts, a running sum.
    ``admitted`` (from ``admit_cart_lines``) is read several times: pass a
    written table.
    """
    refused = (admitted.filter(F.col("outcome") == "insufficient_stock").groupBy("isbn")
               .agg(F.count("*").alias("refused_lines"), F.sum("quantity").cast("bigint").alias("refused_copies"),
                    F.countDistinct("customer_id").alias("customers")))
    taking = (admitted.filter(F.col("outcome").isin("applied", "insufficient_stock"))
              .groupBy("isbn", "cart_seq").agg(F.sum("quantity").alias("taken"), F.max("quantity").alias("largest")))
    needed = (with_running(taking, ["isbn"], "cart_seq", {"upto": F.col("taken")})
              .groupBy("isbn").agg(F.max(F.col("upto") - F.col("taken") + F.col("largest")).alias("needed")))
    stock = F.coalesce("no_of_copies", F.lit(0))
    return (store.book.join(refused, "isbn").join(needed, "isbn")
            .select("isbn", "title", "refused_lines", "refused_copies", "customers",
                    F.greatest(F.col("needed") - stock, F.lit(0)).cast("bigint").alias("extra_copies")))
