"""Batched point lookups: each typed lookup of the application becomes a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.store import STORE_RULE_SQL, Store

# Reference statements (DuckDB dialect).
CUSTOMERS_EXIST_SQL = "WITH" + STORE_RULE_SQL + """
SELECT DISTINCT c.customer_id,
       c.customer_id IN (SELECT customer_id FROM clean_customer) AS found
FROM cart_line c
"""
CHECK_AVAILABILITY_SQL = "WITH" + STORE_RULE_SQL + """
SELECT l.cart_seq, l.line_no, l.isbn, l.quantity, b.no_of_copies,
       coalesce(b.isbn IS NOT NULL AND coalesce(b.no_of_copies, 0) >= l.quantity, false)
         AS available
FROM (SELECT DISTINCT cart_seq, line_no, isbn, quantity FROM cart_line) l
LEFT JOIN clean_book b USING (isbn)
"""
LOOKUP_PRICES_SQL = "WITH" + STORE_RULE_SQL + """
SELECT i.isbn, CAST(coalesce(b.unit_price, 0) AS DECIMAL(18,2)) AS unit_price
FROM (SELECT DISTINCT isbn FROM cart_line) i LEFT JOIN clean_book b USING (isbn)
"""
OPEN_ORDERS_SQL = "WITH" + STORE_RULE_SQL + """
SELECT order_id, shipping_status, charge, customer_id FROM clean_orders
WHERE shipping_status = 'N' AND order_id IN (SELECT order_id FROM order_alteration)
"""
SHIPPING_STATE_SQL = "WITH" + STORE_RULE_SQL + """
SELECT r.order_id, o.shipping_status,
       CASE WHEN o.order_id IS NULL THEN 'not_found'
            WHEN o.shipping_status = 'Y' THEN 'already_shipped' ELSE 'open' END AS state
FROM (SELECT DISTINCT order_id FROM shipment_request) r LEFT JOIN clean_orders o USING (order_id)
"""
ORDER_QUANTITY_SQL = "WITH" + STORE_RULE_SQL + """
SELECT o.order_id, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS quantity_sum
FROM clean_orders o LEFT JOIN clean_lines l USING (order_id)
WHERE o.order_id IN (SELECT order_id FROM shipment_request)
GROUP BY o.order_id
"""
ORDER_LINES_SQL = "WITH" + STORE_RULE_SQL + """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY isbn) AS INTEGER)
         AS book_no, isbn, quantity
FROM clean_lines
"""
UNSHIPPABLE_OPEN_ORDERS_SQL = "WITH" + STORE_RULE_SQL + """
SELECT o.order_id, o.order_date, o.customer_id, count(l.isbn) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS quantity_sum
FROM clean_orders o LEFT JOIN clean_lines l USING (order_id)
WHERE o.shipping_status = 'N'
GROUP BY o.order_id, o.order_date, o.customer_id
HAVING coalesce(max(CASE WHEN l.quantity >= 1 THEN 1 ELSE 0 END), 0) = 0
"""


def distinct_cart_lines(cart_line: DataFrame) -> DataFrame:
    """Cart lines with redelivered copies removed (one row per cart and line)."""
    return cart_line.dropDuplicates(["cart_seq", "line_no"])


def customers_exist(store: Store, cart_line: DataFrame) -> DataFrame:
    """For each customer named in the carts: does the account exist (exact id)?"""
    ids = cart_line.select("customer_id").distinct()
    known = store.customer_account.select("customer_id", F.lit(True).alias("found"))
    return (ids.join(known, "customer_id", "left")
            .select("customer_id", F.coalesce("found", F.lit(False)).alias("found")))


def check_availability(store: Store, cart_line: DataFrame) -> DataFrame:
    """Each cart line judged alone against stored stock (NULL stock reads as 0)."""
    lines = distinct_cart_lines(cart_line).select("cart_seq", "line_no", "isbn", "quantity")
    books = store.book.select("isbn", "no_of_copies", F.lit(True).alias("_known"))
    return (lines.join(books, "isbn", "left")
            .select("cart_seq", "line_no", "isbn", "quantity", "no_of_copies",
                    F.coalesce(F.col("_known")
                               & (F.coalesce("no_of_copies", F.lit(0)) >= F.col("quantity")),
                               F.lit(False)).alias("available")))


def lookup_prices(store: Store, cart_line: DataFrame) -> DataFrame:
    """Current unit price of every ISBN named in the carts; 0.00 when unknown."""
    isbns = cart_line.select("isbn").distinct()
    return (isbns.join(store.book.select("isbn", "unit_price"), "isbn", "left")
            .select("isbn", F.coalesce("unit_price", F.lit(0).cast("decimal(18,2)"))
                    .cast("decimal(18,2)").alias("unit_price")))


def open_orders(store: Store, order_alteration: DataFrame) -> DataFrame:
    """Headers of the orders named in alteration requests whose status is exactly 'N'."""
    ids = order_alteration.select("order_id").distinct()
    return (store.book_order.filter(F.col("shipping_status") == "N")
            .join(ids, "order_id", "left_semi")
            .select("order_id", "shipping_status", "charge", "customer_id"))


def shipping_state(store: Store, shipment_request: DataFrame) -> DataFrame:
    """Each order id named in shipment requests: not_found, already_shipped or open."""
    ids = shipment_request.select("order_id").distinct()
    orders = store.book_order.select("order_id", "shipping_status", F.lit(True).alias("_found"))
    state = (F.when(F.col("_found").isNull(), "not_found")
             .when(F.col("shipping_status") == "Y", "already_shipped").otherwise("open"))
    return (ids.join(orders, "order_id", "left")
            .select("order_id", "shipping_status", state.alias("state")))


def line_totals(order_line: DataFrame) -> DataFrame:
    """Per order: line count, summed quantity (0 when none) and whether any
    line holds at least one copy."""
    return order_line.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.max(F.coalesce(F.col("quantity") >= 1, F.lit(False))).alias("has_copy"))


def order_quantity(store: Store, shipment_request: DataFrame) -> DataFrame:
    """Total copies held by each existing order named in shipment requests."""
    ids = shipment_request.select("order_id").distinct()
    orders = store.book_order.select("order_id").join(ids, "order_id", "left_semi")
    lines = store.order_line.join(ids, "order_id", "left_semi")
    return (orders.join(line_totals(lines), "order_id", "left")
            .select("order_id", F.coalesce("quantity_sum", F.lit(0)).cast("bigint")
                    .alias("quantity_sum")))


def order_lines(store: Store) -> DataFrame:
    """Lines of every order numbered from 1 in ISBN order."""
    w = Window.partitionBy("order_id").orderBy("isbn")
    return store.order_line.select("order_id", F.row_number().over(w).alias("book_no"),
                                   "isbn", "quantity")


def unshippable_open_orders(store: Store) -> DataFrame:
    """Open orders (status exactly 'N') with no line holding a copy: they can never ship."""
    open_ = store.book_order.filter(F.col("shipping_status") == "N")
    return (open_.join(line_totals(store.order_line), "order_id", "left")
            .filter(~F.coalesce("has_copy", F.lit(False)))
            .select("order_id", "order_date", "customer_id",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("quantity_sum", F.lit(0)).cast("bigint").alias("quantity_sum")))
