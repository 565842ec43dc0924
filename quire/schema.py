"""Schemas, keys and declared text widths of the store and request tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

BOOK = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("no_of_copies", T.LongType()),
])
BOOK_AUTHOR = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("author_name", T.StringType()),
])
CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("credit_card_no", T.StringType()),
])
ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_status", T.StringType()),
    T.StructField("charge", MONEY),
    T.StructField("customer_id", T.StringType()),
])
ORDER_LINE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

CART_LINE = T.StructType([
    T.StructField("cart_seq", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])
ORDER_ALTERATION = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])
SHIPMENT_REQUEST = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("confirm", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
QUERY_REQUEST = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("year", T.IntegerType()),
])
FEED_LINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Physical table name -> schema. The five store tables come first, in load order.
STORE_TABLES = {
    "book": BOOK,
    "book_author": BOOK_AUTHOR,
    "customer_account": CUSTOMER,
    "book_order": ORDERS,
    "order_line": ORDER_LINE,
}
REQUEST_TABLES = {
    "cart_line": CART_LINE,
    "order_alteration": ORDER_ALTERATION,
    "shipment_request": SHIPMENT_REQUEST,
    "query_request": QUERY_REQUEST,
    "feed_line": FEED_LINE,
}
ALL_TABLES = {**STORE_TABLES, **REQUEST_TABLES}

# Primary keys of the store tables.
PRIMARY_KEYS = {
    "book": ["isbn"],
    "book_author": ["isbn", "author_name"],
    "customer_account": ["customer_id"],
    "book_order": ["order_id"],
    "order_line": ["order_id", "isbn"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("book_author", "isbn", "book", "isbn"),
    ("book_order", "customer_id", "customer_account", "customer_id"),
    ("order_line", "order_id", "book_order", "order_id"),
    ("order_line", "isbn", "book", "isbn"),
]

# Declared widths (characters) of the text columns, per table.
TEXT_WIDTHS = {
    "book": {"isbn": 13, "title": 100},
    "book_author": {"isbn": 13, "author_name": 50},
    "customer_account": {"customer_id": 10, "name": 50, "shipping_address": 200,
                         "credit_card_no": 19},
    "book_order": {"order_id": 8, "shipping_status": 1, "customer_id": 10},
    "order_line": {"order_id": 8, "isbn": 13},
}

# Columns that may hold NULL; every other store column is required.
NULLABLE = {("book_order", "customer_id")}

# Business date stored with the application when nothing else is known.
DEFAULT_STORED_DATE = "2024-02-02"
