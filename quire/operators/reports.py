"""Sales and revenue reports: copies per book, monthly shipped revenue, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.formats import is_month, iso_date
from quire.operators.answers import for_each_request
from quire.operators.running import with_running
from quire.schema import DEFAULT_STORED_DATE, MONEY_SUM
from quire.store import STORE_RULE_SQL, Store

# Reference statements (DuckDB dialect) of what the reports return.
BOOK_SALES_SQL = "WITH" + STORE_RULE_SQL + """
SELECT b.title, b.isbn, t.total_ordered
FROM (SELECT isbn, CAST(sum(quantity) AS BIGINT) AS total_ordered
      FROM clean_lines GROUP BY isbn) t
JOIN clean_book b USING (isbn)
"""
LATEST_ORDER_DATE_SQL = "SELECT max(order_date) AS latest_date FROM book_order"
MONTHLY_SHIPPED_SUMMARY_SQL = "WITH" + STORE_RULE_SQL + """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
       CAST(sum(charge) AS DECIMAL(28,2)) AS total_charge
FROM clean_orders WHERE shipping_status = 'Y' GROUP BY 1
"""
MONTHLY_SHIPPED_ORDERS_SQL = "WITH" + STORE_RULE_SQL + """
SELECT q.seq, o.order_id, o.customer_id, o.order_date, o.charge
FROM query_request q JOIN clean_orders o
  ON o.shipping_status = 'Y' AND strftime(o.order_date, '%Y-%m') = q.value
WHERE q.kind = 'month' AND regexp_full_match(q.value, '[0-9]{4}-[0-9]{2}')
"""
MONTHLY_SHIPPED_TOTAL_SQL = "WITH" + STORE_RULE_SQL + """,
months AS (
  SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n, sum(charge) AS total
  FROM clean_orders WHERE shipping_status = 'Y' GROUP BY 1)
SELECT q.seq, q.value AS month, coalesce(m.n, 0) AS order_count,
       CAST(m.total AS DECIMAL(28,2)) AS total_charge
FROM query_request q LEFT JOIN months m ON m.month = q.value
WHERE q.kind = 'month' AND regexp_full_match(q.value, '[0-9]{4}-[0-9]{2}')
"""


def isbn_totals(order_line: DataFrame) -> DataFrame:
    """Copies ordered per ISBN over all lines (null quantities skipped).

    Summed before any join: the partial aggregate collapses a hot ISBN on the
    map side, so the shuffle carries one row per ISBN and task.
    """
    return order_line.groupBy("isbn").agg(F.sum("quantity").cast("bigint").alias("total_ordered"))


def book_sales(store: Store) -> DataFrame:
    """Copies ordered per book over all orders, shipped or not.

    One row per book with at least one line; zero and negative totals stay.
    """
    return (isbn_totals(store.order_line)
            .join(store.book.select("isbn", "title"), "isbn")
            .select("title", "isbn", "total_ordered"))


def sales_and_stock(store: Store) -> DataFrame:
    """``book_sales`` with the copies that are left of each book."""
    return (book_sales(store).join(store.book.select("isbn", "no_of_copies"), "isbn")
            .select("isbn", "title", "total_ordered", "no_of_copies"))


def latest_order_date(book_order: DataFrame) -> DataFrame:
    """The greatest order date over all order rows; one NULL row when empty."""
    return book_order.agg(F.max("order_date").alias("latest_date"))


def effective_date(book_order: DataFrame, requests: DataFrame,
                   stored_date: str | None = DEFAULT_STORED_DATE) -> DataFrame:
    """Replay system-date requests in seq order.

    The starting date is the later of ``stored_date`` (ignored when missing or
    malformed) and the latest order date. A proposed date written exactly
    yyyy-MM-dd is accepted unless earlier than the current date, and then
    becomes it. Accepted dates only ever raise the current date, so the date
    after a request is the running maximum of the start and all well-formed
    proposals so far: a prefix maximum, with no per-row state.
    """
    start = F.greatest(iso_date(F.lit(stored_date).cast("string")),
                       latest_order_date(book_order).scalar())
    reqs = (requests.filter(F.col("kind") == "date")
            .select("seq", "value", iso_date(F.col("value")).alias("_d")))
    current = F.greatest(start, F.col("_latest"))
    # A proposal that isn't earlier than the current date is itself the maximum so far.
    return with_running(reqs, [], "seq", maxima={"_latest": F.col("_d")}).select(
        "seq", "value", F.coalesce(F.col("_d") == current, F.lit(False)).alias("accepted"),
        current.alias("as_of"))


def shipped_by_month(book_order: DataFrame) -> DataFrame:
    """Shipped orders with the ``month`` (yyyy-MM) of their date."""
    return (book_order.filter(F.col("shipping_status") == "Y")
            .withColumn("month", F.date_format("order_date", "yyyy-MM")))


def _month_requests(requests: DataFrame) -> DataFrame:
    return (requests.filter((F.col("kind") == "month") & is_month(F.col("value")))
            .select("seq", F.col("value").alias("month")))


def monthly_shipped_orders(store: Store, requests: DataFrame) -> DataFrame:
    """Shipped orders dated in each requested month (``yyyy-MM``), per request."""
    orders = shipped_by_month(store.book_order)
    return (for_each_request(orders, _month_requests(requests), ["month"])
            .select("seq", "order_id", "customer_id", "order_date", "charge"))


def monthly_shipped_summary(store: Store) -> DataFrame:
    """Shipped order count and summed charge of every calendar month."""
    return (shipped_by_month(store.book_order).groupBy("month")
            .agg(F.count("*").alias("order_count"),
                 F.sum("charge").cast(MONEY_SUM).alias("total_charge")))


def monthly_shipped_total(store: Store, requests: DataFrame) -> DataFrame:
    """Per well-formed month request: shipped order count and summed charge.

    Months are aggregated once and then looked up, so many requests for one
    month cost one aggregate. An empty month gives count 0 and a NULL total.
    """
    summary = monthly_shipped_summary(store)
    return (_month_requests(requests).join(summary, "month", "left")
            .select("seq", "month", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    "total_charge"))


# Reference statements (DuckDB dialect) of the customer and author reports.
CUSTOMER_SPEND_SQL = "WITH" + STORE_RULE_SQL + """
SELECT o.customer_id, count(*) AS orders,
       count(CASE WHEN o.shipping_status = 'Y' THEN 1 END) AS shipped_orders,
       CAST(sum(CASE WHEN o.shipping_status = 'Y' THEN o.charge END) AS DECIMAL(28,2))
         AS shipped_charge,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM clean_orders o JOIN clean_customer c USING (customer_id)
GROUP BY o.customer_id
"""
CUSTOMER_RETENTION_SQL = "WITH" + STORE_RULE_SQL + """,
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
           FROM clean_orders WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first FROM months GROUP BY customer_id)
SELECT strftime(first, '%Y-%m') AS first_month,
       CAST(date_diff('month', first, month) AS INTEGER) AS months_later, count(*) AS customers
FROM months JOIN firsts USING (customer_id)
GROUP BY ALL
"""
AUTHOR_SALES_SQL = "WITH" + STORE_RULE_SQL + """,
sales AS (SELECT t.isbn, t.total FROM
            (SELECT isbn, sum(quantity) AS total FROM clean_lines GROUP BY isbn) t
          JOIN clean_book USING (isbn))
SELECT a.author_name, count(*) AS books, CAST(sum(s.total) AS BIGINT) AS total_ordered
FROM clean_book_author a JOIN sales s USING (isbn)
WHERE a.author_name IS NOT NULL
GROUP BY a.author_name
"""


def customer_spend(store: Store) -> DataFrame:
    """Per customer with orders: order count, shipped orders, shipped revenue
    (NULL when no charge is summed) and first and last order dates."""
    shipped = F.col("shipping_status") == "Y"
    return (store.book_order.join(store.customer_account.select("customer_id"), "customer_id")
            .groupBy("customer_id")
            .agg(F.count("*").alias("orders"),
                 F.count(F.when(shipped, 1)).alias("shipped_orders"),
                 F.sum(F.when(shipped, F.col("charge"))).cast(MONEY_SUM).alias("shipped_charge"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_retention(book_order: DataFrame) -> DataFrame:
    """How many of the customers who first ordered in a month ordered again later.

    One row per first month and later month with an order of such a customer;
    ``months_later`` 0 is the first month itself. Orders of any status count,
    those without a customer don't. A customer has at most one row per month
    before months are compared, however many orders they placed.
    """
    months = (book_order.filter(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    later = ((F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first"))
    return (months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
            .groupBy(F.date_format("first", "yyyy-MM").alias("first_month"),
                     later.cast("int").alias("months_later"))
            .agg(F.count("*").alias("customers")))


def reorder_report(store: Store, as_of, days: int = 30) -> DataFrame:
    """Books whose stock is below the copies ordered in the ``days`` days that
    end with ``as_of``. A NULL stock reads 0."""
    today = F.lit(as_of).cast("date")
    recent = store.book_order.filter(F.col("order_date").between(F.date_sub(today, days - 1), today))
    ordered = isbn_totals(store.order_line.join(recent.select("order_id"), "order_id", "left_semi"))
    copies = F.coalesce("total_ordered", F.lit(0)).cast("bigint")
    return (store.book.join(ordered, "isbn", "left")
            .select("isbn", "title", "no_of_copies", copies.alias("copies_ordered"),
                    (copies - F.coalesce("no_of_copies", F.lit(0))).cast("bigint").alias("shortfall"))
            .filter(F.col("shortfall") > 0))


def author_sales(store: Store) -> DataFrame:
    """Copies ordered per author: every book's total credited to each of its
    named authors; ``books`` counts the author's books with lines."""
    sales = isbn_totals(store.order_line).join(store.book.select("isbn"), "isbn")
    authors = store.book_author.filter(F.col("author_name").isNotNull())
    return (authors.join(sales, "isbn").groupBy("author_name")
            .agg(F.count("*").alias("books"),
                 F.sum("total_ordered").cast("bigint").alias("total_ordered")))
