"""The store: the five tables of the bookstore as one immutable bundle.

Stored data is not clean, so every operator reads the store through the
*store rule*: identical rows count once, and a key held by rows that differ is
treated as absent (its value is ambiguous, so no answer may rely on it). The
rule is one keyed aggregate per table: the smallest and largest row of each
key are equal exactly when all its rows are copies, so a single shuffle on the
key settles it with map-side partial aggregation. Where all values have a
fixed width, as in the order lines, columns are compared one by one instead:
such aggregates hash, while whole rows would have to be sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampType

from quire.schema import PRIMARY_KEYS
from quire.sources.tables import read_table

# Types of which a hash aggregate can keep the least and largest value.
FIXED_WIDTH = (DateType, IntegerType, LongType, TimestampType)


def unique_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Apply the store rule to ``df`` whose primary key is ``key``.

    Keeps one row per key whose rows are all identical and drops keys held by
    differing rows. Column order is preserved.
    """
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.dropDuplicates()
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in others):
        sums = df.groupBy(*key).agg(
            F.count("*").alias("_n"),
            *[f(c).alias(f"_{name}_{c}") for c in others
              for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))])
        for c in others:
            same = (F.col(f"_lo_{c}") == F.col(f"_hi_{c}")) & (F.col(f"_n_{c}") == F.col("_n"))
            sums = sums.filter((F.col(f"_n_{c}") == 0) | same)
        return sums.select(*key, *[F.col(f"_lo_{c}").alias(c) for c in others]).select(*df.columns)
    row = F.struct(*others)
    agg = (df.groupBy(*key)
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
           .filter(F.col("_lo").eqNullSafe(F.col("_hi"))))
    return agg.select(*key, *[F.col(f"_lo.{c}").alias(c) for c in others]).select(*df.columns)


@dataclass(frozen=True)
class Store:
    """The five store tables. ``clean()`` gives the view the store rule defines."""

    book: DataFrame
    book_author: DataFrame
    customer_account: DataFrame
    book_order: DataFrame
    order_line: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "book": self.book,
            "book_author": self.book_author,
            "customer_account": self.customer_account,
            "book_order": self.book_order,
            "order_line": self.order_line,
        }

    def clean(self) -> "Store":
        """The store under the store rule (identical rows once, ambiguous keys absent)."""
        return Store(**{name: unique_by_key(df, PRIMARY_KEYS[name])
                        for name, df in self.tables().items()})


def read_store(spark: SparkSession, folder: str) -> Store:
    """Read the five store tables of ``folder`` as stored (no cleaning)."""
    return Store(**{name: read_table(spark, folder, name) for name in
                    ("book", "book_author", "customer_account", "book_order", "order_line")})


def read_clean_store(spark: SparkSession, folder: str) -> Store:
    """Read the store of ``folder`` under the store rule."""
    return read_store(spark, folder).clean()


# The store rule as SQL common table expressions over the five stored tables
# (identical rows once; keys held by differing rows dropped). Reference
# statements of the queries start with ``WITH`` + this text.
STORE_RULE_SQL = """
clean_book AS (
  SELECT isbn, min(title) AS title, min(unit_price) AS unit_price,
         min(no_of_copies) AS no_of_copies
  FROM (SELECT DISTINCT isbn, title, unit_price, no_of_copies FROM book)
  GROUP BY isbn HAVING count(*) = 1),
clean_book_author AS (SELECT DISTINCT isbn, author_name FROM book_author),
clean_customer AS (
  SELECT customer_id, min(name) AS name, min(shipping_address) AS shipping_address,
         min(credit_card_no) AS credit_card_no
  FROM (SELECT DISTINCT customer_id, name, shipping_address, credit_card_no
        FROM customer_account)
  GROUP BY customer_id HAVING count(*) = 1),
clean_orders AS (
  SELECT order_id, min(order_date) AS order_date, min(shipping_status) AS shipping_status,
         min(charge) AS charge, min(customer_id) AS customer_id
  FROM (SELECT DISTINCT order_id, order_date, shipping_status, charge, customer_id
        FROM book_order)
  GROUP BY order_id HAVING count(*) = 1),
clean_lines AS (
  SELECT order_id, isbn, min(quantity) AS quantity
  FROM (SELECT DISTINCT order_id, isbn, quantity FROM order_line)
  GROUP BY order_id, isbn HAVING count(*) = 1)
"""
