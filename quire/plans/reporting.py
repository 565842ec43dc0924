"""Reporting jobs: sales, best sellers, monthly revenue and business dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import ranking, reports
from quire.schema import DEFAULT_STORED_DATE
from quire.sources.tables import read_table
from quire.store import read_clean_store, read_store

# Default list length of the best-seller report.
DEFAULT_TOP_N = 15
# Recommendations listed for each book.
DEFAULT_COMPANIONS = 5


def book_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_sales(read_clean_store(spark, folder))


def top_books_with_ties(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return ranking.top_books_with_ties(read_clean_store(spark, folder), n)


def top_books_exact(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return ranking.top_books_exact(read_clean_store(spark, folder), n)


def top_books_dense(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return ranking.top_books_dense(read_clean_store(spark, folder), n)


def top_authors_with_ties(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return ranking.top_authors_with_ties(read_clean_store(spark, folder), n)


def books_bought_together(spark: SparkSession, folder: str, k: int = DEFAULT_COMPANIONS
                          ) -> DataFrame:
    return ranking.books_bought_together(read_clean_store(spark, folder), k)


def top_books_requests(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_books_requests(read_clean_store(spark, folder),
                                      read_table(spark, folder, "query_request"))


def latest_order_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_order_date(read_table(spark, folder, "book_order"))


def effective_date(spark: SparkSession, folder: str,
                   stored_date: str | None = DEFAULT_STORED_DATE) -> DataFrame:
    return reports.effective_date(read_table(spark, folder, "book_order"),
                                  read_table(spark, folder, "query_request"), stored_date)


def monthly_shipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_shipped_orders(read_clean_store(spark, folder),
                                          read_table(spark, folder, "query_request"))


def monthly_shipped_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_shipped_total(read_clean_store(spark, folder),
                                         read_table(spark, folder, "query_request"))


def monthly_shipped_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_shipped_summary(read_clean_store(spark, folder))


def approx_top_books(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Best sellers from local heavy hitters, verified exact when the bound allows."""
    return ranking.approx_top_books(read_store(spark, folder), n)


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_spend(read_clean_store(spark, folder))


def author_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.author_sales(read_clean_store(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_retention(read_clean_store(spark, folder).book_order)
