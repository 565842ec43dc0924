"""Many requests for the same: found once, and not shuffled once they are many."""

import contextlib
import io

import pytest

from builders import book, order, write_folder
from quire.plans import reporting


@pytest.fixture(scope="module")
def popular(spark):
    """Twenty requests of each kind that ask the same, made up for the test."""
    books = [(f"1-0000-0000-{i}", f"Tale {9 - i // 2}") for i in range(8)]
    asked = [("title", "%TALE%", None), ("author", "ann%", None), ("isbn", books[3][0], None),
             ("history", "c1", 2024), ("month", "2024-05", None)]
    return write_folder(spark, {
        "book": [book(isbn, title, "1.00", 1) for isbn, title in books],
        "book_author": [(isbn, "Ann") for isbn, _ in books],
        "book_order": [order(f"0000000{i}", "2024-05-01", "Y", "1.00", "c1") for i in range(5)],
        "order_line": [(f"0000000{i}", books[i][0], 1) for i in range(5)],
        "query_request": [(20 * k + i, *question) for k, question in enumerate(asked) for i in range(20)]})


def joined_last(spark, query, folder) -> bool:
    """Whether requests get their rows by a broadcast join, with no exchange after it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            query(spark, folder).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = [line for line in text.getvalue().splitlines() if "Join" in line or "Exchange" in line]
    return "BroadcastHashJoin" in steps[0]


def test_orders_of_popular_months_are_not_shuffled(spark, popular):
    assert reporting.monthly_shipped_orders(spark, popular).count() == 20 * 5
    assert joined_last(spark, reporting.monthly_shipped_orders, popular)
