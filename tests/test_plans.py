"""Physical plans: no Cartesian products, no row-at-a-time Python UDFs, pruned scans."""

import contextlib
import io
import os

import pytest
from quire.plans import  lookups, reporting, updates

QUERIES = [reporting.book_sales, reporting.top_books_with_ties, reporting.top_books_requests,
           reporting.monthly_shipped_total,
           lookups.check_availability,
           lookups.unshippable_open_orders,
           updates.admit_cart_lines, updates.price_carts, updates.stock_after_orders,
           updates.reprice_orders]


def _plan(df, mode: str = "formatted") -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode=mode)
    return text.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_cartesian_product_or_row_udf(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("query", [updates.admit_cart_lines, updates.placed_order_headers,
                                   updates.placed_order_lines], ids=lambda q: q.__name__)
def test_carts_are_matched_with_the_store_once(spark, data_root, query):
    """What the steps of placing orders share is stored, not worked out again by each."""
    assert "customer_account" not in _plan(query(spark, os.path.join(data_root, "sf0.001")))


def test_flagship_scans_only_needed_columns(spark, data_root):
    df = reporting.top_books_with_ties(spark, os.path.join(data_root, "sf0.001"), 15)
    plan = _plan(df)
    assert "ReadSchema: struct<order_id:string,isbn:string,quantity:bigint>" in plan \
        or "order_id:string,isbn:string,quantity:bigint" in plan
    assert "customer_id" not in plan
