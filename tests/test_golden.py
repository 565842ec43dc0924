"""Hand-worked cases of the store's rules on small made-up stores."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import alteration, book, cart, customer, order, shipment, write_folder
from quire.operators import ranking
from quire.plans import  reporting, updates
from quire.schema import ORDER_LINE
from quire.store import read_clean_store, unique_by_key

AS_OF = dt.date(2024, 2, 2)


def test_store_rule_keeps_copies_once_and_drops_ambiguous_keys(spark):
    df = spark.createDataFrame([("o1", "a", 1), ("o1", "a", 1), ("o1", "b", 1), ("o1", "b", 2),
                                ("o2", "a", None), ("o2", "a", None), ("o3", "a", None),
                                ("o3", "a", 0)], ORDER_LINE)
    got = sorted(tuple(r) for r in unique_by_key(df, ["order_id", "isbn"]).collect())
    assert got == [("o1", "a", 1), ("o2", "a", None)]


@pytest.fixture(scope="module")
def catalogue_folder(spark):
    return write_folder(spark, {
        "book": [book("1-0000-0000-1", "a\\b", "10.00", 5), book("1-0000-0000-2", "axb", "1.00", 1),
                 book("1-0000-0000-3", "Lonely", "2.00", 0)],
        "book_author": [("1-0000-0000-1", "Doe, J."), ("1-0000-0000-1", "Ada"),
                        ("1-0000-0000-2", "ada lovelace"), ("1-0000-0000-2", None)],
        "query_request": [(1, "isbn", "1-0000-0000-3", None), (2, "title", "a\\b", None),
                          (3, "title", "A_B", None), (4, "author", "ada%", None),
                          (5, "title", "", None), (6, "title", None, None),
                          (7, "isbn", "1-0000-0000-1", None), (8, "isbn", "1-0000-0000-9", None)],
    })


@pytest.fixture(scope="module")
def ranking_store(spark):
    books = [book(f"2-0000-0000-{i}", f"T{i}", "1.00", 10) for i in range(1, 6)]
    totals = [9, 9, 5, 5, 2]
    lines = [(f"o{i}", f"2-0000-0000-{i}", q) for i, q in enumerate(totals, 1)]
    return write_folder(spark, {"book": books, "order_line": lines,
                                "query_request": [(1, "top_n", " 3 ", None),
                                                  (2, "top_n", "2.5", None),
                                                  (3, "top_n", "2147483647", None),
                                                  (4, "top_n", "0", None)]})


def test_top_books_ties_exact_and_dense(spark, ranking_store):
    store = read_clean_store(spark, ranking_store)
    assert [r.total_ordered for r in ranking.top_books_with_ties(store, 3).collect()] == [9, 9, 5, 5]
    assert [r.isbn for r in ranking.top_books_exact(store, 3).collect()] == \
        ["2-0000-0000-1", "2-0000-0000-2", "2-0000-0000-3"]
    assert [r.total_ordered for r in ranking.top_books_dense(store, 3).collect()] == [9, 9, 5, 5, 2]
    assert len(ranking.top_books_with_ties(store, 2_000_000_000).collect()) == 5


def test_top_books_requests_use_valid_n_only(spark, ranking_store):
    rows = reporting.top_books_requests(spark, ranking_store).collect()
    counts = {}
    for r in rows:
        counts[r.seq] = counts.get(r.seq, 0) + 1
    assert counts == {1: 4, 3: 5}


def _cart_store(spark, stock, carts, customers=("c1",), orders=(), prices="10.00"):
    return write_folder(spark, {
        "book": [book("3-0000-0000-1", "B1", prices, stock)],
        "customer_account": [customer(c) for c in customers],
        "cart_line": carts, "book_order": list(orders)})


def test_default_admission_judges_each_line_against_stock_before_cart(spark):
    folder = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 3),
                                    cart(1, 2, "c1", "3-0000-0000-1", 3)])
    outcomes = [r.outcome for r in updates.admit_cart_lines(spark, folder).orderBy("line_no").collect()]
    assert outcomes == ["applied", "applied"]
    assert updates.stock_after_orders(spark, folder).first().no_of_copies == -1
    lines = updates.placed_order_lines(spark, folder).collect()
    assert [(r.isbn, r.quantity) for r in lines] == [("3-0000-0000-1", 6)]


def test_strict_admission_uses_running_stock(spark):
    folder = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 3),
                                    cart(1, 2, "c1", "3-0000-0000-1", 3),
                                    cart(1, 3, "c1", "3-0000-0000-1", 0)])
    rows = updates.admit_cart_lines_strict(spark, folder).orderBy("line_no").collect()
    assert [(r.outcome, r.stock_before) for r in rows] == [("applied", 5), ("insufficient_stock", 2),
                                                           ("bad_quantity", 2)]


def test_rejected_carts_consume_nothing_and_ids_stay_consecutive(spark):
    folder = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 4),
                                    cart(2, 1, "c1", "3-0000-0000-1", 3),
                                    cart(3, 1, "c1", "3-0000-0000-1", 1)],
                         orders=[order("00000041", "2024-01-01", "Y", "1.00", "c1"),
                                 order("ABCD1234", "2024-01-01", "Y", "1.00", "c1")])
    rows = updates.place_orders(spark, folder, as_of=AS_OF).orderBy("cart_seq").collect()
    assert [(r.outcome, r.order_id) for r in rows] == [("applied", "00000042"),
                                                       ("insufficient_stock", None),
                                                       ("applied", "00000043")]


def test_charges_are_exact_decimals(spark):
    folder = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 3)], prices="0.10")
    header = updates.placed_order_headers(spark, folder, as_of=AS_OF).first()
    assert header.charge == Decimal("0.30") and header.order_date == AS_OF
    assert updates.price_carts(spark, folder).first().charge == Decimal("0.30")


def test_first_id_and_exhausted_ids(spark):
    folder = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 1)])
    assert updates.assign_order_ids(spark, folder).first().order_id == "00000000"
    full = _cart_store(spark, 5, [cart(1, 1, "c1", "3-0000-0000-1", 1)],
                       orders=[order("99999999", "2024-01-01", "Y", "1.00", "c1")])
    with pytest.raises(Exception):
        updates.assign_order_ids(spark, full).collect()


def _alter_store(spark, requests, status="N", line_qty=1, stock=50):
    return write_folder(spark, {
        "book": [book("4-0000-0000-1", "B", "10.00", stock)],
        "book_order": [order("00000002", "2023-05-05", status, "20.00", "c1")],
        "order_line": [("00000002", "4-0000-0000-1", line_qty)],
        "order_alteration": requests})


def test_add_then_remove_restores_charge_and_stock_but_redates(spark):
    folder = _alter_store(spark, [alteration(1, "00000002", "4-0000-0000-1", "add", 1),
                                  alteration(2, "00000002", "4-0000-0000-1", "Remove", 1)])
    rows = updates.alter_orders(spark, folder, as_of=AS_OF).orderBy("seq").collect()
    assert [(r.outcome, r.quantity, r.no_of_copies, r.charge, r.order_date) for r in rows] == [
        ("applied", 2, 49, Decimal("30.00"), AS_OF), ("applied", 1, 50, Decimal("20.00"), AS_OF)]
    assert updates.reprice_orders(spark, folder, as_of=AS_OF).first().charge == Decimal("20.00")


def test_removal_rules(spark):
    folder = _alter_store(spark, [alteration(1, "00000002", "4-0000-0000-1", "remove", 2),
                                  alteration(2, "00000002", "4-0000-0000-1", "remove", -2),
                                  alteration(3, "00000002", "4-0000-0000-1", " add", 1),
                                  alteration(4, "00000002", "9-9999-9999-9", "add", 1)],
                          stock=0)
    rows = updates.alter_orders(spark, folder, as_of=AS_OF).orderBy("seq").collect()
    assert [(r.outcome, r.quantity, r.no_of_copies) for r in rows] == [
        ("insufficient_quantity", 1, 0), ("applied", 3, -2), ("bad_action", 3, -2),
        ("unknown_line", None, None)]
    strict = updates.alter_orders_strict(spark, folder, as_of=AS_OF).orderBy("seq").collect()
    assert strict[1].outcome == "bad_quantity"


def test_shipping_needs_a_line_with_a_copy_and_ships_once(spark):
    folder = write_folder(spark, {
        "book_order": [order("00000001", "2024-01-01", "N", "1.00", "c1"),
                       order("00000002", "2024-01-01", "N", "1.00", "c1"),
                       order("00000003", "2024-01-01", "Y", "1.00", "c1")],
        "order_line": [("00000001", "a", 1), ("00000001", "b", -1), ("00000002", "a", 0)],
        "shipment_request": [shipment(1, "00000001", "no"), shipment(2, "00000001", "YES"),
                             shipment(3, "00000001", "y"), shipment(4, "00000002", "y"),
                             shipment(5, "00000003", "y"), shipment(6, "0000001", "y"),
                             shipment(7, "00000009", "y")]})
    rows = updates.ship_orders(spark, folder).orderBy("seq").collect()
    assert [(r.outcome, r.shipping_status) for r in rows] == [
        ("cancelled", "N"), ("applied", "Y"), ("already_shipped", "Y"), ("not_updated", "N"),
        ("already_shipped", "Y"), ("bad_order_id", None), ("not_found", None)]


def test_month_reports(spark):
    folder = write_folder(spark, {
        "book_order": [order("00000001", "2005-09-10", "Y", "100.00", "c1"),
                       order("00000002", "2005-09-20", "Y", None, "c1"),
                       order("00000003", "2005-09-21", "N", "5.00", "c1")],
        "query_request": [(1, "month", "2005-09", None), (2, "month", "2005-13", None),
                          (3, "month", "2005-9", None), (4, "month", "2005-10", None)]})
    totals = {r.seq: (r.order_count, r.total_charge)
              for r in reporting.monthly_shipped_total(spark, folder).collect()}
    assert totals == {1: (2, Decimal("100.00")), 2: (0, None), 4: (0, None)}
    assert len(reporting.monthly_shipped_orders(spark, folder).collect()) == 2


def test_effective_date_replay(spark):
    folder = write_folder(spark, {
        "book_order": [order("00000001", "2024-03-01", "Y", "1.00", "c1")],
        "query_request": [(1, "date", "2024-02-30", None), (2, "date", "2024-02-15", None),
                          (3, "date", "2024-03-01", None), (4, "date", "2024-4-1", None),
                          (5, "date", "2024-05-01", None), (6, "date", "2024-04-01", None)]})
    rows = reporting.effective_date(spark, folder).orderBy("seq").collect()
    assert [(r.accepted, str(r.as_of)) for r in rows] == [
        (False, "2024-03-01"), (False, "2024-03-01"), (True, "2024-03-01"),
        (False, "2024-03-01"), (True, "2024-05-01"), (False, "2024-05-01")]
