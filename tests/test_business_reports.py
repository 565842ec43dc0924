"""Restocking, packing, clean stores and successive business days (made-up stores)."""

import datetime as dt
import os

import pytest

from builders import alteration, book, cart, customer, order, shipment, ts, write_folder
from quire.plans import reporting, updates
from quire.plans.publish import Output, read_published_store
from quire.schema import STORE_TABLES

AS_OF = dt.date(2024, 2, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reorder_report_counts_thirty_days_and_todays_carts(spark):
    folder = write_folder(spark, {
        "book": [book("a", "A", "1.00", 5), book("b", "B", "1.00", 5), book("c", "C", "1.00", None),
                 book("d", "D", "1.00", -1), book("e", "E", "1.00", 9)],
        "customer_account": [customer("c1")],
        "book_order": [order("00000001", "2024-01-04", "Y", "1.00", "c1"),
                       order("00000002", "2024-01-03", "Y", "1.00", "c1")],
        "order_line": [("00000001", "a", 2), ("00000002", "b", 99), ("00000001", "c", 1),
                       ("00000001", "e", None)],
        "cart_line": [cart(1, 1, "c1", "a", 2)]})
    assert rows(updates.reorder_report(spark, folder, AS_OF)) == [
        ("a", "A", 3, 4, 1), ("c", "C", None, 1, 1), ("d", "D", -1, 0, 1)]


def test_packing_list_names_what_ships_and_where_to(spark):
    folder = write_folder(spark, {
        "book": [book("a", "A", "1.00", 5)],
        "customer_account": [customer("c1")],
        "book_order": [order("00000001", "2024-01-04", "N", "1.00", "c1"),
                       order("00000002", "2024-01-04", "Y", "1.00", "c1"),
                       order("00000003", "2024-01-04", "N", "1.00", None)],
        "order_line": [("00000001", "a", 2), ("00000001", "b", 0), ("00000002", "a", 1),
                       ("00000003", "x", 1)],
        "shipment_request": [shipment(1, "00000001", "Y"), shipment(2, "00000001", "yes"),
                             shipment(3, "00000002", "Y"), shipment(4, "00000003", "Y")]})
    _, name, address, _ = customer("c1")
    assert rows(updates.packing_list(spark, folder)) == [
        ("00000001", "a", "A", 2, "c1", name, address), ("00000003", "x", None, 1, None, None, None)]


def test_companions_and_authors_keep_order_and_ties(spark):
    folder = write_folder(spark, {
        "book": [book(i, i.upper(), "1.00", 5) for i in "abc"],
        "book_author": [("a", "Ada"), ("b", "Bo"), ("b", "Ada"), ("c", "Cy"), ("c", None)],
        "order_line": [("1", "a", 1), ("1", "b", 1), ("1", "c", 1), ("2", "a", 2), ("2", "c", 2),
                       ("3", "a", 1), ("3", "b", 0), ("3", "zz", 1)]})
    assert rows(reporting.books_bought_together(spark, folder, 1)) == [
        ("a", 1, "c", "C", 2), ("b", 1, "a", "A", 1), ("c", 1, "a", "A", 2)]
    assert rows(reporting.top_authors_with_ties(spark, folder, 1)) == [("Ada", 5)]
    assert rows(reporting.top_authors_with_ties(spark, folder, 2)) == [("Ada", 5), ("Cy", 3)]


def test_business_days_continue_from_the_day_before(spark, scratch):
    def at(row, year):
        return (*row[:-1], ts(f"{year}-06-01T00:00:00"))

    folder = write_folder(spark, {
        "book": [book("a", "A", "1.00", 5)],
        "customer_account": [customer("c1")],
        # The second line of cart 2 was typed a year later; the cart stays whole.
        "cart_line": [at(cart(1, 1, "c1", "a", 2), 2022), at(cart(2, 1, "c1", "a", 1), 2023),
                      at(cart(2, 2, "c1", "a", 1), 2024)],
        "order_alteration": [at(alteration(1, "00000000", "a", "add", 1), 2023)],
        "shipment_request": [at(shipment(1, "00000000", "Y"), 2025)]})
    expected = [(dt.date(2024, 2, 2), 2022, 1, 0, 0, 1, 3), (dt.date(2024, 2, 3), 2023, 1, 1, 0, 2, 0),
                (dt.date(2024, 2, 4), 2025, 0, 0, 1, 1, 0)]
    assert rows(updates.run_business_days(spark, folder, AS_OF, scratch)) == expected
    assert rows(updates.run_business_days(spark, folder, AS_OF, scratch)) == expected
    store = read_published_store(spark, Output(spark, f"{scratch}/2025").published())
    assert set(store.tables()) == set(STORE_TABLES)
    assert store.book_order.filter("shipping_status = 'Y'").count() == 1
