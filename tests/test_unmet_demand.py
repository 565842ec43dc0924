"""Demand that stock couldn't serve, and alterations worked out by hand (made-up stores)."""

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import functions as F

from builders import alteration, book, cart, customer, money, order, write_folder
from quire.operators import carts
from quire.plans import updates
from quire.session import checkpointed
from quire.sources.tables import read_table
from quire.store import read_clean_store

AS_OF = dt.date(2024, 2, 2)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refused_lines_and_the_copies_that_serve_them(spark):
    folder = write_folder(spark, {
        "book": [book("a", "A", "1.00", 5), book("b", "B", "1.00", None), book("c", "C", "1.00", 3)],
        "customer_account": [customer("c1"), customer("c2")],
        "cart_line": [cart(1, 1, "c1", "a", 4), cart(2, 1, "c2", "a", 3), cart(2, 2, "c2", "a", 2),
                      cart(3, 1, "c1", "a", 1), cart(4, 1, "c9", "a", 99), cart(5, 1, "c2", "b", 2),
                      cart(5, 2, "c2", "c", 3), cart(6, 1, "c1", "x", 1)]})
    # Of "a", lines of 3 and 2 don't fit the one copy left. To serve all, 4 + 5 go before the last line of 1.
    assert rows(updates.unmet_demand(spark, folder)) == [("a", "A", 2, 5, 1, 5), ("b", "B", 1, 2, 1, 2)]


def test_extra_copies_are_enough_and_not_too_many(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store, lines = read_clean_store(spark, folder), read_table(spark, folder, "cart_line")
    unmet = checkpointed(updates.unmet_demand(spark, folder))
    assert unmet.filter("extra_copies > 0").count() > 10

    def refused(less):
        extra = F.greatest(F.coalesce("extra_copies", F.lit(0)) - less, F.lit(0))
        stocked = (store.book.join(unmet.select("isbn", "extra_copies"), "isbn", "left")
                   .withColumn("no_of_copies", F.coalesce("no_of_copies", F.lit(0)) + extra).drop("extra_copies"))
        found = carts.admit_cart_lines(replace(store, book=stocked), lines).filter("outcome = 'insufficient_stock'")
        return {r.isbn for r in found.select("isbn").distinct().collect()}

    assert refused(0) == set()
    assert refused(1) == {r.isbn for r in unmet.filter("extra_copies > 0").collect()}


def test_alterations_by_hand(spark):
    folder = write_folder(spark, {
        "book": [book("a", "A", "2.00", 5), book("b", "B", "1.00", 1)],
        "customer_account": [customer("c1")],
        "book_order": [order("00000001", "2024-01-04", "N", "4.00", "c1")],
        "order_line": [("00000001", "a", 2), ("00000001", "b", 7)],
        "order_alteration": [alteration(1, "00000001", "a", "add", 3), alteration(2, "00000001", "a", "Add", 3),
                             alteration(3, "00000001", "a", "remove", 4), alteration(4, "00000001", "b", "add", 2)]})
    one = "00000001"
    adds = [(1, one, "a", "applied", 5, 2, money("10.00"), AS_OF), (2, one, "a", "insufficient_stock", 5, 2, money("10.00"), AS_OF),
            (4, one, "b", "insufficient_stock", 7, 1, money("10.00"), AS_OF)]
    assert rows(updates.add_copies(spark, folder, AS_OF)) == adds
    assert rows(updates.remove_copies(spark, folder, AS_OF)) == [
        (3, one, "a", "insufficient_quantity", 2, 5, money("4.00"), dt.date(2024, 1, 4))]
    assert rows(updates.adjust_stock(spark, folder, AS_OF)) == [("a", 5, 6)]
    assert rows(updates.lines_after_alterations(spark, folder, AS_OF)) == [(one, "a", 2, 1)]
