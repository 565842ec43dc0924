"""Reports and later jobs on the store that an earlier job published."""

import datetime as dt

from builders import book, cart, customer, shipment, write_folder
from quire.plans import reporting, updates


def test_the_next_day_starts_from_the_published_store(spark, scratch):
    # A made-up store and one day's requests in each folder.
    monday = write_folder(spark, {
        "book": [book("a", "A", "2.50", 5)], "customer_account": [customer("c1")],
        "cart_line": [cart(1, 1, "c1", "a", 2)]})
    tuesday = write_folder(spark, {
        "cart_line": [cart(1, 1, "c1", "a", 3), cart(2, 1, "c1", "a", 1)],
        "shipment_request": [shipment(1, "00000000", "Y")]})
    updates.place_orders(spark, monday, dt.date(2024, 3, 1), f"{scratch}/monday")
    placed = updates.place_orders(spark, tuesday, None, f"{scratch}/tuesday", store=f"{scratch}/monday")
    assert sorted(tuple(r) for r in placed.collect()) == [
        (1, 1, "applied", "00000001"), (2, 1, "insufficient_stock", None)]
    updates.ship_orders(spark, tuesday, f"{scratch}/shipped", store=f"{scratch}/tuesday")
    assert [tuple(r) for r in reporting.book_sales(spark, f"{scratch}/shipped").collect()] == [("A", "a", 5)]
    months = reporting.monthly_shipped_summary(spark, f"{scratch}/shipped").collect()
    assert [(r.month, r.order_count) for r in months] == [("2024-03", 1)]
