"""Small stores built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from quire.schema import ALL_TABLES


def write_folder(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as ``<name>.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="quire-store-")
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def money(s: str) -> Decimal:
    return Decimal(s)


def book(isbn, title, price, copies):
    return (isbn, title, None if price is None else Decimal(price), copies)


def order(order_id, date, status, charge, customer):
    return (order_id, d(date), status, None if charge is None else Decimal(charge), customer)


def cart(seq, line, customer, isbn, qty):
    return (seq, line, customer, isbn, qty, ts("2024-01-01T00:00:00"))


def alteration(seq, order_id, isbn, action, qty):
    return (seq, order_id, isbn, action, qty, ts("2024-01-01T00:00:00"))


def shipment(seq, order_id, confirm):
    return (seq, order_id, confirm, ts("2024-01-01T00:00:00"))


def customer(cid):
    return (cid, "Name", "1, Some Road, Town", "1111-2222-3333-4444")
