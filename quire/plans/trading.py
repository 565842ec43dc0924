"""Trading on a store that was loaded from text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quire.operators import reports
from quire.plans import loading, updates
from quire.plans.publish import input_store_paths, read_store_paths
from quire.session import new_output_location


def load_and_trade(spark: SparkSession, feeds: str, folder: str, as_of=None, location: str | None = None) -> DataFrame:
    """Load the text files under ``feeds`` into the store of ``folder``, then work off its requests over two days.

    Carts are placed on ``as_of`` (default: the business date of the loaded
    store); alterations and shipments follow a day later. Every step publishes
    its store under ``location`` (``loaded``, ``placed``, ``altered``,
    ``shipped``) and starts from the one before, so each can run in a session
    of its own, and a run on the same location goes on where the last one
    stopped. Returns the copies ordered and left of each book.
    """
    location = (location or new_output_location(spark, "load_and_trade")).rstrip("/")
    loaded, placed, altered, shipped = (f"{location}/{step}" for step in ("loaded", "placed", "altered", "shipped"))
    loading.load_folders(spark, feeds, folder, loaded)
    as_of = dt.date.fromisoformat(str(as_of)) if as_of else updates.starting_date(spark, loaded)
    updates.place_orders(spark, folder, as_of, placed, store=loaded)
    updates.alter_orders(spark, folder, as_of + dt.timedelta(days=1), altered, store=placed)
    updates.ship_orders(spark, folder, shipped, store=altered)
    return reports.sales_and_stock(read_store_paths(spark, input_store_paths(spark, shipped)).clean())
