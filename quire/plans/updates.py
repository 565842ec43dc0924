"""Update jobs: place carts, alter orders, ship orders, and a whole business day.

Each job reads a store (a folder, or the manifest of an earlier job), decides
every request, writes the changed tables and the outcomes into a fresh
attempt folder, and publishes them with one manifest (``quire.plans.publish``).
Inputs are never written. A decision table feeds several outputs, so it is
written once and read back: the fold runs once and later stages start from a
stored table rather than a long lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import alterations, carts, reports, shipments
from quire.plans import buckets
from quire.plans.publish import (Output, input_store_paths, read_published_store,
                                 read_store_paths)
from quire.schema import DEFAULT_STORED_DATE, MONEY
from quire.session import checkpointed, new_output_location
from quire.sources.tables import read_table
from quire.store import Store

CLOSING_REPORT = ("business_date date, request_year int, orders_placed long, "
                  "alterations_applied long, orders_shipped long, open_orders long, "
                  "copies_in_stock long")


def starting_date(spark: SparkSession, folder: str,
                  stored_date: str | None = DEFAULT_STORED_DATE) -> dt.date:
    """The business date at start-up: the later of the stored date and the
    latest order date (one scalar)."""
    latest = read_table(spark, folder, "book_order").agg(F.max("order_date")).first()[0]
    try:
        fallback = dt.date.fromisoformat(stored_date) if stored_date else None
    except ValueError:
        fallback = None
    values = [d for d in (latest, fallback) if d is not None]
    if not values:
        raise ValueError("no business date: no stored date and no orders")
    return max(values)


# ---------------------------------------------------------------- placing carts


def place_orders_run(spark: SparkSession, paths: dict, cart_line: DataFrame, as_of,
                     out: Output, strict: bool = False) -> dict:
    """Place every cart of ``cart_line`` on the store ``paths``; returns the manifest.

    Outputs: outcomes (per cart line), admitted, order_ids, new_orders,
    new_lines. New headers and lines are appended as new parts of
    book_order and order_line; book is rewritten with the new stock.
    """
    done = out.published()
    if done:
        return done
    store = read_store_paths(spark, paths)
    clean = store.clean()
    admitted_path = out.write("admitted", carts.admit_cart_lines(clean, cart_line, strict))
    admitted = spark.read.parquet(admitted_path)
    ids_path = out.write("order_ids", carts.assign_order_ids(admitted, store.book_order))
    ids = spark.read.parquet(ids_path)
    tables, headers = buckets.append_rows(
        spark, out, "book_order", paths, carts.placed_order_headers(clean, admitted, ids, as_of),
        "new_orders")
    tables, lines = buckets.append_rows(spark, out, "order_line", tables,
                                        carts.placed_order_lines(admitted, ids), "new_lines")
    taken = carts.applied_quantities(admitted)
    book = out.write("book", store.book.join(taken, "isbn", "left")
                     .withColumn("no_of_copies", (F.col("no_of_copies")
                                                  - F.coalesce("placed", F.lit(0))).cast("bigint"))
                     .drop("placed").select(*store.book.columns))
    outcomes = out.write("outcomes", carts.line_outcomes(admitted, ids))
    manifest = {
        "job": "place_orders", "as_of": str(as_of), "strict": strict,
        "tables": {**tables, "book": [book]},
        "outputs": {"outcomes": outcomes, "admitted": admitted_path, "order_ids": ids_path,
                    "new_orders": headers, "new_lines": lines},
    }
    return out.publish(manifest)


def place_orders(spark: SparkSession, folder: str, as_of=None, location: str | None = None,
                 strict: bool = False, store: str | None = None) -> DataFrame:
    """Place all carts of ``folder`` as new orders; per cart line, outcome and order id.

    ``store`` is where the store is if not in ``folder``: another folder, or
    the location of an earlier job.
    """
    as_of = as_of or starting_date(spark, store or folder)
    out = Output(spark, location or new_output_location(spark, "place_orders"))
    manifest = place_orders_run(spark, input_store_paths(spark, store or folder),
                                read_table(spark, folder, "cart_line"), as_of, out, strict)
    return out.read(manifest, "outcomes")


def place_orders_strict(spark: SparkSession, folder: str, as_of=None,
                        location: str | None = None) -> DataFrame:
    """Place all carts with strict admission (running stock, no quantity <= 0)."""
    return place_orders(spark, folder, as_of, location, strict=True)


def restart_place_orders(spark: SparkSession, folder: str, as_of=None,
                         location: str | None = None) -> DataFrame:
    """Run order placement so that a rerun on the same location ends as one run.

    The first call places and publishes; any later call on the location
    (after a stop at any point) finds either the published manifest and
    returns it, or no manifest and places again in a fresh attempt, ignoring
    partial attempts. Here the placement is issued twice, as a retry would.
    """
    as_of = as_of or starting_date(spark, folder)
    location = location or new_output_location(spark, "restart_place_orders")
    place_orders(spark, folder, as_of, location)
    return place_orders(spark, folder, as_of, location)


def _clean_inputs(spark: SparkSession, folder: str) -> tuple[Store, DataFrame]:
    store = read_store_paths(spark, input_store_paths(spark, folder))
    return store, read_table(spark, folder, "cart_line")


def admit_cart_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    store, cart_line = _clean_inputs(spark, folder)
    return (carts.admit_cart_lines(store.clean(), cart_line, strict)
            .select("cart_seq", "line_no", "isbn", "quantity", "outcome", "stock_before"))


def admit_cart_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    return admit_cart_lines(spark, folder, strict=True)


def _admitted_and_ids(spark: SparkSession, folder: str) -> tuple[Store, Store, DataFrame, DataFrame]:
    store, cart_line = _clean_inputs(spark, folder)
    clean = store.clean()
    admitted = checkpointed(carts.admit_cart_lines(clean, cart_line))
    return store, clean, admitted, carts.assign_order_ids(admitted, store.book_order)


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, ids = _admitted_and_ids(spark, folder)
    return ids


def placed_order_headers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of or starting_date(spark, folder)
    _, clean, admitted, ids = _admitted_and_ids(spark, folder)
    return carts.placed_order_headers(clean, admitted, ids, as_of)


def placed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, _, admitted, ids = _admitted_and_ids(spark, folder)
    return carts.placed_order_lines(admitted, ids)


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """What the carts asked for and didn't get for lack of stock, per book."""
    store, cart_line = _clean_inputs(spark, folder)
    clean = store.clean()
    return carts.unmet_demand(clean, checkpointed(carts.admit_cart_lines(clean, cart_line)))


def stock_after_orders(spark: SparkSession, folder: str) -> DataFrame:
    store, cart_line = _clean_inputs(spark, folder)
    clean = store.clean()
    return carts.stock_after_orders(clean, carts.admit_cart_lines(clean, cart_line))


def consolidate_carts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.consolidate_carts(read_table(spark, folder, "cart_line"))


def price_carts(spark: SparkSession, folder: str) -> DataFrame:
    store, cart_line = _clean_inputs(spark, folder)
    return carts.price_carts(store.clean(), cart_line)


# ------------------------------------------------------------- altering orders


def alter_orders_run(spark: SparkSession, paths: dict, requests: DataFrame, as_of,
                     out: Output, strict: bool = False) -> dict:
    """Apply alteration requests to the store ``paths``; returns the manifest.

    Outputs: outcomes (per request), decisions. Rewrites book (stock) and
    the buckets of book_order (charge, date) and order_line (quantities) that
    hold a changed order (``quire.plans.buckets``).
    """
    done = out.published()
    if done:
        return done
    store = read_store_paths(spark, paths)
    clean = store.clean()
    decided_path = out.write("decisions",
                             alterations.decide_alterations(clean, requests, as_of, strict))
    decided = spark.read.parquet(decided_path)
    moves = alterations.stock_moves(decided)
    book = out.write("book", store.book.join(moves, "isbn", "left")
                     .withColumn("no_of_copies",
                                 (F.col("no_of_copies") - F.coalesce("added", F.lit(0))
                                  + F.coalesce("removed", F.lit(0))).cast("bigint"))
                     .select(*store.book.columns))
    moved = alterations.line_moves(decided).persist()

    def move_lines(rows: DataFrame) -> DataFrame:
        return (rows.join(moved, ["order_id", "isbn"], "left")
                .withColumn("quantity", (F.col("quantity")
                                         + F.coalesce("_delta", F.lit(0))).cast("bigint"))
                .select(*store.order_line.columns))

    repriced = alterations.reprice_orders(clean, decided, as_of).select(
        "order_id", F.col("charge").alias("_charge"), F.col("order_date").alias("_date"),
        F.lit(True).alias("_changed")).persist()

    def reprice(rows: DataFrame) -> DataFrame:
        return (rows.join(repriced, "order_id", "left")
                .withColumn("charge", F.when(F.col("_changed"), F.col("_charge"))
                            .otherwise(F.col("charge")).cast(MONEY))
                .withColumn("order_date", F.when(F.col("_changed"), F.col("_date"))
                            .otherwise(F.col("order_date")))
                .select(*store.book_order.columns))

    tables = buckets.rewrite_changed(spark, out, "order_line", paths, store.order_line, moved,
                                     move_lines)
    tables = buckets.rewrite_changed(spark, out, "book_order", tables, store.book_order, repriced,
                                     reprice)
    moved.unpersist()
    repriced.unpersist()
    outcomes = out.write("outcomes", alterations.alteration_results(decided))
    manifest = {
        "job": "alter_orders", "as_of": str(as_of), "strict": strict,
        "tables": {**tables, "book": [book]},
        "outputs": {"outcomes": outcomes, "decisions": decided_path},
    }
    return out.publish(manifest)


def _alter(spark: SparkSession, folder: str, as_of, location, strict: bool,
           action: str | None = None, job: str = "alter_orders",
           store: str | None = None) -> DataFrame:
    as_of = as_of or starting_date(spark, store or folder)
    requests = read_table(spark, folder, "order_alteration")
    if action:
        requests = alterations.only_action(requests, action)
    out = Output(spark, location or new_output_location(spark, job))
    manifest = alter_orders_run(spark, input_store_paths(spark, store or folder), requests, as_of,
                                out, strict)
    return out.read(manifest, "outcomes")


def alter_orders(spark: SparkSession, folder: str, as_of=None, location: str | None = None,
                 store: str | None = None) -> DataFrame:
    """Apply mixed add and remove requests in seq order; one outcome row per
    request. ``store`` as in ``place_orders``."""
    return _alter(spark, folder, as_of, location, False, store=store)


def alter_orders_strict(spark: SparkSession, folder: str, as_of=None,
                        location: str | None = None) -> DataFrame:
    """As ``alter_orders``, also rejecting quantities of 0 or less."""
    return _alter(spark, folder, as_of, location, True, job="alter_orders_strict")


def add_copies(spark: SparkSession, folder: str, as_of=None,
               location: str | None = None) -> DataFrame:
    """Apply only the add requests of the alteration batch."""
    return _alter(spark, folder, as_of, location, False, "add", "add_copies")


def remove_copies(spark: SparkSession, folder: str, as_of=None,
                  location: str | None = None) -> DataFrame:
    """Apply only the remove requests of the alteration batch."""
    return _alter(spark, folder, as_of, location, False, "remove", "remove_copies")


def _decided(spark: SparkSession, folder: str, as_of) -> tuple[Store, DataFrame]:
    clean = read_store_paths(spark, input_store_paths(spark, folder)).clean()
    requests = read_table(spark, folder, "order_alteration")
    return clean, alterations.decide_alterations(clean, requests, as_of)


def reprice_orders(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of or starting_date(spark, folder)
    clean, decided = _decided(spark, folder, as_of)
    return alterations.reprice_orders(clean, decided, as_of)


def adjust_stock(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of or starting_date(spark, folder)
    clean, decided = _decided(spark, folder, as_of)
    return alterations.adjust_stock(clean, decided)


def lines_after_alterations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of or starting_date(spark, folder)
    clean, decided = _decided(spark, folder, as_of)
    return alterations.lines_after_alterations(clean, decided)


# -------------------------------------------------------------- shipping orders


def ship_orders_run(spark: SparkSession, paths: dict, requests: DataFrame,
                    out: Output) -> dict:
    """Apply shipment requests to the store ``paths``; rewrites the buckets of
    book_order that hold a shipped order."""
    done = out.published()
    if done:
        return done
    store = read_store_paths(spark, paths)
    decided_path = out.write("outcomes", shipments.decide_shipments(store.clean(), requests))
    decided = spark.read.parquet(decided_path)
    shipped = shipments.shipped_orders(decided).withColumn("_shipped", F.lit(True)).persist()

    def ship(rows: DataFrame) -> DataFrame:
        return (rows.join(shipped, "order_id", "left")
                .withColumn("shipping_status", F.when(F.col("_shipped"), F.lit("Y"))
                            .otherwise(F.col("shipping_status")))
                .select(*store.book_order.columns))

    tables = buckets.rewrite_changed(spark, out, "book_order", paths, store.book_order, shipped,
                                     ship)
    shipped.unpersist()
    manifest = {
        "job": "ship_orders",
        "tables": tables,
        "outputs": {"outcomes": decided_path},
    }
    return out.publish(manifest)


def ship_orders(spark: SparkSession, folder: str, location: str | None = None,
                store: str | None = None) -> DataFrame:
    """Mark confirmed open orders shipped, in request order; one row per
    request. ``store`` as in ``place_orders``."""
    out = Output(spark, location or new_output_location(spark, "ship_orders"))
    manifest = ship_orders_run(spark, input_store_paths(spark, store or folder),
                               read_table(spark, folder, "shipment_request"), out)
    return out.read(manifest, "outcomes")


# ------------------------------------------------------------------ a whole day


REQUESTS = {"place": "cart_line", "alter": "order_alteration", "ship": "shipment_request"}


def run_day(spark: SparkSession, paths: dict, requests: dict[str, DataFrame], as_of,
            out: Output) -> dict:
    """Place carts, then alter, then ship, each on the tables the step before
    wrote, all on ``as_of``; steps without an entry in ``requests`` are left
    out. Step outputs live inside this run's attempt and become visible
    together, only when the whole day is published."""
    done = out.published()
    if done:
        return done
    outputs = {}
    attempt = out.attempt()
    if "place" in requests:
        m = place_orders_run(spark, paths, requests["place"], as_of, Output(spark, f"{attempt}/place"))
        paths, outputs["place"] = m["tables"], m["outputs"]
    if "alter" in requests:
        m = alter_orders_run(spark, paths, requests["alter"], as_of, Output(spark, f"{attempt}/alter"))
        paths, outputs["alter"] = m["tables"], m["outputs"]
    if "ship" in requests:
        m = ship_orders_run(spark, paths, requests["ship"], Output(spark, f"{attempt}/ship"))
        paths, outputs["ship"] = m["tables"], m["outputs"]
    return out.publish({"job": "daily", "as_of": str(as_of), "tables": paths,
                        "outputs": outputs})


def daily_run(spark: SparkSession, folder: str, as_of, out: Output,
              steps: tuple[str, ...] = ("place", "alter", "ship")) -> dict:
    """One business day with the store and the requests of ``folder``."""
    return run_day(spark, input_store_paths(spark, folder),
                   {step: read_table(spark, folder, REQUESTS[step]) for step in steps}, as_of, out)


def _with_request_year(requests: DataFrame, requested_at: str = "requested_at") -> DataFrame:
    utc = F.to_utc_timestamp(requested_at, F.current_timezone())
    return requests.withColumn("request_year", F.year(utc))


def closing_report(spark: SparkSession, manifest: dict, year: int) -> DataFrame:
    """One row: what a day did, and the open orders and stock after it."""
    store = read_published_store(spark, manifest).clean()

    def applied(step: str) -> F.Column:
        rows = spark.read.parquet(manifest["outputs"][step]["outcomes"])
        return rows.filter(F.col("outcome") == "applied").agg(F.count("*")).scalar()

    placed = spark.read.parquet(manifest["outputs"]["place"]["order_ids"])
    still_open = store.book_order.filter(F.col("shipping_status") == "N")
    return store.book.agg(F.sum("no_of_copies").cast("bigint").alias("copies_in_stock")).select(
        F.lit(manifest["as_of"]).cast("date").alias("business_date"),
        F.lit(year).cast("int").alias("request_year"),
        placed.agg(F.count("*")).scalar().alias("orders_placed"),
        applied("alter").alias("alterations_applied"), applied("ship").alias("orders_shipped"),
        still_open.agg(F.count("*")).scalar().alias("open_orders"), "copies_in_stock")


def run_business_days(spark: SparkSession, folder: str, first_date=None,
                      location: str | None = None) -> DataFrame:
    """Work off the requests of ``folder`` year by year, one business day for each.

    A cart belongs to the year of its first line. Every day starts from the
    store that the day before published under ``location``; a run on the same
    location goes on after the last published day. Returns a closing report
    per day.
    """
    first_date = first_date or starting_date(spark, folder)
    location = (location or new_output_location(spark, "business_days")).rstrip("/")
    requests = {step: read_table(spark, folder, name) for step, name in REQUESTS.items()}
    first_line = Window.partitionBy("cart_seq")
    carted = requests["place"].withColumn("_at", F.min_by("requested_at", "line_no").over(first_line))
    dated = {step: _with_request_year(rows) for step, rows in requests.items()}
    dated["place"] = _with_request_year(carted, "_at").drop("_at")
    years = reduce(DataFrame.union, [rows.select("request_year") for rows in dated.values()])
    years = [row[0] for row in years.distinct().orderBy("request_year").collect()]
    paths, closed = input_store_paths(spark, folder), []
    for day, year in enumerate(years):
        of_year = {step: rows.filter(F.col("request_year") == year).drop("request_year")
                   for step, rows in dated.items()}
        manifest = run_day(spark, paths, of_year, first_date + dt.timedelta(days=day),
                           Output(spark, f"{location}/{year}"))
        paths = manifest["tables"]
        closed.append(closing_report(spark, manifest, year))
    if not closed:
        return spark.createDataFrame([], CLOSING_REPORT)
    return reduce(DataFrame.unionByName, closed)


def reorder_report(spark: SparkSession, folder: str, as_of=None,
                   location: str | None = None) -> DataFrame:
    """Place today's carts, then list the books to restock."""
    as_of = as_of or starting_date(spark, folder)
    out = Output(spark, location or new_output_location(spark, "reorder_report"))
    manifest = place_orders_run(spark, input_store_paths(spark, folder),
                                read_table(spark, folder, "cart_line"), as_of, out)
    return reports.reorder_report(read_published_store(spark, manifest).clean(), as_of)


def packing_list(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Ship the requested orders, then list what to pack for them."""
    out = Output(spark, location or new_output_location(spark, "packing_list"))
    manifest = ship_orders_run(spark, input_store_paths(spark, folder),
                               read_table(spark, folder, "shipment_request"), out)
    return shipments.packing_list(read_published_store(spark, manifest).clean(),
                                  out.read(manifest, "outcomes"))


def apply_daily_requests(spark: SparkSession, folder: str, as_of=None,
                         location: str | None = None) -> DataFrame:
    """Run a business day; the final order headers under the store rule."""
    as_of = as_of or starting_date(spark, folder)
    out = Output(spark, location or new_output_location(spark, "apply_daily_requests"))
    manifest = daily_run(spark, folder, as_of, out)
    return read_published_store(spark, manifest).clean().book_order


def stock_ledger(spark: SparkSession, folder: str, as_of=None,
                 location: str | None = None) -> DataFrame:
    """Per book: stock before, copies placed, added and removed, and final stock."""
    as_of = as_of or starting_date(spark, folder)
    out = Output(spark, location or new_output_location(spark, "stock_ledger"))
    manifest = daily_run(spark, folder, as_of, out, steps=("place", "alter"))
    admitted = spark.read.parquet(manifest["outputs"]["place"]["admitted"])
    decided = spark.read.parquet(manifest["outputs"]["alter"]["decisions"])
    clean = read_store_paths(spark, input_store_paths(spark, folder)).clean()
    zero = F.lit(0).cast("bigint")
    return (clean.book.join(carts.applied_quantities(admitted), "isbn", "left")
            .join(alterations.stock_moves(decided), "isbn", "left")
            .select("isbn", F.col("no_of_copies").alias("no_of_copies_before"),
                    F.coalesce("placed", zero).alias("placed"),
                    F.coalesce("added", zero).alias("added"),
                    F.coalesce("removed", zero).alias("removed"))
            .withColumn("no_of_copies", (F.col("no_of_copies_before") - F.col("placed")
                                         - F.col("added") + F.col("removed")).cast("bigint")))
