"""Feed loading jobs: load, resume, summarise, and trade on what was loaded.

A load location holds one attempt folder per run and a ``_commits`` folder
with one small marker per committed batch. The pending batches are decided
together against the store and the rows that committed batches loaded, written
in one partitioned write and committed in ascending order, one marker each. A
batch is visible only through its marker, so a stop at any moment leaves whole
batches only, and a restart decides and writes the rest. Once every batch is
committed, the location is published as a store: the tables that were there
before, and the loaded rows as further parts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import feed_load
from quire.plans.publish import (Output, input_store_paths, list_names, read_store_paths, read_text,
                                 write_text_atomically)
from quire.schema import STORE_TABLES
from quire.session import new_output_location
from quire.sources import feed
from quire.sources.feed import FEED_LAYOUT
from quire.sources.delimited import read_feed_folders
from quire.sources.tables import read_table
from quire.store import Store

COMMITS = "_commits"


def _marker_name(batch_id: int) -> str:
    return f"batch-{batch_id:020d}.json"


def committed_batches(spark: SparkSession, location: str) -> dict[int, dict]:
    """Markers of the batches committed at ``location``, by batch id."""
    out = {}
    folder = f"{location}/{COMMITS}"
    for name in list_names(spark, folder):
        if name.startswith("batch-") and name.endswith(".json"):
            marker = json.loads(read_text(spark, f"{folder}/{name}"))
            out[int(marker["batch_id"])] = marker
    return out


def _with_loaded_rows(paths: dict[str, list[str]], markers: dict[int, dict]) -> dict[str, list[str]]:
    """Store paths grown by the parts that committed batches loaded."""
    return {table: [*stored, *(f"{m['base']}/{table}/{m['tables'][table]}"
                               for _, m in sorted(markers.items()) if table in m["tables"])]
            for table, stored in paths.items()}


def load_feed(spark: SparkSession, paths: dict[str, list[str]], feed_line: DataFrame, location: str,
              mode: str = "stop_file", max_batches: int | None = None) -> dict[int, dict]:
    """Load ``feed_line`` into the store ``paths``; the grown store appears at ``location``.

    Commits at most ``max_batches`` further batches (all when None) and returns
    the markers of every committed batch. Committed batches are not decided
    again: their loaded rows count as stored. So a batch that appears only
    after later ones were committed loads next, whatever its id.
    """
    out = Output(spark, location)
    committed = committed_batches(spark, out.location)
    if out.published():
        return committed
    batches = [r[0] for r in feed_line.select("batch_id").distinct().orderBy("batch_id").collect()]
    pending = [b for b in batches if b not in committed]
    chosen = pending if max_batches is None else pending[:max_batches]
    if chosen:
        lines = feed_line.filter(F.col("batch_id").isin(chosen))
        store = read_store_paths(spark, _with_loaded_rows(paths, committed))
        _load_batches(spark, store, lines, chosen, out, mode)
        committed = committed_batches(spark, out.location)
    if len(chosen) == len(pending):
        out.publish({"job": "load_feed", "mode": mode, "tables": _with_loaded_rows(paths, committed)})
    return committed


def _load_batches(spark: SparkSession, store: Store, feed_line: DataFrame, batches: list[int],
                  out: Output, mode: str) -> None:
    """Decide, write and commit ``batches``, whose lines are ``feed_line``."""
    decided = feed_load.decide_feed(store, feed_line, mode)
    attempt = out.attempt()
    outcomes = feed_load.feed_outcomes(decided)
    outcomes.write.partitionBy("batch_id").parquet(f"{attempt}/outcomes")
    (outcomes.filter(F.col("outcome") != "loaded")
     .join(feed_line.select("batch_id", "file", "line_no", "line"), ["batch_id", "file", "line_no"])
     .write.partitionBy("batch_id").parquet(f"{attempt}/rejects"))
    for file, (table, _) in FEED_LAYOUT.items():
        feed_load.loaded_rows(decided, file).write.partitionBy("batch_id").parquet(f"{attempt}/{table}")
    for frame in decided.values():
        frame.unpersist()
    written = {kind: set(list_names(spark, f"{attempt}/{kind}")) for kind in ("outcomes", "rejects", *STORE_TABLES)}
    for b in batches:
        part = f"batch_id={b}"
        marker = {"batch_id": b, "mode": mode, "base": attempt,
                  "outcomes": part if part in written["outcomes"] else None,
                  "rejects": part if part in written["rejects"] else None,
                  "tables": {t: part for t in STORE_TABLES if part in written[t]}}
        write_text_atomically(spark, f"{out.location}/{COMMITS}/{_marker_name(b)}", json.dumps(marker))


def load_feed_run(spark: SparkSession, folder: str, location: str, mode: str = "stop_file",
                  max_batches: int | None = None) -> dict[int, dict]:
    """``load_feed`` with the feed lines and the store of ``folder``."""
    return load_feed(spark, input_store_paths(spark, folder), read_table(spark, folder, "feed_line"),
                     location, mode, max_batches)


def _read_parts(spark: SparkSession, markers: dict[int, dict], kind: str, schema=None
                ) -> DataFrame | None:
    """Union of one output over committed batches, keeping ``batch_id``."""
    by_base: dict[str, list[str]] = defaultdict(list)
    for m in markers.values():
        part = m["tables"].get(kind) if kind in STORE_TABLES else m.get(kind)
        if part:
            by_base[f"{m['base']}/{kind}"].append(f"{m['base']}/{kind}/{part}")
    frames = []
    for base, paths in sorted(by_base.items()):
        reader = spark.read.option("basePath", base)
        frames.append(reader.parquet(*paths))
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_outcomes(spark: SparkSession, markers: dict[int, dict]) -> DataFrame:
    """Outcome of every line of the committed batches."""
    df = _read_parts(spark, markers, "outcomes")
    if df is None:
        return spark.createDataFrame([], feed_load.OUTCOMES)
    return df.select(*feed_load.OUTCOME_COLUMNS)


def loaded_table(spark: SparkSession, markers: dict[int, dict], table: str) -> DataFrame | None:
    """Rows appended to ``table`` by the committed batches, with batch_id."""
    return _read_parts(spark, markers, table)


def load_feed_stop_file(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load every feed batch as the application does; one outcome row per line."""
    location = location or new_output_location(spark, "load_feed_stop_file")
    return load_outcomes(spark, load_feed_run(spark, folder, location, "stop_file"))


def load_feed_quarantine(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load every valid feed line and quarantine each bad one with its reason."""
    location = location or new_output_location(spark, "load_feed_quarantine")
    return load_outcomes(spark, load_feed_run(spark, folder, location, "quarantine"))


def restart_feed_load(spark: SparkSession, folder: str, location: str | None = None,
                      first_run_batches: int | None = None) -> DataFrame:
    """Resume a stopped load: committed batches stay, the rest load once.

    Here a first run commits only part of the batches (as a stop would
    leave it) and the second run resumes after the last committed batch.
    """
    location = location or new_output_location(spark, "restart_feed_load")
    n = read_table(spark, folder, "feed_line").select("batch_id").distinct().count()
    load_feed_run(spark, folder, location, "stop_file",
                  max_batches=first_run_batches if first_run_batches is not None else n // 2)
    return load_outcomes(spark, load_feed_run(spark, folder, location, "stop_file"))


def load_folders(spark: SparkSession, feeds: str, store: str, location: str, mode: str = "stop_file") -> DataFrame:
    """Load the text files under ``feeds`` (one numbered folder per batch) into ``store``.

    The grown store is published at ``location``; returns one outcome row per line.
    """
    return load_outcomes(spark, load_feed(spark, input_store_paths(spark, store), read_feed_folders(spark, feeds),
                                          location, mode))


def feed_load_summary(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Per batch and file: how many lines a stop-file load loaded, rejected and skipped."""
    return feed_load.feed_load_summary(load_feed_stop_file(spark, folder, location))


def append_feed_books(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The book table after a stop-file load: stored rows as stored plus new books.

    Written as a new table under the load location and returned from there.
    """
    location = location or new_output_location(spark, "append_feed_books")
    markers = load_feed_run(spark, folder, location, "stop_file")
    stored = (read_table(spark, folder, "book")
              .withColumn("source", F.lit("stored")).withColumn("batch_id", F.lit(None).cast("long")))
    new = loaded_table(spark, markers, "book")
    books = stored if new is None else stored.unionByName(
        new.select("isbn", "title", "unit_price", "no_of_copies", F.lit("feed").alias("source"),
                   "batch_id"))
    out = Output(spark, f"{location}/book_table")
    manifest = out.published()
    if manifest is None:
        path = out.write("book", books)
        manifest = out.publish({"outputs": {"book": path}})
    return out.read(manifest, "book")


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_feed_lines(read_table(spark, folder, "feed_line"))


def parse_feed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_feed_orders(read_table(spark, folder, "feed_line"))
