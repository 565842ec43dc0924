"""Loading feed batches into the store: outcomes per line and appended rows.

Batches load in ascending ``batch_id``; inside a batch, files load parents
first (book, book_author, customer, orders, ordering) and lines in
``line_no`` order. A line fails the first of: field_count, bad_value,
too_long, missing_value (per-line checks), duplicate_key (its key is stored or
was loaded before), missing_parent (a referenced book, order or non-null
customer is neither stored nor loaded before).

Two policies:

* ``quarantine`` keeps every valid line. A key loads at its first line that
  passes the per-line checks, is not stored and has its parents; every later
  line with the key is a duplicate. Parent tables are decided first, so one
  pass over each table, in parent-first order, decides everything.
* ``stop_file`` is the application's behaviour: the first bad line of a
  file rejects itself and skips the rest of that file in that batch. Where a
  file stops depends on which keys earlier batches loaded, which depends on
  where *they* stopped. The loader therefore repeats whole-table passes, each
  using the previous pass's loaded keys for earlier batches, until the loaded
  set no longer changes. After pass r the first r+1 batches are final, and any
  unchanged result is the unique fixpoint, i.e. the sequential result; in
  practice two passes suffice however many batches there are.

All checks are joins and aggregates over whole tables; stored keys are read
once, not once per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpointed
from quire.sources.feed import FEED_LAYOUT, typed_feed
from quire.store import Store

FEED_ORDER = ["book.txt", "book_author.txt", "customer.txt", "orders.txt", "ordering.txt"]
FEED_KEYS = {"book.txt": ["isbn"], "book_author.txt": ["isbn", "author_name"],
             "customer.txt": ["customer_id"], "orders.txt": ["order_id"],
             "ordering.txt": ["order_id", "isbn"]}
# Child column -> parent file, per feed file.
FEED_PARENTS = {"book_author.txt": [("isbn", "book.txt")],
                "orders.txt": [("customer_id", "customer.txt")],
                "ordering.txt": [("order_id", "orders.txt"), ("isbn", "book.txt")]}
OUTCOMES = "batch_id long, file string, line_no long, outcome string, reason string"
OUTCOME_COLUMNS = ["batch_id", "file", "line_no", "outcome", "reason"]


def _present(stored: DataFrame, wanted: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """The ``wanted`` key values that some stored row holds, flagged.

    The stored table is semi-joined with the feed's (few) distinct keys before
    anything is de-duplicated, so a stored table is scanned once and never
    shuffled whole.
    """
    return (stored.select(*cols).join(wanted.select(*cols).distinct(), cols, "left_semi")
            .distinct().withColumn(flag, F.lit(True)))


def _with_stored_flags(store: Store, feed_line: DataFrame) -> dict[str, DataFrame]:
    """Typed lines per file, flagged with whether their key and parents are stored."""
    tables = store.tables()
    out = {}
    for file in FEED_ORDER:
        table, _ = FEED_LAYOUT[file]
        key = FEED_KEYS[file]
        lines = typed_feed(feed_line, file)
        lines = lines.join(_present(tables[table], lines, key, "_stored"), key, "left")
        for col, pfile in FEED_PARENTS.get(file, []):
            ptable, _ = FEED_LAYOUT[pfile]
            pkey = FEED_KEYS[pfile][0]
            parents = tables[ptable].select(F.col(pkey).alias(col))
            lines = lines.join(_present(parents, lines, [col], f"_pstored_{col}"), col, "left")
        out[file] = lines
    return out


def _parents_present(lines: DataFrame, file: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``_parent_ok``: every parent stored, or loaded in this or an earlier batch."""
    ok = F.lit(True)
    for col, pfile in FEED_PARENTS.get(file, []):
        pkey = FEED_KEYS[pfile][0]
        first = (loaded[pfile].groupBy(pkey).agg(F.min("batch_id").alias(f"_pbatch_{col}"))
                 .withColumnRenamed(pkey, col))
        lines = lines.join(first, col, "left")
        present = (F.coalesce(F.col(f"_pstored_{col}"), F.lit(False))
                   | F.coalesce(F.col(f"_pbatch_{col}") <= F.col("batch_id"), F.lit(False)))
        if (file, col) == ("orders.txt", "customer_id"):
            present = present | F.col(col).isNull()
        ok = ok & present
    return lines.withColumn("_parent_ok", ok)


def _loaded_keys(decided: DataFrame, file: str) -> DataFrame:
    return decided.filter(F.col("outcome") == "loaded").select(*FEED_KEYS[file], "batch_id")


def _quarantine(flagged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    decided: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for file in FEED_ORDER:
        key = FEED_KEYS[file]
        lines = _parents_present(flagged[file], file, loaded)
        stored = F.coalesce(F.col("_stored"), F.lit(False))
        eligible = F.col("static_reason").isNull() & ~stored & F.col("_parent_ok")
        pos = F.struct("batch_id", "line_no")
        firsts = (lines.filter(eligible).groupBy(*key).agg(F.min(pos).alias("_first")))
        lines = lines.join(firsts, key, "left")
        reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
                  .when(stored | F.coalesce(F.col("_first") < pos, F.lit(False)), "duplicate_key")
                  .when(~F.col("_parent_ok"), "missing_parent"))
        out = (lines.withColumn("reason", reason)
               .withColumn("outcome", F.when(F.col("reason").isNull(), "loaded")
                           .otherwise("quarantined")))
        decided[file] = checkpointed(out)
        loaded[file] = _loaded_keys(decided[file], file)
    return decided


def _stop_file_pass(flagged: dict[str, DataFrame], previous: dict[str, DataFrame] | None
                    ) -> dict[str, DataFrame]:
    decided: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for file in FEED_ORDER:
        key = FEED_KEYS[file]
        lines = _parents_present(flagged[file], file, loaded)
        same_key = Window.partitionBy("batch_id", *key).orderBy("line_no")
        lines = lines.withColumn("_again", F.row_number().over(same_key) > 1)
        if previous is not None:
            before = (_loaded_keys(previous[file], file).groupBy(*key)
                      .agg(F.min("batch_id").alias("_kbatch")))
            lines = lines.join(before, key, "left")
            earlier_batch = F.coalesce(F.col("_kbatch") < F.col("batch_id"), F.lit(False))
        else:
            earlier_batch = F.lit(False)
        dup = F.coalesce(F.col("_stored"), F.lit(False)) | F.col("_again") | earlier_batch
        reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
                  .when(dup, "duplicate_key")
                  .when(~F.col("_parent_ok"), "missing_parent"))
        lines = lines.withColumn("_reason", reason)
        stops = (lines.filter(F.col("_reason").isNotNull()).groupBy("batch_id")
                 .agg(F.min("line_no").alias("_stop")))
        lines = lines.join(stops, "batch_id", "left")
        outcome = (F.when(F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")), "loaded")
                   .when(F.col("line_no") == F.col("_stop"), "rejected").otherwise("skipped"))
        out = (lines.withColumn("outcome", outcome)
               .withColumn("reason", F.when(F.col("outcome") == "rejected", F.col("_reason"))))
        decided[file] = checkpointed(out)
        loaded[file] = _loaded_keys(decided[file], file)
    return decided


def _loaded_ids(decided: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [d.filter(F.col("outcome") == "loaded").select("file", "batch_id", "line_no")
                   for d in decided.values()])


def decide_feed(store: Store, feed_line: DataFrame, mode: str = "stop_file"
                ) -> dict[str, DataFrame]:
    """Per feed file: its lines with typed columns, ``outcome`` and ``reason``.

    ``store`` is read as stored (any stored row holds its key). ``mode`` is
    'stop_file' or 'quarantine'.
    """
    # The stored-key flags need the whole stored tables; compute them once.
    flagged = {f: checkpointed(d) for f, d in _with_stored_flags(store, feed_line).items()}
    if mode == "quarantine":
        return _quarantine(flagged)
    if mode != "stop_file":
        raise ValueError(f"unknown load mode {mode!r}")
    previous = None
    while True:
        decided = _stop_file_pass(flagged, previous)
        if previous is not None:
            now, before = _loaded_ids(decided), _loaded_ids(previous)
            if now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty():
                return decided
        previous = decided


def feed_outcomes(decided: dict[str, DataFrame]) -> DataFrame:
    """One row per feed line: batch_id, file, line_no, outcome, reason."""
    return reduce(lambda a, b: a.unionByName(b),
                  [d.select(*OUTCOME_COLUMNS) for d in decided.values()])


def loaded_rows(decided: dict[str, DataFrame], file: str) -> DataFrame:
    """Typed rows that a file's loaded lines append to its table, with batch_id."""
    _, fields = FEED_LAYOUT[file]
    return (decided[file].filter(F.col("outcome") == "loaded")
            .select(*[n for n, _, _ in fields], "batch_id"))


def _count_of(outcome: str):
    return F.count(F.when(F.col("outcome") == outcome, 1)).cast("bigint")


def feed_load_summary(outcomes: DataFrame) -> DataFrame:
    """Per batch and file: lines, loaded, rejected, skipped, and the first bad line."""
    return outcomes.groupBy("batch_id", "file").agg(
        F.count("*").cast("bigint").alias("lines"),
        _count_of("loaded").alias("loaded"),
        _count_of("rejected").alias("rejected"),
        _count_of("skipped").alias("skipped"),
        F.min(F.when(F.col("outcome") == "rejected", F.col("line_no"))).alias("first_bad_line_no"),
        F.min(F.when(F.col("outcome") == "rejected", F.col("reason"))).alias("reason"))
