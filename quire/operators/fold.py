"""Ordered per-ISBN folds: request sequences whose outcome depends on stock.

A cart line or an added copy depends only on its book's stock, and a removal
only on one line of that book, so a batch of requests splits exactly by ISBN.
Within an ISBN the requests must be applied in sequence: a rejected request
consumes nothing, so admission is not a running sum and has no closed form.

The fold is planned as: hash-partition by ISBN, sort within partitions by
(ISBN, sequence), and stream the sorted rows through a small state machine
with ``mapInPandas``. Rows arrive in Arrow batches, so memory holds one batch
plus the state of the current ISBN (its stock and the lines it touched), never
a whole group. Everything before and after the fold (existence checks,
prices, charges) stays in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.running import RANGE, with_running
from quire.session import checkpointed, ship_package

CART_FOLD_SCHEMA = ("cart_seq long, line_no long, outcome string, stock_before long")
# An ISBN with more cart lines than this is admitted in parallel chunks.
HOT_LINES = 1_000_000
# Target lines per chunk, and the most chunks one ISBN is split into.
CHUNK_LINES = 50_000
MAX_CHUNKS = 1 << 16
# Widest stock range (values) for which chunk stock-after tables are built;
# wider ranges use the sequential fold.
MAX_DOMAIN = 1 << 16


def _sorted_by_isbn(events: DataFrame, order: list[str]) -> DataFrame:
    ship_package(events.sparkSession)
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(parts, "isbn").sortWithinPartitions("isbn", *order)


def _as_nullable(values: np.ndarray, isnull: np.ndarray) -> pd.arrays.IntegerArray:
    return pd.arrays.IntegerArray(values.astype("int64"), isnull.astype(bool))


def _nullable_ints(s: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    isnull = s.isna().to_numpy()
    values = s.fillna(0).astype("int64").to_numpy()
    return values, isnull


def _cart_runner(strict: bool):
    """The sequential admission state machine over rows sorted by
    (isbn, cart_seq, line_no); stock is taken from the first row of an ISBN."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_isbn = None
        stock = 0
        stock_null = True
        cur_cart = None
        before_cart = 0
        pending = 0
        for pdf in batches:
            n = len(pdf)
            isbns = pdf["isbn"].to_numpy()
            carts = pdf["cart_seq"].to_numpy()
            qty, qty_null = _nullable_ints(pdf["quantity"])
            st0, st0_null = _nullable_ints(pdf["stock"])
            outcome = np.empty(n, dtype=object)
            judged = np.zeros(n, dtype="int64")
            judged_null = np.zeros(n, dtype=bool)
            for i in range(n):
                if isbns[i] != cur_isbn:
                    cur_isbn = isbns[i]
                    stock, stock_null = int(st0[i]), bool(st0_null[i])
                    cur_cart, pending = None, 0
                if carts[i] != cur_cart:
                    if not stock_null:
                        stock -= pending
                    pending = 0
                    cur_cart = carts[i]
                    before_cart = stock
                basis = stock if strict else before_cart
                judged[i] = basis
                judged_null[i] = stock_null
                q = int(qty[i])
                if qty_null[i] or q > (0 if stock_null else basis):
                    outcome[i] = "insufficient_stock"
                    continue
                outcome[i] = "applied"
                if strict:
                    if not stock_null:
                        stock -= q
                else:
                    pending += q
            yield pd.DataFrame({
                "cart_seq": pdf["cart_seq"].to_numpy(),
                "line_no": pdf["line_no"].to_numpy(),
                "outcome": outcome,
                "stock_before": _as_nullable(judged, judged_null),
            })

    return run


def fold_cart_lines(events: DataFrame, strict: bool, hot_lines: int = HOT_LINES,
                    chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Admit cart lines in cart order, per ISBN.

    ``events``: isbn, cart_seq, line_no, quantity, stock (the book's stored
    stock, may be NULL) and pre (an outcome already decided, or NULL). Lines
    with ``pre`` set keep it and touch no stock.

    Default rule: each line is judged against the stock as it stood before
    its cart, and the cart's applied quantities leave stock together after
    the cart. Strict rule: each line is judged against the running stock and
    an applied line lowers it at once. NULL stock is judged as 0 and stays
    NULL. Emits outcome and the stock each line was judged against.

    Plan: decided lines and books with NULL stock need no state and are plain
    expressions. ISBNs with more than ``hot_lines`` lines are split into
    cart_seq chunks (``split_hot_admission``); the rest stream through the
    sorted per-ISBN fold.
    """
    cols = events.select("isbn", "cart_seq", "line_no", "quantity",
                         F.col("stock").cast("long").alias("stock"), "pre")
    decided = cols.filter(F.col("pre").isNotNull()).select(
        "cart_seq", "line_no", F.col("pre").alias("outcome"),
        F.lit(None).cast("long").alias("stock_before"))
    live = cols.filter(F.col("pre").isNull()).drop("pre")
    no_stock = live.filter(F.col("stock").isNull()).select(
        "cart_seq", "line_no",
        F.when(F.col("quantity") <= 0, "applied").otherwise("insufficient_stock").alias("outcome"),
        F.lit(None).cast("long").alias("stock_before"))
    stocked = live.filter(F.col("stock").isNotNull())
    # A cart may oversell by what its lines take together. Lines above
    # MAX_DOMAIN never fit the stock of a book that is split.
    taken = F.when(F.col("quantity").between(1, MAX_DOMAIN), F.col("quantity")).otherwise(0)
    carts = stocked.groupBy("isbn", "cart_seq").agg(
        F.count("*").alias("_n"), F.first("stock").alias("_s0"), F.sum(taken).alias("_most"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(0)).alias("_neg"))
    stats = (carts.groupBy("isbn").agg(
        F.sum("_n").alias("_lines"), F.min("cart_seq").alias("_seq_lo"),
        F.max("cart_seq").alias("_seq_hi"), F.first("_s0").alias("_s0"),
        F.max("_most").alias("_most"), F.sum("_neg").alias("_neg"))
        .withColumn("_lo", F.least(F.col("_s0"), F.lit(0), -F.col("_most")))
        .withColumn("_hi", F.greatest(F.col("_s0"), F.lit(0)) + F.col("_neg")))
    # Hot ISBNs: more than hot_lines lines each, so at most (lines / hot_lines)
    # of them; this bound is what makes broadcasting the list safe.
    hot = (stats.filter((F.col("_lines") > hot_lines)
                        & (F.col("_hi") - F.col("_lo") + 1 <= MAX_DOMAIN))
           .select("isbn", "_lines", "_seq_lo", "_seq_hi", "_lo", "_hi"))
    cold = stocked.join(F.broadcast(hot.select("isbn")), "isbn", "left_anti")
    ship_package(events.sparkSession)
    folded = _sorted_by_isbn(cold, ["cart_seq", "line_no"]).mapInPandas(_cart_runner(strict),
                                                                         CART_FOLD_SCHEMA)
    split = split_hot_admission(stocked.join(F.broadcast(hot), "isbn"), strict, chunk_lines)
    return decided.unionByName(no_stock).unionByName(folded).unionByName(split)


def _chunk_transfer(strict: bool):
    """Per chunk: stock after the chunk for every starting stock in [lo, hi]."""

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["cart_seq", "line_no"])
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        start = np.arange(lo, hi + 1, dtype="int64")
        s = start.copy()
        carts = pdf["cart_seq"].to_numpy()
        qty, qty_null = _nullable_ints(pdf["quantity"])
        i, n = 0, len(pdf)
        while i < n:
            j = i
            while j < n and carts[j] == carts[i]:
                j += 1
            if strict:
                for k in range(i, j):
                    if not qty_null[k]:
                        s = np.where(s >= qty[k], s - qty[k], s)
            else:
                taken = np.zeros_like(s)
                for k in range(i, j):
                    if not qty_null[k]:
                        taken += np.where(s >= qty[k], qty[k], 0)
                s = s - taken
            i = j
        return pd.DataFrame({"isbn": [pdf["isbn"].iloc[0]], "_chunk": [int(pdf["_chunk"].iloc[0])],
                             "_lo": [lo], "_after": [s]})

    return transfer


def _chain_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Starting stock of every chunk, from rows sorted by (isbn, chunk)."""
    cur_isbn, stock = None, 0
    for pdf in batches:
        out_isbn, out_chunk, out_start = [], [], []
        for isbn, chunk, lo, s0, after in zip(pdf["isbn"], pdf["_chunk"], pdf["_lo"], pdf["_s0"],
                                              pdf["_after"]):
            if isbn != cur_isbn:
                cur_isbn, stock = isbn, int(s0)
            out_isbn.append(isbn)
            out_chunk.append(int(chunk))
            out_start.append(stock)
            if not 0 <= stock - int(lo) < len(after):
                raise ValueError(f"stock {stock} of {isbn} is outside its range from {lo}")
            stock = int(after[stock - int(lo)])
        yield pd.DataFrame({"isbn": out_isbn, "_chunk": out_chunk, "_start": out_start})


def split_hot_admission(hot_lines: DataFrame, strict: bool, chunk_lines: int = CHUNK_LINES
                        ) -> DataFrame:
    """Exact admission of very frequent ISBNs, split across tasks.

    A chunk is a range of cart_seq (so carts never straddle chunks). Stock
    stays within [min(S0, 0, -m), max(S0, 0) + copies of negative lines], where
    m is the most that one cart can take: a positive line applies only when it
    fits the stock before its cart, and other lines only raise stock. Each chunk computes, in parallel, its stock-after table over that
    range; one streamed pass chains the tables to find each chunk's starting
    stock (constant work per chunk); each chunk then replays its lines from
    its own start, in parallel.
    """
    chunks = hot_lines.withColumn(
        "_chunk", F.floor((F.col("cart_seq") - F.col("_seq_lo")).cast("double")
                          * F.least(F.ceil(F.col("_lines") / F.lit(chunk_lines)),
                                    F.lit(MAX_CHUNKS)).cast("double")
                          / (F.col("_seq_hi") - F.col("_seq_lo") + 1).cast("double")).cast("long"))
    tables = (chunks.select("isbn", "_chunk", "cart_seq", "line_no", "quantity", "_lo", "_hi")
              .groupBy("isbn", "_chunk")
              .applyInPandas(_chunk_transfer(strict),
                             "isbn string, _chunk long, _lo long, _after array<long>"))
    first_stock = chunks.select("isbn", F.col("stock").alias("_s0")).distinct()
    parts = int(hot_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = (tables.join(first_stock, "isbn")
              .repartition(parts, "isbn").sortWithinPartitions("isbn", "_chunk")
              .mapInPandas(_chain_starts, "isbn string, _chunk long, _start long"))
    replay = (chunks.join(starts, ["isbn", "_chunk"])
              .select("isbn", "_chunk", "cart_seq", "line_no", "quantity",
                      F.col("_start").alias("stock")))
    return replay.groupBy("isbn", "_chunk").applyInPandas(_replay_chunk(strict), CART_FOLD_SCHEMA)


def _replay_chunk(strict: bool):
    """Replay one chunk's lines from its starting stock."""
    run = _cart_runner(strict)

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        return next(run(iter([pdf.sort_values(["cart_seq", "line_no"])])))

    return replay


def _contested_runner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide contested alterations, sorted by (isbn, seq): memory holds one
    batch and the lines that contested requests of the current book changed."""
    isbn, taken, lines = None, 0, {}
    for pdf in batches:
        fits = np.zeros(len(pdf), dtype=bool)
        for i, (book, order, add, q, stock, line) in enumerate(zip(
                pdf["isbn"], pdf["order_id"], pdf["add"], pdf["quantity"], pdf["stock"], pdf["line"])):
            if book != isbn:
                isbn, taken, lines = book, 0, {}
            fits[i] = q <= (stock - taken if add else line + lines.get(order, 0))
            if fits[i]:
                move = q if add else -q
                taken += move
                lines[order] = lines.get(order, 0) + move
        yield pd.DataFrame({"seq": pdf["seq"], "fits": fits})


def _with_moves(df: DataFrame, moves: dict[str, F.Column], width: int) -> DataFrame:
    """``df`` with running sums of ``moves`` over each book (``book_<name>``) and
    over each order line (``line_<name>``). Only books with ``many`` requests are cut."""
    by_book = with_running(df, ["isbn"], "seq", {f"book_{k}": v for k, v in moves.items()}, width=width,
                           large=F.col("many"))
    return with_running(by_book, ["isbn", "order_id"], "seq", {f"line_{k}": v for k, v in moves.items()}, width=width,
                        large=F.col("many"))


def decide_in_sequence(events: DataFrame, width: int = RANGE) -> DataFrame:
    """Apply add and remove requests in seq order, each book's in parallel.

    ``events``: isbn, seq, order_id, act ('add', 'remove' or NULL), quantity,
    pre (an outcome already decided, or NULL), book_known, stock, line_known,
    line_qty; a written table, since it is read several times. Returns seq,
    outcome, quantity_after and copies_after.

    add q: rejected when q exceeds the stock (NULL or unknown stock reads 0);
    else the line grows and stock falls. remove q: rejected when q exceeds the
    line (NULL reads 0); else the line shrinks and stock grows. NULL values
    stay NULL when updated; an unknown book's stock stays absent.

    Whatever earlier requests turn out to do, stock and lines stay between two
    running sums. A request that fits the lower one is applied and one that
    exceeds the upper one is rejected, both without knowing the others'
    outcomes. Only requests between the two are contested: they alone go
    through a sorted fold per book, on top of the sums of all decided moves.
    """
    ship_package(events.sparkSession)
    add = F.col("act") == "add"
    stock = F.when(F.col("book_known"), F.col("stock").cast("long"))
    line = F.col("line_qty").cast("long")
    refusal = F.when(add, "insufficient_stock").otherwise("insufficient_quantity")
    q = F.col("quantity")
    # Against an absent value nothing is uncertain: it reads 0 throughout.
    blind = F.when(F.when(add, stock).otherwise(line).isNull(), F.when(q <= 0, "applied").otherwise(refusal))
    # At most one book for each ``width`` requests, so the list is short.
    many = (events.groupBy("isbn").agg(F.count("*").alias("_n")).filter(F.col("_n") > width)
            .select("isbn", F.lit(True).alias("many")))
    events = events.join(F.broadcast(many), "isbn", "left").select(
        "isbn", "seq", "order_id", "act", "quantity", "line_known", F.coalesce("many", F.lit(False)).alias("many"),
        stock.alias("stock"), line.alias("line_qty"), F.coalesce("pre", blind).alias("outcome"),
        F.when(add, q).otherwise(-q).alias("move"))
    move, outcome = F.col("move"), F.col("outcome")
    known = F.when(outcome == "applied", move)
    open_ = outcome.isNull()

    # Bounds include the request itself, whose own part is taken off again.
    least, most = F.when(open_, F.least(move, F.lit(0))), F.when(open_, F.greatest(move, F.lit(0)))
    low, high = F.coalesce(known, least, F.lit(0)), F.coalesce(known, most, F.lit(0))
    bounds = _with_moves(events, {"low": low, "high": high}, width)
    surely = F.when(add, F.col("stock") - F.col("book_high") + high).otherwise(F.col("line_qty") + F.col("line_low") - low)
    at_most = F.when(add, F.col("stock") - F.col("book_low") + low).otherwise(F.col("line_qty") + F.col("line_high") - high)
    bounded = checkpointed(bounds.withColumn("outcome", F.coalesce(
        outcome, F.when(q <= surely, "applied").when(q > at_most, refusal))).select(*events.columns))

    placed = _with_moves(bounded, {"settled": F.coalesce(known, F.lit(0))}, width)
    contested = placed.filter(open_).select(
        "isbn", "seq", "order_id", add.alias("add"), "quantity",
        F.coalesce(F.col("stock") - F.col("book_settled"), F.lit(0)).alias("stock"),
        F.coalesce(F.col("line_qty") + F.col("line_settled"), F.lit(0)).alias("line"))
    fits = _sorted_by_isbn(contested, ["seq"]).mapInPandas(_contested_runner, "seq long, fits boolean")
    decided = checkpointed(bounded.join(fits, "seq", "left").withColumn(
        "outcome", F.coalesce(outcome, F.when(F.col("fits"), "applied").otherwise(refusal))).drop("fits"))
    return _with_moves(decided, {"moved": F.coalesce(known, F.lit(0))}, width).select(
        "seq", "outcome", F.when(F.col("line_known"), F.col("line_qty") + F.col("line_moved")).alias("quantity_after"),
        (F.col("stock") - F.col("book_moved")).alias("copies_after"))
