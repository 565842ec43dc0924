"""Best-seller rankings: with ties, exact top n, dense ranks, request batches.

Thresholds come from a histogram of the per-ISBN totals (one row per distinct
total), never from sorting the totals with a row limit: a requested n may be
as large as 2147483647, and a bounded top-n buffer of that size cannot be
allocated. The histogram is small (distinct totals, not lines), so ranking it
in one window is cheap; the totals themselves are filtered in parallel.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.formats import positive_int
from quire.operators.reports import author_sales, book_sales, isbn_totals
from quire.session import checkpointed
from quire.store import STORE_RULE_SQL, Store

_SALES_CTE = """,
totals AS (SELECT isbn, CAST(sum(quantity) AS BIGINT) AS total_ordered
           FROM clean_lines GROUP BY isbn),
sales AS (SELECT b.title, b.isbn, t.total_ordered FROM totals t JOIN clean_book b USING (isbn))
"""
# Reference statements (DuckDB dialect) of the rankings with n = 15.
TOP_BOOKS_WITH_TIES_SQL = "WITH" + STORE_RULE_SQL + _SALES_CTE + """
SELECT title, isbn, total_ordered FROM sales
WHERE total_ordered >= (SELECT min(total_ordered) FROM
        (SELECT total_ordered FROM totals WHERE total_ordered IS NOT NULL
         ORDER BY total_ordered DESC LIMIT 15))
"""
TOP_BOOKS_EXACT_SQL = "WITH" + STORE_RULE_SQL + _SALES_CTE + """
SELECT title, isbn, total_ordered FROM sales WHERE total_ordered IS NOT NULL
ORDER BY total_ordered DESC, title ASC NULLS LAST, isbn LIMIT 15
"""
TOP_BOOKS_DENSE_SQL = "WITH" + STORE_RULE_SQL + _SALES_CTE + """
SELECT title, isbn, total_ordered FROM
  (SELECT *, dense_rank() OVER (ORDER BY total_ordered DESC) AS r
   FROM sales WHERE total_ordered IS NOT NULL)
WHERE r <= 15
"""
TOP_AUTHORS_WITH_TIES_SQL = "WITH" + STORE_RULE_SQL + _SALES_CTE + """,
authors AS (SELECT author_name, CAST(sum(total_ordered) AS BIGINT) AS total_ordered
            FROM clean_book_author JOIN sales USING (isbn) WHERE author_name IS NOT NULL
            GROUP BY author_name HAVING sum(total_ordered) IS NOT NULL)
SELECT author_name, total_ordered FROM authors
WHERE total_ordered >= (SELECT min(total_ordered) FROM
        (SELECT total_ordered FROM authors ORDER BY total_ordered DESC LIMIT 15))
"""
# Five companions of each book.
BOOKS_BOUGHT_TOGETHER_SQL = "WITH" + STORE_RULE_SQL + """,
held AS (SELECT order_id, isbn, title FROM clean_lines JOIN clean_book USING (isbn)
         WHERE quantity >= 1),
pairs AS (SELECT a.isbn, b.isbn AS companion_isbn, b.title AS companion_title,
                 count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.isbn <> b.isbn
          GROUP BY ALL)
SELECT isbn, CAST(row_number() OVER (PARTITION BY isbn ORDER BY orders_together DESC,
                    companion_title ASC NULLS LAST, companion_isbn) AS INTEGER) AS rank,
       companion_isbn, companion_title, orders_together
FROM pairs QUALIFY rank <= 5
"""

# Most distinct best-seller thresholds broadcast to the catalogue scan.
MAX_BROADCAST_THRESHOLDS = 100_000
# Sums per ISBN that a task keeps while it looks for best sellers.
KEPT_SUMS = 100_000


def report_order() -> list[Column]:
    """Rank order of the reports: total descending, then title, then ISBN."""
    return [F.col("total_ordered").desc(), F.col("title").asc_nulls_last(), F.col("isbn").asc()]


def total_histogram(totals: DataFrame) -> DataFrame:
    """Distinct non-null totals with ``n_at_least`` (how many totals are >= it)
    and ``dense`` (its position among distinct totals, highest first)."""
    hist = (totals.filter(F.col("total_ordered").isNotNull())
            .groupBy("total_ordered").agg(F.count("*").alias("n_equal")))
    desc = Window.orderBy(F.col("total_ordered").desc())
    running = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("total_ordered", "n_equal",
                       F.sum("n_equal").over(running).alias("n_at_least"),
                       F.row_number().over(desc).alias("dense"))


def with_ties_threshold(hist: DataFrame, n: int | Column) -> Column:
    """The least of the n highest totals (the least of all when fewer than n)."""
    n = n if isinstance(n, Column) else F.lit(n)
    reached = F.max(F.when(F.col("n_at_least") >= n, F.col("total_ordered")))
    return hist.agg(F.coalesce(reached, F.min("total_ordered"))).scalar()


def top_books_with_ties(store: Store, n: int) -> DataFrame:
    """Books whose total reaches the least of the n highest per-ISBN totals.

    The threshold counts every ISBN with lines, books or not; the rows are
    books only. Ties are kept, so the result can exceed n rows.
    """
    _check_n(n)
    threshold = with_ties_threshold(total_histogram(isbn_totals(store.order_line)), n)
    return (book_sales(store).filter(F.col("total_ordered") >= threshold)
            .orderBy(*report_order()))


def top_books_dense(store: Store, n: int) -> DataFrame:
    """Books whose total is among the n highest distinct totals."""
    _check_n(n)
    sales = book_sales(store)
    hist = total_histogram(sales)
    cut = hist.agg(F.coalesce(F.max(F.when(F.col("dense") == n, F.col("total_ordered"))),
                              F.min("total_ordered"))).scalar()
    return sales.filter(F.col("total_ordered") >= cut).orderBy(*report_order())


def top_books_exact(store: Store, n: int) -> DataFrame:
    """Exactly the n best-selling books, ties at the cut broken by title and ISBN.

    Books above the with-ties threshold all qualify (fewer than n of them);
    only the books tied at the threshold are ranked, inside their one group.
    """
    _check_n(n)
    sales = book_sales(store).filter(F.col("total_ordered").isNotNull())
    hist = total_histogram(sales)
    threshold = with_ties_threshold(hist, n)
    above = hist.filter(F.col("total_ordered") > threshold).agg(F.sum("n_equal")).scalar()
    room = F.lit(n) - F.coalesce(above, F.lit(0))
    tied = Window.partitionBy("total_ordered").orderBy(F.col("title").asc_nulls_last(), "isbn")
    cand = sales.filter(F.col("total_ordered") >= threshold)
    return (cand.withColumn("_pos", F.when(F.col("total_ordered") == threshold,
                                           F.row_number().over(tied)))
            .filter(F.col("_pos").isNull() | (F.col("_pos") <= room))
            .drop("_pos").orderBy(*report_order()))


def top_authors_with_ties(store: Store, n: int) -> DataFrame:
    """Authors whose total reaches the least of the n highest author totals.

    Each book's total counts in full for every author it names. Authors
    without any summed quantity are left out.
    """
    _check_n(n)
    authors = (author_sales(store).filter(F.col("total_ordered").isNotNull())
               .select("author_name", "total_ordered"))
    threshold = with_ties_threshold(total_histogram(authors), n)
    return (authors.filter(F.col("total_ordered") >= threshold)
            .orderBy(F.col("total_ordered").desc(), "author_name"))


def books_bought_together(store: Store, k: int) -> DataFrame:
    """For every book, the k other books that most orders hold together with it.

    An order holds a book when its line has at least one copy. Each pair of an
    order is counted once, in ISBN order, and turned round only after the
    counts are summed.
    """
    _check_n(k)
    books = store.book.select("isbn", "title")
    held = (store.order_line.filter(F.col("quantity") >= 1).select("order_id", "isbn")
            .join(books.select("isbn"), "isbn", "left_semi"))
    other = held.select("order_id", F.col("isbn").alias("companion_isbn"))
    pairs = (held.join(other, "order_id").filter(F.col("isbn") < F.col("companion_isbn"))
             .groupBy("isbn", "companion_isbn").agg(F.count("*").alias("orders_together")))
    both = F.array(F.struct(F.col("isbn").alias("a"), F.col("companion_isbn").alias("b")),
                   F.struct(F.col("companion_isbn").alias("a"), F.col("isbn").alias("b")))
    companions = (pairs.select(F.explode(both).alias("pair"), "orders_together")
                  .select(F.col("pair.a").alias("isbn"), F.col("pair.b").alias("companion_isbn"),
                          "orders_together")
                  .join(books.select(F.col("isbn").alias("companion_isbn"),
                                     F.col("title").alias("companion_title")), "companion_isbn"))
    best = Window.partitionBy("isbn").orderBy(F.col("orders_together").desc(),
                                              F.col("companion_title").asc_nulls_last(),
                                              "companion_isbn")
    return (companions.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("isbn", "rank", "companion_isbn", "companion_title", "orders_together"))


def top_n_requests(requests: DataFrame) -> DataFrame:
    """Best-seller requests whose value is a positive integer: (seq, n)."""
    return (requests.filter(F.col("kind") == "top_n")
            .select("seq", positive_int(F.col("value")).alias("n"))
            .filter(F.col("n").isNotNull()))


def top_books_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Answer every best-seller request with its with-ties list, tagged by seq.

    Each distinct n gets its threshold by an ordered lookup into the
    histogram; a book belongs to request n when its total reaches that
    threshold. Only the distinct thresholds (at most one per distinct
    requested n) meet the books, so equal requests share the work.
    """
    totals = isbn_totals(store.order_line)
    hist = total_histogram(totals)
    reqs = top_n_requests(requests)
    wanted = reqs.select("n").distinct()
    # Threshold of n: largest total with n_at_least >= n, else the least total.
    # Ordered lookup: merge requested n values into the histogram by position.
    marks = hist.select(F.col("n_at_least").alias("pos"), F.col("total_ordered").alias("t"),
                        F.lit(None).cast("long").alias("n"))
    asks = wanted.select(F.col("n").cast("long").alias("pos"), F.lit(None).cast("long").alias("t"),
                         F.col("n").cast("long").alias("n"))
    by_pos = Window.orderBy(F.col("pos").asc(), F.col("n").asc_nulls_last())
    after = by_pos.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    smallest = hist.agg(F.min("total_ordered")).scalar()
    thresholds = (marks.unionByName(asks)
                  .withColumn("_t", F.first("t", ignorenulls=True).over(after))
                  .filter(F.col("n").isNotNull())
                  .select(F.col("n").cast("int").alias("n"),
                          F.coalesce("_t", smallest).alias("threshold")))
    sales = book_sales(store).filter(F.col("total_ordered").isNotNull())
    floor = thresholds.agg(F.min("threshold")).scalar()
    # One threshold per distinct requested n: broadcast it only when that
    # count is known to be small.
    thresholds = checkpointed(thresholds)
    if thresholds.count() <= MAX_BROADCAST_THRESHOLDS:
        thresholds = F.broadcast(thresholds)
    lists = (sales.filter(F.col("total_ordered") >= floor)
             .join(thresholds, F.col("total_ordered") >= F.col("threshold"))
             .select("n", "title", "isbn", "total_ordered"))
    return (reqs.join(lists, "n").select("seq", "title", "isbn", "total_ordered")
            .orderBy(F.col("seq"), *report_order()))


def _check_n(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")


def _local_heavy_hitters(m: int, kept: int = KEPT_SUMS):
    """Per partition: the m ISBNs with the most positive copies, and a bound on
    every other ISBN's copies in that partition.

    At most twice ``kept`` sums are held at once. Beyond that, all are lowered by
    the same amount so that ``kept`` or fewer stay, and the bound grows by it:
    by no more than the copies of the partition divided by ``kept``.
    """
    def run(batches):
        sums, lowered = {}, 0
        for batch in batches:
            positive = pc.max_element_wise(batch.column("quantity"), 0)
            groups = (pa.table({"isbn": batch.column("isbn"), "copies": positive})
                      .group_by("isbn", use_threads=False).aggregate([("copies", "sum")]))
            for isbn, copies in zip(groups["isbn"].to_pylist(), groups["copies_sum"].to_pylist()):
                sums[isbn] = sums.get(isbn, 0) + copies
            if len(sums) > 2 * kept:
                cut = heapq.nlargest(kept + 1, sums.values())[-1]
                sums, lowered = {isbn: n - cut for isbn, n in sums.items() if n > cut}, lowered + cut
        *top, after = heapq.nlargest(m + 1, [*sums.items(), *[(None, 0)] * (m + 1)], key=lambda item: item[1])
        top, bound = [item for item in top if item[0] is not None], lowered + after[1]
        yield pa.RecordBatch.from_pylist(
            [{"isbn": isbn, "local_copies": n, "is_bound": False} for isbn, n in top]
            + [{"isbn": None, "local_copies": bound, "is_bound": True}],
            pa.schema([("isbn", pa.string()), ("local_copies", pa.int64()), ("is_bound", pa.bool_())]))
    return run


def approx_top_books(stored: Store, n: int,
                     candidates_per_partition: int | None = None) -> DataFrame:
    """The n best-selling books, computed from local heavy hitters when possible.

    Each partition of the raw lines reports its top-m ISBNs by positive
    copies and a bound on all others; an ISBN that is no partition's candidate
    can total at most the sum of those bounds (B), since the store rule only
    removes lines. Candidates get exact store-rule totals, for which only their
    own lines and books are read further. When B is below the
    n-th highest candidate total, the true top n are all candidates and the
    answer is exact without aggregating every ISBN or book; otherwise the full
    aggregate is used. Totals are therefore exact; only ties at the cut are
    broken arbitrarily (by ISBN). At most n rows.
    """
    from quire.session import ship_package
    from quire.store import unique_by_key

    _check_n(n)
    ship_package(stored.order_line.sparkSession)
    m = candidates_per_partition or max(2 * n + 16, 64)
    local = (stored.order_line.select("isbn", "quantity")
             .mapInArrow(_local_heavy_hitters(m), "isbn string, local_copies long, is_bound boolean"))
    local = checkpointed(local)
    bound = local.filter("is_bound").agg(F.sum("local_copies")).first()[0] or 0
    # A few ISBNs for each partition, so they are sent to every task.
    candidates = F.broadcast(local.filter(~F.col("is_bound")).select("isbn").distinct())
    lines = unique_by_key(stored.order_line.join(candidates, "isbn", "left_semi"),
                          ["order_id", "isbn"])
    books = unique_by_key(stored.book.join(candidates, "isbn", "left_semi"), ["isbn"])
    cand_sales = (isbn_totals(lines).join(books.select("isbn", "title"), "isbn")
                  .filter(F.col("total_ordered").isNotNull()))
    ranked = Window.orderBy(F.col("total_ordered").desc(), F.col("isbn"))
    top = checkpointed(cand_sales.withColumn("_r", F.row_number().over(ranked)).filter(F.col("_r") <= n))
    nth = top.agg(F.count("*"), F.min("total_ordered")).first()
    if not (nth[0] == n and bound < nth[1]):
        sales = book_sales(stored.clean()).filter(F.col("total_ordered").isNotNull())
        hist = total_histogram(sales)
        threshold = with_ties_threshold(hist, n)
        tied = Window.partitionBy("total_ordered").orderBy("isbn")
        above = hist.filter(F.col("total_ordered") > threshold).agg(F.sum("n_equal")).scalar()
        room = F.lit(n) - F.coalesce(above, F.lit(0))
        top = (sales.filter(F.col("total_ordered") >= threshold)
               .withColumn("_pos", F.when(F.col("total_ordered") == threshold,
                                          F.row_number().over(tied)))
               .filter(F.col("_pos").isNull() | (F.col("_pos") <= room)))
    return (top.select("title", "isbn", F.col("total_ordered").cast("double").alias("approx_total"))
            .orderBy(F.col("approx_total").desc(), "isbn"))
