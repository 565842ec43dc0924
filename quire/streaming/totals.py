"""Running totals over streamed tables, with the store rule applied on the fly.

The store rule (identical rows count once; a key seen with differing rows is
absent) needs to know what came before. The rows of each micro-batch are
therefore logged, and only the keys that a micro-batch names are looked up in
the log: the totals change by what these keys add now, less what they added
before. Rows and new totals are committed together, once per micro-batch, so a
replay changes nothing and a stopped stream goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.reports import shipped_by_month
from quire.schema import ALL_TABLES, MONEY_SUM, PRIMARY_KEYS
from quire.session import new_output_location
from quire.sources.tables import read_table
from quire.store import unique_by_key
from quire.streaming.common import BatchLog, read_stream, run_available


def _added(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.sum("n").alias("n"), F.sum("n_valued").alias("n_valued"),
                              F.sum("total").cast(MONEY_SUM).alias("total"))


def _sums(rows: DataFrame, by: str, value: str, sign: int = 1) -> DataFrame:
    """Rows, rows with a value, and summed values of each ``by``, times ``sign``."""
    return _added(rows.select(by, F.lit(sign).alias("n"),
                              F.when(F.col(value).isNull(), 0).otherwise(sign).alias("n_valued"),
                              (F.coalesce(value, F.lit(0)) * sign).cast(MONEY_SUM).alias("total")), by)


def _stream_totals(spark: SparkSession, folder: str, table: str, counted, by: str, value: str,
                   location: str) -> DataFrame | None:
    """Totals of ``value`` by ``by`` over ``counted(rows)``, where rows are those of
    ``table`` under the store rule; None while nothing has arrived."""
    log, key = BatchLog(spark, f"{location}/totals"), PRIMARY_KEYS[table]

    def totals() -> DataFrame | None:
        parts = log.committed_parts()
        return spark.read.parquet(parts[max(parts)]["paths"]["totals"]) if parts else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.committed_parts():
            return
        path, current = log.write(batch_id, "rows", batch), totals()
        rows = spark.read.schema(ALL_TABLES[table]).parquet(path)
        if current is None:
            current = _sums(counted(unique_by_key(rows, key)), by, value)
        else:
            before = log.read("rows").join(rows.select(*key).distinct(), key, "left_semi")
            now = unique_by_key(before.unionByName(rows), key)
            current = _added(current.unionByName(_sums(counted(now), by, value)).unionByName(
                _sums(counted(unique_by_key(before, key)), by, value, -1)), by)
        log.commit(batch_id, {"rows": path, "totals": current})

    run_available(read_stream(spark, folder, table).writeStream.foreachBatch(sink),
                  f"{location}/_checkpoint")
    current = totals()
    return None if current is None else current.filter("n > 0").withColumn(
        "total", F.when(F.col("n_valued") > 0, F.col("total")))


def stream_book_sales(spark: SparkSession, folder: str, location: str | None = None
                      ) -> DataFrame:
    """Copies ordered per book, kept current while order lines stream in."""
    location = (location or new_output_location(spark, "stream_book_sales")).rstrip("/")
    totals = _stream_totals(spark, folder, "order_line", lambda lines: lines, "isbn", "quantity", location)
    books = unique_by_key(read_table(spark, folder, "book"), ["isbn"]).select("isbn", "title")
    if totals is None:
        return books.limit(0).select("title", "isbn", F.lit(None).cast("long").alias("total_ordered"))
    return (totals.join(books, "isbn")
            .select("title", "isbn", F.col("total").cast("long").alias("total_ordered")))


def stream_monthly_shipped_summary(spark: SparkSession, folder: str,
                                   location: str | None = None) -> DataFrame:
    """Monthly shipped revenue, kept current while order headers stream in.

    No watermark: late rows are never dropped, since a month's report must
    include every order dated in it whenever it arrives.
    """
    location = (location or new_output_location(spark, "stream_monthly_shipped_summary")).rstrip("/")
    totals = _stream_totals(spark, folder, "book_order", shipped_by_month, "month", "charge", location)
    if totals is None:
        return spark.createDataFrame([], "month string, order_count long, total_charge decimal(28,2)")
    return totals.select("month", F.col("n").alias("order_count"), F.col("total").alias("total_charge"))
