"""Each streaming job ends with the result of its batch job, and a rerun on the
same location (a restart) changes nothing."""

import os

from builders import book
from quire.plans import reporting
from quire.schema import ALL_TABLES
from quire.streaming import totals


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_totals_equal_batch_reports(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    location = os.path.join(scratch, "sales")
    first = totals.stream_book_sales(spark, folder, location)
    assert _same(first, reporting.book_sales(spark, folder))
    assert _same(totals.stream_book_sales(spark, folder, location), first)
    monthly = totals.stream_monthly_shipped_summary(spark, folder, os.path.join(scratch, "m"))
    assert _same(monthly, reporting.monthly_shipped_summary(spark, folder))


def arrive(spark, folder, table, rows):
    """Add a file for each row."""
    for row in rows:
        (spark.createDataFrame([row], ALL_TABLES[table]).coalesce(1)
         .write.mode("append").parquet(os.path.join(folder, f"{table}.parquet")))
