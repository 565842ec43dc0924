"""Feed parsing and loading against the line-at-a-time model."""

import os

import pandas as pd
import pytest
from pyspark.sql import Row

import sequential_model as model
from quire.operators import feed_load
from quire.schema import FEED_LINE, STORE_TABLES
from quire.sources import feed
from quire.sources.tables import read_table
from quire.store import Store, read_store


def test_split_matches_java_style_split(spark):
    # Lines made up for the test: separators only, blanks, tabs, trailing empties.
    lines = ["a|b||", "", "|||", " a\t| b |", "|a", "a|| ", "x |y"]
    df = spark.createDataFrame([Row(batch_id=0, file="book.txt", line_no=i + 1, line=l)
                                for i, l in enumerate(lines)], FEED_LINE)
    got = {r.line_no: r.fields for r in feed.parse_feed_lines(df).collect()}
    assert got == {i + 1: model.split_line(l) for i, l in enumerate(lines)}


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("mode", ["stop_file", "quarantine"])
def test_feed_load_matches_sequential_model(spark, data_root, which, mode):
    folder = os.path.join(data_root, which)
    stored = {t: pd.read_parquet(os.path.join(folder, f"{t}.parquet"))
              for t in ["book", "book_author", "customer_account", "book_order", "order_line"]}
    expected = model.load_feed(pd.read_parquet(os.path.join(folder, "feed_line.parquet")),
                               stored, mode)
    decided = feed_load.decide_feed(read_store(spark, folder), read_table(spark, folder, "feed_line"),
                                    mode)
    got = {(r.batch_id, r.file, r.line_no): (r.outcome, r.reason)
           for r in feed_load.feed_outcomes(decided).collect()}
    assert got == expected


def test_cross_batch_duplicate_depends_on_where_earlier_batches_stopped(spark):
    # Made-up feed: batch 0 stops before loading key K, so batch 1 may load K;
    # a later batch then sees K as loaded.
    rows = [
        (0, "book.txt", 1, "1-0000-0000-1|T|1.00|1"),
        (0, "book.txt", 2, "bad line"),
        (0, "book.txt", 3, "1-0000-0000-2|T|1.00|1"),
        (1, "book.txt", 1, "1-0000-0000-2|T|1.00|1"),
        (2, "book.txt", 1, "1-0000-0000-2|T|1.00|1"),
        (2, "book.txt", 2, "1-0000-0000-3|T|1.00|1"),
    ]
    df = spark.createDataFrame([Row(batch_id=b, file=f, line_no=n, line=l) for b, f, n, l in rows],
                               FEED_LINE)
    empty = {t: spark.createDataFrame([], s) for t, s in STORE_TABLES.items()}
    decided = feed_load.decide_feed(Store(**empty), df, "stop_file")
    got = {(r.batch_id, r.line_no): (r.outcome, r.reason)
           for r in feed_load.feed_outcomes(decided).collect()}
    assert got == {(0, 1): ("loaded", None), (0, 2): ("rejected", "field_count"),
                   (0, 3): ("skipped", None), (1, 1): ("loaded", None),
                   (2, 1): ("rejected", "duplicate_key"), (2, 2): ("skipped", None)}
