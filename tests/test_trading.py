"""Loading text folders, and trading on the store that this publishes."""

import datetime as dt
import os

import pytest

from quire.operators import feed_load
from quire.plans import loading, trading
from quire.schema import ALL_TABLES
from quire.sources.delimited import read_feed_folders, write_feed_folders
from quire.sources.tables import read_table


def test_text_folders_round_trip(spark, data_root, scratch):
    feed_line = read_table(spark, os.path.join(data_root, "odd"), "feed_line")
    write_feed_folders(feed_line, f"{scratch}/feeds")
    assert os.path.exists(f"{scratch}/feeds/0/book.txt") and not os.path.exists(f"{scratch}/feeds/_parts")
    back = read_feed_folders(spark, f"{scratch}/feeds")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feed_line.collect()))
    with pytest.raises(FileExistsError):
        write_feed_folders(feed_line, f"{scratch}/feeds")


def test_long_files_keep_their_order(spark, scratch):
    lines = spark.range(200_000).selectExpr("3L as batch_id", "'book.txt' as file", "id + 1 as line_no", "concat('line ', id) as line")
    write_feed_folders(lines.repartition(7), f"{scratch}/long")
    with open(f"{scratch}/long/3/book.txt") as f:
        assert f.read() == "".join(f"line {i}\n" for i in range(200_000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_feed_folders(spark, f"{scratch}/long")
        assert back.filter("line != concat('line ', line_no - 1)").count() == 0 and back.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_committed_batches_are_not_decided_again(spark, data_root, scratch, monkeypatch):
    folder, decided = os.path.join(data_root, "sf0.001"), []

    def watched(store, feed_line, mode):
        decided.append({r.batch_id for r in feed_line.select("batch_id").distinct().collect()})
        return original(store, feed_line, mode)

    original = feed_load.decide_feed
    monkeypatch.setattr(feed_load, "decide_feed", watched)
    for batches in (2, None, None):
        markers = loading.load_feed_run(spark, folder, f"{scratch}/load", max_batches=batches)
    assert len(decided) == 2 and len(decided[0]) == 2
    assert len(decided[0]) + len(decided[1]) == len(markers) == len(set.union(*decided))


def test_trading_on_loaded_books(spark, scratch):
    """Books, customers and orders made up for the test come from text files only, and are ordered, altered and shipped."""
    os.makedirs(f"{scratch}/feeds/1")
    os.makedirs(f"{scratch}/feeds/2")
    files = {"1/book.txt": "1-0000-0000-1|First|2.00|10\n1-0000-0000-2|Second|3.00|5\n1-0000-0000-2|Again|3.00|5\n",
             "1/customer.txt": "cust1|Ann|Street 1|1111-1111-1111-1111\n",
             "2/orders.txt": "00000007|2024-05-01|N|2.00|cust1\n", "2/ordering.txt": "00000007|1-0000-0000-1|1\n"}
    for name, text in files.items():
        with open(f"{scratch}/feeds/{name}", "w") as f:
            f.write(text)
    at = dt.datetime(2024, 6, 1)
    tables = {"cart_line": [(1, 1, "cust1", "1-0000-0000-2", 2, at), (1, 2, "cust1", "1-0000-0000-9", 2, at)],
              "order_alteration": [(1, "00000007", "1-0000-0000-1", "add", 3, at), (2, "00000008", "1-0000-0000-2", "remove", 1, at)],
              "shipment_request": [(1, "00000008", "Y", at)]}
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{scratch}/store/{name}.parquet")
    found = trading.load_and_trade(spark, f"{scratch}/feeds", f"{scratch}/store", "2024-06-01", f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == [("1-0000-0000-1", "First", 4, 7), ("1-0000-0000-2", "Second", 1, 4)]
    orders = {r.order_id: r for r in read_table(spark, f"{scratch}/out/shipped", "book_order").collect()}
    assert {k: (r.shipping_status, str(r.order_date), str(r.charge)) for k, r in orders.items()} == {
        "00000007": ("N", "2024-06-02", "8.00"), "00000008": ("Y", "2024-06-02", "3.00")}
    again = trading.load_and_trade(spark, f"{scratch}/feeds", f"{scratch}/store", "2024-06-01", f"{scratch}/out").collect()
    assert sorted(again) == sorted(found)
