"""Text feed folders and catalog tables."""

import os

from quire.sources import catalog, feed
from quire.sources.delimited import read_feed_folder


def test_feed_folder_lines_are_numbered_in_file_order(spark, scratch):
    # Made-up feed files; one is large enough to be read in several splits.
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    books = [f"1-0000-{i:04d}-1|Title {i}|1.00|{i}" for i in range(20000)]
    with open(os.path.join(folder, "book.txt"), "w") as f:
        f.write("\n".join(books) + "\n")
    with open(os.path.join(folder, "orders.txt"), "w") as f:
        f.write("00000001|2024-01-01|N|1.00|c1\n\n|||\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_feed_folder(spark, folder, 7).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file, r.line_no): r.line for r in rows}
    expected = {("book.txt", i + 1): line for i, line in enumerate(books)}
    expected.update({("orders.txt", 1): "00000001|2024-01-01|N|1.00|c1", ("orders.txt", 2): "",
                     ("orders.txt", 3): "|||"})
    assert got == expected
    assert {r.batch_id for r in rows} == {7}
    parsed = {r.line_no: r.n_fields for r in
              feed.parse_feed_lines(read_feed_folder(spark, folder, 7))
              .filter("file = 'orders.txt'").collect()}
    assert parsed == {1: 5, 2: 1, 3: 0}


def test_create_and_drop_tables(spark, scratch):
    location = os.path.join(scratch, "warehouse")
    first = dict(catalog.create_tables(spark, "quire_test_db", location).collect())
    assert set(first.values()) == {"created"} and len(first) == 5
    again = dict(catalog.create_tables(spark, "quire_test_db", location).collect())
    assert set(again.values()) == {"exists"}
    assert spark.table("quire_test_db.book_order").schema.names == [
        "order_id", "order_date", "shipping_status", "charge", "customer_id"]
    dropped = dict(catalog.drop_tables(spark, "quire_test_db").collect())
    assert set(dropped.values()) == {"dropped"}
    assert set(dict(catalog.drop_tables(spark, "quire_test_db").collect()).values()) == {"absent"}
