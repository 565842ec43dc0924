"""Updates on bucketed order tables equal updates on whole tables."""

import os

from pyspark.sql import functions as F

from quire.plans import buckets
from quire.plans.publish import Output, input_store_paths, read_published_store
from quire.plans.updates import alter_orders_run, place_orders_run, ship_orders_run
from quire.sources.tables import read_table

AS_OF = "2025-12-31"


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_two_alteration_batches_equal_one(spark, data_root, scratch):
    spark.conf.set(buckets.BUCKETS_CONF, "16")
    try:
        folder = os.path.join(data_root, "odd")
        paths = input_store_paths(spark, folder)
        requests = read_table(spark, folder, "order_alteration")
        cut = requests.approxQuantile("seq", [0.5], 0.0)[0]
        whole = Output(spark, os.path.join(scratch, "whole"))
        one = alter_orders_run(spark, paths, requests, AS_OF, whole)
        first = Output(spark, os.path.join(scratch, "first"))
        m1 = alter_orders_run(spark, paths, requests.filter(F.col("seq") <= cut), AS_OF, first)
        second = Output(spark, os.path.join(scratch, "second"))
        m2 = alter_orders_run(spark, m1["tables"], requests.filter(F.col("seq") > cut), AS_OF,
                              second)
        assert m2["tables"]["_buckets"]["order_line"]["n"] == 16
        both = first.read(m1, "outcomes").unionByName(second.read(m2, "outcomes"))
        assert _same(both, whole.read(one, "outcomes"))
        split_store, whole_store = read_published_store(spark, m2), read_published_store(spark, one)
        for name, df in whole_store.tables().items():
            assert _same(split_store.tables()[name], df), name
        ships = read_table(spark, folder, "shipment_request")
        s1 = ship_orders_run(spark, m2["tables"], ships, Output(spark, os.path.join(scratch, "s1")))
        s2 = ship_orders_run(spark, one["tables"], ships, Output(spark, os.path.join(scratch, "s2")))
        assert _same(read_published_store(spark, s1).book_order,
                     read_published_store(spark, s2).book_order)
        carts = read_table(spark, folder, "cart_line")
        p1 = place_orders_run(spark, s1["tables"], carts, AS_OF, Output(spark, os.path.join(scratch, "p1")))
        p2 = place_orders_run(spark, s2["tables"], carts, AS_OF, Output(spark, os.path.join(scratch, "p2")))
        for name in ("book_order", "order_line", "book"):
            assert _same(read_published_store(spark, p1).tables()[name],
                         read_published_store(spark, p2).tables()[name]), name
    finally:
        spark.conf.unset(buckets.BUCKETS_CONF)
