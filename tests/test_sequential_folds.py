"""The Spark update jobs against the sequential model, on real and odd tables."""

import datetime as dt
import os

import pandas as pd
import pytest

import sequential_model as model
from quire.operators import carts
from quire.sources.tables import read_table
from quire.store import read_clean_store

AS_OF = dt.date(2025, 12, 31)


def _folders(root):
    return [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), dtype_backend="numpy_nullable")


def _clean(folder, name):
    return model.clean(_pd(folder, name), model.KEYS[name])


@pytest.mark.parametrize("which", [0, 1])
@pytest.mark.parametrize("strict", [False, True])
def test_cart_admission_matches_sequential_model(spark, data_root, which, strict):
    folder = _folders(data_root)[which]
    expected = model.admit(_pd(folder, "cart_line"), _clean(folder, "book"),
                           _clean(folder, "customer_account"), strict)
    store = read_clean_store(spark, folder)
    got = carts.admit_cart_lines(store, read_table(spark, folder, "cart_line"), strict).collect()
    actual = {(r.cart_seq, r.line_no): (r.outcome, r.stock_before) for r in got}
    assert actual == expected


@pytest.mark.parametrize("which", [0, 1])
@pytest.mark.parametrize("strict", [False, True])
def test_chunked_admission_of_frequent_books_matches_model(spark, data_root, which, strict):
    folder = _folders(data_root)[which]
    expected = model.admit(_pd(folder, "cart_line"), _clean(folder, "book"),
                           _clean(folder, "customer_account"), strict)
    store = read_clean_store(spark, folder)
    lines = read_table(spark, folder, "cart_line")
    got = carts.admit_cart_lines(store, lines, strict, hot_lines=3, chunk_lines=2).collect()
    actual = {(r.cart_seq, r.line_no): (r.outcome, r.stock_before) for r in got}
    assert actual == expected


def test_admission_does_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    store = read_clean_store(spark, folder)
    lines = read_table(spark, folder, "cart_line")
    results = []
    for parts in ("1", "3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(carts.admit_cart_lines(store, lines).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
