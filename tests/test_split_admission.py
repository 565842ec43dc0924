"""Admission of one book gives the same result however its carts are split."""

import random

import pytest

from quire.operators.fold import fold_cart_lines

SCHEMA = "isbn string, cart_seq long, line_no long, quantity long, stock long, pre string"


def admit(spark, lines, stock, **split):
    events = spark.createDataFrame([("a", *line, stock, None) for line in lines], SCHEMA)
    return {(r.cart_seq, r.line_no): (r.outcome, r.stock_before) for r in fold_cart_lines(events, False, **split).collect()}


def test_a_cart_that_oversells_leaves_less_than_nothing(spark):
    lines = [(1, 1, 3), (1, 2, 3), (2, 1, 1), (3, 1, 1), (4, 1, 1)]
    expected = {(1, 1): ("applied", 5), (1, 2): ("applied", 5),
                **{(n, 1): ("insufficient_stock", -1) for n in (2, 3, 4)}}
    assert admit(spark, lines, 5) == expected
    assert admit(spark, lines, 5, hot_lines=1, chunk_lines=1) == expected


@pytest.mark.parametrize("seed", range(4))
def test_random_carts_at_every_chunk_size(spark, seed):
    random.seed(seed)
    lines = [(seq, n, random.choice([-2, 0, 1, 2, 3, 5, 9, 70_000])) for seq in range(25) for n in range(random.randint(1, 4))]
    whole = admit(spark, lines, 11)
    for size in (1, 3, 10):
        assert admit(spark, lines, 11, hot_lines=1, chunk_lines=size) == whole
