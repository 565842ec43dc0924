"""Alterations of one book give the sequential result however they are split."""

import random

import pytest

from quire.operators.fold import decide_in_sequence

SCHEMA = ("isbn string, seq long, order_id string, act string, quantity long, pre string, "
          "book_known boolean, stock long, line_known boolean, line_qty long")


def one_at_a_time(events):
    """Outcome, line and stock after each event, from plain running values."""
    stocks, lines, found = {}, {}, {}
    for isbn, seq, order, act, q, pre, book_known, stock, line_known, line in sorted(events, key=lambda e: e[1]):
        stock = stocks.get(isbn, stock if book_known else None)
        line = lines.get((isbn, order), line if line_known else None)
        outcome = pre
        if pre is None:
            have = (stock if act == "add" else line) or 0
            outcome = "applied" if q <= have else "insufficient_stock" if act == "add" else "insufficient_quantity"
            if outcome == "applied":
                move = q if act == "add" else -q
                stock = None if stock is None else stock - move
                line = None if line is None else line + move
        stocks[isbn], lines[isbn, order] = stock, line
        found[seq] = (outcome, line, stock)
    return found


@pytest.mark.parametrize("seed,stock", [(0, 5), (1, 60), (2, 100_000), (3, None)])
def test_one_book_with_most_requests(spark, seed, stock):
    random.seed(seed)
    lines = {f"o{n}": random.choice([None, 0, 3, 40]) for n in range(12)}
    events = []
    for seq in random.sample(range(1000), 300):
        isbn, order = ("hot" if random.random() < 0.9 else "cold"), random.choice(list(lines))
        bad = random.random() < 0.1
        events.append((isbn, seq, order, None if bad else random.choice(["add", "remove"]), random.choice([-2, 0, 1, 2, 5, 30]),
                       "bad_action" if bad else None, isbn == "hot", stock if isbn == "hot" else None, True, lines[order]))
    frame = spark.createDataFrame(events, SCHEMA)
    expected = one_at_a_time(events)
    for width in (7, 1 << 18):
        found = {r.seq: (r.outcome, r.quantity_after, r.copies_after) for r in decide_in_sequence(frame, width).collect()}
        assert found == expected
