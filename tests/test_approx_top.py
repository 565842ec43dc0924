"""Approximate best sellers stay within their stated bounds."""

import os
import random

import pyarrow as pa
import pytest

from quire.operators.ranking import _local_heavy_hitters
from quire.plans import reporting


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("n", [1, 5, 40])
def test_approx_top_books_bounds(spark, data_root, which, n):
    folder = os.path.join(data_root, which)
    got = reporting.approx_top_books(spark, folder, n).collect()
    exact = {r.isbn: r.total_ordered for r in reporting.book_sales(spark, folder).collect()
             if r.total_ordered is not None}
    ranked = sorted(exact.values(), reverse=True)
    threshold = ranked[min(n, len(ranked)) - 1]
    assert len(got) <= 2 * n
    returned = {r.isbn for r in got}
    assert {i for i, t in exact.items() if t >= 1.01 * threshold} <= returned
    assert all(exact[r.isbn] >= 0.99 * threshold for r in got)
    assert all(abs(r.approx_total - exact[r.isbn]) <= 0.01 * abs(exact[r.isbn]) for r in got)


def test_best_sellers_of_a_partition_are_found_with_few_sums():
    """Far more ISBNs than sums are kept; no ISBN left out exceeds the bound."""
    copies = {f"popular-{i}": 500 + i for i in range(3)} | {f"rare-{i}": 1 + i % 3 for i in range(2000)}
    lines = [(isbn, 1) for isbn, n in copies.items() for _ in range(n)] + [("popular-0", -9), ("rare-0", None)]
    random.Random(1).shuffle(lines)
    batches = [pa.RecordBatch.from_pylist([{"isbn": isbn, "quantity": n} for isbn, n in lines[i:i + 100]],
                                          pa.schema([("isbn", pa.string()), ("quantity", pa.int64())]))
               for i in range(0, len(lines), 100)]
    rows = next(_local_heavy_hitters(3, kept=50)(batches)).to_pylist()
    found = {row["isbn"] for row in rows if not row["is_bound"]}
    bound = rows[-1]["local_copies"]
    assert found == {"popular-0", "popular-1", "popular-2"}
    assert max(n for isbn, n in copies.items() if isbn not in found) <= bound
    assert bound <= sum(copies.values()) // 50 + 3
