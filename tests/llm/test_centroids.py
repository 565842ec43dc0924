"""Clusters against a plain version in Python's whole numbers."""

import hashlib
import math
import random

from quire.llm.centroids import cluster


def plain(rows, clusters, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    return [(i, k, d, sum(e for _, j, e in found if j == k), sum(e for *_, e in found),
             hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found]


def table(spark, rows):
    """Vectors with a column whose name the operator uses itself."""
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' as v", "1 as cluster").repartition(3)


def test_clusters_equal_the_plain_version(spark):
    random.seed(12)
    # Made up for the test: eighths, so that distances tie, and vectors that have to be left out.
    rows = [(i, [random.randint(-8, 8) / 8 for _ in range(5)]) for i in range(300)] * 2
    rows += [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0] * 6), (404, [1.0, None, 0.0, 0.0, 0.0]),
             (405, [math.nan] * 5), (406, [math.inf, 0.0, 0.0, 0.0, 0.0]), (407, [-0.001] * 5)]
    for rounds in (0, 3):
        found = cluster(table(spark, rows), 7, rounds, 5).collect()
        assert sorted(map(tuple, found)) == sorted(plain(rows, 7, rounds, 5))


def test_few_and_extreme_vectors(spark):
    assert cluster(table(spark, [])).count() == 0
    assert [(r.cluster, r.distance) for r in cluster(table(spark, [(1, [0.5] * 64)] * 3)).collect()] == [(0, 0)] * 3
    found = cluster(table(spark, [(None, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)]), 2).collect()
    assert len(found) == 3 and all(r.distance >= 0 for r in found)
