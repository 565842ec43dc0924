"""Clusters of embedding vectors around centroids, computed in whole numbers.

Whole numbers add up to the same totals in any order, so every run gives the
same clusters, whatever the partitions. All work on vectors is done by
DataFrame expressions; the driver only holds the centroids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import stored

#: Larger components count as this one, so that every squared distance fits into a long.
LARGEST = 2 ** 27


def long_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def literal(centroid: list[int]) -> Column:
    """An array constant, made in one call instead of one for each component."""
    return F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<bigint>")


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Complete vectors: ``vec_id``, ``v`` (components times ``scale``, rounded down) and ``norm``, the sum of their squares."""
    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("bigint")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))

    complete = (F.size("embedding") == size) & F.forall("embedding", finite)
    return (vectors.filter(complete).select("vec_id", F.transform("embedding", whole).alias("v"))
            .withColumn("norm", long_sum(F.transform("v", lambda x: x * x))))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest digests; equal ids go by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r.v) for r in vectors.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(count).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number; the smaller number wins ties.

    The distance of v and c is |v|^2 - 2 vc + |c|^2, of which only the product
    takes a step for each component here.
    """
    def distance(centroid: list[int]) -> Column:
        product = long_sum(F.zip_with("v", literal(centroid), lambda a, b: a * b))
        return F.col("norm") + F.lit(sum(x * x for x in centroid)).cast("bigint") - 2 * product

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster"))
                                 for k, c in enumerate(centroids)]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    size = len(centroids[0])
    sums = (vectors.select(nearest(centroids)["cluster"].alias("cluster"), "v").groupBy("cluster")
            .agg(F.count("*").alias("n"), *[F.sum(F.get("v", F.lit(i))).alias(f"sum{i}") for i in range(size)]).collect())
    found = {r.cluster: [r[f"sum{i}"] // r.n for i in range(size)] for r in sums}
    return [found.get(k, c) for k, c in enumerate(centroids)]


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each vector of ``vectors(vec_id, embedding)`` to one of ``clusters`` centroids.

    Columns: ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``. Distances are squared; the inertias are their sums over
    the cluster and over all vectors. Vectors that are null, have not exactly
    ``size`` components, or hold a null, infinite or undefined one are left out.
    With fewer vectors than ``clusters`` each starts a cluster of its own.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    whole = stored(whole_vectors(vectors, size, scale), "vectors")
    centroids = first_centroids(whole, clusters, seed) or [[0] * size]
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    assigned = stored(whole.select("vec_id", nearest(centroids).alias("nearest"))
                      .select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values: F.get(F.lit(values), F.col("cluster"))
    return assigned.select("vec_id", "cluster", "distance",
                           of_cluster([sums.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                           F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen clusters of all embedding vectors."""
    return cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
