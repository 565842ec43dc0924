"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored


def least_neighbour(links: DataFrame) -> DataFrame:
    """``u, v, least``: each link with the least of ``u`` and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("near"))
    return links.join(least, "u").select("u", "v", F.least("u", "near").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the least node reachable.

    Nodes hang ever more neighbours on ever smaller nodes, from both sides in
    turn, until every link leads to a root. Each round is written to the shared
    folder; only its size and checksum reach the driver.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        # Larger neighbours move to the least one ...
        hung = least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        # ... then a node and its smaller neighbours do.
        near = least_neighbour(hung.filter("u > v"))
        edges = stored(near.select("v", "least").union(near.select("u", "least")).filter("v > least")
                       .distinct().toDF("u", "v"), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
