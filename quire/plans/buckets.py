"""Order tables kept in hash buckets of the order id.

Alterations and shipments change a few rows of the two order tables. Once a
table has been rewritten by an update, it is stored as ``bucket=k`` folders
(k = a hash of ``order_id`` modulo the bucket count), one folder list per
bucket in the store manifest. A later update rewrites only the buckets that
hold a changed order and keeps the other folders as they are; appends add a
folder to each bucket they touch. Every version still lives in its own
attempt folder, so inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.publish import Output, list_names
from quire.schema import STORE_TABLES

BUCKETS_CONF = "spark.quire.orderBuckets"
LAYOUT = "_buckets"


def bucket_count(spark: SparkSession) -> int:
    """Buckets per order table: ``spark.quire.orderBuckets``, else the shuffle
    partition count (the parallelism the cluster is configured for)."""
    default = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(BUCKETS_CONF, default))


def bucket_of(order_id: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(n)).cast("int")


def write_bucketed(out: Output, name: str, df: DataFrame, n: int) -> dict[str, list[str]]:
    """Write ``df`` as bucket folders under this attempt; returns bucket -> [folder]."""
    path = f"{out.attempt()}/{name}"
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.withColumn("bucket", bucket_of(F.col("order_id"), n))
     .repartition(parts, "bucket").write.partitionBy("bucket").parquet(path))
    return {entry.split("=", 1)[1]: [f"{path}/{entry}"]
            for entry in list_names(df.sparkSession, path) if entry.startswith("bucket=")}


def _flatten(dirs: dict[str, list[str]]) -> list[str]:
    return [p for k in sorted(dirs, key=int) for p in dirs[k]]


def rewrite_changed(spark: SparkSession, out: Output, name: str, paths: dict,
                    stored: DataFrame, changed_ids: DataFrame, update) -> dict:
    """New store paths after ``update`` (a function of the table's rows) has
    been applied to the rows of ``name`` whose order ids are in ``changed_ids``.

    Without a bucket layout the whole table is rewritten, bucketed; with one,
    only the buckets of changed orders are read and rewritten.
    """
    n = bucket_count(spark)
    layouts = dict(paths.get(LAYOUT, {}))
    layout = layouts.get(name)
    if layout is None or layout["n"] != n:
        dirs = write_bucketed(out, name, update(stored), n)
    else:
        touched = sorted(str(r[0]) for r in
                         changed_ids.select(bucket_of(F.col("order_id"), n)).distinct().collect())
        dirs = {k: list(v) for k, v in layout["dirs"].items()}
        old = [p for k in touched for p in dirs.get(k, [])]
        if old:
            schema = STORE_TABLES[name]
            rows = spark.read.schema(schema).parquet(*old).select(*schema.names)
            written = write_bucketed(out, f"{name}_changed", update(rows), n)
            for k in touched:
                dirs.pop(k, None)
            for k, v in written.items():
                dirs[k] = v
    layouts[name] = {"n": n, "dirs": dirs}
    return {**paths, name: _flatten(dirs), LAYOUT: layouts}


def append_rows(spark: SparkSession, out: Output, name: str, paths: dict, rows: DataFrame,
                output_name: str) -> tuple[dict, list[str]]:
    """Store paths with ``rows`` appended to ``name`` and the paths written.

    A bucketed table gets the rows as new folders of their buckets; any other
    table gets one new Parquet part.
    """
    layouts = dict(paths.get(LAYOUT, {}))
    layout = layouts.get(name)
    if layout is None:
        written = out.write(output_name, rows)
        return {**paths, name: list(paths[name]) + [written]}, [written]
    new = write_bucketed(out, output_name, rows, layout["n"])
    dirs = {k: list(v) for k, v in layout["dirs"].items()}
    for k, v in new.items():
        dirs.setdefault(k, []).extend(v)
    layouts[name] = {"n": layout["n"], "dirs": dirs}
    return {**paths, name: _flatten(dirs), LAYOUT: layouts}, _flatten(new)
