"""Read the store and request tables from a folder.

A folder holds Parquet tables, or the manifest that an update job published;
then the store tables are those that the manifest names. Each table is read
with its declared schema: columns are selected by name and cast to the declared
type, so a projection prunes the scan and no schema is ever inferred from the
data.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.schema import ALL_TABLES, STORE_TABLES
from quire.sources.files import path_exists, read_text

MANIFEST = "_MANIFEST.json"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a directory)."""
    return os.path.join(folder, f"{name}.parquet")


def published_tables(spark: SparkSession, folder: str) -> dict | None:
    """Store paths that a job published at ``folder``, or None."""
    manifest = f"{folder.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, manifest):
        return None
    return json.loads(read_text(spark, manifest)).get("tables")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared column order and types."""
    schema = ALL_TABLES[name]
    published = published_tables(spark, folder) if name in STORE_TABLES else None
    if published:
        df = spark.read.schema(schema).parquet(*published[name])
    else:
        df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
