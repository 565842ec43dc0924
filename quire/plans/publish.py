"""Publishing job outputs atomically on any Hadoop-compatible file system.

A job writes into a fresh attempt folder under its output location and, only
when every write has succeeded, creates the location's manifest: a small JSON
file naming the paths of each output table. Readers go through the manifest,
so a run stopped at any moment (even mid-write) leaves nothing visible, and a
rerun on the same location either finds the manifest and returns the
published result or starts a new attempt. Abandoned attempt folders are never
read; they are left for the operator's retention policy.

A store is described the same way: table name -> list of Parquet paths, so an
append adds a path instead of rewriting the table it grows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.schema import STORE_TABLES
from quire.sources.files import file_system, path_exists, read_text
from quire.sources.tables import MANIFEST, published_tables, table_path
from quire.store import Store


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; True when this call created it.

    The text goes to a uniquely named sibling first and is then renamed, so
    readers see either no file or the whole file.
    """
    fs, target = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(tmp, False)
        return False
    created = bool(fs.rename(tmp, target))
    if not created:
        fs.delete(tmp, False)
    return created


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def folder_store_paths(folder: str) -> dict[str, list[str]]:
    """Store description of a folder holding ``<table>.parquet`` for each store table."""
    return {name: [table_path(folder, name)] for name in STORE_TABLES}


def read_store_paths(spark: SparkSession, paths: dict[str, list[str]]) -> Store:
    """Read a store described by table name -> Parquet paths (tables as stored)."""
    frames = {}
    for name, schema in STORE_TABLES.items():
        frames[name] = (spark.read.schema(schema).parquet(*paths[name])
                        .select(*[f.name for f in schema.fields]))
    return Store(**frames)


class Output:
    """An output location: attempt folders plus one manifest once published."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._attempt: str | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.location}/{MANIFEST}"

    def published(self) -> dict | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return json.loads(read_text(self.spark, self.manifest_path))

    def attempt(self) -> str:
        """The folder of this run's attempt (a new one per Output object)."""
        if self._attempt is None:
            self._attempt = f"{self.location}/attempts/{uuid.uuid4().hex}"
        return self._attempt

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as ``name`` inside this attempt and return its path."""
        path = f"{self.attempt()}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, manifest: dict) -> dict:
        """Make the attempt visible. If another run published first, its manifest wins."""
        write_text_atomically(self.spark, self.manifest_path, json.dumps(manifest, indent=1))
        return self.published()

    def read(self, manifest: dict, name: str) -> DataFrame:
        return self.spark.read.parquet(*_as_list(manifest["outputs"][name]))


def _as_list(v) -> list[str]:
    return v if isinstance(v, list) else [v]


def read_published_store(spark: SparkSession, manifest: dict) -> Store:
    return read_store_paths(spark, manifest["tables"])


def input_store_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Store paths of a folder of tables, checked to exist, or of a published store."""
    published = published_tables(spark, folder)
    if published:
        return published
    paths = folder_store_paths(folder)
    for name, ps in paths.items():
        for p in ps:
            if not path_exists(spark, p):
                raise FileNotFoundError(p)
    return paths
