"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.session import checkpoint_dir, ship_package

#: Texts handed to Python code at once, so that a batch of long texts stays small.
TEXTS_AT_ONCE = 256
#: Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``).

    The driver reads it once and sends the bytes (one or two MB) with the
    tasks, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads files that outlive any executor.
    Shuffle files of the write are of no more use after it, and are removed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/quire-llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_python(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches, size: int = TEXTS_AT_ONCE):
    """Cut record batches into slices of at most ``size`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


#: Longer words are hardly ever met again, and aren't kept between texts.
LONGEST_KEPT = 200


class WordCache(dict):
    """What ``function`` makes of each word, kept between texts.

    Most words of a text are frequent ones. A cache that holds ``limit`` words
    starts again from empty, and long words aren't kept, which bounds its memory.
    """

    def __init__(self, function, limit: int = 900_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, word):
        if len(word) > LONGEST_KEPT:
            return self.function(word)
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.function(word)
        return value


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    itself if printable in Latin-1, else the next free letter from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {b: chr(b) if b in shown else chr(next(spare)) for b in range(256)}
