"""Removal of lines that an earlier document, or the same one, already has."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import documents, in_python, slices


def line_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with ``min_words`` words or more: ``doc_id, copy, start, end, digest``.

    Lines are compared in lower case with single spaces. ``start`` and ``end``
    are character offsets in the text, the line end included.
    """
    def digest(batches):
        for batch in slices(batches):
            found = []
            for doc_id, copy, text in zip(*(c.to_pylist() for c in batch.columns)):
                start = 0
                for line in text.split("\n"):
                    words, end = line.lower().split(), min(start + len(line) + 1, len(text))
                    if len(words) >= min_words:
                        found.append((doc_id, copy, start, end, xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))))
                    start = end
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(x, t) for x, t in zip(zip(*found), (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "copy", "start", "end", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_python(docs.filter("text is not null"), digest,
                     f"doc_id {kind}, copy long, start long, end long, digest binary")


def without_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_removed, removed``: texts without their ``removed`` spans (``start, end``, sorted and apart)."""
    # What stays lies between the end of a removed span and the start of the next.
    spans, size = F.col("removed"), F.length("text")
    gaps = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), spans["end"]), F.concat(spans["start"], F.array(size.cast("long"))),
                      lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    return docs.select("doc_id", F.when(spans.isNull(), F.col("text")).otherwise(F.array_join(gaps, "")).alias("text"),
                       F.coalesce(F.size(spans), F.lit(0)).alias("n_removed"), "removed")


def remove_repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Keep the first occurrence of every line over all documents.

    Columns: ``doc_id, text`` (what is left), ``n_removed`` and ``removed``, an
    array of ``start, end`` character offsets in the original text. The first
    occurrence is that with the least ``doc_id``, then the least offset. Blank
    lines stay, and with a higher ``min_words`` so do lines of fewer words; text
    without spaces is one word a line. Null texts stay null. Rows with the
    same id and text count as one document and stay alike. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("copy", F.xxhash64("text"))
    lines = line_digests(docs.select("doc_id", "copy", "text"), min_words)
    here = F.struct("doc_id", "copy", "start")
    first = (lines.groupBy("digest").agg(F.min(here).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("digest", "first"))
    removed = (lines.join(first, "digest").filter(~here.eqNullSafe(F.col("first")))
               .groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("of"))
               .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed")))
    return without_spans(docs.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left"))


def lines_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that came before."""
    return remove_repeated_lines(documents(spark, sf_dir))
