"""Removal of long passages that an earlier document already has.

Line breaks don't matter: a passage is found inside longer lines and across
several. Every passage holds the same anchors, which are short runs of words
whose hash is the least around them. Only passages around anchors that several
texts share are compared as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import WordCache, documents, in_python, slices
from quire.llm.line_dedup import without_spans
from quire.llm.repeats import GRAM, anchors_among

SPACES = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters of scripts that put no spaces between words (Thai to Burmese, Khmer, Japanese, Chinese).
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A word, or one letter of such a script; Python and Spark read it alike.
WORD = f"[{UNSPACED}]|[^{SPACES}{UNSPACED}]+"
#: Words whose hashes a task keeps.
WORDS_KEPT = 100_000


def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "replace"))


def shared_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """``copy, grams``: the anchors of each text that another text has too."""
    def find(batches):
        words, hashes = re.compile(WORD), WordCache(word_hash, WORDS_KEPT)
        for batch in slices(batches):
            found = [np.unique(anchors_among(np.fromiter(map(hashes.__getitem__, words.findall(text)), np.uint64), min_words)[0])
                     for text in batch.column(1).to_pylist()]
            copies = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(copies), pa.array(np.concatenate(found).view(np.int64))], ["copy", "gram"])

    found = in_python(docs.select("copy", "text"), find, "copy long, gram long").repartition("gram").distinct()
    same = Window.partitionBy("gram").orderBy("copy")
    return (found.withColumn("other", F.coalesce(F.lag("copy").over(same), F.lead("copy").over(same)))
            .filter("other is not null").groupBy("copy").agg(F.collect_list("gram").alias("grams")))


def passages_at(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, copy, start, end, digest`` of all passages of ``min_words`` words around the ``grams``.

    ``end`` is where the next word begins.
    """
    def cut(batches):
        pattern, hashes = re.compile(WORD), WordCache(word_hash, WORDS_KEPT)
        for batch in slices(batches):
            rows, starts, ends, digests = [], [], [], []
            for row, (text, grams) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                found = list(pattern.finditer(text))
                words = [m.group() for m in found]
                begin = [*(m.start() for m in found), len(text)]
                gram, _, first, last = anchors_among(np.fromiter(map(hashes.__getitem__, words), np.uint64), min_words)
                words = [w.lower() for w in words]
                shared = np.isin(gram.view(np.int64), grams)
                for a, b in zip(first[shared].tolist(), last[shared].tolist()):
                    for at in range(a, b + 1):
                        rows.append(row)
                        starts.append(begin[at])
                        ends.append(begin[at + min_words])
                        digests.append(xxhash.xxh3_128_digest(" ".join(words[at:at + min_words]).encode("utf-8", "replace")))
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int64()),
                                              pa.array(ends, pa.int64()), pa.array(digests, pa.binary())],
                                             ["doc_id", "copy", "start", "end", "digest"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return in_python(texts.select("doc_id", "copy", "text", "grams"), cut,
                     f"doc_id {kind}, copy long, start long, end long, digest binary")


def joined_spans(spans: DataFrame) -> DataFrame:
    """``doc_id, copy, removed``: the spans of each document, with those that overlap or touch made one."""
    by_start = Window.partitionBy("doc_id", "copy").orderBy("start")
    apart = F.col("start") > F.lag("end").over(by_start)
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("run", F.sum("apart").over(by_start))
            .groupBy("doc_id", "copy", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of ``min_words`` words or more that an earlier document has.

    Columns: ``doc_id, text`` (what is left), ``n_removed`` and ``removed``, an
    array of ``start, end`` character offsets in the original text. Words are
    compared in lower case, whatever stands between them; in scripts without
    spaces every letter counts as a word. Texts are judged as they came. What a
    document repeats of itself stays, and so do shorter passages. Null texts
    stay null. Documents come in order of ``doc_id``, those without one first.
    Rows with the same id and text count as one document and stay alike. Other
    columns are ignored.
    """
    if min_words < 2 * GRAM:
        raise ValueError(f"passages need {2 * GRAM} words or more")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("copy", F.xxhash64("text"))
    texts = docs.filter("text is not null")

    # Of equal texts only the first is searched; the others go as a whole.
    here = F.struct("doc_id")
    ids = texts.select("doc_id", "copy", F.md5("text").alias("whole"), F.length("text").cast("long").alias("end")).distinct()
    first = ids.groupBy("copy", "whole").agg(F.min(here).alias("first"))
    copies = (ids.join(first, ["copy", "whole"]).filter(~here.eqNullSafe(F.col("first")))
              .select("doc_id", "copy", F.lit(0).cast("long").alias("start"), "end"))

    searched = (first.join(shared_anchors(texts, min_words), "copy")
                .select(F.col("first.doc_id").alias("id"), F.col("copy").alias("of"), "grams"))
    passages = passages_at(texts.join(searched, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of"))), min_words)
    document = F.struct("doc_id", "copy")
    earliest = F.first(document).over(Window.partitionBy("digest").orderBy("doc_id", "copy"))
    later = passages.withColumn("earliest", earliest).filter(~document.eqNullSafe(F.col("earliest")))
    removed = joined_spans(later.select("doc_id", "copy", "start", "end").unionByName(copies))
    found = docs.join(removed.select(F.col("doc_id").alias("id"), F.col("copy").alias("of"), "removed"),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left")
    # A short text is no passage, though an earlier document is equal.
    short = F.col("removed").isNotNull() & (F.regexp_count("text", F.lit(WORD)) < min_words)
    return without_spans(found.withColumn("removed", F.when(~short, F.col("removed"))))


def passages_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the long passages that came before."""
    return remove_repeated_passages(documents(spark, sf_dir))
