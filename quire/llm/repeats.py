"""Removal of long byte strings that an earlier document already has.

Every repeat of ``length`` bytes holds the same anchors: short grams whose hash
is the least around them. Anchors that several texts share are sent on with the
bytes around them; all other text stays where it is. Each task sorts the
suffixes of its strings into an enhanced suffix array and scans its common
prefixes with a stack, which yields the tree of prefix intervals. An interval
whose occurrences have different bytes before them can't be extended to the
left: it is a maximal repeat, and all its occurrences are reported at once.
Anchors with too many different strings for one task are split by whole strings.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import documents, in_python, slices, stored

GRAM = 16
ROOT = np.uint64(0x9E3779B97F4A7C15)
#: Contexts whose suffixes are sorted together.
TOGETHER = 20_000
#: Different contexts of one anchor that a task sorts at most.
CROWD = 50_000


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash and place of each gram, and the first and last
    string of ``length`` bytes that it is the anchor of."""
    return anchors_among(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), length)


def anchors_among(gram: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchors`` of a sequence of unsigned numbers, such as bytes or hashes of words."""
    count = len(gram) - length + 1
    if count < 1:
        return (np.array([], np.uint64), *(np.array([], np.int64),) * 3)
    # Hashes of 2, 4, 8 and then 16 numbers, each from the one before.
    for size in (1, 2, 4, 8):
        gram = gram[:-size] * np.uint64(pow(int(ROOT), size, 1 << 64)) + gram[size:]
    gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    size, width = 1, length - GRAM + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return gram[place[first]], place[first], first, np.append(first[1:], count) - 1


def shared_grams(docs: DataFrame, length: int) -> DataFrame:
    """``copy, grams``: the anchors of each text that another text has too."""
    def find(batches):
        for batch in slices(batches):
            found = [np.unique(anchors(text.encode("utf-8", "replace"), length)[0]) for text in batch.column("text").to_pylist()]
            copies = np.repeat(batch.column("copy").to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(copies)], ["gram", "copy"])

    def shared(batches):
        held = np.zeros((0, 2), np.int64)  # the last gram so far, with the first text that has it
        told = False
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
            if not len(rows):
                continue
            new = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
            start = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            other = rows[:, 1] != rows[start, 1]
            several = np.bincount(start[other], minlength=len(rows))[start] > 0
            out = several.copy()
            if told:  # the held row went out with an earlier batch; what follows it is shared
                out[start == 0] = True
                out[0] = False
            last = start[-1]
            told = bool(several[last]) or (told and last == 0)
            held = rows[last:last + 1]
            yield pa.RecordBatch.from_arrays([pa.array(rows[out, 1]), pa.array(rows[out, 0])], ["copy", "gram"])

    found = in_python(docs.select("copy", "text"), find, "gram long, copy long")
    dealt = found.repartition("gram").sortWithinPartitions("gram", "copy")
    return stored(in_python(dealt, shared, "copy long, gram long"), "shared-grams").groupBy("copy").agg(F.collect_set("gram").alias("grams"))


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """The bytes around each shared anchor: all strings of ``length`` that have it."""
    def cut(batches):
        for batch in slices(batches):
            rows = []
            for doc, copy, text, grams in zip(*(batch.column(c).to_pylist() for c in ("id", "copy", "text", "grams"))):
                data = text.encode("utf-8", "replace")
                gram, _, first, last = anchors(data, length)
                for g, a, b in zip(*(x[np.isin(gram.view(np.int64), grams)].tolist() for x in (gram.view(np.int64), first, last))):
                    piece = data[a:b + length]
                    rows.append((g, xxhash.xxh3_64_intdigest(piece) - (1 << 63), piece, doc, copy, a))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                                 ["gram", "context", "bytes", "id", "copy", "at"])

    return in_python(texts, cut, "gram long, context long, bytes binary, id long, copy long, at long")


def suffix_array(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes of at least ``length`` bytes: string, start and byte before
    (-1 at the start), and the prefix in common with the suffix before."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = -(-int(sizes.max()) // 8) * 8
    data = np.frombuffer(b"".join(strings) + bytes(width), np.uint8)
    begin, starts = np.cumsum(sizes) - sizes, sizes - length + 1
    string = np.repeat(np.arange(len(strings)), starts)
    start = np.arange(len(string)) - np.repeat(np.cumsum(starts) - starts, starts)
    left, place = sizes[string] - start, begin[string] + start
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[place]
    rows = np.where(np.arange(width) < left[:, None], rows, 0)
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, string, start, left, place = (x[order] for x in (rows, string, start, left, place))
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    return string, start, np.where(start > 0, data[place - 1].astype(np.int64), -1), np.concatenate([[0], common])


def maximal_repeats(before: np.ndarray, common: np.ndarray, length: int):
    """``size, first, last`` of each maximal repeat: suffixes first to last share ``size`` bytes.

    The stack holds the open intervals of the common-prefix tree, with whether
    all bytes before their suffixes are equal so far (a byte), or not (None).
    """
    stack: list[list] = []  # size, first suffix, byte before
    for at in np.flatnonzero(np.append(common >= length, False) | np.append(False, common >= length)).tolist():
        size = int(common[at]) if at < len(common) else 0
        size = size if size >= length else 0
        here, first = (int(before[at - 1]) if at else -1), at - 1
        here = None if here < 0 else here
        # The suffix before this one belongs to all open intervals.
        while stack and stack[-1][0] > size:
            whole, first, byte = stack.pop()
            byte = byte if byte == here else None
            if byte is None:
                yield whole, first, at - 1
            here = byte
        if size and stack and stack[-1][0] == size:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == here else None
        elif size:
            stack.append([size, first, here])


def earlier_parts(strings: list[bytes], ids: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """``string, start, end`` of what each string has in common with one of a lower id."""
    string, start, before, common = suffix_array(strings, length)
    found = []
    for size, first, last in maximal_repeats(before, common, length):
        members = string[first:last + 1]
        later = ids[members] > ids[members].min()
        found.append(np.stack([members[later], start[first:last + 1][later], start[first:last + 1][later] + size], 1))
    return np.unique(np.concatenate(found), axis=0).tolist() if found else []


def compare_contexts(distinct: DataFrame, length: int) -> DataFrame:
    """``gram, context, first_id, parts``: the parts that an earlier document has in another context."""
    def compare(batches):
        held = None
        for batch in itertools.chain((b for whole in batches for b in slices([whole], TOGETHER)), [None]):
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
            if not table or not table.num_rows:
                continue
            gram = table.column("gram").to_numpy()
            # The last gram may go on in the next batch.
            whole = len(gram) if batch is None else int(np.searchsorted(gram, gram[-1]))
            held = table.slice(whole).combine_chunks().to_batches()[0] if whole < len(gram) else None
            table = table.slice(0, whole)
            _, places, counts = np.unique(gram[:whole], return_inverse=True, return_counts=True)
            several = np.flatnonzero(counts[places] > 1)
            parts: list = [None] * table.num_rows
            if len(several):
                some = table.take(pa.array(several))
                for row, a, b in earlier_parts(some.column("bytes").to_pylist(), some.column("first_id").to_numpy(), length):
                    at = several[row]
                    parts[at] = [*(parts[at] or []), {"a": a, "b": b}]
            yield from (table.drop_columns("bytes").append_column(
                "parts", pa.array(parts, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))).combine_chunks().to_batches())

    dealt = distinct.select("gram", "context", "first_id", "bytes").repartition("gram").sortWithinPartitions("gram")
    return in_python(dealt, compare, "gram long, context long, first_id long, parts array<struct<a: long, b: long>>")


def compare_strings(distinct: DataFrame, length: int) -> DataFrame:
    """The same as ``compare_contexts``, by each string of ``length`` bytes: only equal ones meet."""
    def cut(batches):
        for batch in slices(batches):
            rows = [(xxhash.xxh3_128_digest(data[a:a + length]), gram, context, first_id, a)
                    for gram, context, first_id, data in zip(*(c.to_pylist() for c in batch.columns)) for a in range(len(data) - length + 1)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), *(pa.int64(),) * 4))],
                                                 ["string", "gram", "context", "first_id", "a"])

    strings = stored(in_python(distinct.select("gram", "context", "first_id", "bytes"), cut,
                               "string binary, gram long, context long, first_id long, a long"), "crowded-strings")
    # Strings of one document alone remove nothing.
    least = strings.groupBy("string").agg(F.min("first_id").alias("least"), F.max("first_id").alias("last")).filter("least < last")
    later = (strings.join(least, "string").filter("first_id > least").groupBy("gram", "context")
             .agg(F.collect_list(F.struct("a", (F.col("a") + length).alias("b"))).alias("parts")))
    return distinct.select("gram", "context", "first_id").join(later, ["gram", "context"], "left")


def known_parts(distinct: DataFrame, length: int, crowd: int) -> DataFrame:
    """``gram, context, first_id, parts`` of all contexts, however many an anchor has."""
    crowded = stored(distinct.groupBy("gram").count().filter(F.col("count") > crowd).select("gram"), "crowded-anchors")
    if crowded.isEmpty():
        return compare_contexts(distinct, length)
    # There are at most as many as contexts divided by the crowd.
    crowded = F.broadcast(crowded)
    return (compare_contexts(distinct.join(crowded, "gram", "left_anti"), length)
            .unionByName(compare_strings(distinct.join(crowded, "gram", "left_semi"), length)))


def repeated_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """``id, copy, whole, spans`` of documents that have something to remove."""
    # Of equal texts only the first is searched; the others go as a whole.
    ids = docs.select("id", "copy").distinct()
    first = ids.groupBy("copy").agg(F.min("id").alias("first_id"))
    copies = ids.join(first, "copy").filter("id > first_id").select("id", "copy", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"))
    grams = first.join(shared_grams(docs, length), "copy").select(F.col("first_id").alias("id"), "copy", "grams")
    cut = stored(contexts(docs.join(grams, ["id", "copy"]), length), "contexts")
    # Each table is written before the next shuffle, so that only one is on disk at a time.
    distinct = stored(cut.groupBy("gram", "context").agg(F.min("id").alias("first_id"), F.first("bytes").alias("bytes")), "distinct-contexts")
    known = stored(known_parts(distinct, length, crowd), "known-parts")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b")))
    places = cut.select("gram", "context", "id", "copy", "at", F.octet_length("bytes").cast("long").alias("size"))
    spans = (places.join(known, ["gram", "context"])
             .select("id", "copy", "at", F.explode(F.when(F.col("id") > F.col("first_id"), everything).otherwise(F.col("parts"))).alias("x"))
             .select("id", "copy", (F.col("at") + F.col("x.a")).alias("a"), (F.col("at") + F.col("x.b")).alias("b")))
    return (spans.union(copies).groupBy("id", "copy")
            .agg(F.max(F.col("a").isNull()).alias("whole"), F.array_sort(F.collect_set(F.when(F.col("a").isNotNull(), F.struct("a", "b")))).alias("spans")))


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of ``data``, and the removed runs (``spans`` are sorted and may overlap)."""
    runs: list[list[int]] = []
    for a, b in spans:
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    edges = [0, *itertools.chain.from_iterable(runs), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(r) for r in runs]


def remove_repeats(docs: DataFrame, length: int = 50, columns: list[str] | None = None, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts in a document with a smaller ``doc_id``.

    Texts are UTF-8 bytes and judged as they came; strings never cross
    documents. Returns ``columns`` of ``docs`` (default: ``doc_id``) and
    ``n_bytes``, ``n_removed``, ``removed`` (maximal runs of byte offsets),
    ``kept`` (the bytes left, joined) and ``kept_sha256``.

    A null text counts as empty, a null id as smaller than any other. Rows with
    the same id don't remove each other's text. Every row gives one row.
    ``crowd`` bounds what one task sorts, and doesn't change the result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings need {2 * GRAM} bytes or more")
    names = columns or ["doc_id"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(*[F.col(c).alias(f"c{n}") for n, c in enumerate(names)], text.alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("copy"))
    spans = stored(repeated_spans(keyed.select("id", "copy", "text"), length, crowd), "spans")

    def finish(batches):
        for batch in slices(batches):
            rows = []
            for text, whole, cut in zip(*(batch.column(c).to_pylist() for c in ("text", "whole", "spans"))):
                data = text.encode("utf-8", "replace")
                cut = [(0, len(data))] if whole and len(data) >= length else [(x["a"], x["b"]) for x in cut or []]
                kept, runs = remove_spans(data, cut)
                rows.append((len(data), len(data) - len(kept), [{"a": a, "b": b} for a, b in runs], kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f"c{n}") for n in range(len(names))), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))],
                [*names, "n_bytes", "n_removed", "removed", "kept", "kept_sha256"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return in_python(keyed.join(spans, ["id", "copy"], "left"), finish,
                     f"{fields}, n_bytes long, n_removed long, removed array<struct<a: long, b: long>>, kept binary, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the long strings of earlier ones, as counts and a digest."""
    return remove_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
