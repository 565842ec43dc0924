"""SimHash near-duplicates, found with tables of distances to reference fingerprints.

Two fingerprints with few differing bits lie about equally far from any third
one. Each task holds the distances of its fingerprints to many references and
drops a pair as soon as one distance differs too much; the rest are compared
bit by bit. Fingerprints meet in a task when they agree in two of six segments,
as any two do that differ in four bits or fewer.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import documents, in_python, slices, stored
from quire.llm.components import connected_components

SEED = 42
#: Reference fingerprints: the hashes of the first numbers.
REFERENCES = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(32)], np.uint64)


def fingerprint(text: str, shingle: int = 4) -> int:
    """The bits that over half of the text's hashed word shingles have set.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
                 for part in np.array_split(hashes, len(hashes) // 100_000 + 1))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            values = np.array([fingerprint(text or "", shingle) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "print"])

    return in_python(docs.select("doc_id", F.col("text").cast("string")), run,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def segment_keys(values: np.ndarray, distance: int) -> list[np.ndarray]:
    """Keys of which two fingerprints within ``distance`` bits share at least one:
    the segments that are left when any ``distance`` of them are taken out."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    parts = [(values >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, (i, j) in enumerate(itertools.combinations(range(len(parts)), 2)):
        keys.append((np.uint64(n) << np.uint64(56)) | (parts[i] << np.uint64(28) | parts[j]) & np.uint64((1 << 56) - 1))
    return keys


def close_pairs(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs with equal key that differ in at most ``distance`` bits (keys sorted)."""
    table = np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    left = np.repeat(np.append(first[1:], len(keys)), np.diff(np.append(first, len(keys)))) - np.arange(len(keys))
    found, here, step = [], np.arange(len(keys)), 1
    while len(here := here[left[here] > step]):
        near = here[np.abs(table[here] - table[here + step]).max(1) <= distance]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= distance]
        found.append((near, near + step))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (here, here)


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the least place that it is linked to, directly or not."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def links_between(prints: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``print`` within ``distance`` bits.

    Not every close pair gets a link, but each is connected. A key that more
    than ``crowd`` fingerprints share isn't searched pair by pair: see
    ``links_in_crowds``.
    """
    def spread(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for keys in segment_keys(values, distance):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0)], ["key", "print"])

    def pair(batches):
        keys, values, crowded = np.array([], np.int64), np.array([], np.uint64), None
        for batch in itertools.chain(batches, [None]):
            lone = np.array([], np.uint64)
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
                keys, values = np.concatenate([keys, new[0]]), np.concatenate([values, new[1].view(np.uint64)])
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if len(keys) - whole > crowd:
                crowded, whole = keys[-1], len(keys)
            names, first, sizes = np.unique(keys[:whole], return_index=True, return_counts=True)
            many = np.repeat((sizes > crowd) | (names == crowded if crowded is not None else False), sizes)
            lone, k, v = values[:whole][many], keys[:whole][~many], values[:whole][~many]
            keys, values = keys[whole:], values[whole:]
            if len(lone):
                yield pa.RecordBatch.from_arrays([pa.array(lone.view(np.int64)), pa.nulls(len(lone), pa.int64())], ["a", "b"])
            if len(k):
                root = least_linked(len(k), *close_pairs(k, v, distance))
                linked = np.flatnonzero(root != np.arange(len(k)))
                yield pa.RecordBatch.from_arrays([pa.array(v[linked].view(np.int64)), pa.array(v[root[linked]].view(np.int64))], ["a", "b"])

    dealt = in_python(prints.select("print"), spread, "key long, print long").repartition("key").sortWithinPartitions("key")
    found = stored(in_python(dealt, pair, "a long, b long"), "close")
    crowds = found.filter("b is null").select(F.col("a").alias("print")).distinct()
    return found.filter("b is not null").union(links_in_crowds(crowds, distance))


def links_in_crowds(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` for fingerprints of which very many are alike.

    Two fingerprints are within ``distance`` bits exactly if some third value
    is within half of it from both. Every fingerprint is listed under all
    values that near, and linked to the least one listed there. The work grows
    with the number of fingerprints, not of pairs.
    """
    flips = [0]
    for n in range(1, distance // 2 + 1):
        flips += [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(64), n)]

    def around(batches):
        near = np.array(flips, np.uint64)
        for batch in slices(batches):
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for value in values:
                yield pa.RecordBatch.from_arrays([pa.array((value ^ near).view(np.int64)),
                                                  pa.array(np.full(len(near), value).view(np.int64))], ["middle", "print"])

    listed = in_python(prints, around, "middle long, print long")
    least = listed.groupBy("middle").agg(F.min("print").alias("b"))
    return listed.join(least, "middle").filter("print != b").select(F.col("print").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, crowd: int = 5000) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``distance``
    (an even number of) bits; ``component_id`` is the least ``doc_id`` that
    links lead to, its own included. ``fingerprint`` has 16 hexadecimal digits.
    Null texts and texts without words have fingerprint zero and are linked
    like any other. Every row gives one row; other columns are ignored.
    """
    if distance % 2 or not 0 < distance <= 8:
        raise ValueError("distance must be 2, 4, 6 or 8")
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    # Exact copies, however many, are one fingerprint from here on.
    once = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(links_between(once, distance, crowd)).withColumnRenamed("node", "print")
    rooted = once.join(roots, "print", "left").select("print", "least_id", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(documents(spark, sf_dir))
