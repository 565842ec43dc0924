"""Benchmark texts in a corpus, found by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words. A randomised singular
value decomposition, whose sums over the passages are distributed, gives a
latent space of few dimensions. There every passage of every document is
compared with the items by cosine. A candidate counts if the longest common
subsequence of a stretch about as long as the item holds most of the item, and
of its answer if it has one. Changed, added and missing words don't hide a copy.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import documents, in_python, slices

WORD = re.compile(r"\w+")
#: Dimensions of the latent space, and how many more the random start has.
RANK, MORE = 192, 32
#: Words that are added up once for passages of all lengths.
BLOCK = 8
#: Numbers of a sum that travel together.
NUMBERS_TOGETHER = 1 << 17
#: Up to so many terms, a task counts which of them stand together (4 bytes for each two).
MAX_PAIRED_TERMS = 6_000
#: Passages whose words are looked up at once.
PASSAGES_TOGETHER = 256
#: Blocks or passages whose vectors are in memory at once.
VECTORS_TOGETHER = 1024


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class Item:
    """A benchmark text with the ids of all items that have it; words are numbers."""

    ids: list
    words: list[int]
    answer: list[int]


def read_items(benchmark: DataFrame) -> tuple[list[Item], dict[str, int]]:
    """Items with words, and the number of each word; ``answer`` is used if the table has it."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer")).collect()
    terms: dict[str, int] = {}
    texts: dict[tuple, list] = {}
    for r in rows:
        words, answer = (tuple(terms.setdefault(w, len(terms)) for w in words_of(x or "")) for x in (r.text, r.answer))
        if words:
            texts.setdefault((words, answer), []).append(r.item_id)
    return [Item(list(dict.fromkeys(ids)), list(words), list(answer)) for (words, answer), ids in texts.items()], terms


def half_passage(length: int) -> int:
    """Passages for an item are twice this long and overlap by half; it is one of 8, 16, 24, 32, 48, 64, 96, ..."""
    half = BLOCK
    while half < length:
        half = half * 3 // 2 if half * 3 // 2 >= length and half > BLOCK else 2 * half
    return half


def inverse_frequencies(seen: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term (one or more, so every word counts), from ``document_counts``."""
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def document_counts(docs: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """In how many documents each term is; last, the number of documents."""
    def count(batches):
        seen, rows = Counter(), 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update(terms.keys() & set(words_of(text)))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*map(terms.get, seen), len(terms)], pa.int64()), pa.array([*seen.values(), rows], pa.int64())],
                                         ["term", "n"])

    seen = np.zeros(len(terms) + 1)
    for term, n in in_python(docs.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        seen[term] = n
    return seen


def numbered(texts: list[str], terms: dict[str, int]) -> list[np.ndarray]:
    """The words of each text as term numbers; other words have the number after the last."""
    found = []
    for text in texts:
        words = words_of(text)
        found.append(np.fromiter(map(terms.get, words, itertools.repeat(len(terms))), np.int32, len(words)))
    return found


def halves(texts: list[np.ndarray], half: int, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into half passages: the first of each text (and the end), and the terms with the half that holds them."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(-(-lengths // half))])
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    term = np.concatenate([np.zeros(0, np.int32), *texts])
    part = np.repeat(first[:-1], lengths) + place // half
    return first, term[term < n_terms], part[term < n_terms]


def row_sums(rows: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of each of ``n`` groups; equal groups stand together."""
    sums = np.zeros((n, rows.shape[1]), rows.dtype)
    if len(rows):
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sums[group[starts]] = np.add.reduceat(rows, starts)
    return sums


def blocks_of(total: np.ndarray):
    """An array as rows for Spark: ``block, sums, size, kind``.

    Blocks are compressed: most of their numbers are zero, and a task that adds
    them up receives those of many other tasks at once.
    """
    for b in range(0, len(total), NUMBERS_TOGETHER):
        sums = total[b:b + NUMBERS_TOGETHER]
        yield pa.RecordBatch.from_arrays([pa.array([b], pa.int64()), pa.array([pa.compress(sums.tobytes(), "zstd", asbytes=True)]),
                                          pa.array([sums.nbytes], pa.int64()), pa.array([total.dtype.str])], ["block", "sums", "size", "kind"])


def sums_of_blocks(batches):
    """``block, sums``: the blocks of several arrays, added up."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums, size, kind in zip(*(column.to_pylist() for column in batch.columns)):
            numbers = np.frombuffer(pa.decompress(sums, size, "zstd"), kind)
            if block in found:
                found[block] += numbers
            else:
                found[block] = numbers.astype(np.float64)
    for block, sums in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([sums.astype(np.float32).tobytes()])], ["block", "sums"])


def added(docs: DataFrame, total_of) -> np.ndarray:
    """Sum of the arrays that ``total_of(batches)`` makes of the texts, as one row; Spark adds up blocks of it."""
    def parts(batches):
        yield from blocks_of(total_of(slices(batches)).reshape(-1))

    sums = in_python(docs.select("text"), parts, "block long, sums binary, size long, kind string").repartition("block")
    rows = sorted(in_python(sums, sums_of_blocks, "block long, sums binary").collect())
    return np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(r.sums, np.float32) for r in rows)])


def terms_together(docs: DataFrame, terms: dict[str, int], half: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each two terms share a half passage, and in how many documents each term is; last, the number of documents."""
    n = len(terms)
    # Where the pairs of each term with those before it, and itself, begin; last, their number.
    row = np.arange(n + 1) * np.arange(1, n + 2) // 2

    def count(batches):
        total = np.zeros(row[n] + 2 * n + 1, np.int32)
        pairs, words, seen = np.split(total, [row[n], row[n] + n])
        # Of the same type as the counts, without which numpy adds one by one.
        once = np.int32(1)
        for batch in batches:
            texts = numbered(batch.column(0).to_pylist(), terms)
            for text in texts:
                seen[np.unique(text[text < n])] += 1
            seen[n] += len(texts)
            _, term, part = halves(texts, half, n)
            order = np.lexsort((term, part))
            term, part = term[order], part[order]
            words += np.bincount(term, minlength=n)
            for ahead in range(1, min(half, len(term))):
                same = np.flatnonzero(part[ahead:] == part[:-ahead])
                np.add.at(pairs, row[term[same + ahead]] + term[same], once)
        return total

    total = added(docs, count)
    pairs = np.zeros((n, n), np.float32)
    if not len(total):
        return pairs, np.zeros(n + 1)
    for k in range(n):
        pairs[k, :k + 1] = total[row[k]:row[k + 1]]
    return pairs + pairs.T + np.diag(total[row[n]:row[n] + n]), total[row[n] + n:].astype(np.float64)


def through_passages(docs: DataFrame, terms: dict[str, int], half: int, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` of the terms, summed for each half passage, and these sums summed for each term."""
    def there_and_back(batches):
        total = np.zeros(vectors.shape)
        for batch in batches:
            first, term, part = halves(numbered(batch.column(0).to_pylist(), terms), half, len(terms))
            order = np.argsort(term, kind="stable")
            total += row_sums(row_sums(vectors[term], part, first[-1])[part[order]], term[order], len(terms))
        return total

    found = added(docs, there_and_back)
    return found.reshape(vectors.shape) if len(found) else np.zeros(vectors.shape)


def latent_space(idf: np.ndarray, through, seed: int = 0) -> np.ndarray:
    """The latent coordinates of each term: the main right singular vectors of the passages of all texts.

    They are divided by the singular values, so that what all texts of a
    language share counts no more than what few texts say. Randomised
    decomposition: ``through`` multiplies the passages with random vectors and
    back, which finds the directions that matter; a second pass weighs these.
    """
    weight = idf[:, None]
    start = np.random.default_rng(seed).standard_normal((len(idf), min(len(idf), RANK + MORE)))
    sample = through(start * weight) * weight
    if not sample.any():
        return np.eye(*start.shape)
    basis, _ = np.linalg.qr(sample.astype(np.float64))
    squares, directions = np.linalg.eigh((basis * weight).T @ through(basis * weight))
    kept = [k for k in range(len(squares))[::-1][:RANK] if squares[k] > 1e-6 * squares[-1]]
    return basis @ directions[:, kept] / np.sqrt(squares[kept])


class Passages:
    """Latent vectors of the passages of some texts, from running sums over blocks of words."""

    def __init__(self, texts: list[np.ndarray], weights: np.ndarray):
        self.first, term, block = halves(texts, BLOCK, len(weights))
        #: Sums of all words before each block.
        self.before = np.zeros((int(self.first[-1]) + 1, weights.shape[1]))
        size = np.bincount(block, minlength=len(self.before) - 1)
        begin = np.cumsum(size) - size
        # Blocks with many words come first, so that those with a next word stand together.
        order = np.argsort(-size, kind="stable")
        order = order[:np.count_nonzero(size)]
        for low in range(0, len(order), VECTORS_TOGETHER):
            blocks = order[low:low + VECTORS_TOGETHER]
            sums = weights[term[begin[blocks]]]
            for k in range(1, size[blocks[0]]):
                more = np.count_nonzero(size[blocks] > k)
                sums[:more] += weights[term[begin[blocks[:more]] + k]]
            self.before[blocks + 1] = sums
        np.cumsum(self.before, axis=0, out=self.before)

    def near(self, half: int, targets: np.ndarray, min_cosine: float):
        """``text, start, target`` of the passages that point where a target does, as arrays."""
        step = half // BLOCK
        counts = -(-np.diff(self.first) // step)
        text = np.repeat(np.arange(len(counts)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = self.first[text] + number * step
        for low in range(0, len(text), VECTORS_TOGETHER):
            rows = slice(low, low + VECTORS_TOGETHER)
            vectors = self.before[np.minimum(start[rows] + 2 * step, self.first[text[rows] + 1])] - self.before[start[rows]]
            vectors = vectors.astype(np.float32)
            least = min_cosine * np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)
            passage, target = np.divmod(np.flatnonzero(vectors @ targets >= least[:, None]), targets.shape[1])
            yield text[low + passage], number[low + passage] * half, target


class ItemWords:
    """The words of some items, to tell at once which of many passages have enough of them."""

    def __init__(self, items: list[Item], n_terms: int, min_common: float):
        self.n_terms = n_terms
        self.words = np.full((len(items), max(len(item.words) for item in items)), n_terms)
        for row, item in zip(self.words, items):
            row[:len(item.words)] = item.words
        self.enough = np.array([least_common(item, min_common) for item in items])

    def held(self, passages: list[np.ndarray], items: np.ndarray) -> np.ndarray:
        """Whether each passage has enough words of the item beside it, in any order."""
        found = np.zeros(len(items), bool)
        for low in range(0, len(items), PASSAGES_TOGETHER):
            some, asked = passages[low:low + PASSAGES_TOGETHER], items[low:low + PASSAGES_TOGETHER]
            present = np.zeros((len(some), self.n_terms + 1), bool)
            present[np.repeat(np.arange(len(some)), list(map(len, some))), np.concatenate(some)] = True
            present[:, self.n_terms] = False
            common = present[np.arange(len(some))[:, None], self.words[asked]].sum(1)
            found[low:low + PASSAGES_TOGETHER] = common >= self.enough[asked]
        return found


def directions_of(items: list[Item], weights: np.ndarray) -> np.ndarray:
    """Latent vectors of length one, a column for each item."""
    vectors = np.array([weights[item.words].sum(0, dtype=np.float64) for item in items])
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).T.astype(np.float32)


def least_common(item: Item, min_common: float) -> int:
    """How many words of the item a passage needs."""
    return math.ceil(min_common * len(item.words) - 1e-9)


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence; one bit of an integer for each word of ``a``."""
    places: dict = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def best_stretch(item: Item, text: list[int], min_common: float, min_answer: float) -> float:
    """The largest share of the item that a stretch half as long again has in order; 0 if under ``min_common``.

    Stretches start every eighth of the item's length.
    """
    size, enough = len(item.words), least_common(item, min_common)
    if common_words(item.words, text) < enough:
        return 0.0
    best, span = 0, -(-3 * size // 2)
    for start in range(0, max(1, len(text) - size // 2), max(1, size // 8)):
        stretch = text[start:start + span]
        common = common_words(item.words, stretch)
        if common >= max(enough, best + 1) and common_words(item.answer, stretch) >= min_answer * len(item.answer):
            best = common
    return best / size


def contaminated(docs: DataFrame, benchmark: DataFrame, min_common: float = 0.7, min_answer: float = 0.6,
                 min_cosine: float = 0.35) -> DataFrame:
    """``doc_id, item_id, start_word, common`` for each benchmark item in a document.

    ``common`` is the share of the item's words that a stretch half as long
    again has in the same order, at its best place; ``start_word`` is where
    the passage with it begins. At least ``min_common`` of the words are needed,
    and ``min_answer`` of the answer's words if the benchmark has an ``answer``.
    Only passages with a cosine of ``min_cosine`` or more are looked at.

    Word frequencies and the latent space are those of all documents.

    Null and empty texts hold nothing, and items without words are nowhere.
    Rows with the same id and text give one result. Other columns are ignored.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, start_word long, common double"
    items, terms = read_items(benchmark)
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    by_length: dict[int, list[Item]] = {}
    for item in items:
        by_length.setdefault(half_passage(len(item.words)), []).append(item)
    usual = sorted(half_passage(len(item.words)) for item in items)[len(items) // 2]
    if len(terms) <= MAX_PAIRED_TERMS:
        pairs, seen = terms_together(docs, terms, usual)
        idf = inverse_frequencies(seen)
        space = latent_space(idf, lambda vectors: pairs @ vectors.astype(np.float32))
    else:
        idf = inverse_frequencies(document_counts(docs, terms))
        space = latent_space(idf, lambda vectors: through_passages(docs, terms, usual, vectors))
    weights = (space * idf[:, None]).astype(np.float32)
    id_type = pa.array([i for item in items for i in item.ids]).type

    def search(batches):
        targets = {half: (directions_of(group, weights), ItemWords(group, len(terms), min_common)) for half, group in by_length.items()}
        for batch in slices(batches):
            texts, rows = numbered(batch.column(1).to_pylist(), terms), []
            passages = Passages(texts, weights)
            for half, group in by_length.items():
                best: dict = {}
                directions, words = targets[half]
                for places in passages.near(half, directions, min_cosine):
                    near = [texts[n][start:start + 2 * half] for n, start in zip(*(x.tolist() for x in places[:2]))]
                    for k in np.flatnonzero(words.held(near, places[2])).tolist():
                        n, start, found = (int(x[k]) for x in places)
                        item = group[found]
                        share = best_stretch(item, near[k].tolist(), min_common, min_answer)
                        if share:
                            key = n, id(item)
                            best[key] = max(best.get(key, (0, 0, [])), (share, -start, item.ids), key=lambda x: x[:2])
                rows += [(n, i, -start, share) for (n, _), (share, start, ids) in best.items() for i in ids]
            if rows:
                n, ids, starts, shares = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(n)), pa.array(ids, id_type), pa.array(starts, pa.int64()),
                                                  pa.array(shares, pa.float64())], ["doc_id", "item_id", "start_word", "common"])

    return in_python(docs, search, schema).distinct()


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
