"""Language identification by multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters. The
weights are learned with the follow-the-regularised-leader rule and an elastic
net, which leaves most of them zero, and a temperature then makes the
probabilities honest.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import documents, in_python, slices

BITS = 14
#: Texts whose vectors are in memory at once.
AT_ONCE = 64
UNDETERMINED = "und"


@functools.lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams, a row for each text; and whether it has letters.

    Lower case; whatever is no letter counts as one blank between words.
    """
    size = 1 << BITS
    counts, lettered = np.zeros((len(texts), size), np.float32), np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
        letters = is_letter()[code]
        if not letters.any():
            continue
        lettered[row] = True
        code = np.where(letters, code, 0).astype(np.uint64)
        code = code[letters | np.concatenate([[True], letters[:-1]])]
        found, mix, shift = np.zeros(size, np.int64), code, np.uint64(64 - BITS)
        for n in (1, 2, 3):
            found += np.bincount(((mix * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64), minlength=size)
            mix = mix[:-1] * np.uint64(0x10FFFF) + code[n:] + np.uint64(1)
        counts[row] = found
    return counts, lettered


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; ``und`` and 0 without letters."""
        names, scores = [], []
        for start in range(0, len(texts), AT_ONCE):
            counts, lettered = letter_runs(texts[start:start + AT_ONCE])
            chance = softmax(weigh(counts, self.idf) @ self.weights / self.temperature)
            best = chance.argmax(1)
            names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
            scores += [float(chance[i, k]) if lettered[i] else 0.0 for i, k in enumerate(best)]
        return names, scores


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


#: A text's n-grams and their values, both of the same length.
SparseVector = tuple[np.ndarray, np.ndarray]


def together(vectors: list[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur in some vector, and a small matrix of their values."""
    used, at = np.unique(np.concatenate([grams for grams, _ in vectors]), return_inverse=True)
    matrix = np.zeros((len(vectors), len(used)), np.float32)
    matrix[np.repeat(np.arange(len(vectors)), [len(grams) for grams, _ in vectors]), at] = np.concatenate([v for _, v in vectors])
    return used, matrix


def follow_the_leader(vectors: list[SparseVector], labels: np.ndarray, classes: int, epochs: int = 8, rate: float = 1.0,
                      l1: float = 0.02, l2: float = 0.01, batch: int = 16, seed: int = 0) -> np.ndarray:
    """Weights by FTRL-proximal steps on small batches."""
    pull, energy = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0)

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            used, x = together([vectors[row] for row in rows])
            w = weights(pull[used], energy[used])
            slope = x.T @ (softmax(x @ w) - np.eye(classes)[labels[rows]]) / len(rows)
            more = energy[used] + slope ** 2
            pull[used] += slope - (np.sqrt(more) - np.sqrt(energy[used])) / rate * w
            energy[used] = more
    return weights(pull, energy).astype(np.float32)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    def loss(t: float) -> float:
        return -np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).sum()

    return float(min(np.geomspace(0.2, 5, 60), key=loss)) if len(labels) else 1.0


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)``; None if no row has both text and lang.

    How many texts have each n-gram is counted over all rows. The weights are
    fitted on the driver to at most ``per_language`` texts of each language,
    those whose ids have the least hashes; every fifth sets the temperature.
    Only the n-grams that a text has are sent and held.
    """
    docs = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")

    def count(batches):
        total, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in slices(batches, AT_ONCE):
            counts, _ = letter_runs(batch.column(0).to_pylist())
            total, rows = total + (counts > 0).sum(0), rows + batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1)), pa.array(np.append(total, rows))], ["gram", "texts"])

    def vectors(batches):
        for batch in slices(batches, AT_ONCE):
            counts, _ = letter_runs(batch.column(0).to_pylist())
            found = [np.flatnonzero(row) for row in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([grams.astype("<u2").tobytes() for grams in found]),
                 pa.array([np.log1p(row[grams]).astype("<f2").tobytes() for row, grams in zip(counts, found)])],
                ["lang", "grams", "logs"])

    seen = np.zeros((1 << BITS) + 1)
    for gram, texts in in_python(docs.select("text"), count, "gram long, texts long").groupBy("gram").agg(F.sum("texts")).collect():
        seen[gram] = texts
    def first(rows: DataFrame, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), *order))
        return rows.withColumn("n", rank).filter(F.col("n") <= per_language)

    # At most per_language ids of each language, so they can be sent to every task.
    # An id may be that of many rows, of which no more are taken either.
    chosen = F.broadcast(first(docs.select("doc_id", "lang"), "doc_id").select("doc_id").distinct())
    texts = first(docs.join(chosen, "doc_id", "left_semi"), "text").select("text", "lang")
    sample = in_python(texts, vectors, "lang string, grams binary, logs binary").collect()
    if not sample:
        return None
    sample.sort()
    languages = sorted({row.lang for row in sample})
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1
    x = []
    for row in sample:
        grams = np.frombuffer(row.grams, "<u2").astype(np.int64)
        values = np.frombuffer(row.logs, "<f2").astype(np.float32) * idf[grams]
        x.append((grams, values / max(np.linalg.norm(values), 1e-9)))
    y = np.array([languages.index(row.lang) for row in sample])
    fitted = [i for i in range(len(x)) if i % 5 < 4]
    apart = [i for i in range(len(x)) if i % 5 == 4]
    weights = follow_the_leader([x[i] for i in fitted], y[fitted], len(languages))
    logits = np.array([values @ weights[grams] for grams, values in (x[i] for i in apart)]).reshape(len(apart), len(languages))
    return LanguageModel(languages, idf, weights, best_temperature(logits, y[apart]))


def identify(docs: DataFrame, model: LanguageModel | None, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (default: all) with ``lang_pred`` and ``score``.

    Both come from the text alone. Null texts and texts without letters get
    ``und`` and score 0, as does every text when nothing could be learned.
    Columns of these two names are replaced.
    """
    names = [c for c in columns or docs.columns if c not in ("lang_pred", "score")]

    def run(batches):
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            langs, scores = model.predict(texts) if model else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*names, "lang_pred", "score"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names)
    return in_python(docs.select(*dict.fromkeys([*names, "text"])), run, f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and identify all.

    Returns ``doc_id, held_out, lang_pred, score``, a row for every row.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    model = train(docs.filter(~held_out(F.col("doc_id"))), per_language)
    return (identify(docs, model, ["doc_id"])
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(documents(spark, sf_dir))
