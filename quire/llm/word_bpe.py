"""BPE with word ends: encoding texts to ids and decoding them again.

A text is normalised (NFC, lower case), cut into words, and each word's UTF-8
bytes are merged by rank. The merge keeps two short arrays for a word: where
its parts begin, and the rank of joining each part with the next. It scans for
the least rank, deletes that boundary and refreshes the two ranks beside it.
Long words, for which each scan would be long, take the least rank from a heap.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quire.llm.common import WordCache, byte_letters, documents, in_python, slices, tokenizer_file

NEVER = 1 << 60
#: Words of more letters go to the heap.
LONG = 300


class WordBPE:
    """Encoder and decoder for a vocabulary of words with an end mark."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        # By what a merge makes, and how much of it is the left part.
        self.ranks = {(a + b, len(a)): rank for rank, (a, b) in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(["(?!)", *map(re.escape, self.special)]) + ")")
        self.letters = byte_letters()
        self.merged = WordCache(self.merge)
        self.pieces = WordCache(self.encode_piece)

    def merge(self, word: str) -> bytes:
        """Ids of one word, as the bytes of an array."""
        text, rank = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters), self.ranks.get
        last = len(text) - 1
        text += self.end
        if last >= LONG:
            return self.ids_of(self.merge_long(text, last))
        starts = [*range(last + 1), len(text)]
        near = [rank((text[i:i + 2], 1), NEVER) for i in range(last - 1)]
        if last:
            near.append(rank((text[last - 1:], 1), NEVER))
        while near and (least := min(near)) < NEVER:
            i = near.index(least)
            del starts[i + 1], near[i]
            if i < len(near):
                a, b, c = starts[i:i + 3]
                near[i] = rank((text[a:c], b - a), NEVER)
            if i:
                a, b, c = starts[i - 1:i + 2]
                near[i - 1] = rank((text[a:c], b - a), NEVER)
        return self.ids_of([text[a:b] for a, b in zip(starts, starts[1:])])

    def ids_of(self, parts: list[str]) -> bytes:
        return np.array([self.ids[part] for part in parts if part in self.ids], np.int32).tobytes()

    def merge_long(self, text: str, last: int) -> list[str]:
        """Parts of a long word: the same merges, with the least rank and then the leftmost on top of a heap."""
        end = [*range(1, last + 1), len(text)]  # where the part that begins here ends; 0 once it was joined
        before = [*range(-1, last)]

        def pair(a: int) -> tuple[int, int, int] | None:
            b = end[a]
            rank = self.ranks.get((text[a:end[b]], b - a)) if b <= last else None
            return None if rank is None else (rank, a, end[b])

        heap = [p for p in map(pair, range(last + 1)) if p]
        heapq.heapify(heap)
        while heap:
            _, a, c = top = heapq.heappop(heap)
            if not end[a] or top != pair(a):
                continue  # one of the two parts has changed since
            end[end[a]], end[a] = 0, c
            if c <= last:
                before[c] = a
            for p in (pair(a), pair(before[a]) if a else None):
                if p:
                    heapq.heappush(heap, p)
        return [text[a:b] for a, b in enumerate(end) if b]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a text without spaces, special tokens included."""
        found = []
        for part in self.specials.split(piece):
            if part in self.special:
                found.append(np.int32(self.special[part]).tobytes())
            elif part:
                # Lower case letter by letter: a final sigma is no special case.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.merged.__getitem__, self.words.findall(plain))
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. No word holds a space, so pieces are independent."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, text.split(" "))), np.int32)

    def decode(self, ids) -> str:
        """The tokens of ``ids`` joined by spaces; the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: bytes) -> WordBPE:
    return WordBPE(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """``doc_id, ids`` of each whole text. A null text counts as empty and has no ids."""
    def encode(batches):
        bpe = codec(tokenizer_json)
        for batch in slices(batches):
            ids = [bpe.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    return in_python(docs.select("doc_id", docs.text.cast("string")), encode,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """Encode and decode each whole text, and return digests of both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by one space)
    and ``decoded_sha256``. A null or empty text has no ids, and both digests
    are of the empty string. Every row gives one row, repeated ids included;
    other columns are ignored.
    """
    def run(batches):
        bpe = codec(tokenizer_json)
        decimal = list(map(str, range(len(bpe.tokens))))
        for batch in slices(batches):
            counts, encoded, decoded = [], [], []
            for text in batch.column(1).to_pylist():
                ids = bpe.encode(text or "").tolist()
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return in_python(docs.select("doc_id", docs.text.cast("string")), run,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                     "ids_sha256 string, decoded_sha256 string")


def word_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary."""
    return round_trip(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
