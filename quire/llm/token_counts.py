"""Token counts of a piece vocabulary, by merging many words at once.

New words of a batch stand one after another in flat arrays of symbols. In each
round every word applies its pair of lowest rank, all words at the same time;
when no word has a pair left, its remaining symbols are counted.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quire.llm.common import LONGEST_KEPT, documents, in_python, slices, tokenizer_file

NEVER = np.int64(1) << 60
#: What a piece vocabulary writes for a space.
BLANK = "▁"
#: Runs of blanks belong to the word after them; line ends and tabs stand alone.
WORDS = re.compile(f"{BLANK}+[^{BLANK}\\t-\\r]*|[^{BLANK}\\t-\\r]+|[\\t-\\r]")
#: Words whose counts are kept between texts; beyond it the table starts again.
CACHED = 500_000


class PieceCounter:
    """Counts the tokens of texts for a sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_byte(i)
                                                or self.library.is_unknown(i))]
        pieces = {self.library.id_to_piece(i): i for i in plain}
        # Equal scores have equal rank; the leftmost pair goes first.
        scores = sorted({-self.library.get_score(i) for i in plain})
        rank = {score: r for r, score in enumerate(scores)}
        letters = sorted({c for piece in pieces for c in piece})
        # Symbols: 0 unknown, then letters and pieces. A letter need not be a piece.
        self.symbols = {s: n for n, s in enumerate([*letters, *(p for p in pieces if len(p) > 1)], 1)}
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if a and b:
                    pairs[a << 32 | b] = (rank[-self.library.get_score(i)], self.symbols[piece])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int64).T
        # Two letters that no piece holds side by side are never joined.
        self.beside = np.array(sorted({self.symbols[a] << 32 | self.symbols[b]
                                       for p in pieces for a, b in zip(p, p[1:])}), np.int64)
        self.of_letter = np.zeros(0x110000, np.int32)
        for letter in letters:
            self.of_letter[ord(letter)] = self.symbols[letter]
        whole = {self.symbols[p] for p in pieces}
        self.is_piece = np.array([n in whole for n in range(len(self.symbols) + 1)])
        self.known: dict[str, int] = {}

    def look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining symbols a and b."""
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], NEVER), np.where(hit, self.joined[at], 0)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (none may be empty)."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.of_letter[code]
        width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
        # A letter that is no piece costs its bytes unless it is joined.
        cost = np.where(self.is_piece[symbol], 1, width)
        key = symbol[:-1].astype(np.int64) << 32 | symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        part = np.concatenate([[0], np.cumsum((word[1:] != word[:-1]) | (self.beside[at] != key))])
        total = np.zeros(len(words), np.int64)
        rank, joined = np.full(len(symbol), NEVER), np.zeros(len(symbol), np.int64)
        stale = np.arange(len(symbol))
        while len(symbol):
            stale = stale[stale + 1 < len(part)]
            stale = stale[part[stale] == part[stale + 1]]
            rank[stale], joined[stale] = self.look_up(symbol[stale], symbol[stale + 1])
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(part))))
            live = least < NEVER
            total += np.bincount(word[~live], cost[~live], len(words)).astype(np.int64)
            chosen = self.choose(symbol, rank, joined, (rank == least) & live, part)
            symbol = np.where(chosen, joined, symbol)
            cost = np.where(chosen, 1, cost)
            # What follows a joined symbol is now part of it.
            keep = live & ~np.concatenate([[False], chosen[:-1]])
            rank[chosen] = NEVER
            symbol, cost, part, word, rank, joined, chosen = (
                x[keep] for x in (symbol, cost, part, word, rank, joined, chosen))
            places = np.flatnonzero(chosen)
            stale = np.concatenate([places, places[places > 0] - 1])
        return total

    def choose(self, symbol, rank, joined, here, part) -> np.ndarray:
        """Where to join now: every place of a word's lowest pair (``here``), or
        only the leftmost if a join makes a pair of as low a rank."""
        at = np.arange(len(symbol))
        run = np.maximum.accumulate(np.where(here & ~np.concatenate([[False], here[:-1]]), at, 0))
        chosen = here & ((at - run) % 2 == 0)  # of overlapping pairs each second one
        places = np.flatnonzero(chosen)
        again = part[places[1:]] == part[places[:-1]]
        places = places[np.concatenate([again, [False]]) | np.concatenate([[False], again])] if len(places) else places
        if not len(places):
            return chosen
        made, after, before = joined[places], np.minimum(places + 2, len(symbol) - 1), np.maximum(places - 1, 0)
        right = np.where((places + 2 < len(symbol)) & (part[after] == part[places]),
                         self.look_up(made, symbol[after])[0], NEVER)
        twice = np.maximum(places - 2, 0)
        beside = np.where((places > 1) & chosen[twice], joined[twice], symbol[before])
        left = np.where((places > 0) & (part[before] == part[places]), self.look_up(beside, made)[0], NEVER)
        early = places[np.minimum(left, right) <= rank[places]]
        hits = places[np.isin(part[places], part[early])]
        chosen[hits] = False
        chosen[hits[np.unique(part[hits], return_index=True)[1]]] = True
        return chosen

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        words = [WORDS.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self.known) > CACHED:
            self.known = {}
        if new := list(set().union(*words).difference(self.known)):
            self.known.update(zip(new, self.count_words(new).tolist()))
        known = self.known
        counts = [sum(map(known.__getitem__, x)) for x in words]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return counts


@functools.lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each whole text.

    A null text counts as empty: no bytes, no tokens. Every row gives one row,
    repeated ids included; other columns are ignored.
    """
    def run(batches):
        pieces = counter(model)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tokens = pieces.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return in_python(docs.select("doc_id", docs.text.cast("string")), run,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                     "n_tokens long, over_limit boolean")


def piece_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document for the piece vocabulary."""
    return count_tokens(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))
