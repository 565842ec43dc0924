"""Repair of conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. The cheapest edits that lead there come from a dynamic
programme over runs of equal turns: a run of n turns is one matrix power in
(min, +) arithmetic, made of cached binary powers.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import in_python

SPACES = " \t\n\x0b\x0c\r"
NEVER = float("inf")
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # costs of edits, and of leaving a turn cut off
#: What a conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an insertion or a new role adds, by what came before.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The states that a kept turn of each initial leads to.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns are symbols: the initial of their role, in capitals if cut off; ``-`` has to be deleted, ``?`` has another role.
GONE = "-"
SOUND, BLANK, TRUNCATED = range(3)
#: Runs up to this length have their edits remembered for later conversations.
LONGEST_CACHED = 4096


def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn as (letter, cost, next state), by letter."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        extra = CUT_OFF * (symbol.isupper() or symbol == "!")
        kept = KEPT.get(symbol.lower(), {})
        if state in kept:
            found.append(("K", KEEP + extra, kept[state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


def with_insertions(costs: tuple) -> tuple:
    """Costs to the end by state, if turns may be inserted first."""
    costs = list(costs)
    for _ in range(3):  # after three insertions the states repeat
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


#: Costs at the end of a conversation, which is empty or ends with an assistant turn.
END = with_insertions((0, NEVER, NEVER, 0))


def times(a: tuple, b: tuple) -> tuple:
    """Product of two matrices in (min, +) arithmetic."""
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


@lru_cache(None)
def binary_power(symbol: str, exponent: int) -> tuple:
    """Costs from state to state over 2^exponent turns of one symbol."""
    if exponent:
        half = binary_power(symbol, exponent - 1)
        return times(half, half)
    columns = []
    for end in range(4):
        after = [0 if q == end else NEVER for q in range(4)]
        columns.append(with_insertions(tuple(min(c + after[q] for _, c, q in edits(symbol, state)) for state in range(4))))
    return tuple(zip(*columns))


def before(symbol: str, length: int, after: tuple) -> tuple:
    """Costs to the end ahead of a run, from those behind it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(x + y for x, y in zip(row, after)) for row in binary_power(symbol, exponent))
    return after


def choose(symbol: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    """The least letters of a cheapest way through a run, and the state behind it.

    A run is halved until one turn is left. Only differences between costs
    matter, so halves of a long run are mostly alike and come from the cache.
    """
    least = min(after)
    after = tuple(x - least for x in after)
    return (cached_choice if length <= LONGEST_CACHED else choice)(symbol, length, state, after)


def choice(symbol: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    if length > 1:
        half = length // 2
        first, state = choose(symbol, half, state, before(symbol, length - half, after))
        rest, state = choose(symbol, length - half, state, after)
        return first + rest, state
    letters, costs = "", before(symbol, 1, after)
    while True:
        options = [(letter, q, True) for letter, cost, q in edits(symbol, state) if cost + after[q] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            options.append(("I", NEXT[state], False))
        letter, state, done = min(options)
        letters += letter
        if done:
            return letters, state


cached_choice = lru_cache(100_000)(choice)


@lru_cache(100_000)
def cached_before(symbol: str, length: int, after: tuple) -> tuple[tuple, int]:
    """``before`` less its least cost, and that cost. Equal results are one object."""
    costs = before(symbol, length, after)
    return tuple(x - min(costs) for x in costs), min(costs)


def repair(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least in ASCII order among equally cheap ones."""
    costs, total = [END], 0
    for symbol, length in reversed(runs):
        relative, least = cached_before(symbol, length, costs[-1])
        costs.append(relative)
        total += least
    total, state, letters = total + costs.pop()[START], START, []
    for symbol, length in runs:
        chosen, state = choose(symbol, length, state, costs.pop())
        letters.append(chosen)
    while END[state]:
        letters.append("I")
        state = NEXT[state]
    return total, "".join(letters)


shared_run = lru_cache(10_000)(lambda symbol, length: (symbol, length))
cached_repair = lru_cache(50_000)(lambda runs: repair(list(runs)))


class Conversation:
    """One conversation read in order: first the marks of all turns, then the texts of those that stay."""

    def __init__(self, conv_id):
        self.conv_id, self.runs = conv_id, []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last, self.turns, self.distinct = 0, None, None, 0
        self.audit, self.digest = None, hashlib.sha256()

    def add(self, symbol: str, length: int) -> None:
        if self.runs and self.runs[-1][0] == symbol:
            length += self.runs.pop()[1]
        self.runs.append(shared_run(symbol, length))

    def mark(self, turn, initial: str, fault: int, copies: int, first: bool) -> None:
        if turn is not None:
            self.distinct += self.turns is None or self.turns[1] != turn
            self.turns = (self.turns[0] if self.turns else turn, turn)
        self.illegal += (self.last is not None and self.last + initial not in ("su", "ua", "au")) + copies - 1
        self.last = initial
        if fault == BLANK:
            self.counts["blank"] += copies
            return self.add(GONE, copies)
        if first:
            symbol = initial if initial in KEPT else "?"
            if fault == TRUNCATED:
                self.counts["truncated"] += 1
                symbol = symbol.upper() if symbol != "?" else "!"
            self.add(symbol, 1)
        if copies > first:
            self.counts["duplicate"] += copies - first
            self.add(GONE, copies - first)

    def decide(self) -> None:
        self.cost, self.audit = cached_repair(tuple(self.runs)) if len(self.runs) < 100 else repair(self.runs)
        self.at, self.state, self.runs = 0, START, []

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.state != START else ''}{role}:{text}".encode("utf-8", "surrogatepass"))

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.write(ROLES[NEXT[self.state]], "")
            self.state, self.at = NEXT[self.state], self.at + 1

    def text(self, role: str, text: str, copies: int) -> None:
        if self.audit is None:
            self.decide()
        for _ in range(copies):
            self.insert()
            letter, self.at = self.audit[self.at], self.at + 1
            if letter == "K":
                self.write(role, text)
                self.state = KEPT[role[0]][self.state]
            elif letter == "R":
                self.write(ROLES[NEXT[self.state]], text)
                self.state = NEXT[self.state]

    def result(self) -> dict:
        if self.audit is None:
            self.decide()
        self.insert()
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": self.audit, "repaired_sha256": self.digest.hexdigest()}


def repaired(batches):
    """Conversations from rows sorted by conversation, then marks before texts, then turns."""
    import pyarrow as pa

    schema = pa.schema([("conv_id", pa.string()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    current, done = None, []
    for batch in batches:
        for conv_id, text, turn, role, fault, copies, first in zip(*(batch.column(k).to_pylist() for k in (
                "conv_id", "text", "turn", "role", "fault", "copies", "first"))):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = Conversation(conv_id)
            if text is not None:
                current.text(role, text, copies)
            elif copies:
                current.mark(turn, role[:1], fault, copies, first)
        if done:
            yield from pa.Table.from_pylist(done, schema).to_batches()
            done = []
    if current:
        yield from pa.Table.from_pylist([current.result()], schema).to_batches()


def fault(text: Column) -> Column:
    """``BLANK`` with nothing but white space, ``TRUNCATED`` without an end mark."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame, copies: str | None = None) -> DataFrame:
    """Cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    ``copies`` names a column that says how often a row occurs; a conversation
    whose rows all have 0 is returned as an empty one. Columns: ``conv_id``,
    ``gaps`` (missing turn numbers), the number of turns by first fault
    (``blank``, ``duplicate``, ``truncated``), ``illegal`` (neighbours in an
    impossible order of roles), ``cost``, ``audit`` (initials of the edits Keep,
    Rerole, Delete and Insert) and ``repaired_sha256`` of the repaired
    ``role:text`` lines.

    Rows without a turn come first; rows of one turn go by role, then by a
    digest of their text. A null role or text counts as a blank, an empty
    role as any unknown one, and rows without ``conv_id`` are one conversation.

    Rows of a conversation meet in one task, since their edits and the digest
    depend on each other, but only as a stream: a few bytes for each turn are
    held, and one text at a time. Repeats are counted before that.
    """
    kind = turns.schema["conv_id"].dataType
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    # Marks sort before texts, so all edits are known when the first text arrives.
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        blank("role").alias("role"), blank("text").alias("text"),
                        (F.col(copies) if copies else F.lit(1)).cast("long").alias("copies"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    same = ["conv_id", "role", "digest"]
    marks = rows.groupBy(*same, "turn").agg(F.sum("copies").alias("copies"), F.max(fault(F.col("text"))).alias("fault"))
    unnumbered = F.col("turn").isNull()
    earliest = (marks.filter("copies > 0").groupBy(*same)
                .agg(F.count("*").alias("n"), F.min("turn").alias("least"), F.max(unnumbered).alias("any_unnumbered"))
                .filter("n > 1").select(*[F.col(c).alias(f"same_{c}") for c in same], "least", "any_unnumbered"))
    matches = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in same]
    first = F.when(F.col("any_unnumbered"), unnumbered).otherwise(F.coalesce(F.col("turn") == F.col("least"), F.lit(True)))
    marks = marks.join(earliest, matches, "left").select(
        "conv_id", F.lit(None).cast("string").alias("text"), "turn", "role", "digest", "fault", "copies", first.alias("first"))
    texts = rows.filter("copies > 0").select("conv_id", "text", "turn", "role", "digest", F.lit(SOUND).alias("fault"),
                                             "copies", F.lit(True).alias("first"))
    ordered = (marks.unionByName(texts).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "digest"))
    result = in_python(ordered, repaired, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                          "cost long, audit string, repaired_sha256 string")
    return result.withColumn("conv_id", F.col("conv_id").cast(kind))
