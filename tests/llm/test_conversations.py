"""Repairs against a search over all edits, on small conversations made up for the test."""

import hashlib
import heapq
import random
import re

from quire.llm.conversations import repair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Edits by Dijkstra's search: ``rows`` are (role, text, fault). Returns cost, audit and repaired lines."""
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, out = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for role, _ in out)
        if i == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        if (i, initials) in seen or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        seen.add((i, initials))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", i + 1, (*out, (new, text))))


def plain(rows):
    """The whole result row of one conversation, from (turn, role, text) in order."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    turns = {turn for turn, *_ in rows if turn is not None}
    cost, audit, repaired = cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults)])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal,
            cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


def test_repairs_equal_the_search(spark):
    random.seed(13)
    rows = []
    for conv_id in [None, *range(150)]:
        for turn in sorted(random.sample(range(12), random.randint(1, 7))):
            role = random.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            rows.append((conv_id, turn or None, role, random.choice(["Yes.", "No!", "Ünd?\n", "cut off", " \t", "", None, f"Turn {turn}."])))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as copies", "1 as digest")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table.repartition(3)).collect()}
    assert len(found) == 151
    for conv_id in found:
        own = [r[1:] for r in rows if r[0] == conv_id]
        assert found[conv_id] == plain(sorted(own, key=lambda r: (r[0] is not None, r[0]))), own


def test_repeated_and_lost_rows(spark):
    rows = [(1, 0, "user", "Hello?", 1), (1, 1, "assistant", "Hi.", 3), (2, 5, "user", "Lost.", 0), (3, None, "user", "A.", 2), (3, 2, "user", "A.", 1)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, times int")
    found = {r.conv_id: r for r in repair_conversations(table, "times").collect()}
    assert (found[1].duplicate, found[1].illegal, found[1].cost, found[1].audit) == (2, 2, 8, "KKDD")
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (found[3].duplicate, found[3].audit, found[3].cost, found[3].gaps) == (2, "KDDI", 11, 0)
    assert repair_conversations(table.limit(0)).count() == 0


def test_long_runs():
    for runs in ([("u", 50)], [("A", 31), ("u", 2), ("-", 9)], [("?", 17), ("s", 3), ("!", 8)]):
        rows = [({"s": "system", "u": "user", "a": "assistant"}.get(x.lower(), "tool"), "t",
                 "blank" if x == "-" else "truncated" if x.isupper() or x == "!" else None) for x, n in runs for _ in range(n)]
        assert repair(runs) == cheapest(rows)[:2]
    cost, audit = repair([("u", 10 ** 6), ("-", 10 ** 6)])
    assert len(audit.replace("I", "")) == 2 * 10 ** 6 and cost == 3 * 500_000 + 4 * 10 ** 6


def test_long_texts_and_turns(spark):
    table = spark.range(30_000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                           "if(id = 7, repeat('word ', 1000000), '') || id || '.' as text")
    found = repair_conversations(table).collect()
    assert [(r.cost, r.audit == "K" * 30_000) for r in found] == [(0, True)]
