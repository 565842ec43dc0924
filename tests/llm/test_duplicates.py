"""Duplicate removal against brute-force versions on small tables."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from quire.llm.components import connected_components
from quire.llm.line_dedup import remove_repeated_lines
from quire.llm.passages import remove_repeated_passages
from quire.llm.repeats import remove_repeats
from quire.llm.simhash import near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [5000, 3])
def test_simhash_components(table, crowd):
    random.seed(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = random.choices(words, k=random.randint(1, 200))
        for k in range(random.choice([1, 1, 2, 12])):
            copy = list(text)
            if k:
                copy[random.randrange(len(copy))] = random.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, rows[0][1].upper()), (904, "long " * 30000), (5, rows[5][1]), (None, "lone")]
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = [(rows[k][0], f"{prints[k]:016x}", least[group[k]]) for k in range(len(rows))]
    assert sorted(map(tuple, near_duplicates(table(rows), crowd=crowd).collect()), key=str) == sorted(expected, key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 50), (7, 7)], "a long, b long")
    roots = dict(map(tuple, connected_components(links).collect()))
    assert roots == {**dict.fromkeys(range(41), 0), 50: 50, 100: 50}


def plain_removal(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first[data[k:k + length]] = min(first.get(data[k:k + length], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        yield i, len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings(table, seed):
    random.seed(seed)
    pool = ["".join(random.choices("ab c\nñ", k=random.randint(40, 140))) for _ in range(10)]
    rows = []
    for i in range(150):
        parts = [random.choice([random.choice(pool), random.choice(pool)[random.randint(0, 60):random.randint(50, 140)],
                                "".join(random.choices("abcdefg ", k=random.randint(0, 80)))]) for _ in range(random.randint(0, 6))]
        rows.append((i, "".join(parts)))
    rows += [(1000, None), (1001, rows[5][1]), (1002, "a" * 4000), (1003, "a" * 60), (1005, "x" * 49), (1006, "x" * 50), (1007, "x" * 51)]
    found = remove_repeats(table(rows)).selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == list(plain_removal(rows, 50))


def test_a_phrase_in_many_different_contexts(table):
    """Each text has other words around the phrase, and some share those words too."""
    random.seed(3)
    phrase = "a stock phrase that stands in very many of the texts"
    around = ["".join(random.choices("abcdefg ", k=40)) for _ in range(60)]
    rows = [(i, random.choice(around) + phrase[random.randint(0, 6):] + random.choice(around)) for i in range(200)]
    for crowd in (0, 20):
        found = remove_repeats(table(rows), crowd=crowd).selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept_sha256").collect()
        assert sorted(map(tuple, found)) == list(plain_removal(rows, 50))


def test_repeats_of_odd_rows(table):
    same = "one two three four five six seven eight nine ten eleven twelve"
    rows = remove_repeats(table([(None, same), (1, same), (1, same), (2, None)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("1", len(same)), ("1", len(same)), ("2", 0), ("None", 0)]
    assert remove_repeats(table([])).count() == 0


def test_lines_once(table):
    line, other = "A line of five words\n", "and yet another line of words"
    rows = [(1, line + other), (2, "new text\n  a LINE of five   words\n" + other), (3, None), (4, ""), (5, line * 3), (5, line * 3),
            (6, "short line\n"), (7, "short line\n")]
    found = sorted(((r.doc_id, r.text, r.n_removed) for r in remove_repeated_lines(table(rows)).collect()), key=str)
    assert found == sorted([(1, line + other, 0), (2, "new text\n", 2), (3, None, 0), (4, "", 0), (5, "", 3), (5, "", 3),
                            (6, "short line\n", 0), (7, "", 1)], key=str)
    guarded = remove_repeated_lines(table(rows), min_words=5).collect()
    assert sorted((r.doc_id, r.n_removed) for r in guarded) == [(1, 0), (2, 2), (3, 0), (4, 0), (5, 3), (5, 3), (6, 0), (7, 0)]
    removed = {r.doc_id: r.removed for r in remove_repeated_lines(table(rows)).collect()}
    assert rows[1][1][removed[2][0].start:removed[2][0].end] == "  a LINE of five   words\n"
    assert remove_repeated_lines(table([])).count() == 0


def test_short_lines_and_lines_without_spaces_go_once(table):
    rows = [(1, "Menu\n\n这是一个没有空格的很长的段落\nfirst"), (2, "menu\n\n这是一个没有空格的很长的段落\nsecond")]
    assert sorted((r.doc_id, r.text) for r in remove_repeated_lines(table(rows)).collect()) == [(1, rows[0][1]), (2, "\nsecond")]


def plain_passages(rows, length):
    """What is left of each text, with single spaces, and the number of passages removed."""
    seen, found = {}, []
    for i, text in rows:
        words = text.split()
        runs = [tuple(w.lower() for w in words[k:k + length]) for k in range(len(words) - length + 1)]
        gone = [False] * len(words)
        for k, run in enumerate(runs):
            if seen.setdefault(run, i) != i:
                gone[k:k + length] = [True] * length
        found.append((i, " ".join(w for w, g in zip(words, gone) if not g), sum(b > a for a, b in zip([False, *gone], gone))))
    return found


def test_passages_are_found_inside_and_across_lines(table):
    random.seed(5)
    words = [f"Word{i}" for i in range(400)]
    pool = [random.choices(words, k=random.randint(30, 90)) for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [random.choice(pool)[random.randint(0, 20):] if random.random() < 0.4 else random.choices(words, k=random.randint(0, 60))
                 for _ in range(random.randint(0, 6))]
        text = "".join(w + random.choice([" ", " ", "  ", "\n"]) for part in parts for w in part)
        rows.append((i, text.upper() if i % 7 == 0 else text))
    rows += [(200, rows[9][1]), (201, rows[9][1]), (202, " ".join(pool[0] * 3)), (203, "new " + " ".join(pool[0] * 2) + " end")]
    found = [(r.doc_id, " ".join(r.text.split()), r.n_removed) for r in remove_repeated_passages(table(rows)).collect()]
    assert sum(n > 0 for _, _, n in found) > 20
    assert sorted(found) == plain_passages(rows, 50)


def test_only_long_passages_of_other_documents_go(table):
    passage, chinese = " ".join(f"w{i}" for i in range(55)), "".join(map(chr, range(0x4e00, 0x4e00 + 60)))
    rows = [(None, "null id " + passage), (1, f"A common line\nbefore {passage} after"), (1, f"A common line\nbefore {passage} after"), (2, None),
            (3, ""), (4, "A common line\n" + " ".join(passage.split()[:49])), (5, chinese), (6, "前" + chinese + "后"), (7, chinese),
            (8, "x " + " ".join(f"v{i}" for i in range(50)) * 2), (9, "short copy"), (10, "short copy")]
    found = remove_repeated_passages(table(rows)).collect()
    left = {1: "A common line\nbefore after", 6: "前后", 7: ""}
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in found), key=str) == sorted(
        [(i, left.get(i, text), int(i in left)) for i, text in rows], key=str)
    assert remove_repeated_passages(table([])).count() == 0
