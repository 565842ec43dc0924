"""Filters against plain versions, made-up cases and held-out accuracy."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quire.llm import decontamination
from quire.llm.common import documents
from quire.llm.decontamination import common_words, contaminated, document_counts, terms_together, through_passages
from quire.llm.language_id import identify_languages
from quire.llm.quality_rules import judge_quality
from quire.llm.url_templates import judge_urls


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_counts(table):
    random.seed(2)
    # Made up for the test: few different words, so that windows repeat.
    texts = ["".join(random.choices(["a ", "b ", "Ñ\t", "c#\n", "é| ", "\n", "a b c d e f g h "], k=random.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "one", "word " * 3000, "\x0b\x0c", "\xa0 \x85", "a\r\nb"]
    found = {r.doc_id: r for r in judge_quality(table([(i, t, random.choice(["en", "xx", None])) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        r, expected = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)
    assert judge_quality(table([])).count() == 0


def plain_distance(counts, total, others, others_total):
    p, q = ([n / max(t, 1) for n in [*c, t - sum(c)]] for c, t in ((counts, total), (others, others_total)))
    return math.sqrt(sum((a * math.log2(2 * a / (a + b)) if a else 0) + (b * math.log2(2 * b / (a + b)) if b else 0) for a, b in zip(p, q)) / 2)


def test_quality_verdicts_against_a_plain_version(table):
    random.seed(8)
    # Made up for the test: two languages of few words, a third with one document, and some noise.
    words = {"aa": "the a of to dog cat sun".split(), "bb": "le la de un chat soleil".split(), "rare": "Q7 Z9 X1".split()}
    texts = []
    for i in range(60):
        lang = "rare" if i == 7 else random.choice(["aa", "bb"])
        noise = [f"{random.choice('XYZ')}{random.randint(0, 10**6)}" for _ in range(40)]
        texts.append((i, " ".join(noise if i % 9 == 0 else random.choices(words[lang] + noise[:4], k=random.randint(25, 60))), lang))
    limits = dict(max_class_distance=0.2, max_word_distance=0.3, min_chars=50, min_words=30, common=3, min_others=5)
    found = {r.doc_id: r for r in judge_quality(table(texts), **limits).collect()}

    def classes(text):
        return [sum(c.isupper() for c in text), sum(c.islower() for c in text), sum(c.isdigit() for c in text), text.count(" "), 0]

    def added(rows):
        return [sum(column) for column in zip(*rows)]

    good = [t for t in texts if not found[t[0]].base_failed]
    verdicts = set()
    for i, text, lang in good:
        same = [t for j, t, k in good if k == lang and j != i]
        uses = Counter(w for _, t, k in texts if k == lang for w in set(t.lower().split()))
        listed = sorted(uses, key=lambda w: (-uses[w], w))[:3]
        enough = len(same) >= 5
        others = same if enough else [t for j, t, _ in good if j != i]
        by_class = plain_distance(classes(text), len(text), added(map(classes, others)), sum(map(len, others)))
        assert found[i].class_distance == pytest.approx(by_class)
        kept, n = by_class <= 0.2, len(text.split())
        if enough:
            counts = [[t.lower().split().count(w) for w in listed] for t in (text, *same)]
            by_word = plain_distance(counts[0], n, added(counts[1:]), sum(len(t.split()) for t in same))
            assert found[i].word_distance == pytest.approx(by_word)
            kept = kept and (n < 30 or by_word <= 0.3)
        assert found[i].kept == kept
        verdicts.add((kept, enough))
    assert verdicts >= {(True, True), (False, True), (False, False)}


def test_quality_keeps_good_texts_and_drops_bad_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = judge_quality(documents(spark, folder)).filter("not base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg({"kept": "count_if"}).withColumnRenamed("count_if(kept)", "share")
            .join(judged.groupBy("quality").count(), "quality").selectExpr("quality", "share / count as share").collect()}
    assert kept[1] > 0.99 and kept[0] < 0.3


def test_languages_of_held_out_documents(spark, data_root):
    docs = documents(spark, os.path.join(data_root, "sf0.01"))
    found = identify_languages(docs, 100).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert len(found) > 100
    assert sum(r.lang_pred == r.lang for r in found) > 0.98 * len(found)


def test_languages_of_odd_texts(table):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(40)]
    odd = [(100, None, "en"), (101, "", None), (102, "12 + 3!", "de"), (103, "the dog " * 20000, None), (None, "die katze", None), (1, "the cat", "en")]
    found = {r.doc_id: r for r in identify_languages(table(rows + odd)).collect()}
    assert [found[i].lang_pred for i in (100, 101, 102, 103, None, 1)] == ["und", "und", "und", "en", "de", "en"]
    assert found[100].score == 0 and 0.5 < found[103].score <= 1
    assert [r.lang_pred for r in identify_languages(table([(1, "no language is known", None)])).collect()] == ["und"]
    assert identify_languages(table([])).count() == 0


def test_common_words():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for k, y in enumerate(b):
                new.append(row[k] + 1 if x == y else max(row[k + 1], new[-1]))
            row = new
        return row[-1]

    random.seed(4)
    for _ in range(200):
        a, b = (random.choices("abcd", k=random.randint(0, 15)) for _ in range(2))
        assert common_words(a, b) == plain(a, b)


def test_benchmark_items_are_found_though_changed(spark, table):
    random.seed(6)
    words = [f"term{i}" for i in range(4000)]
    items = [(i, " ".join(random.choices(words, k=random.randint(20, 40)))) for i in range(30)]
    rows, expected = [], set()
    for i in range(300):
        text = random.choices(words, k=random.randint(0, 400))
        if i % 10 == 0:
            n, copy = i // 10, items[i // 10][1].upper().split()
            if i % 20:
                del copy[5:8]  # words left out, one changed, some added
                copy[2], copy[9:9] = "other", ["more", "words"]
            text[len(text) // 2:len(text) // 2] = copy
            expected.add((i, n))
        rows.append((i, " ".join(text)))
    rows += [(900, None), (901, ""), (None, items[3][1]), (0, rows[0][1])]
    benchmark = spark.createDataFrame([*items, (97, None), (98, ""), (99, "?!")], "item_id long, text string")
    found = contaminated(table(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(None, 3)}
    assert len(found) == len(expected) + 1
    assert contaminated(table([]), benchmark).count() == 0
    assert contaminated(table(rows), benchmark.filter("item_id > 90")).count() == 0


def filled(words, copy):
    """``copy`` in the middle of other words."""
    text = random.choices(words, k=300)
    return " ".join([*text[:150], *copy, *text[150:]])


def test_items_are_found_without_their_rarest_words(spark, table):
    random.seed(7)
    common, rare = [f"often{i}" for i in range(300)], [f"seldom{i}" for i in range(400)]
    items = [random.sample(common, 30) + rare[8 * i:8 * i + 8] for i in range(40)]
    for item in items:
        random.shuffle(item)
    rows = [(i, filled(common, ["changed" if w in rare else w for w in item])) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(i, i) for i in range(40)} <= {(r.doc_id, r.item_id) for r in contaminated(table(rows), benchmark).collect()}


def test_many_items_are_found_like_few(spark, table):
    """As many as comparing every text with every item finds."""
    random.seed(8)
    words = [f"term{i}" for i in range(500)]
    items = [random.choices(words, k=random.randint(10, 40)) for _ in range(700)]
    rows = [(i, [w if random.random() < random.choice([0.6, 0.75, 0.9]) else "changed" for w in item]) for i, item in enumerate(items)]
    expected = {(i, n) for i, text in rows for n, item in enumerate(items) if common_words(item, text) >= 0.7 * len(item)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contaminated(table([(i, " ".join(text)) for i, text in rows]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_equal_items_and_short_items_beside_long_ones(spark, table):
    random.seed(9)
    words = [f"term{i}" for i in range(3000)]
    short, long = random.sample(words, 12), random.choices(words, k=5000)
    benchmark = spark.createDataFrame([*((i, " ".join(short)) for i in range(8)), (8, " ".join(long))], "item_id long, text string")
    found = contaminated(table([(1, filled(words, short)), (2, " ".join(long)), (3, filled(words, []))]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((1, i) for i in range(8)), (2, 8)]


def test_short_items_in_ordinary_language(spark, table):
    """Questions made up for the test aren't found in manuals that don't hold them, whatever the other items are."""
    import argparse, asyncio, collections, datetime, decimal, email, http, json, logging, subprocess, threading, typing, unittest

    modules = [argparse, asyncio, collections, datetime, decimal, email, http, json, logging, subprocess, threading, typing, unittest]
    manuals = sorted({x.__doc__ for m in modules for x in [m, *vars(m).values()] if isinstance(getattr(x, "__doc__", None), str)})
    question = "What is the name of the city that is the capital of France?"
    others = ["How many of the words in a text are the same as those in the other, if the order of all of them is to be kept, and "
              "which of these is the one that a reader of both would be the first to see when they are side by side on a page?"]
    rows = [*enumerate(manuals), (9000, manuals[0] + " " + question.replace("name of the", "") + " " + manuals[1])]
    for items in ([question], [question, *others]):
        benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
        assert [(r.doc_id, r.item_id) for r in contaminated(table(rows), benchmark).collect()] == [(9000, 0)]


def test_latent_space_is_fitted_to_all_documents(spark, table):
    """Counting pairs of terms gives what going through every passage gives."""
    random.seed(11)
    terms = {f"term{i}": i for i in range(50)}
    docs = table([(i, " ".join(random.choices([*terms, "other"], k=random.randint(0, 90)))) for i in range(5000)])
    pairs, seen = terms_together(docs, terms, 8)
    assert seen.tolist() == document_counts(docs, terms).tolist() and seen[-1] == 5000
    assert np.allclose(pairs, through_passages(docs, terms, 8, np.eye(50)))


def test_pairs_of_terms_are_counted_once_in_memory(table, monkeypatch):
    """The counts of two terms in both orders are the same, so a task holds one of them."""
    terms = {f"term{i}": i for i in range(3000)}
    batch = pa.RecordBatch.from_pydict({"text": ["term1 term2 term1 other", "term2999 term0"]})
    peaks = []

    def added(docs, total_of, *_):
        tracemalloc.start()
        total = total_of(iter([batch]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return total

    monkeypatch.setattr(decontamination, "added", added)
    pairs, seen = terms_together(table([]), terms, 8)
    assert peaks[0] < 5 * len(terms) ** 2 / 2
    assert pairs[1, 1] == 4 and pairs[1, 2] == pairs[2, 1] == 2 and pairs[0, 2999] == 1 and pairs.sum() == 13
    assert seen[[0, 1, 2, 3, 3000]].tolist() == [1, 1, 1, 0, 2]


def test_only_given_answers_are_needed(spark, table):
    random.seed(10)
    words = [f"term{i}" for i in range(3000)]
    item = random.sample(words, 40)
    docs = table([(1, filled(words, item[:34]))])
    benchmark = spark.createDataFrame([(1, " ".join(item), " ".join(item[-5:]))], "item_id long, text string, answer string")
    assert contaminated(docs, benchmark.drop("answer")).count() == 1
    assert contaminated(docs, benchmark).count() == 0


RULES = {"com/": "allow", "bad.com/x/": "block", "www.bad.com/x/": "allow", "net/es/": "block"}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Bad.com/x/1?a=/y", "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
    ("https://m.bad.com/x/1#t", "m.bad.com", "/x/1", "bad.com/x/", "block"),
    ("http://notbad.com/x/1", "notbad.com", "/x/1", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("a.com/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("x://y.net/es/\n://z", "y.net", "/es/\n://z", "net/es/", "block"),
    ("http://ÄB.net?q", "Äb.net", "", None, "allow"),
    ("http://long.org/" + "a/" * 3000, "long.org", "/" + "a/" * 3000, None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "y")], "page_id long, url string, host string")
    for r in judge_urls(pages, RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_url_templates_learn_from_labelled_urls(spark):
    """Most pages of /shop/ are blocked by rules for single sections, so the rest is too."""
    rules = {f"s.org/shop/{c}": "block" for c in "123456"}
    urls = [f"http://s.org/shop/{i}" for i in range(100, 1000, 3)] + [f"http://s.org/news/{i}" for i in range(100)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    verdicts = {(r.path[:6], r.rule is None, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert verdicts == {("/shop/", False, "block"), ("/shop/", True, "block"), ("/news/", True, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def plain_templates(rows, rules, min_children=20, max_share=0.05, tolerance=0.25, levels=12):
    """Template and smoothed blocked share of (host, path, label) rows, one place after another."""
    shapes = [re.sub("[0-9]+", "0", path).split("/") for _, path, _ in rows]
    templates = [[] for _ in rows]
    for level in range(1, levels + 1):
        places = {}
        for i, parts in enumerate(shapes):
            if level < len(parts):
                places.setdefault((rows[i][0], *templates[i]), []).append(i)
        for members in places.values():
            counts = Counter(shapes[i][level] for i in members)
            for i in members:
                segment = shapes[i][level]
                rare = len(counts) >= min_children and counts[segment] < max_share * len(members)
                templates[i].append(re.sub(r"^[^.]+", "*", segment) if "0" in segment or rare else segment)
    branches = {}
    for (host, _, label), template in zip(rows, templates):
        forms = branches.setdefault(host, {}).setdefault(template[0] if template else "", {})
        forms.setdefault(tuple(template[1:]), []).append(label)

    def alike(a, b):
        labels = [[x for form in forms.values() for x in form] for forms in (a, b)]
        known = [[x == "block" for x in found if x] for found in labels]
        if all(known) and abs(sum(known[0]) / len(known[0]) - sum(known[1]) / len(known[1])) > tolerance:
            return False
        return len(a.keys() & b.keys()) > 1 and sum(min(len(a[f]) / len(labels[0]), len(b[f]) / len(labels[1])) for f in a.keys() & b.keys()) >= 1 - tolerance - 1e-9

    result = []
    for (host, _, _), template in zip(rows, templates):
        own = branches[host][template[0] if template else ""]
        found = [x for forms in branches[host].values() if forms is own or alike(own, forms) for x in forms.get(tuple(template[1:]), []) if x]
        result.append(("".join("/" + x for x in template), (found.count("block") + 5) / (len(found) + 10)))
    return result


def test_url_templates_equal_the_plain_version(spark):
    random.seed(16)
    names = [f"{a}{b}" for a in "bcdfghjkl" for b in ("ar", "el", "in", "ot", "um")]
    paths = ["/p/{0}/{1}", "/p/{0}/{1}", "/en/7{2}/x.html", "/de/8{2}/x.html", "/de/8{2}/", "/blog/{3}/{0}.php", "/{0}", "", "/"]
    rules = {"a.org/p/b": "block", "a.org/p/c": "block", "a.org/p/d": "allow", "b.org/en/": "block", "b.org/blog/en/": "allow"}
    urls = [random.choice(["a.org", "b.org", "c.org"]) + random.choice(paths).format(
        random.choice(names), random.choice(names), random.randint(0, 99), random.choice(["en", "de"])) for _ in range(3000)]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(urls)], "page_id long, url string")
    found = sorted(judge_urls(pages, rules).collect())
    expected = plain_templates([(r.host, r.path, rules.get(r.rule)) for r in found], rules)
    assert [(r.template, round(r.blocked_share, 9)) for r in found] == [(t, round(share, 9)) for t, share in expected]
    nested = {r.template for r in found if r.path.startswith("/p/")}
    assert nested == {"/p/*/*"} and {r.verdict for r in found if r.rule is None and r.host == "b.org" and "/de/" in r.path} >= {"allow"}


def test_sums_with_many_zeros_travel_small():
    """A task that adds up the blocks of many others holds them all at once."""
    total = np.zeros(1_000_000, np.int32)
    total[::5000] = 7
    blocks = [*decontamination.blocks_of(total), *decontamination.blocks_of(total)]
    assert sum(b.nbytes for b in blocks) < total.nbytes / 50
    rows = sorted((row["block"], row["sums"]) for batch in decontamination.sums_of_blocks(blocks) for row in batch.to_pylist())
    found = np.concatenate([np.frombuffer(sums, np.float32) for _, sums in rows])
    assert (found == 2 * total).all()
