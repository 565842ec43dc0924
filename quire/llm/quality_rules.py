"""Document quality: counts of repetition, and how far a text is from its language.

Each text's character classes and common words are compared with those of the
other documents of its language by the Jensen-Shannon distance. The common words
are learned from the documents. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import documents, stored

#: Characters that count as each class; any other character is in a class of its own.
CLASSES = {"upper": r"\p{Lu}", "letter": r"[\p{L}\p{M}&&[^\p{Lu}]]", "digit": r"\p{N}", "space": r"[\s]",
           "stop": r"[.,;:!?'\"()-]"}
SPACES = r"[ \t\n\x0B\f\r]"
WINDOW = 8


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def count_where(array: Column, test) -> Column:
    return F.size(F.filter(array, test)).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more."""
    def covered(starts: Column) -> Column:
        # Each window adds what the next one doesn't cover.
        gaps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def twice(windows: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        order = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return bound(order, lambda s: bound(F.array_sort(F.transform(
            F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x)), lambda x: x["at"])), covered))

    def over(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), twice(w))
                     .otherwise(F.lit(0).cast("long")))

    return F.when(F.size(words) >= WINDOW, bound(F.transform(words, lambda w: F.xxhash64(w)), over)).otherwise(F.lit(0).cast("long"))


def common_words(docs: DataFrame, how_many: int) -> DataFrame:
    """Per ``lang``, the words that most of its documents use, as array ``listed``.

    A word counts once a document, so that repetitive texts add no words.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), SPACES + "+"), lambda w: w != ""))
    ranks = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return (docs.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
            .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= how_many)
            .groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("listed")))


def measures(text: Column, listed: Column) -> Column:
    """A struct of all counts of one text; ``listed`` are its language's common words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))

    def of_words(words: Column) -> Column:
        common = F.filter(F.transform(words, F.lower), lambda w: F.array_contains(listed, w))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            bound(common, lambda found: F.transform(listed, lambda word: count_where(found, lambda w: w == word))).alias("common"))

    size = F.length(text)
    classes = [size - F.length(F.regexp_replace(text, pattern, "")) for pattern in CLASSES.values()]
    return F.struct(
        bound(F.filter(F.split(text, SPACES + "+"), lambda w: w != ""), of_words).alias("of_words"),
        F.length(F.regexp_replace(text, SPACES + "+", "")).cast("long").alias("word_chars"),
        (size - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform(F.array(*classes), lambda n: n.cast("long")).alias("classes"), size.cast("long").alias("size"))


def shares(counts: Column, total: Column) -> Column:
    """Shares of ``total``, and last the share that ``counts`` leave."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1."""
    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def judge_quality(docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.29,
                  min_chars: int = 100, min_words: int = 50, common: int = 20, min_others: int = 20) -> DataFrame:
    """Quality counts and verdict of each document.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance``.

    A document fails the base rules with under 20 words, or with over 30 % of
    its words in repeated windows of eight. Else it is kept unless a distance
    is too large; texts under ``min_chars`` or ``min_words`` are too short for
    the comparison and pass it. The reference of a language is the sum over its
    other documents that pass the base rules, with ``common`` learned words.
    Where these are under ``min_others``, the character classes are compared
    with the other documents of all languages, and words aren't compared; with
    too few of those as well, the document is kept. Documents without a
    language are compared with each other. A null or empty text has no words
    and fails. Every row gives one row; other columns are ignored.
    """
    text, lang = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit(""))
    texts = docs.select("doc_id", lang.alias("lang"), text.alias("text"))
    # One row a language, in a file: Spark knows its size and broadcasts it only if small.
    listed = stored(common_words(texts, common), "common-words")
    counts = stored(texts.join(listed, "lang", "left")
                    .select("doc_id", "lang", measures(F.col("text"), F.coalesce("listed", F.array().cast("array<string>"))).alias("m"))
                    .select("doc_id", "lang", "m.of_words.*", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                            "m.classes", "m.size"), "quality")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 20)
                               | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))

    def total(name: str, length: int) -> Column:
        return F.filter(F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(length)]), lambda n: n.isNotNull())

    reference = (counts.filter(~F.col("base_failed")).groupBy("lang").agg(
        F.count("*").alias("lang_docs"), total("classes", len(CLASSES)).alias("lang_classes"), F.sum("size").alias("lang_size"),
        total("common", common).alias("lang_common"), F.sum("n_words").alias("lang_words")))
    reference = stored(reference, "quality-references")
    everywhere = reference.agg(F.sum("lang_docs").alias("all_docs"), total("lang_classes", len(CLASSES)).alias("all_classes"),
                               F.sum("lang_size").alias("all_size"))

    def others(sums: str, own: str) -> Column:
        return F.zip_with(sums, own, lambda a, b: a - b)

    def class_distance(which: str) -> Column:
        return F.when(F.col(f"{which}_docs") > min_others, js_distance(
            shares(F.col("classes"), F.col("size")), shares(others(f"{which}_classes", "classes"), F.col(f"{which}_size") - F.col("size"))))

    by_word = F.when(F.col("lang_docs") > min_others, js_distance(
        shares(F.col("common"), F.col("n_words")), shares(others("lang_common", "common"), F.col("lang_words") - F.col("n_words"))))
    passed = ~F.col("base_failed")
    near = (((F.col("size") < min_chars) | F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True)))
            & ((F.col("n_words") < min_words) | F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True))))
    return (counts.join(reference, "lang", "left").join(F.broadcast(everywhere))  # a single row
            .withColumn("class_distance", F.when(passed, F.coalesce(class_distance("lang"), class_distance("all"))))
            .withColumn("word_distance", F.when(passed, by_word))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (passed & near).alias("kept"), "class_distance", "word_distance"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, sf_dir))
