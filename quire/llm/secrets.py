"""Secrets in texts: known forms of credentials, and strings that look drawn at random.

Long strings go through three tests of randomness. Each asks how rarely an
ordinary string (a name, a path, a compound word) would come as close to
random letters. Which of them count is decided by false-discovery control over
the whole corpus, apart for each class of length, because short strings prove
little. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import documents, stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kinds of spans in the order in which they are listed, with their patterns.
KINDS = {
    "assign": ASSIGNED + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
RANDOM = list(KINDS).index("random")
SHORTEST_ASSIGNED = 6
#: Encodings by their letters, the narrowest first, with the chance that two letters of an
#: ordinary string in it are equal. Numbers alone are no secrets and not listed.
ENCODINGS = {r"[0-9a-f]+|[0-9A-F]+": 0.2, r"[A-Za-z0-9+/_=-]+": 0.065}
#: How often ordinary strings change between small letters, capitals, digits and signs,
#: and how alike their neighbouring letters are.
CHANGES, SERIAL = 0.3, 0.2
#: Strength of evidence is counted in this many steps for each power of ten.
STEPS = 20


def matches(text: Column, kind: int, pattern: str) -> Column:
    """Each match as a struct: ``gap`` characters after the one before, ``size`` characters long."""
    def piece(match: Column, gap: Column) -> Column:
        kept = F.length(F.regexp_replace(match, "^" + ASSIGNED, "")) >= SHORTEST_ASSIGNED if kind == 0 else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"), kept.alias("kept"),
                        (match if kind == RANDOM else F.lit(None).cast("string")).alias("string"))

    # There is one more gap than there are matches.
    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), piece)
    return F.filter(pieces, lambda p: p["size"].isNotNull())


def run_lengths(text: Column) -> Column:
    """Lengths of the runs of equal characters."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(.)\1*"), F.lit(0)), F.length)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def evidence(found: DataFrame) -> DataFrame:
    """Add ``steps``: how far ``string`` is from ordinary ones, null if it can't be told."""
    small, capital = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    n = F.length("string").cast("double")
    equal = F.coalesce(*[F.when(F.col("string").rlike(f"^(?:{letters})$"), chance) for letters, chance in ENCODINGS.items()])
    classes = F.translate(F.translate(F.translate(F.translate("string", capital, "A" * 26), small, "a" * 26),
                                      "0123456789", "0" * 10), "+/_=-", "+" * 5)
    letters = F.split("string", "")
    measured = (found.withColumn("n", n).withColumn("equal", F.when(~F.col("string").rlike("^[0-9]+$"), equal))
                .withColumn("pairs", total(F.transform(run_lengths(F.array_join(F.array_sort(letters), "")), lambda k: k * (k - 1.0))))
                .withColumn("changes", F.size(run_lengths(classes)) - 1)
                .withColumn("codes", F.transform(letters, lambda x: F.ascii(x).cast("double"))))
    # The chi-squared statistic of equal shares is a linear function of the pairs of equal letters.
    n, equal = F.col("n"), F.col("equal")
    spread = F.sqrt(2 * equal * (1 - equal) / (n * (n - 1)) + equal * equal / n)
    uniform = (equal - F.col("pairs") / (n * (n - 1))) / spread
    runs = (F.col("changes") - (n - 1) * CHANGES) / F.sqrt((n - 1) * CHANGES * (1 - CHANGES))
    neighbours = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes") - 1), lambda a, b: a * b)
    sums = F.struct(total(F.col("codes")).alias("sum"), total(F.transform("codes", lambda x: x * x)).alias("squares"),
                    total(neighbours).alias("neighbours"), (F.get("codes", F.lit(0)) + F.element_at("codes", -1)).alias("ends"))
    measured = measured.withColumn("sums", sums)
    mean = F.col("sums.sum") / n
    squares = F.col("sums.squares") - n * mean * mean
    together = F.col("sums.neighbours") - mean * (2 * F.col("sums.sum") - F.col("sums.ends")) + (n - 1) * mean * mean
    alike = F.when(squares > 0.5, F.least(F.lit(0.99), F.greatest(F.lit(-0.99), together / squares))).otherwise(0.99)
    serial = (F.atanh(F.lit(SERIAL)) - F.atanh(alike)) * F.sqrt(n - 3)
    score = F.greatest(F.lit(0.0), (uniform + runs + serial) / 3 ** 0.5)
    # An ordinary string gets a score of z or more with a chance of at most exp(-z^2 / 2).
    steps = F.floor(score * score / 2 * F.log10(F.exp(F.lit(1.0))) * STEPS).cast("long")
    return measured.withColumn("steps", steps).drop("n", "equal", "pairs", "changes", "codes", "sums", "string")


def least_steps(spans: DataFrame, false_share: float) -> DataFrame:
    """The evidence that a string of each length class needs, so that at most ``false_share`` of those found are ordinary.

    Strings with equal evidence are counted first, so no window holds more
    rows than there are steps.
    """
    levels = spans.filter(F.col("steps").isNotNull()).groupBy("length_class", "steps").agg(F.count("*").alias("n"))
    stronger = Window.partitionBy("length_class").orderBy(F.desc("steps")).rowsBetween(Window.unboundedPreceding, 0)
    expected = F.pow(F.lit(10.0), -F.col("steps") / STEPS) * F.sum("n").over(Window.partitionBy("length_class"))
    return (levels.withColumn("enough", expected <= false_share * F.sum("n").over(stronger)).filter("enough")
            .groupBy("length_class").agg(F.min("steps").alias("needed")))


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets in each text of ``docs(doc_id, text)``.

    Columns: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. A span
    is ``kind:start:end`` in characters, the end excluded; spans go by start,
    then by kind as in ``KINDS``, joined by commas. The digest covers the three
    known forms, ``spans`` also the strings found by their randomness, which
    may overlap them. A null or empty text has none. Every row gives one row,
    repeated ids too; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
                   .select("row", "doc_id", F.concat(*[matches(F.col("text"), k, p) for k, p in enumerate(KINDS.values())]).alias("found")),
                   "secret-matches")
    earlier = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.select("row", F.posexplode("found").alias("at", "match")).select("row", "at", "match.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(earlier)).filter("kept")
             .withColumn("start", F.col("end") - F.col("size")).withColumn("length_class", F.floor(F.log2("size"))))
    spans = stored(evidence(spans).select("row", "kind", "start", "end", "length_class", "steps"), "secret-spans")
    chosen = (spans.join(F.broadcast(least_steps(spans, false_share)), "length_class", "left")
              .filter((F.col("kind") < RANDOM) | (F.col("steps") >= F.col("needed"))))
    listed = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("listed"))
    named = lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, named), ",")
    count = lambda kind: F.size(F.filter("listed", lambda s: s["kind"] == kind)).cast("long")
    return (found.select("row", "doc_id").join(listed, "row", "left")
            .withColumn("listed", F.coalesce("listed", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")))
            .select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS) if k < RANDOM],
                    F.sha2(joined(F.filter("listed", lambda s: s["kind"] < RANDOM)), 256).alias("base_sha256"),
                    joined(F.col("listed")).alias("spans")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, sf_dir))
