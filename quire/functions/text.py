"""Text helpers: LIKE patterns, ordered lists, order numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def like_literal_backslash(pattern: Column) -> Column:
    """A LIKE pattern in which a backslash is an ordinary character.

    Spark's LIKE treats backslash as its escape character; doubling each one
    leaves only ``%`` and ``_`` as wildcards.
    """
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def like_ci(text: Column, pattern: Column) -> Column:
    """Whole-string, case-insensitive SQL LIKE; an empty or null pattern matches nothing."""
    return (pattern.isNotNull() & (F.length(pattern) > 0)
            & F.like(F.lower(text), like_literal_backslash(F.lower(pattern))))


def ordered_join(values: Column, sep: str = ", ") -> Column:
    """Join the non-null ``values`` of a group, sorted by code point; NULL when none."""
    found = F.collect_list(values)
    return F.when(F.size(found) > 0, F.array_join(F.array_sort(found), sep))


def full_match(col: Column, regex: str) -> Column:
    """True when the whole text matches ``regex`` (anchored with \\A and \\z)."""
    return col.rlike(f"\\A(?:{regex})\\z")


def zero_pad8(n: Column) -> Column:
    """An order number written as 8 digits with leading zeros."""
    return F.format_string("%08d", n)


# Largest number of distinct patterns evaluated as literal (precompiled) LIKE
# expressions; larger batches use a join on the pattern column instead.
MAX_LITERAL_PATTERNS = 20_000
# Patterns evaluated per projection.
PATTERNS_PER_PASS = 1000


def pattern_matches(texts: DataFrame, text_col: str, patterns: DataFrame) -> DataFrame:
    """Rows of ``texts`` with each distinct ``pattern`` of ``patterns`` that they match.

    Matching is a whole-string, case-insensitive SQL LIKE with a literal
    backslash; the patterns are in lower case, and empty and NULL ones match
    nothing. A LIKE whose pattern is a column recompiles its regular
    expression for every row, so the distinct patterns (checked against
    MAX_LITERAL_PATTERNS) become literal LIKE expressions, each compiled once,
    evaluated in a few wide projections over ``texts``.
    """
    distinct = patterns.filter(F.length("pattern") > 0).select("pattern").distinct()
    if distinct.count() > MAX_LITERAL_PATTERNS:
        return texts.join(distinct, like_ci(F.col(text_col), F.col("pattern")))
    values = sorted(r[0] for r in distinct.collect())
    lowered = F.lower(F.col(text_col))
    frames = []
    for i in range(0, len(values), PATTERNS_PER_PASS):
        block = values[i:i + PATTERNS_PER_PASS]
        hits = F.array_compact(F.array(*[
            F.when(lowered.like(p.replace("\\", "\\\\")), F.lit(p)) for p in block]))
        frames.append(texts.select("*", F.explode(hits).alias("pattern")))
    if not frames:
        return texts.limit(0).withColumn("pattern", F.lit(""))
    return reduce(lambda a, b: a.unionByName(b), frames)
