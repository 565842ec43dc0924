"""Pipe-delimited feed files: splitting, typing and per-line checks.

Feed lines are split by position with no quoting and no schema inference, as
the application's loader splits them: on '|', dropping trailing fields that
are empty before trimming (a line of only separators has no fields, an empty
line has one empty field), then trimming U+0000..U+0020 from both ends of each
field and reading an empty field as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.formats import loose_date, money, whole_count

# Per feed file: the table it fills and its fields (name, kind, width).
# Kinds: text, money (decimal of at most two places), count (whole), date (yyyy-M-d).
FEED_LAYOUT = {
    "book.txt": ("book", [("isbn", "text", 13), ("title", "text", 100),
                          ("unit_price", "money", None), ("no_of_copies", "count", None)]),
    "book_author.txt": ("book_author", [("isbn", "text", 13), ("author_name", "text", 50)]),
    "customer.txt": ("customer_account", [("customer_id", "text", 10), ("name", "text", 50),
                                          ("shipping_address", "text", 200),
                                          ("credit_card_no", "text", 19)]),
    "orders.txt": ("book_order", [("order_id", "text", 8), ("order_date", "date", None),
                                  ("shipping_status", "text", 1), ("charge", "money", None),
                                  ("customer_id", "text", 10)]),
    "ordering.txt": ("order_line", [("order_id", "text", 8), ("isbn", "text", 13),
                                    ("quantity", "count", None)]),
}
# Fields that may be empty in a feed line.
OPTIONAL_FIELDS = {("orders.txt", "customer_id")}

_EDGE = "[\\x00-\\x20]"


def split_fields(line: Column) -> Column:
    """The trimmed fields of a raw line (see module docstring)."""
    kept = F.regexp_replace(line, "\\|+\\z", "")
    raw = F.when((F.length(line) > 0) & (F.length(kept) == 0), F.array().cast("array<string>")) \
        .otherwise(F.split(kept, "\\|", -1))
    return F.transform(raw, lambda x: F.nullif(
        F.regexp_replace(x, f"\\A{_EDGE}+|{_EDGE}+\\z", ""), F.lit("")))


def parse_feed_lines(feed_line: DataFrame) -> DataFrame:
    """One row per feed line: its trimmed fields and their count."""
    return (feed_line.select("batch_id", "file", "line_no", split_fields(F.col("line")).alias("fields"))
            .select("batch_id", "file", "line_no", F.size("fields").alias("n_fields"), "fields"))


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _typed(kind: str, raw: Column) -> Column:
    if kind == "money":
        return money(raw)
    if kind == "count":
        return whole_count(raw)
    if kind == "date":
        return loose_date(raw)
    return raw


def typed_feed(feed_line: DataFrame, file: str) -> DataFrame:
    """Lines of one feed file with typed columns and the first failing static check.

    Adds ``static_reason``: field_count, bad_value, too_long, missing_value or
    NULL. Typed columns of unparsable values are NULL.
    """
    _, fields = FEED_LAYOUT[file]
    parsed = parse_feed_lines(feed_line.filter(F.col("file") == file))
    raw = {name: F.get(F.col("fields"), i) for i, (name, _, _) in enumerate(fields)}
    typed = {name: _typed(kind, raw[name]) for name, kind, _ in fields}
    bad_value = _any_of([raw[n].isNotNull() & typed[n].isNull() for n, k, _ in fields if k != "text"])
    too_long = _any_of([F.coalesce(F.char_length(raw[n]) > w, F.lit(False))
                       for n, k, w in fields if w is not None])
    missing = _any_of([raw[n].isNull() for n, _, _ in fields if (file, n) not in OPTIONAL_FIELDS])
    reason = (F.when(F.col("n_fields") != len(fields), "field_count")
              .when(bad_value, "bad_value")
              .when(too_long, "too_long")
              .when(missing, "missing_value"))
    return parsed.select("batch_id", "file", "line_no",
                         *[typed[n].alias(n) for n, _, _ in fields],
                         reason.alias("static_reason"))


def parse_feed_orders(feed_line: DataFrame) -> DataFrame:
    """orders.txt lines with exactly five fields, typed; parse_ok is false when a
    present date or charge did not parse."""
    parsed = parse_feed_lines(feed_line.filter(F.col("file") == "orders.txt")) \
        .filter(F.col("n_fields") == 5)
    f = _field
    date, charge = loose_date(f(1)), money(f(3))
    ok = ~((f(1).isNotNull() & date.isNull()) | (f(3).isNotNull() & charge.isNull()))
    return parsed.select("batch_id", "line_no", f(0).alias("order_id"), date.alias("order_date"),
                         f(2).alias("shipping_status"), charge.alias("charge"),
                         f(4).alias("customer_id"), ok.alias("parse_ok"))


def validate_feed_lines(feed_line: DataFrame) -> DataFrame:
    """Every feed line with its first failing static check (key and parent
    checks need the store and are left to the loader)."""
    frames = [typed_feed(feed_line, file).select("batch_id", "file", "line_no", "static_reason")
              for file in FEED_LAYOUT]
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select("batch_id", "file", "line_no", F.col("static_reason").isNull().alias("valid"),
                      F.col("static_reason").alias("reason"))
