"""Integrity checks of the stored tables, as violation tables.

Parquet enforces no keys, so each constraint of the store becomes a query that
lists what breaks it. These read the tables as stored (repeats included).
Each check makes one pass per table: per-column counts are gathered in a
single aggregate and turned into rows afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.formats import ISO_DATE_RE, is_action, is_month, is_order_id, positive_int
from quire.functions.text import full_match
from quire.schema import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, TEXT_WIDTHS
from quire.store import Store

# Reference statements (DuckDB dialect), over the tables as stored.
CHECK_PRIMARY_KEYS_SQL = """
SELECT 'book' AS table_name, isbn AS key_value, count(*) AS row_count FROM book
WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1
UNION ALL
SELECT 'book_author', isbn || '|' || author_name, count(*) FROM book_author
WHERE isbn IS NOT NULL AND author_name IS NOT NULL GROUP BY isbn, author_name
HAVING count(*) > 1
UNION ALL
SELECT 'customer_account', customer_id, count(*) FROM customer_account
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'book_order', order_id, count(*) FROM book_order
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_line', order_id || '|' || isbn, count(*) FROM order_line
WHERE order_id IS NOT NULL AND isbn IS NOT NULL GROUP BY order_id, isbn HAVING count(*) > 1
"""
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'book_author' AS table_name, 'isbn' AS column_name, isbn AS key_value,
       count(*) AS row_count
FROM book_author WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM book
                                                         WHERE isbn IS NOT NULL)
GROUP BY isbn
UNION ALL
SELECT 'book_order', 'customer_id', customer_id, count(*) FROM book_order
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_account
                          WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_line', 'order_id', order_id, count(*) FROM order_line
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM book_order
                                                WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'order_line', 'isbn', isbn, count(*) FROM order_line
WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM book WHERE isbn IS NOT NULL)
GROUP BY isbn
"""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(agg_row: DataFrame, values: dict[str, list[str]], names: list[str]) -> DataFrame:
    """Turn one aggregate row holding ``<name>__<column>`` fields into one row per column."""
    cols = list(values)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{n}__{c}").alias(n) for n in names]) for c in cols]
    return agg_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def primary_key_repeats(store: Store) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_value, key_columns, row_count)."""
    frames = []
    for name, df in store.tables().items():
        key = PRIMARY_KEYS[name]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        frames.append(df.filter(present).groupBy(*key).count().filter(F.col("count") > 1)
                      .select(F.lit(name).alias("table_name"),
                              F.concat_ws("|", *key).alias("key_value"),
                              F.lit("+".join(key)).alias("key_columns"),
                              F.col("count").alias("row_count")))
    return _union(frames)


def check_primary_keys(store: Store) -> DataFrame:
    """Primary-key values held by more than one row, per table."""
    return primary_key_repeats(store).select("table_name", "key_value", "row_count")


def check_foreign_keys(store: Store) -> DataFrame:
    """Child values with no parent row, on the four foreign keys; NULL children pass."""
    tables = store.tables()
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col)).distinct()
        orphans = (tables[child].filter(F.col(col).isNotNull())
                   .groupBy(col).count()
                   .join(parents, col, "left_anti"))
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                     F.col(col).alias("key_value"), F.col("count").alias("row_count")))
    return _union(frames)


def check_not_null(store: Store) -> DataFrame:
    """Missing values (NULL or empty text) in required columns, per table and column."""
    frames = []
    for name, df in store.tables().items():
        required = [f for f in df.schema.fields if (name, f.name) not in NULLABLE]
        if not required:
            continue
        aggs = []
        for f in required:
            missing = F.col(f.name).isNull()
            if isinstance(f.dataType, T.StringType):
                missing = missing | (F.length(f.name) == 0)
            aggs.append(F.count(F.when(missing, 1)).alias(f"missing_rows__{f.name}"))
        row = df.agg(*aggs)
        frames.append(_unpivot(row, {f.name: [] for f in required}, ["missing_rows"])
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("missing_rows").cast("bigint").alias("missing_rows")))
    return _union(frames).filter(F.col("missing_rows") > 0)


def _width_stats(store: Store, with_distinct: bool) -> DataFrame:
    frames = []
    for name, df in store.tables().items():
        widths = TEXT_WIDTHS[name]
        aggs = []
        for col, width in widths.items():
            too_long = F.char_length(col) > width
            distinct = (F.count_distinct(F.when(too_long, F.col(col))) if with_distinct
                        else F.lit(None))
            aggs += [F.count(F.when(too_long, 1)).alias(f"violating_rows__{col}"),
                     F.max(F.when(too_long, F.char_length(col))).alias(f"max_length__{col}"),
                     distinct.alias(f"distinct_values__{col}")]
        row = df.agg(*aggs)
        frames.append(_unpivot(row, widths, ["violating_rows", "max_length", "distinct_values"])
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("violating_rows").cast("bigint").alias("violating_rows"),
                              F.col("max_length").cast("int").alias("max_length"),
                              F.col("distinct_values").cast("bigint").alias("distinct_values")))
    return _union(frames).filter(F.col("violating_rows") > 0)


def check_domains(store: Store) -> DataFrame:
    """Text values longer than their declared widths, per table and column."""
    return _width_stats(store, False).select("table_name", "column_name", "violating_rows",
                                            "max_length")


def integrity_report(store: Store) -> DataFrame:
    """All key, reference, missing-value and width violations in one table."""
    pk = (primary_key_repeats(store).groupBy("table_name", "key_columns")
          .agg(F.sum("row_count").cast("bigint").alias("violations"),
               F.count("*").cast("bigint").alias("distinct_values"))
          .select("table_name", F.lit("primary_key").alias("rule"),
                  F.col("key_columns").alias("column_name"), "violations", "distinct_values"))
    fk = (check_foreign_keys(store).groupBy("table_name", "column_name")
          .agg(F.sum("row_count").cast("bigint").alias("violations"),
               F.count("*").cast("bigint").alias("distinct_values"))
          .select("table_name", F.lit("foreign_key").alias("rule"), "column_name",
                  "violations", "distinct_values"))
    nn = check_not_null(store).select("table_name", F.lit("not_null").alias("rule"), "column_name",
                                      F.col("missing_rows").alias("violations"),
                                      F.lit(None).cast("bigint").alias("distinct_values"))
    width = _width_stats(store, True).select("table_name", F.lit("width").alias("rule"), "column_name",
                                       F.col("violating_rows").alias("violations"),
                                       "distinct_values")
    return pk.unionByName(fk).unionByName(nn).unionByName(width)


def judge_rows(name: str, df: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of table ``name`` with the first constraint each breaks.

    ``reason`` is conflicting_key, too_long, missing_value, missing_parent or
    NULL. ``kept`` holds the clean parent tables, so a row whose parent was
    rejected is rejected too.
    """
    same_key = Window.partitionBy(*PRIMARY_KEYS[name])
    rows = df.distinct().withColumn("_rows_of_key", F.count("*").over(same_key))
    too_long = [F.char_length(c) > width for c, width in TEXT_WIDTHS[name].items()]
    missing = [F.col(f.name).isNull() | (F.length(f.name) == 0 if f.dataType == T.StringType()
                                         else F.lit(False))
               for f in df.schema.fields if (name, f.name) not in NULLABLE]
    orphan = [F.lit(False)]
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == name:
            found = f"_{parent}"
            rows = rows.join(kept[parent].select(F.col(parent_column).alias(column),
                                                 F.lit(True).alias(found)), column, "left")
            orphan.append(F.col(column).isNotNull() & F.col(found).isNull())
    reason = (F.when(F.col("_rows_of_key") > 1, "conflicting_key")
              .when(reduce(Column.__or__, too_long), "too_long")
              .when(reduce(Column.__or__, missing), "missing_value")
              .when(reduce(Column.__or__, orphan), "missing_parent"))
    return rows.select(*df.columns, reason.alias("reason"))


def quarantine_report(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Distinct rejected rows per table, key and reason (NULL key parts read '')."""
    return _union([
        df.groupBy(F.concat_ws("|", *[F.coalesce(k, F.lit("")) for k in PRIMARY_KEYS[name]])
                   .alias("key_value"), "reason")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "key_value", "reason", "row_count")
        for name, df in quarantined.items()])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each typed lookup request against the format its kind requires."""
    kind, value = F.col("kind"), F.col("value")
    date_ok = full_match(value, ISO_DATE_RE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    rule = (F.when(value.isNull(), F.lit(False))
            .when(kind == "order_id", is_order_id(value))
            .when(kind == "month", is_month(value))
            .when(kind == "top_n", positive_int(value).isNotNull())
            .when(kind == "date", F.coalesce(date_ok, F.lit(False)))
            .when(kind == "action", is_action(value))
            .when(kind == "history", F.col("year").isNotNull())
            .when(kind.isin("isbn", "title", "author"), F.lit(True))
            .otherwise(F.lit(False)))
    return requests.select("seq", "kind", "value", rule.alias("valid"))
