"""Creating and dropping the five store tables in a Spark catalog database.

Each table is handled on its own: a failure is reported in its outcome row
and the remaining tables are still processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.schema import STORE_TABLES


def _ddl_columns(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORE_TABLES[name].fields)


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the empty store tables as Parquet tables under ``location``.

    Returns (table_name, outcome): 'created', 'exists' or 'failed: <reason>'.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    rows = []
    for name in STORE_TABLES:
        try:
            if spark.catalog.tableExists(f"{database}.{name}"):
                rows.append((name, "exists"))
                continue
            spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl_columns(name)}) USING parquet "
                      f"LOCATION '{location.rstrip('/')}/{name}'")
            rows.append((name, "created"))
        except Exception as e:
            rows.append((name, f"failed: {type(e).__name__}"))
    return spark.createDataFrame(rows, "table_name string, outcome string")


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the store tables from the catalog, each regardless of the others.

    Tables are external, so their files stay where they are.
    """
    rows = []
    for name in STORE_TABLES:
        try:
            existed = spark.catalog.tableExists(f"{database}.{name}")
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            rows.append((name, "dropped" if existed else "absent"))
        except Exception as e:
            rows.append((name, f"failed: {type(e).__name__}"))
    return spark.createDataFrame(rows, "table_name string, outcome string")
