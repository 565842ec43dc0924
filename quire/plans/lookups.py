"""Lookup jobs: customers, stock, prices, order states and line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import lookups
from quire.sources.tables import read_table
from quire.store import read_clean_store


def customers_exist(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.customers_exist(read_clean_store(spark, folder),
                                   read_table(spark, folder, "cart_line"))


def check_availability(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.check_availability(read_clean_store(spark, folder),
                                      read_table(spark, folder, "cart_line"))


def lookup_prices(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_prices(read_clean_store(spark, folder),
                                 read_table(spark, folder, "cart_line"))


def open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.open_orders(read_clean_store(spark, folder),
                               read_table(spark, folder, "order_alteration"))


def shipping_state(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.shipping_state(read_clean_store(spark, folder),
                                  read_table(spark, folder, "shipment_request"))


def order_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.order_quantity(read_clean_store(spark, folder),
                                  read_table(spark, folder, "shipment_request"))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.order_lines(read_clean_store(spark, folder))


def unshippable_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.unshippable_open_orders(read_clean_store(spark, folder))
