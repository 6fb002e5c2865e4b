"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kabuline.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select and filter after this call.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_rows")


def price_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_responses")


def trade_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_ticks")


def bar_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_store")
