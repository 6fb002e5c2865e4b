"""Jobs that write the stocks table from landed responses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kabuline.operators.store import dedupe_store
from kabuline.plans import ingest as I
from kabuline.plans.defaults import AS_OF, MONTH, RUN_ID
from kabuline.sources import stocks_table
from kabuline.sources.tables import bar_store, listing_rows, price_responses
from kabuline.workspace import fresh_location, unique_name


def ingest_daily_history(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH,
                         as_of: str | _dt.date = AS_OF, table: str | None = None,
                         out_root: str | None = None, errors_table: str | None = None) -> DataFrame:
    """Ingest one run into a stocks table (created if absent, otherwise kept
    with its rows) and write the failed symbols to the new table
    ``errors_table``.  Tables that aren't named get names of their own.  Returns the
    stocks table as read back: for a new table, exactly the run's rows."""
    spec = I.run_spec(run_id, month, as_of)
    root = out_root or fresh_location(spark, "ingest")
    table = table or unique_name("stocks")
    if not spark.catalog.tableExists(table):
        stocks_table.new_table(spark, table, root)
    result = I.ingest_run(listing_rows(spark, tables_dir), price_responses(spark, tables_dir), spec, table)
    stocks_table.save_table(result.errors, errors_table or unique_name("fetch_errors"), root)
    result.release()
    return stocks_table.read_table(spark, table)


def bars_upsert(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH,
                as_of: str | _dt.date = AS_OF, out_root: str | None = None) -> DataFrame:
    """Build the keyed price table from the store (one bar per code and local
    date), merge one run's ingested bars into it and switch readers to the
    merged version atomically.  Merging the same run again gives the same
    table."""
    spec = I.run_spec(run_id, month, as_of)
    root = out_root or fresh_location(spark, "keyed")
    keyed = unique_name("stocks_keyed")
    stocks_table.save_table(dedupe_store(bar_store(spark, tables_dir)), keyed, root)
    merge_run(spark, tables_dir, keyed, spec)
    return stocks_table.read_table(spark, keyed)


def merge_run(spark: SparkSession, tables_dir: str, keyed: str, spec: I.RunSpec) -> str:
    """Merge one run's ingest rows into keyed table ``keyed`` (a full rewrite
    published by one catalog update)."""
    rows, responses = listing_rows(spark, tables_dir), price_responses(spark, tables_dir)
    status = I.ingest_status(rows, responses, spec).cache()
    new_rows = I.ingest_rows(rows, responses, spec, status)
    target = stocks_table.read_table(spark, keyed)
    version = stocks_table.replace(I.upsert(target, new_rows), keyed, sort_by=["code", "datetime"])
    status.unpersist()
    return version
