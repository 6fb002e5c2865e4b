"""Listing workbooks taken in as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kabuline.settings import LISTING_SHEET
from kabuline.sources import stocks_table
from kabuline.sources.workbooks import workbook_stream


def start_workbook_load(spark: SparkSession, folder: str, table: str, checkpoint: str, sheet: str = LISTING_SHEET,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Append the decoded rows of every new workbook under ``folder`` to
    ``table``, and a row with its ``error`` for each that can't be read.

    Each micro-batch is one commit, so after a restart no workbook is missing
    or there twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stocks_table.append(batch, table, commit_id=f"batch-{batch_id}")

    stream = workbook_stream(spark, folder, sheet, files_per_batch).writeStream
    return stream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
