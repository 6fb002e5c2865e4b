"""Live check of the bars rolled up from trades against the provider's bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabuline.functions.text import strip_suffix
from kabuline.functions.timecols import day_start_instant, local_date
from kabuline.operators import responses as R
from kabuline.operators.ticks import compare_bars
from kabuline.settings import EXCHANGE_TZ, SYMBOL_SUFFIX
from kabuline.sources import stocks_table
from kabuline.streaming.responses import response_stream

PRICES = ("open", "high", "low", "close", "volume")


def bar_stream(spark: SparkSession, table: str) -> DataFrame:
    """The commits of a table of daily bars as a stream."""
    schema = stocks_table.read_table(spark, table).schema
    return spark.readStream.schema(schema).parquet(f"{stocks_table.table_location(spark, table)}/commit-*")


def provider_bars(responses: DataFrame, wait_days: int, tz: str) -> DataFrame:
    """One finished bar per code and day from the responses requested less than
    ``wait_days`` after the day began; the latest request decides."""
    usable = R.with_usability(responses).filter("usable").select("fetch_id", "symbol", "requested_at", "payload")
    bars = R.completed_bars(R.with_local_time(R.explode_payload(usable), tz))
    recent = bars.filter(F.col("requested_at") < day_start_instant(F.col("day"), tz, wait_days))
    cleaned = F.struct(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in PRICES])
    keyed = recent.select(strip_suffix("symbol", SYMBOL_SUFFIX).alias("code"), day_start_instant(F.col("day"), tz).alias("day_at"),
                          cleaned.alias("bar"), F.struct("requested_at", "fetch_id").alias("fetch"))
    return keyed.withWatermark("day_at", f"{wait_days + 1} days").groupBy("code", "day_at").agg(
        F.max_by("bar", "fetch").alias("bar")).select("code", "day_at", "bar.*")


def start_bar_check(spark: SparkSession, bars_table: str, responses: str, table: str, checkpoint: str,
                    wait_days: int = 7, tz: str = EXCHANGE_TZ, files_per_batch: int | None = None) -> StreamingQuery:
    """Compare each day's bars in ``bars_table``, which ``start_daily_bars``
    fills, with the provider's bars that land under ``responses``.

    Once ``wait_days`` have passed on both sides, ``table`` gets one row per code
    and day: ``match``, ``mismatch``, ``only_ticks`` if no provider bar was
    requested in time, or ``only_provider`` if there was no valid trade in time.
    State holds one row per code and day of that span.  Don't compact
    ``bars_table`` while the check runs, as that moves its commits."""
    ticks = bar_stream(spark, bars_table).withColumn("day_at", day_start_instant(F.col("day"), tz)).withWatermark("day_at", "1 day")
    provider = provider_bars(response_stream(spark, responses, files_per_batch), wait_days, tz)
    checked = compare_bars(provider, ticks, ["code", "day_at"]).withColumn("day_at", local_date("day_at", tz)).withColumnRenamed("day_at", "day")

    def write(batch: DataFrame, batch_id: int) -> None:
        stocks_table.append(batch, table, commit_id=f"batch-{batch_id}")

    return checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
