"""Operators over the trade feed.

The feed is the largest input and one code may carry a large share of all
trades, so nothing here partitions a window by code.  Every rollup is a
grouped aggregation whose partial (map-side) step shrinks a hot code's trades
to one row per task before the shuffle; first and last prices use
``min_by``/``max_by`` over an ordering struct, which aggregate partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuline.functions.timecols import day_start_instant, local_date
from kabuline.settings import EXCHANGE_TZ, LATE_AFTER_DAYS
from kabuline.workspace import shared_dir

TICK_COLUMNS = ["trade_id", "code", "traded_at", "seq", "price", "qty", "received_at"]

# Order of trades within a bar: execution time, then sequence, then trade id.
TRADE_ORDER = ("traded_at", "seq", "trade_id")


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per trade id: its first delivery (earliest ``received_at``).

    Deliveries of a trade carry the same code, time, sequence, price and
    quantity; where a delivery disagrees, the first one wins, as it does in
    the streaming dedupe.  Nulls are kept as delivered.  Exact repeats
    collapse map-side; the shuffle is keyed by trade id, which spreads evenly
    however hot a code is.
    """
    first = F.min_by(F.struct(*TICK_COLUMNS), F.col("received_at"))
    return ticks.groupBy("trade_id").agg(first.alias("t")).select("t.*")


def with_quarantine_reason(deduped: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a trade breaks, or null for a valid one.

    ``listed`` holds the distinct listed codes, few enough that Spark sends
    them to the trades; if they ever exceed its broadcast threshold, the join
    shuffles and splits a code with very many trades.
    """
    known = listed.select(F.col("code").alias("_listed"), F.lit(True).alias("_known"))
    joined = deduped.join(known, deduped["code"] == known["_listed"], "left")
    reason = (
        F.when(F.col("code").isNull(), F.lit("null_code"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price") <= 0, F.lit("nonpositive_price"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(F.col("qty") <= 0, F.lit("nonpositive_qty"))
    )
    return joined.select(*TICK_COLUMNS, reason.alias("reason"))


def quarantined_ticks(checked: DataFrame) -> DataFrame:
    """Trades that break a rule, with the reason."""
    return checked.filter(F.col("reason").isNotNull()).select("trade_id", "code", "price", "qty", "reason")


def valid_ticks(checked: DataFrame) -> DataFrame:
    """Trades that break no rule, with the feed's columns."""
    return checked.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def _order_key() -> Column:
    return F.struct(*TRADE_ORDER)


def ohlc_aggs() -> list[Column]:
    """Open, high, low, close, volume and trade count of a group of trades."""
    return [
        F.min_by("price", _order_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", _order_key()).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def daily_bars(valid: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One bar per code and local trading date of the trades."""
    return (
        valid.withColumn("day", local_date("traded_at", tz))
        .groupBy("code", "day")
        .agg(*ohlc_aggs())
    )


def bar_start(ts: str, width_minutes: int) -> Column:
    """``ts`` rounded down to a multiple of ``width_minutes`` since midnight
    UTC (the same as Tokyo midnight for widths dividing an hour)."""
    step = width_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def intraday_bars(valid: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Bars of ``width_minutes`` per code; empty intervals are omitted."""
    return (
        valid.withColumn("bar_start", bar_start("traded_at", width_minutes))
        .groupBy("code", "bar_start")
        .agg(*ohlc_aggs())
    )


def daily_vwap(valid: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Volume-weighted average price, quantity and traded value per code and day."""
    return (
        valid.withColumn("day", local_date("traded_at", tz))
        .groupBy("code", "day")
        .agg(F.sum(F.col("price") * F.col("qty")).alias("value"), F.sum("qty").alias("qty"))
        .select("code", "day", (F.col("value") / F.col("qty")).alias("vwap"), "qty", "value")
    )


# Trading sessions of a day, in minutes after local midnight.
SESSIONS = ((9 * 60, 11 * 60 + 30), (12 * 60 + 30, 15 * 60 + 30))


def intraday_gaps(valid: DataFrame, width_minutes: int = 5, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Windows inside the trading sessions in which a code had no trade, on
    every market day from the code's first to its last trade.

    Trades are reduced, once, to a list of windows per code and day before anything
    is joined.  Each market day of a code then lists the windows it lacks, so
    windows are never rows of a join."""
    minute = (F.unix_micros("traded_at") - F.unix_micros(day_start_instant(F.col("day"), tz, 0))) / 60_000_000
    inside = F.lit(False)
    for start, end in SESSIONS:
        inside = inside | ((minute >= start) & (minute < end))
    traded = valid.withColumn("day", local_date("traded_at", tz)).filter(inside)
    used = traded.groupBy("code", "day").agg(F.collect_set(bar_start("traded_at", width_minutes)).alias("used"))
    shared_dir(used.sparkSession)  # checkpoints need one
    used = used.checkpoint()
    spans = used.groupBy("code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    starts = F.array(*(F.lit(m * 60_000_000) for start, end in SESSIONS for m in range(start, end, width_minutes)))
    begin = F.unix_micros(day_start_instant(F.col("day"), tz, 0))
    windows = F.transform(starts, lambda micros: F.timestamp_micros(begin + micros)).alias("windows")
    market = used.select("day").distinct().select("day", windows)
    days = spans.select("code", F.explode(F.sequence("first", "last")).alias("day")).join(market, "day")
    lacking = F.array_except("windows", F.coalesce("used", F.array().cast("array<timestamp>")))
    return days.join(used, ["code", "day"], "left").select("code", "day", F.explode(lacking).alias("window_start"))


def turnover_share(valid: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Each code's share of the day's traded value.  Trades are summed per code
    and day before the shuffle, so a dominant code costs no more than others,
    and the exact share is as cheap as an estimate."""
    values = daily_vwap(valid, tz).select("day", "code", "value")
    totals = values.groupBy("day").agg(F.sum("value").alias("total"))
    return values.join(totals, "day").select("day", "code", (F.col("value") / F.col("total")).alias("share"))


def compare_bars(provider: DataFrame, ticks: DataFrame, keys: list[str]) -> DataFrame:
    """The provider's bars beside those rolled up from trades: ``match``,
    ``mismatch``, or which side alone has the bar.  Works on streams, too."""
    values = ("open", "high", "low", "close", "volume")
    left = provider.select(*keys, *[F.col(c).alias(f"p_{c}") for c in values], F.lit(True).alias("has_provider"))
    right = ticks.select(*keys, *[F.col(c).alias(f"t_{c}") for c in values], F.lit(True).alias("has_ticks"))
    both = left.join(right, keys, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"p_{c}").eqNullSafe(F.col(f"t_{c}"))
    status = (
        F.when(F.col("has_ticks").isNull(), F.lit("only_provider"))
        .when(F.col("has_provider").isNull(), F.lit("only_ticks"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        *keys, status.alias("status"),
        F.col("p_close").alias("provider_close"), F.col("t_close").alias("tick_close"),
        F.col("p_volume").alias("provider_volume"), F.col("t_volume").alias("tick_volume"),
    )


def late_ticks(deduped: DataFrame, tz: str = EXCHANGE_TZ, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Trades first delivered at or after 00:00 local time ``after_days`` days
    after their trading day began."""
    with_day = deduped.withColumn("day", local_date("traded_at", tz))
    cutoff = day_start_instant(F.col("day"), tz, after_days)
    delay = (F.unix_micros("received_at") - F.unix_micros("traded_at")) / F.lit(1_000_000.0)
    return with_day.filter(F.col("received_at") >= cutoff).select(
        "trade_id", "code", "day", "traded_at", "received_at", delay.alias("delay_seconds")
    )


def sample_ticks(valid: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each trade independently with probability ``fraction``.

    The draw is a hash of the trade id and the seed, so the same seed and
    input give the same sample however the data is partitioned or replayed,
    and every code is sampled at the same rate.
    """
    buckets = 1 << 52
    u = F.pmod(F.xxhash64(F.col("trade_id"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return valid.filter(u < F.lit(fraction))


def approx_active_codes(ticks: DataFrame, tz: str = EXCHANGE_TZ, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct codes traded per local day (HyperLogLog++ sketch,
    relative standard deviation ``rsd``)."""
    return (
        ticks.filter(F.col("code").isNotNull())
        .withColumn("day", local_date("traded_at", tz))
        .groupBy("day")
        .agg(F.approx_count_distinct("code", rsd).alias("codes"))
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per code.

    ``percentile_approx`` keeps a mergeable sketch per code, so a hot code is
    summarised in pieces and merged; its rank error is at most 1/accuracy of
    the code's trade count.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("code").agg(q.alias("q")).select(
        "code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


#: Size of a stored price sketch; ranks are off by about 0.7 % of the trades at most.
SKETCH_K = 400


def price_sketches(valid: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Number of trades and a KLL sketch of their prices per code and local day.

    A stored sketch has a few kilobytes however many trades it sums up, and
    sketches of any days can be merged, so later questions about prices don't
    read the feed."""
    priced = valid.filter(~F.isnan("price")).select("code", local_date("traded_at", tz).alias("day"), "price")
    return priced.groupBy("code", "day").agg(F.count(F.lit(1)).alias("trades"), F.kll_sketch_agg_double("price", SKETCH_K).alias("prices"))


def sketched_quantiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Median, 90th and 99th percentile price of all trades that the sketches of
    each group sum up."""
    merged = sketches.groupBy(*by).agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("prices", SKETCH_K).alias("prices"))
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select(*by, "trades", *quantiles)


def top_traded(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with the largest traded value (sum of price times
    quantity), ranked 1..k; ties go to the smaller code.

    Values are summed per code with map-side partial sums, and the top ``k``
    is taken per partition and merged, so no task sees more than ``k`` rows
    per partition of the per-code totals.
    """
    totals = valid.groupBy("code").agg(F.sum(F.col("price") * F.col("qty")).alias("value"))
    top = totals.orderBy(F.col("value").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col("code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "value")


def sector_turnover(valid: DataFrame, sectors: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Traded value, trade count and distinct codes per local day and sector.

    Trades are first rolled up per (code, day), with partial sums before the
    shuffle, so the sector join and the per-sector counts work on one row per
    code and day; counting those rows gives the distinct codes without a
    distinct aggregation.  ``sectors`` maps a code to its sector (one row per
    code, bounded by the listing).
    """
    per_code = (
        valid.withColumn("day", local_date("traded_at", tz))
        .groupBy("code", "day")
        .agg(F.sum(F.col("price") * F.col("qty")).alias("value"), F.count(F.lit(1)).alias("trades"))
    )
    dim = sectors.select("code", "sector")
    return (
        per_code.join(dim, "code", "left")
        .groupBy("day", "sector")
        .agg(
            F.sum("value").alias("value"),
            F.sum("trades").alias("trades"),
            F.count(F.lit(1)).alias("codes"),
        )
    )
