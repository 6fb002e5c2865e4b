"""Views that draw on a stock's whole history: one completed bar a day from
every source, and a screening row per stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuline.functions.text import contains_any, strip_suffix
from kabuline.operators.listings import attach_listing_asof, listing_history
from kabuline.operators.responses import PRICE_FIELDS, completed_bars, explode_payload, with_local_time, with_usability
from kabuline.operators.store import dedupe_store, with_day
from kabuline.settings import EXCHANGE_TZ, EXCLUSION_WORDS, SYMBOL_SUFFIX

#: Where a bar may come from, the most trusted source first.
SOURCES = ("provider", "stored", "trades")


#: Of several bars for a day the largest of these is the latest word.
LATEST = ("run_id", "requested_at", "fetch_id", "pos", "volume", "close", "open", "high", "low")


def completed_landings(responses: DataFrame, stored: DataFrame, tz: str = EXCHANGE_TZ, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Bars of finished days from usable provider responses and the stored
    table, with their ``source`` and what ``LATEST`` orders them by."""
    fetched = with_usability(responses.filter(F.endswith("symbol", F.lit(suffix)))).filter("usable")
    provider = with_local_time(explode_payload(fetched.select("fetch_id", "run_id", "symbol", "requested_at", "payload")), tz).select(
        F.lit("provider").alias("source"), strip_suffix("symbol", suffix).alias("code"), "datetime", "day",
        *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in PRICE_FIELDS], "run_id", "requested_at", "fetch_id", "pos")
    both = provider.unionByName(with_day(stored).withColumn("source", F.lit("stored")), allowMissingColumns=True)
    return completed_bars(both).drop("datetime")


def complete_price_history(responses: DataFrame, stored: DataFrame, trade_bars: DataFrame, tz: str = EXCHANGE_TZ,
                           suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """One bar per code and day, taken whole from the first of ``SOURCES`` that
    has a close for it, else from the first that has a bar.

    Provider bars come from the latest run and request that carries the day,
    stored bars from the largest volume; bars of days in progress take no part.
    All candidates meet in one grouped aggregation, so repeats collapse before
    the shuffle and payload arrays are never moved.
    """
    bars = completed_landings(responses, stored, tz, suffix).unionByName(
        trade_bars.select(F.lit("trades").alias("source"), "code", "day", *PRICE_FIELDS), allowMissingColumns=True)
    bar = F.struct(*PRICE_FIELDS, "source")
    chosen = bars.groupBy("code", "day").agg(*[F.max_by(bar, F.when(F.col("source") == s, F.struct(*LATEST))).alias(s) for s in SOURCES])
    first = F.coalesce(*[F.when(F.col(f"{s}.close").isNotNull(), F.col(s)) for s in SOURCES], *SOURCES)
    return chosen.select("code", "day", first.alias("bar")).select("code", "day", "bar.*")


def split_adjusted_history(responses: DataFrame, stored: DataFrame, tz: str = EXCHANGE_TZ, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """One completed bar per code and day, in shares as the code's newest landing
    counts them.

    The stored table is the oldest landing, each provider run a further one.  A
    split between two of a code's landings shows in the days that both have: the
    median ratio of their closes.  A bar comes from the newest landing that has
    the day, times the ratios from there on (``factor``).  Landings of a code are
    few, so only their ratios meet in a window."""
    bars = completed_landings(responses, stored, tz, suffix).groupBy("code", "day", F.coalesce("run_id", F.lit(-1)).alias("landing")).agg(
        F.max_by(F.struct(*PRICE_FIELDS), F.struct(*LATEST)).alias("bar"))
    by_landing = Window.partitionBy("code").orderBy("landing")
    landings = bars.select("code", "landing").distinct().withColumn("next", F.lead("landing").over(by_landing))
    closes = bars.filter("bar.close > 0 AND bar.close < double('infinity')").select("code", "day", "landing", F.col("bar.close").alias("close"))
    newer = closes.select("code", "day", F.col("landing").alias("next"), F.col("close").alias("later"))
    ratios = closes.join(landings, ["code", "landing"]).join(newer, ["code", "day", "next"]).groupBy("code", "landing").agg(
        F.median(F.col("later") / F.col("close")).alias("ratio"))
    onwards = by_landing.rowsBetween(0, Window.unboundedFollowing)
    factors = landings.join(ratios, ["code", "landing"], "left").select(
        "code", "landing", F.product(F.coalesce("ratio", F.lit(1.0))).over(onwards).alias("factor"))
    newest = bars.groupBy("code", "day").agg(F.max("landing").alias("landing"), F.max_by("bar", "landing").alias("bar"))
    scaled = [(F.col(f"bar.{c}") * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return newest.join(factors, ["code", "landing"]).select(
        "code", "day", *scaled, (F.col("bar.volume") / F.col("factor")).alias("volume"), "factor")


def stock_screen(bars: DataFrame, rows: DataFrame, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Each stored stock on the day of its latest close: return, averages,
    volatility and 52-week range of that day, its worst fall ever, and how the
    current list names it.  The values are those of the functions in
    :mod:`kabuline.operators.store`, worked out in one pass over each code."""
    whole = Window.partitionBy("code")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    close = F.col("close")
    ret = F.when(close.isNotNull(), F.try_divide(close, F.last("close", ignorenulls=True).over(before)) - 1)

    def from_last(c: str):
        """1 for the code's last row with a value in ``c``, 2 for the one before."""
        return F.when(F.col(c).isNotNull(), F.count(c).over(whole) - F.count(c).over(so_far) + 1)

    daily = with_day(dedupe_store(bars)).withColumn("ret", ret).select(
        "code", "day", "high", "low", "close", "ret",
        F.max(F.when(close.isNotNull(), F.col("day"))).over(whole).alias("last_day"),
        F.max(F.when(close > 0, close)).over(so_far).alias("peak"),
        from_last("close").alias("nth_close"), from_last("ret").alias("nth_ret"))

    def over_last(n: int, nth: str, value):
        return F.when(F.max(nth) >= n, value)

    on_last_day = F.col("day") == F.col("last_day")
    in_year = F.col("day").between(F.date_sub("last_day", 363), F.col("last_day"))
    last_ret = F.max(F.when(on_last_day, F.col("ret")))
    screened = daily.filter("last_day IS NOT NULL").groupBy("code", F.col("last_day").alias("day")).agg(
        F.max(F.when(on_last_day, close)).alias("close"),
        last_ret.alias("ret"),
        *[over_last(n, "nth_close", F.avg(F.when(F.col("nth_close") <= n, close))).alias(f"ma{n}") for n in (25, 75)],
        F.when(last_ret.isNotNull(), over_last(20, "nth_ret", F.stddev_samp(F.when(F.col("nth_ret") <= 20, F.col("ret"))))).alias("vol20"),
        F.max(F.when(in_year, F.col("high"))).alias("high52"),
        F.min(F.when(in_year, F.col("low"))).alias("low52"),
        F.max(F.when(close > 0, 1 - close / F.col("peak"))).alias("max_drawdown"))
    listed = listing_history(rows).filter("current").select(
        "code", "name", "market", "sector33", (~contains_any("market", words)).alias("eligible"))
    return screened.join(listed, "code", "left").select(
        "code", "name", "market", "sector33", "eligible", "day", "close", "ret", "ma25", "ma75", "vol20", "high52", "low52", "max_drawdown")


def segment_index(bars: DataFrame, rows: DataFrame) -> DataFrame:
    """The mean daily return of each market segment and the index it makes, from
    100 on.  A stock counts in the segment that its listing in force names, so
    those delisted since count while they traded; without a listing it counts
    nowhere.  ``bars`` has one row per code and day."""
    traded = bars.filter("close > 0 AND close < double('infinity')")
    before = F.lag("close").over(Window.partitionBy("code").orderBy("day"))
    returns = traded.select("code", "day", (F.col("close") / before - 1).alias("ret")).filter("ret IS NOT NULL")
    days = attach_listing_asof(returns, rows).filter("list_date IS NOT NULL").groupBy("market", "day").agg(
        F.count("*").alias("codes"), F.avg("ret").alias("day_return"))
    so_far = Window.partitionBy("market").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("market", "day", "codes", "day_return", (100 * F.product(1 + F.col("day_return")).over(so_far)).alias("index_value"))
