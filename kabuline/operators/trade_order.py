"""Operators over a code's trades in their order of execution.

One code may carry a large share of the feed, so no window or task holds all
trades of a code.  They are cut into slices of time.  What a slice needs from
others is either a sum over the slices before it, of which a code has no more
than its trading time allows, or the trades just before it, which it gets a
copy of.  Results don't depend on the length of the slices.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuline.operators.ticks import TRADE_ORDER

MINUTE = 60_000_000


def _slice(micros: Column, minutes: int) -> Column:
    return F.floor(micros / F.lit(minutes * MINUTE)).cast("long")


def volume_bars(valid: DataFrame, shares: float = 10_000.0, slice_minutes: int = 5) -> DataFrame:
    """Bars of ``shares`` traded shares each, per code and across days; a
    code's last bar may hold fewer.

    The shares of all trades stand in one line, and bar n takes those from
    ``n * shares`` on.  A trade across a border counts in each bar with its
    shares there, so a large one may fill several."""
    trades = valid.select("code", *TRADE_ORDER, "price", "qty", _slice(F.unix_micros("traded_at"), slice_minutes).alias("slice"))
    earlier = Window.partitionBy("code").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = trades.groupBy("code", "slice").agg(F.sum("qty").alias("total")).select(
        "code", "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("before"))
    so_far = Window.partitionBy("code", "slice").orderBy(*TRADE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    line = trades.join(starts, ["code", "slice"]).withColumn("upto", F.col("before") + F.sum("qty").over(so_far))
    line = line.withColumn("start", F.col("upto") - F.col("qty"))
    first, last = F.floor(F.col("start") / shares), F.ceil(F.col("upto") / shares) - 1
    bar_no = F.explode(F.sequence(first.cast("long"), F.greatest(first, last).cast("long"))).alias("bar_no")
    held = F.least("upto", (F.col("bar_no") + 1) * shares) - F.greatest("start", F.col("bar_no") * shares)
    parts = line.select("*", bar_no).withColumn("held", held).where("held > 0")
    order = F.struct(*TRADE_ORDER)
    return parts.groupBy("code", "bar_no").agg(
        F.min("traded_at").alias("start_at"), F.max("traded_at").alias("end_at"),
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("held").alias("volume"),
        (F.sum(F.col("price") * F.col("held")) / F.sum("held")).alias("vwap"))


class RecentPrices:
    """The prices of a code's trades within ``lookback`` microseconds before
    an instant that only moves on; trades at the instant itself wait."""

    def __init__(self, lookback: int):
        self.lookback = lookback
        self.waiting: list[tuple[int, float]] = []
        self.held: deque[tuple[int, float]] = deque()
        self.ordered: list[float] = []

    def at(self, instant: int) -> list[float]:
        """The recent prices in ascending order."""
        if self.waiting and self.waiting[0][0] < instant:
            for trade in self.waiting:
                self.held.append(trade)
                insort(self.ordered, trade[1])
            self.waiting = []
        while self.held and self.held[0][0] < instant - self.lookback:
            del self.ordered[bisect_left(self.ordered, self.held.popleft()[1])]
        return self.ordered

    def add(self, instant: int, price: float) -> None:
        self.waiting.append((instant, price))


def price_outliers(valid: DataFrame, lookback_minutes: int = 60, least_trades: int = 5, limit: float = 0.015,
                   slice_minutes: int = 60) -> DataFrame:
    """Trades priced over ``limit`` off the median price of the code's trades
    in the ``lookback_minutes`` before them, if those are at least ``least_trades``.

    Each slice also gets the trades that are still recent when it begins.  Its
    trades stream past in order, and a task holds the recent prices only."""
    at = F.unix_micros("traded_at")
    own, last = _slice(at, slice_minutes), _slice(at + lookback_minutes * MINUTE, slice_minutes)
    slices = valid.select("code", F.explode(F.sequence(own, last)).alias("slice"), at.alias("at"), "trade_id", "price", own.alias("own"))
    lookback = lookback_minutes * MINUTE

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = recent = None
        for batch in batches:
            found = []
            for code, part, instant, trade_id, price, home in zip(*(c.to_pylist() for c in batch.columns)):
                if (code, part) != key:
                    key, recent = (code, part), RecentPrices(lookback)
                if home == part:
                    prices = recent.at(instant)
                    n = len(prices)
                    if n >= least_trades:
                        found.append((trade_id, code, instant, price, (prices[n // 2] + prices[(n - 1) // 2]) / 2))
                recent.add(instant, price)
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names, types = ["trade_id", "code", "at", "price", "recent_price"], [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.float64()]
    compared = slices.repartition("code", "slice").sortWithinPartitions("code", "slice", "at").mapInArrow(
        medians, "trade_id long, code string, at long, price double, recent_price double")
    deviation = F.round(F.col("price") / F.col("recent_price") - 1, 6).alias("deviation")
    return compared.select("trade_id", "code", F.timestamp_micros("at").alias("traded_at"), "price", "recent_price", deviation).where(
        F.abs("deviation") > limit)


def trading_bursts(valid: DataFrame, gap_seconds: int = 60, least_trades: int = 5, slice_minutes: int = 60) -> DataFrame:
    """Runs of at least ``least_trades`` trades of a code, each at most
    ``gap_seconds`` after the one before.

    Trades within one stretch of ``gap_seconds`` always belong together, so they are
    summed up before anything is sorted, and what is sorted doesn't grow with
    the trades.  Runs are found within slices and then joined across them."""
    gap = gap_seconds * 1_000_000

    def numbered(df: DataFrame, window: Window, start: str, end: str) -> DataFrame:
        """Number the runs; one begins wherever the row before ended too long ago."""
        begins = F.coalesce((F.unix_micros(start) - F.unix_micros(F.lag(end).over(window)) > gap).cast("int"), F.lit(1))
        return df.withColumn("begins", begins).withColumn("run", F.sum("begins").over(window))

    def joined(parts: DataFrame, *by: str) -> DataFrame:
        """The runs that the parts of each group form."""
        return numbered(parts, Window.partitionBy(*by).orderBy("start_at"), "start_at", "end_at").groupBy(*by, "run").agg(
            F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("trades").alias("trades"), F.sum("qty").alias("qty"),
            F.min_by("open", "start_at").alias("open"), F.max_by("close", "start_at").alias("close")).drop("run")

    order, stretch = F.struct(*TRADE_ORDER), F.floor(F.unix_micros("traded_at") / F.lit(max(gap, 1)))
    stretches = valid.groupBy("code", stretch.alias("stretch")).agg(
        F.min("traded_at").alias("start_at"), F.max("traded_at").alias("end_at"), F.count("*").alias("trades"), F.sum("qty").alias("qty"),
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close"))
    parts = joined(stretches.withColumn("slice", _slice(F.unix_micros("start_at"), slice_minutes)), "code", "slice")
    return joined(parts, "code").where(F.col("trades") >= least_trades)
