"""Operators over the stored price table (``stocks``).

The stored table has no key: reruns repeat rows and the last day of a code
may hold in-progress bars.  :func:`dedupe_store` reduces it to one bar per
code and local date; most analytics start from there.

Windows here are partitioned by code and ordered by day.  A code has one
stored bar per trading day, so a partition holds at most a few hundred rows
per year of history, however many codes the table holds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuline.schemas import STOCKS_COLUMNS

PRICES = ["open", "high", "low", "close"]


def _d(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def with_day(bars: DataFrame) -> DataFrame:
    """Add ``day``, the date of the stored wall-clock ``datetime``."""
    return bars.withColumn("day", F.to_date("datetime"))


def dedupe_store(bars: DataFrame) -> DataFrame:
    """One bar per (code, date of datetime): the latest datetime, then the
    larger volume, then the larger close, nulls lowest; identical rows count
    once.  The remaining columns break exact ties so the choice is stable.

    One grouped ``max_by``: partial aggregation collapses rerun repeats
    before the shuffle, so a (code, day) holding many copies costs one row
    per map task.
    """
    key = F.struct("datetime", "volume", "close", "open", "high", "low")
    return (
        with_day(bars)
        .groupBy("code", "day")
        .agg(F.max_by(F.struct(*STOCKS_COLUMNS), key).alias("b"))
        .select("b.*")
    )


def _by_code(order: str = "day") -> Window:
    return Window.partitionBy("code").orderBy(order)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close simple and log returns over the deduplicated bars with a
    close; the first day of a code has no previous close."""
    closes = with_day(dedupe_store(bars)).filter(F.col("close").isNotNull())
    prev = F.lag("close").over(_by_code())
    out = closes.select("code", "day", "close", prev.alias("prev_close"))
    # A zero previous close gives no return rather than failing the job.
    ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    return out.select(
        "code", "day", "close", "prev_close",
        (ratio - F.lit(1.0)).alias("ret"),
        F.log(ratio).alias("log_ret"),
    )


def _trailing_mean(c: str, n: int, w: Window) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def moving_averages(bars: DataFrame, windows: Sequence[int] = (5, 25, 75)) -> DataFrame:
    """Trailing simple moving averages of the close over the last n bars with
    a close (counted in bars, not days); null until n bars exist."""
    closes = with_day(dedupe_store(bars)).filter(F.col("close").isNotNull())
    w = _by_code()
    return closes.select(
        "code", "day", "close", *[_trailing_mean("close", n, w).alias(f"ma{n}") for n in windows]
    )


def rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of daily returns over the last ``window``
    returns of a code; null until that many exist."""
    r = returns.filter(F.col("ret").isNotNull())
    frame = _by_code().rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("ret").over(frame) == window, F.stddev_samp("ret").over(frame))
    return r.select("code", "day", vol.alias(f"vol{window}"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per code, with the earliest
    trough day reaching it and the earliest day carrying that peak."""
    closes = with_day(dedupe_store(bars)).filter(F.col("close").isNotNull() & (F.col("close") > 0))
    running = _by_code().rowsBetween(Window.unboundedPreceding, 0)
    peaks = closes.select(
        "code", "day", "close",
        F.max("close").over(running).alias("peak"),
        F.min_by("day", F.struct(-F.col("close"), F.col("day"))).over(running).alias("peak_day"),
    )
    dd = peaks.withColumn("dd", F.lit(1.0) - F.col("close") / F.col("peak"))
    worst = F.min_by(F.struct("dd", "day", "peak_day"), F.struct(-F.col("dd"), F.col("day")))
    return dd.groupBy("code").agg(worst.alias("w")).select(
        "code", F.col("w.dd").alias("max_drawdown"), F.col("w.peak_day").alias("peak_day"),
        F.col("w.day").alias("trough_day"),
    )


def top_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` largest gainers (side ``up``) and losers (``down``)
    by return, ties to the smaller code.

    Each side is ranked apart, which lets Spark cut every day to its first
    ``k`` rows before the shuffle.
    """
    r = returns.filter(F.col("ret").isNotNull()).select("code", "day", "ret")

    def side(name: str, order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("day").orderBy(order, F.col("code")))
        return r.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", F.lit(name).alias("side"), "rank", "code", "ret")

    return side("up", F.col("ret").desc()).union(side("down", F.col("ret").asc()))


def volume_spikes(bars: DataFrame, lookback: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous
    ``lookback`` bars with a volume (which must be positive)."""
    vols = with_day(dedupe_store(bars)).filter(F.col("volume").isNotNull())
    frame = _by_code().rowsBetween(-lookback, -1)
    avg = F.when(F.count("volume").over(frame) == lookback, F.avg("volume").over(frame))
    out = vols.select("code", "day", "volume", avg.alias("avg20"))
    return out.filter((F.col("avg20") > 0) & (F.col("volume") > F.lit(factor) * F.col("avg20"))).select(
        "code", "day", "volume", "avg20", (F.col("volume") / F.col("avg20")).alias("ratio")
    )


def week_start(day: str = "day") -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(F.next_day(F.col(day), "Mon"), 7)


def resample(bars: DataFrame, period_start: Column, name: str) -> DataFrame:
    """Coarser bars per code and period: open of the earliest day with an
    open, close of the latest day with a close, max high, min low, summed
    volume (nulls ignored) and the number of daily bars."""
    daily = with_day(dedupe_store(bars)).withColumn(name, period_start)
    return daily.groupBy("code", name).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("day"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("day"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    return resample(bars, week_start(), "week_start")


def monthly_bars(bars: DataFrame) -> DataFrame:
    return resample(bars, F.trunc(F.col("day"), "month"), "month_start")


def high_low_52w(bars: DataFrame) -> DataFrame:
    """Trailing 52-week (364-day) high and low per code and day, and whether
    the day set a new one (equal to the window extreme with an earlier bar in
    the window)."""
    daily = with_day(dedupe_store(bars)).withColumn("dnum", F.unix_date("day"))
    frame = Window.partitionBy("code").orderBy("dnum").rangeBetween(-363, 0)
    out = daily.select(
        "code", "day", "high", "low",
        F.max("high").over(frame).alias("high52"),
        F.min("low").over(frame).alias("low52"),
        F.count(F.lit(1)).over(frame).alias("n"),
    )
    earlier = F.col("n") > 1
    return out.select(
        "code", "day", "high52", "low52",
        (F.col("high").isNotNull() & (F.col("high") == F.col("high52")) & earlier).alias("new_high"),
        (F.col("low").isNotNull() & (F.col("low") == F.col("low52")) & earlier).alias("new_low"),
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged codes per day, from close changes."""
    ch = returns.filter(F.col("prev_close").isNotNull()).select(
        "day", (F.col("close") - F.col("prev_close")).alias("change")
    )
    return ch.groupBy("day").agg(
        F.count(F.when(F.col("change") > 0, 1)).alias("advancers"),
        F.count(F.when(F.col("change") < 0, 1)).alias("decliners"),
        F.count(F.when(F.col("change") == 0, 1)).alias("unchanged"),
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct dates with any stored bar: the market calendar.  One row per
    trading day, about 250 per year."""
    return with_day(bars).select("day").distinct()


def code_day_grid(bars: DataFrame) -> DataFrame:
    """Every (code, trading day) from the code's first to its last stored
    date.  Each code's span is expanded into its calendar dates and
    equi-joined to the small market calendar, so the work grows
    with the grid itself rather than with codes times calendar days."""
    spans = with_day(bars).groupBy("code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = spans.select("code", F.explode(F.sequence("first", "last")).alias("day"))
    return dates.join(trading_days(bars), "day").select("code", "day")


def missing_bar_days(bars: DataFrame) -> DataFrame:
    """Trading days within a code's span on which it has no stored row."""
    present = with_day(bars).select("code", "day").distinct()
    return code_day_grid(bars).join(present, ["code", "day"], "left_anti")


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """A close for every trading day of each code's span, carrying the last
    known close over days without one."""
    daily = with_day(dedupe_store(bars)).select("code", "day", "close")
    grid = code_day_grid(bars).join(daily, ["code", "day"], "left")
    carried = F.last("close", ignorenulls=True).over(_by_code().rowsBetween(Window.unboundedPreceding, 0))
    out = grid.select("code", "day", F.col("close").alias("own"), carried.alias("close"))
    return out.select("code", "day", "close", (F.col("own").isNull() & F.col("close").isNotNull()).alias("filled"))


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Span, row and day counts, repeated rows and days without a close, per code.

    Three staged aggregations (whole row, then code and day, then code), each
    shrinking the data before the next shuffle, instead of several distinct
    counts over the raw table.
    """
    rows = bars.groupBy(*STOCKS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_day = with_day(rows).groupBy("code", "day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("close").isNull().cast("int")).alias("null_close"),
    )
    return per_day.groupBy("code").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("null_close").cast("long").alias("null_close_days"),
    )


def null_bar_report(bars: DataFrame) -> DataFrame:
    """Distinct stored rows lacking a price, naming every null field."""
    fields = ["open", "high", "low", "close", "volume"]
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    missing_price = F.lit(False)
    for c in PRICES:
        missing_price = missing_price | F.col(c).isNull()
    return bars.distinct().filter(missing_price).select("code", "datetime", "volume", names.alias("null_fields"))


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """One row per distinct stored row and consistency rule it breaks.  A
    comparison with a null is not a violation."""
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    nonpos = F.lit(False)
    for p in (o, h, l, c):
        nonpos = nonpos | F.coalesce(p <= 0, F.lit(False))
    rules = F.array(
        F.when(h < l, F.lit("high_below_low")),
        F.when((o < l) | (o > h), F.lit("open_outside")),
        F.when((c < l) | (c > h), F.lit("close_outside")),
        F.when(v < 0, F.lit("negative_volume")),
        F.when(nonpos, F.lit("nonpositive_price")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return bars.filter(F.size(broken) > 0).distinct().select(  # only the few broken bars are shuffled
        "code", "datetime", F.explode(broken).alias("rule"), "open", "high", "low", "close", "volume",
    )


def latest_close(bars: DataFrame) -> DataFrame:
    """Each code's latest row (datetime, then volume, then close, nulls
    lowest) and its last non-null close with that close's date."""
    order = F.struct("datetime", "volume", "close")
    valid_order = F.when(F.col("close").isNotNull(), order)
    return bars.groupBy("code").agg(
        F.max_by(F.struct("datetime", "close", "volume"), order).alias("last"),
        F.max_by(F.struct("close", F.to_date("datetime").alias("day")), valid_order).alias("valid"),
    ).select(
        "code", "last.datetime", "last.close", "last.volume",
        F.col("valid.close").alias("last_valid_close"), F.col("valid.day").alias("last_valid_day"),
    )


def most_rows_code(bars: DataFrame) -> DataFrame:
    """The code with the most stored rows, ties to the smallest code (one row)."""
    return bars.groupBy("code").count().orderBy(F.col("count").desc(), F.col("code")).limit(1).select("code")


def symbol_history(bars: DataFrame, code: str) -> DataFrame:
    """Every stored row of ``code`` (exact text) in time order.  The equality
    filter reaches the Parquet scan."""
    return bars.filter(F.col("code") == F.lit(code)).orderBy("datetime")


def symbol_histories(bars: DataFrame, codes: DataFrame, d1: str | _dt.date, d2: str | _dt.date) -> DataFrame:
    """Stored rows of many codes within [d1, d2] (dates of datetime), repeats
    kept."""
    lo = F.lit(_d(d1)).cast("timestamp_ntz")
    hi = F.lit(_d(d2) + _dt.timedelta(days=1)).cast("timestamp_ntz")
    in_range = bars.filter((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    return in_range.join(codes.select("code").distinct(), "code", "left_semi")


def forward_horizon(bars: DataFrame, as_of: str | _dt.date, days: int) -> DataFrame:
    """The next ``days`` calendar days after ``as_of`` for every stored code."""
    codes = bars.select("code").distinct()
    if days < 1:
        return codes.select("code", F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("day")).limit(0)
    step = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step")
    return codes.select("code", step).select("code", "step", F.date_add(F.lit(_d(as_of)), F.col("step")).alias("day"))


def chart_frame(bars: DataFrame, code: str, as_of: str | _dt.date, days: int) -> DataFrame:
    """Data of one code's chart: its daily closes up to ``as_of`` (kind
    ``past``) followed by ``days`` empty future days (kind ``future``)."""
    end = _d(as_of)
    own = bars.filter(F.col("code") == F.lit(code))
    own = own.filter(F.col("datetime") < F.lit(end + _dt.timedelta(days=1)).cast("timestamp_ntz"))
    past = with_day(dedupe_store(own)).select("day", F.lit("past").alias("kind"), "close")
    spark = bars.sparkSession
    future = spark.range(1, max(days, 0) + 1).select(
        F.date_add(F.lit(end), F.col("id").cast("int")).alias("day"),
        F.lit("future").alias("kind"),
        F.lit(None).cast("double").alias("close"),
    )
    return past.unionByName(future)
