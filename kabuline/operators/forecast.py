"""Days-ahead close forecast per stored code.

The model is a damped random walk with drift on the log close: the forecast
for step h is ``last_close * exp(damping * h * drift)``, where ``drift`` is the
mean daily log return over the last ``window`` closes up to the as-of date.
With damping 0 it is the plain random walk (the last close), the usual
baseline for daily prices; the default keeps a small share of the recent
trend.  Everything is computed with one window per code over its own closes,
so it scales with the number of codes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuline.operators.store import dedupe_store, with_day


DAMPING = 0.25


def nth_weekday_after(as_of: Column, step: Column) -> Column:
    """The ``step``-th weekday (Monday to Friday) after ``as_of``.  Twice as
    many days and two more always hold that many weekdays."""
    days = F.sequence(F.date_add(as_of, 1), F.date_add(as_of, (step * 2 + 2).cast("int")))
    weekdays = F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))
    return F.element_at(weekdays, step)


def predicted_close(first: Column, last: Column, closes: Column, step: Column, damping: float = DAMPING) -> Column:
    """The close ``step`` days on, after a window of ``closes`` closes from
    ``first`` to ``last``."""
    drift = F.log(last / first) / F.greatest(closes - 1, F.lit(1)).cast("double")
    return last * F.exp(F.lit(damping) * step * drift)


def forecast_closes(bars: DataFrame, as_of: _dt.date, horizon: int = 5, min_closes: int = 60,
                    window: int = 60, damping: float = DAMPING) -> DataFrame:
    """Forecast closes for the next ``horizon`` weekdays after ``as_of`` for
    every code with at least ``min_closes`` closes by then.  Only closes on or
    before ``as_of`` are used; the drift spans the last ``window`` of them, or
    all where a code has fewer."""
    end = F.lit(as_of + _dt.timedelta(days=1)).cast("timestamp_ntz")
    closes = with_day(dedupe_store(bars.filter(F.col("datetime") < end))).filter(
        F.col("close").isNotNull() & (F.col("close") > 0)
    )
    w = Window.partitionBy("code").orderBy(F.col("day").desc())
    ranked = closes.select("code", "day", "close", F.row_number().over(w).alias("rn"))
    stats = ranked.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("close", F.when(F.col("rn") == 1, F.lit(1))).alias("last"),
        F.max_by("close", F.when(F.col("rn") <= window, F.col("rn"))).alias("first"),
    ).filter(F.col("n") >= min_closes)
    step = F.col("step")
    predicted = predicted_close(F.col("first"), F.col("last"), F.least("n", F.lit(window)), step, damping)
    return stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        "code", step.cast("int").alias("step"), nth_weekday_after(F.lit(as_of), step).alias("day"),
        predicted.alias("predicted_close"),
    )


def backtest(bars: DataFrame, horizon: int = 5, min_closes: int = 60, window: int = 60,
             damping: float = DAMPING) -> DataFrame:
    """Errors of ``forecast_closes`` made on the last market day of every month,
    beside those of repeating the last close.

    Each close carries the window behind it and the closes just ahead of it, so
    a forecast finds both in its own row, and no code's history is read once
    per month.  Only a close on the forecast day scores a forecast.
    """
    closes = with_day(dedupe_store(bars)).filter("close > 0").select("code", "day", "close")
    month = lambda day: F.trunc(day, "month")
    origins = closes.groupBy(month("day").alias("month")).agg(F.max("day").alias("origin"))

    by_day = Window.partitionBy("code").orderBy("day")
    reach = 2 * horizon + 2  # days that hold the weekdays of every step
    seen = closes.select(
        "code", "day", "close", F.row_number().over(by_day).alias("n"), F.lead("day").over(by_day).alias("next_day"),
        F.first("close").over(by_day.rowsBetween(1 - window, 0)).alias("first"),
        F.collect_list(F.struct("day", "close")).over(by_day.rowsBetween(1, reach)).alias("ahead"),
    ).filter((F.col("n") >= min_closes) & F.col("next_day").isNotNull())
    # An origin lies from the close's day to the day before the next one, and
    # near enough to that next close for it to score a forecast.
    from_day = F.greatest("day", F.date_sub("next_day", reach))
    months = F.explode(F.sequence(month(from_day), month(F.date_sub("next_day", 1)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    made = seen.select("*", months).join(origins, "month").filter("origin >= day AND origin < next_day")

    step = F.col("step")
    target = nth_weekday_after(F.col("origin"), step)
    forecasts = made.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).withColumn("target", target).select(
        "origin", step.cast("int").alias("step"), F.col("close").alias("last"),
        predicted_close(F.col("first"), F.col("close"), F.least("n", F.lit(window)), step, damping).alias("predicted"),
        F.get(F.filter("ahead", lambda a: a["day"] == F.col("target")), F.lit(0))["close"].alias("actual"))
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual")) / F.col("actual"))
    return forecasts.filter("actual IS NOT NULL").groupBy("origin", "step").agg(
        F.count("*").alias("forecasts"), error("predicted").alias("mape"), error("last").alias("naive_mape"))


def forecast_ranges(bars: DataFrame, horizon: int = 5, min_closes: int = 60, window: int = 60, damping: float = DAMPING,
                    coverage: float = 0.9, past: int = 250) -> DataFrame:
    """Forecasts made on the last market day of every month, each with a range
    that should hold the later close with probability ``coverage``.

    A range is as wide as the code's own forecasts, of as many days ahead, have
    lately missed: of the last ``past`` misses known by then, in logarithms, it
    takes the one that a share of ``coverage`` doesn't exceed.  Calm stocks so get
    narrow ranges and wild ones wide ranges, and no later close is looked at.

    A code's closes are one array, of about 250 entries a year."""
    closes = with_day(dedupe_store(bars)).filter("close > 0").select("code", "day", "close")
    month = lambda day: F.trunc(day, "month")
    origins = closes.groupBy(month("day").alias("month")).agg(F.max("day").alias("origin"))
    by_day = Window.partitionBy("code").orderBy("day")
    trailing = by_day.rowsBetween(1 - window, 0)
    drift = F.log(F.col("close") / F.first("close").over(trailing)) / F.greatest(F.count("*").over(trailing) - 1, F.lit(1))
    series = closes.withColumn("drift", drift).groupBy("code").agg(
        F.sort_array(F.collect_list(F.struct("day", F.log("close").alias("log"), "drift", "close"))).alias("c"))
    last = origins.agg(F.max("month")).first()[0]
    months = F.explode(F.sequence(month(F.col("c")[0]["day"]), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    known = series.select("code", "c", months).join(origins, "month").select(
        "code", "origin", F.filter("c", lambda x: x["day"] <= F.col("origin")).alias("c")).filter(F.size("c") >= min_closes)

    step, n = F.col("step"), F.size("c")
    made = known.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))

    def miss(i):
        """By how much the forecast from the i-th close missed the one ``step`` closes on."""
        then, now = F.element_at("c", i), F.element_at("c", (i + step).cast("int"))
        return F.abs(now["log"] - then["log"] - damping * step * then["drift"])

    misses = F.sort_array(F.transform(F.sequence(F.greatest(F.lit(1), n - step - past + 1), n - step), miss))
    made = made.withColumn("misses", misses)
    place = F.least(F.size("misses"), F.ceil((F.size("misses") + 1) * F.lit(coverage)).cast("int"))
    latest = F.element_at("c", -1)
    made = made.select("origin", "code", step.cast("int").alias("step"), nth_weekday_after(F.col("origin"), step).alias("day"),
                       (latest["close"] * F.exp(damping * step * latest["drift"])).alias("predicted_close"), F.element_at("misses", place).alias("width"))
    return made.select("origin", "code", "step", "day", "predicted_close", (F.col("predicted_close") * F.exp(-F.col("width"))).alias("low"),
                       (F.col("predicted_close") * F.exp("width")).alias("high"))
