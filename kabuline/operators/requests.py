"""What the next provider run has to ask for."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuline.functions.text import strip_suffix
from kabuline.functions.timecols import local_date, years_before
from kabuline.operators.responses import with_usability
from kabuline.operators.store import with_day
from kabuline.settings import EXCHANGE_TZ, LOOKBACK_YEARS, SYMBOL_SUFFIX


def lacking_days(codes: DataFrame, responses: DataFrame, stored: DataFrame, as_of: _dt.date, years: int = LOOKBACK_YEARS,
                 tz: str = EXCHANGE_TZ, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """The stretches of the ``years`` up to ``as_of`` that neither a usable
    response nor the stored table covers, for each of the distinct ``codes``.

    A response covers the years it asked for up to the day before its request,
    the stored table a code's first day up to the day before its last: the last
    bar may be unfinished.  Only these spans are compared, never single days."""
    end = F.lit(as_of)
    start = years_before(end, years)
    fetched = with_usability(responses).filter(F.col("usable") & F.endswith("symbol", F.lit(suffix)))
    asked = local_date("requested_at", tz)
    spans = fetched.select(strip_suffix("symbol", suffix).alias("code"), F.add_months(asked, -12 * F.col("period_years")).alias("first"),
                           F.date_sub(asked, 1).alias("last")).distinct()
    held = with_day(stored).groupBy("code").agg(F.min("day").alias("first"), F.date_sub(F.max("day"), 1).alias("last"))
    inside = spans.union(held).join(codes, "code", "left_semi").filter((F.col("first") <= F.col("last")) & (F.col("last") >= start) & (F.col("first") <= end))
    # Between the day before the needed ones and the day after them, each span
    # leaves a gap if it begins later than all earlier ones reach.
    edges = [codes.select("code", day.alias("first"), day.alias("last")) for day in (F.date_sub(start, 1), F.date_add(end, 1))]
    earlier = Window.partitionBy("code").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.max("last").over(earlier), F.date_sub(start, 1))
    gaps = edges[0].union(inside).union(edges[1]).select(
        "code", F.date_add(reach, 1).alias("from_day"), F.date_sub("first", 1).alias("to_day"), F.max("last").over(earlier).isNotNull().alias("between"))
    return gaps.filter("between AND from_day <= to_day").select("code", F.concat("code", F.lit(suffix)).alias("symbol"), "from_day", "to_day")
