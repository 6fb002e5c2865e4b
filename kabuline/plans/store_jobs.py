"""Jobs over the stored price table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kabuline.operators import listings as L
from kabuline.operators import store as S
from kabuline.operators.forecast import forecast_closes
from kabuline.operators.responses import as_date
from kabuline.plans.defaults import HISTORIES_FROM, HISTORIES_MONTH, HISTORIES_TO, STORE_AS_OF
from kabuline.sources import stocks_table
from kabuline.sources.tables import bar_store, listing_rows
from kabuline.workspace import fresh_location, unique_name


def store_dedupe(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the store reduced to one bar per code and local date, in one
    commit, and return it."""
    deduped = S.dedupe_store(bar_store(spark, tables_dir))
    root = out_root or fresh_location(spark, "store-dedup")
    return stocks_table.save_table(deduped, unique_name("stocks_dedup"), root)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_returns(bar_store(spark, tables_dir))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.moving_averages(bar_store(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    return S.rolling_volatility(S.daily_returns(bar_store(spark, tables_dir)), window)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.max_drawdown(bar_store(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return S.top_movers(S.daily_returns(bar_store(spark, tables_dir)), k)


def volume_spikes(spark: SparkSession, tables_dir: str, lookback: int = 20, factor: float = 3.0) -> DataFrame:
    return S.volume_spikes(bar_store(spark, tables_dir), lookback, factor)


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weekly_bars(bar_store(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_bars(bar_store(spark, tables_dir))


def high_low_52w(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.high_low_52w(bar_store(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.market_breadth(S.daily_returns(bar_store(spark, tables_dir)))


def forward_fill_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.forward_fill_closes(bar_store(spark, tables_dir))


def missing_bar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.missing_bar_days(bar_store(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.symbol_coverage(bar_store(spark, tables_dir))


def null_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.null_bar_report(bar_store(spark, tables_dir))


def ohlc_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ohlc_violations(bar_store(spark, tables_dir))


def latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_close(bar_store(spark, tables_dir))


def default_code(bars: DataFrame) -> str | None:
    """The code with the most stored rows (ties: smallest code)."""
    row = S.most_rows_code(bars).first()
    return row[0] if row else None


def symbol_history(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """Stored rows of one code in time order (default: the code with the most rows)."""
    bars = bar_store(spark, tables_dir)
    code = code if code is not None else default_code(bars)
    return S.symbol_history(bars, code)


def symbol_histories(spark: SparkSession, tables_dir: str, month: str = HISTORIES_MONTH,
                     d1: str | _dt.date = HISTORIES_FROM, d2: str | _dt.date = HISTORIES_TO) -> DataFrame:
    """Stored rows of the codes eligible in one list, within a date range."""
    codes = L.distinct_eligible_codes(listing_rows(spark, tables_dir), month)
    return S.symbol_histories(bar_store(spark, tables_dir), codes, d1, d2)


def forward_horizon(spark: SparkSession, tables_dir: str, as_of: str | _dt.date = STORE_AS_OF,
                    days: int = 5) -> DataFrame:
    return S.forward_horizon(bar_store(spark, tables_dir), as_of, days)


def chart_frame(spark: SparkSession, tables_dir: str, code: str | None = None,
                as_of: str | _dt.date = STORE_AS_OF, days: int = 5) -> DataFrame:
    """Past daily closes of one code up to ``as_of`` and empty future days."""
    bars = bar_store(spark, tables_dir)
    code = code if code is not None else default_code(bars)
    return S.chart_frame(bars, code, as_of, days)


def price_forecast(spark: SparkSession, tables_dir: str, as_of: str | _dt.date = STORE_AS_OF,
                   horizon: int = 5) -> DataFrame:
    """Close forecasts for the next weekdays after ``as_of`` per stored code."""
    return forecast_closes(bar_store(spark, tables_dir), as_date(as_of), horizon)


# DuckDB statements of what the stored-table jobs return, over a view
# ``bar_store`` of the stored rows, with the default parameters.

_DEDUP_SQL = """
WITH d AS (
  SELECT code, datetime, open, high, low, close, volume, CAST(datetime AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY code, CAST(datetime AS DATE)
                                 ORDER BY datetime DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM bar_store) WHERE rn = 1)
"""

STORE_DEDUPE_SQL = _DEDUP_SQL + "SELECT code, datetime, open, high, low, close, volume FROM d"

_RETURNS_SQL = _DEDUP_SQL + """,
r AS (
  SELECT code, day, close, lag(close) OVER (PARTITION BY code ORDER BY day) AS prev_close
  FROM d WHERE close IS NOT NULL),
ret AS (SELECT *, close / prev_close - 1 AS ret, ln(close / prev_close) AS log_ret FROM r)
"""

DAILY_RETURNS_SQL = _RETURNS_SQL + "SELECT code, day, close, prev_close, ret, log_ret FROM ret"

MOVING_AVERAGES_SQL = _DEDUP_SQL + """,
c AS (SELECT code, day, close FROM d WHERE close IS NOT NULL)
SELECT code, day, close,
  CASE WHEN count(*) OVER (PARTITION BY code ORDER BY day ROWS 4 PRECEDING) = 5
       THEN avg(close) OVER (PARTITION BY code ORDER BY day ROWS 4 PRECEDING) END AS ma5,
  CASE WHEN count(*) OVER (PARTITION BY code ORDER BY day ROWS 24 PRECEDING) = 25
       THEN avg(close) OVER (PARTITION BY code ORDER BY day ROWS 24 PRECEDING) END AS ma25,
  CASE WHEN count(*) OVER (PARTITION BY code ORDER BY day ROWS 74 PRECEDING) = 75
       THEN avg(close) OVER (PARTITION BY code ORDER BY day ROWS 74 PRECEDING) END AS ma75
FROM c
"""

ROLLING_VOLATILITY_SQL = _RETURNS_SQL + """
SELECT code, day,
  CASE WHEN count(*) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol20
FROM ret WHERE ret IS NOT NULL WINDOW w AS (PARTITION BY code ORDER BY day ROWS 19 PRECEDING)
"""

TOP_MOVERS_SQL = _RETURNS_SQL + """
SELECT day, side, CAST(rank AS INT) AS rank, code, ret FROM (
  SELECT day, 'up' AS side, row_number() OVER (PARTITION BY day ORDER BY ret DESC, code) AS rank, code, ret
  FROM ret WHERE ret IS NOT NULL
  UNION ALL
  SELECT day, 'down', row_number() OVER (PARTITION BY day ORDER BY ret ASC, code), code, ret
  FROM ret WHERE ret IS NOT NULL) WHERE rank <= 10
"""

MARKET_BREADTH_SQL = _RETURNS_SQL + """
SELECT day, count(*) FILTER (WHERE close > prev_close) AS advancers,
       count(*) FILTER (WHERE close < prev_close) AS decliners,
       count(*) FILTER (WHERE close = prev_close) AS unchanged
FROM ret WHERE prev_close IS NOT NULL GROUP BY day
"""

VOLUME_SPIKES_SQL = _DEDUP_SQL + """,
v AS (
  SELECT code, day, volume,
    CASE WHEN count(*) OVER w = 20 THEN avg(volume) OVER w END AS avg20
  FROM d WHERE volume IS NOT NULL
  WINDOW w AS (PARTITION BY code ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT code, day, volume, avg20, volume / avg20 AS ratio FROM v WHERE avg20 > 0 AND volume > 3 * avg20
"""

_RESAMPLE_SQL = _DEDUP_SQL + """
SELECT code, {period} AS {name},
  arg_min(open, day) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, day) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume, count(*) AS days
FROM d GROUP BY code, {period}
"""

WEEKLY_BARS_SQL = _RESAMPLE_SQL.format(period="CAST(date_trunc('week', day) AS DATE)", name="week_start")
MONTHLY_BARS_SQL = _RESAMPLE_SQL.format(period="CAST(date_trunc('month', day) AS DATE)", name="month_start")

HIGH_LOW_52W_SQL = _DEDUP_SQL + """,
w AS (
  SELECT code, day, high, low,
         max(high) OVER f AS high52, min(low) OVER f AS low52, count(*) OVER f AS n
  FROM d WINDOW f AS (PARTITION BY code ORDER BY day RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND CURRENT ROW))
SELECT code, day, high52, low52,
       coalesce(high IS NOT NULL AND high = high52 AND n > 1, false) AS new_high,
       coalesce(low IS NOT NULL AND low = low52 AND n > 1, false) AS new_low
FROM w
"""

MAX_DRAWDOWN_SQL = _DEDUP_SQL + """,
c AS (SELECT code, day, close FROM d WHERE close IS NOT NULL AND close > 0),
p AS (SELECT *, max(close) OVER (PARTITION BY code ORDER BY day) AS peak FROM c),
dd AS (SELECT *, 1 - close / peak AS dd FROM p),
worst AS (SELECT code, max(dd) AS max_drawdown FROM dd GROUP BY code),
tr AS (SELECT dd.code, min(dd.day) AS trough_day, any_value(worst.max_drawdown) AS max_drawdown
       FROM dd JOIN worst ON dd.code = worst.code AND dd.dd = worst.max_drawdown GROUP BY dd.code),
pk AS (SELECT tr.code, tr.trough_day, tr.max_drawdown, dd.peak FROM tr JOIN dd ON dd.code = tr.code AND dd.day = tr.trough_day)
SELECT pk.code, pk.max_drawdown, min(c.day) AS peak_day, pk.trough_day
FROM pk JOIN c ON c.code = pk.code AND c.day <= pk.trough_day AND c.close = pk.peak
GROUP BY pk.code, pk.max_drawdown, pk.trough_day
"""

_CALENDAR_SQL = """
WITH days AS (SELECT DISTINCT CAST(datetime AS DATE) AS day FROM bar_store),
spans AS (SELECT code, min(CAST(datetime AS DATE)) AS first, max(CAST(datetime AS DATE)) AS last FROM bar_store GROUP BY code),
grid AS (SELECT code, day FROM spans JOIN days ON days.day BETWEEN spans.first AND spans.last)
"""

MISSING_BAR_DAYS_SQL = _CALENDAR_SQL + """
SELECT code, day FROM grid
EXCEPT SELECT code, CAST(datetime AS DATE) FROM bar_store
"""

FORWARD_FILL_CLOSES_SQL = _CALENDAR_SQL + """,
d AS (
  SELECT code, day, close FROM (
    SELECT code, CAST(datetime AS DATE) AS day, close, row_number() OVER (PARTITION BY code, CAST(datetime AS DATE)
       ORDER BY datetime DESC, volume DESC NULLS LAST, close DESC NULLS LAST) AS rn FROM bar_store) WHERE rn = 1),
g AS (
  SELECT grid.code, grid.day, d.close AS own,
         last_value(d.close IGNORE NULLS) OVER (PARTITION BY grid.code ORDER BY grid.day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM grid LEFT JOIN d ON d.code = grid.code AND d.day = grid.day)
SELECT code, day, close, own IS NULL AND close IS NOT NULL AS filled FROM g
"""

SYMBOL_COVERAGE_SQL = """
SELECT code, min(CAST(datetime AS DATE)) AS first_day, max(CAST(datetime AS DATE)) AS last_day, count(*) AS rows,
       count(DISTINCT CAST(datetime AS DATE)) AS days,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_store b2 WHERE b2.code = b.code)) AS repeated_rows,
       count(DISTINCT CAST(datetime AS DATE)) FILTER (WHERE close IS NULL) AS null_close_days
FROM bar_store b GROUP BY code
"""

NULL_BAR_REPORT_SQL = """
SELECT code, datetime, volume,
       concat_ws(',', CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
                 CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
                 CASE WHEN volume IS NULL THEN 'volume' END) AS null_fields
FROM (SELECT DISTINCT * FROM bar_store)
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
"""

OHLC_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bar_store)
SELECT code, datetime, 'high_below_low' AS rule, open, high, low, close, volume FROM d WHERE high < low
UNION ALL SELECT code, datetime, 'open_outside', open, high, low, close, volume FROM d WHERE open < low OR open > high
UNION ALL SELECT code, datetime, 'close_outside', open, high, low, close, volume FROM d WHERE close < low OR close > high
UNION ALL SELECT code, datetime, 'negative_volume', open, high, low, close, volume FROM d WHERE volume < 0
UNION ALL SELECT code, datetime, 'nonpositive_price', open, high, low, close, volume FROM d
  WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
"""

LATEST_CLOSE_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY datetime DESC, volume DESC NULLS LAST, close DESC NULLS LAST) AS rn
  FROM bar_store),
v AS (
  SELECT code, close AS last_valid_close, CAST(datetime AS DATE) AS last_valid_day,
         row_number() OVER (PARTITION BY code ORDER BY datetime DESC, volume DESC NULLS LAST, close DESC) AS rn
  FROM bar_store WHERE close IS NOT NULL)
SELECT o.code, o.datetime, o.close, o.volume, v.last_valid_close, v.last_valid_day
FROM o LEFT JOIN v ON v.code = o.code AND v.rn = 1 WHERE o.rn = 1
"""

SYMBOL_HISTORY_SQL = """
SELECT * FROM bar_store
WHERE code = (SELECT code FROM bar_store GROUP BY code ORDER BY count(*) DESC, code LIMIT 1)
ORDER BY datetime
"""

SYMBOL_HISTORIES_SQL = """
SELECT * FROM bar_store
WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2025-04-01'
  AND code IN (SELECT cells[2] FROM listing_rows
               WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-07_')
                 AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false))
"""

FORWARD_HORIZON_SQL = """
SELECT code, CAST(n AS INT) AS step, CAST(DATE '2025-04-01' + CAST(n AS INT) AS DATE) AS day
FROM (SELECT DISTINCT code FROM bar_store), range(1, 6) AS g(n)
"""

CHART_FRAME_SQL = _DEDUP_SQL + """
SELECT day, 'past' AS kind, close FROM d
WHERE code = (SELECT code FROM bar_store GROUP BY code ORDER BY count(*) DESC, code LIMIT 1)
  AND day <= DATE '2025-04-01'
UNION ALL
SELECT CAST(DATE '2025-04-01' + CAST(n AS INT) AS DATE), 'future', CAST(NULL AS DOUBLE) FROM range(1, 6) AS g(n)
"""
