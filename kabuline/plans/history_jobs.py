"""Jobs over everything known of a stock, and the test of its forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabuline.operators import forecast, history, similar, store
from kabuline.plans import listing_jobs, response_jobs, store_jobs, tick_jobs
from kabuline.sources.tables import bar_store, listing_rows, price_responses


def complete_price_history(spark: SparkSession, tables_dir: str, valid_table: str | None = None) -> DataFrame:
    """One completed bar per code and day from provider runs, else from the
    stored table, else from trades (``valid_table`` as in the trade jobs)."""
    trades = tick_jobs.daily_bars(spark, tables_dir, valid_table=valid_table)
    return history.complete_price_history(price_responses(spark, tables_dir), bar_store(spark, tables_dir), trades)


def stock_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price, trend, risk and listing of every stored stock."""
    return history.stock_screen(bar_store(spark, tables_dir), listing_rows(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 5) -> DataFrame:
    """Errors of the close forecast at the end of every stored month."""
    return forecast.backtest(bar_store(spark, tables_dir), horizon)


def forecast_ranges(spark: SparkSession, tables_dir: str, horizon: int = 5, coverage: float = 0.9) -> DataFrame:
    """Month-end forecasts with the range that should hold the later close."""
    return forecast.forecast_ranges(bar_store(spark, tables_dir), horizon, coverage=coverage)


def segment_index(spark: SparkSession, tables_dir: str, valid_table: str | None = None) -> DataFrame:
    """Daily equal-weight index of each market segment."""
    return history.segment_index(complete_price_history(spark, tables_dir, valid_table), listing_rows(spark, tables_dir))


def similar_stocks(spark: SparkSession, tables_dir: str, k: int = 10, least_days: int = 250) -> DataFrame:
    """For each stored stock, those whose daily returns moved most alike."""
    return similar.similar_stocks(store.daily_returns(bar_store(spark, tables_dir)), k, least_days)


# DuckDB statements of what the jobs return, with the default parameters.

COMPLETE_PRICE_HISTORY_SQL = f"""
WITH provider AS (
  {response_jobs.PROVIDER_DAYS_SQL}),
stored AS (
  SELECT code, CAST(datetime AS DATE) AS day, open, high, low, close, volume FROM bar_store
  WHERE CAST(datetime AS TIME) = TIME '09:00:00'
  QUALIFY row_number() OVER (PARTITION BY code, CAST(datetime AS DATE)
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1),
trades AS (SELECT code, day, open, high, low, close, volume FROM ({tick_jobs.DAILY_BARS_SQL})),
bars AS (
  SELECT *, 'provider' AS source, 1 AS place FROM provider
  UNION ALL SELECT *, 'stored', 2 FROM stored
  UNION ALL SELECT *, 'trades', 3 FROM trades)
SELECT code, day, open, high, low, close, volume, source FROM bars
QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY close IS NULL, place) = 1
"""

STOCK_SCREEN_SQL = f"""
WITH ma AS ({store_jobs.MOVING_AVERAGES_SQL}),
last AS (SELECT * FROM ma QUALIFY row_number() OVER (PARTITION BY code ORDER BY day DESC) = 1),
r AS ({store_jobs.DAILY_RETURNS_SQL}), v AS ({store_jobs.ROLLING_VOLATILITY_SQL}),
h AS ({store_jobs.HIGH_LOW_52W_SQL}), dd AS ({store_jobs.MAX_DRAWDOWN_SQL}),
l AS (SELECT * FROM ({listing_jobs.LISTING_HISTORY_SQL}) WHERE current)
SELECT last.code, l.name, l.market, l.sector33,
  CASE WHEN l.code IS NOT NULL
       THEN NOT coalesce(contains(l.market, 'ETF・ETN') OR contains(l.market, 'PRO Market'), false) END AS eligible,
  last.day, last.close, r.ret, last.ma25, last.ma75, v.vol20, h.high52, h.low52, dd.max_drawdown
FROM last LEFT JOIN r ON r.code = last.code AND r.day = last.day LEFT JOIN v ON v.code = last.code AND v.day = last.day
LEFT JOIN h ON h.code = last.code AND h.day = last.day LEFT JOIN dd ON dd.code = last.code LEFT JOIN l ON l.code = last.code
"""

FORECAST_BACKTEST_SQL = f"""
WITH c AS (
  SELECT code, CAST(datetime AS DATE) AS day, close FROM ({store_jobs.STORE_DEDUPE_SQL}) WHERE close > 0),
origins AS (SELECT max(day) AS origin FROM c GROUP BY date_trunc('month', day)),
seen AS (
  SELECT origin, code, close, count(*) OVER (PARTITION BY origin, code) AS n,
         row_number() OVER (PARTITION BY origin, code ORDER BY day DESC) AS back
  FROM c JOIN origins ON c.day <= origin),
made AS (
  SELECT origin, code, any_value(n) AS n, max(close) FILTER (WHERE back = 1) AS last, max(close) FILTER (WHERE back = 60) AS first
  FROM seen WHERE n >= 60 GROUP BY origin, code),
steps AS (
  SELECT origin, CAST(origin + CAST(d AS INT) AS DATE) AS day, row_number() OVER (PARTITION BY origin ORDER BY d) AS step
  FROM origins, range(1, 13) AS t(d) WHERE isodow(origin + CAST(d AS INT)) < 6)
SELECT made.origin, CAST(step AS INT) AS step, count(*) AS forecasts,
       avg(abs(last * exp(0.25 * step * ln(last / first) / 59) - close) / close) AS mape, avg(abs(last - close) / close) AS naive_mape
FROM made JOIN steps ON steps.origin = made.origin AND step <= 5 JOIN c ON c.code = made.code AND c.day = steps.day
GROUP BY made.origin, step
"""

SIMILAR_STOCKS_SQL = f"""
WITH r AS (SELECT code, day, ret FROM ({store_jobs.DAILY_RETURNS_SQL}) WHERE isfinite(ret)),
p AS (
  SELECT a.code, b.code AS peer, round(corr(a.ret, b.ret), 6) AS corr, count(*) AS days
  FROM r a JOIN r b ON a.day = b.day AND a.code <> b.code GROUP BY ALL
  HAVING count(*) >= 250 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY corr DESC, peer) AS INT) AS rank, peer, corr, days
FROM p QUALIFY rank <= 10
"""

SEGMENT_INDEX_SQL = f"""
WITH h AS (SELECT code, day, close FROM ({COMPLETE_PRICE_HISTORY_SQL}) WHERE close > 0 AND isfinite(close)),
r AS (SELECT code, day, close / lag(close) OVER (PARTITION BY code ORDER BY day) - 1 AS ret FROM h QUALIFY ret IS NOT NULL),
l AS (
  SELECT cells[2] AS code, strptime(cells[1], '%Y%m%d')::DATE AS list_date, cells[4] AS market, book, row_no
  FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
m AS (
  SELECT r.*, market FROM r JOIN l ON l.code = r.code AND list_date <= day
  QUALIFY row_number() OVER (PARTITION BY r.code, day ORDER BY list_date DESC, book, row_no) = 1),
d AS (SELECT market, day, count(*) AS codes, avg(ret) AS day_return FROM m GROUP BY market, day)
SELECT market, day, codes, day_return, 100 * product(1 + day_return) OVER (PARTITION BY market ORDER BY day) AS index_value FROM d
"""
