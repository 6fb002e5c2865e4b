"""Jobs over the order of each code's trades (``valid_table`` as in the trade jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabuline.operators import trade_order
from kabuline.plans.tick_jobs import _VALID_SQL, valid_trades


def volume_bars(spark: SparkSession, tables_dir: str, shares: float = 10_000.0, valid_table: str | None = None) -> DataFrame:
    """Price bars of equal traded volume per code."""
    return trade_order.volume_bars(valid_trades(spark, tables_dir, valid_table), shares)


def trade_price_outliers(spark: SparkSession, tables_dir: str, lookback_minutes: int = 60, least_trades: int = 5,
                         limit: float = 0.015, valid_table: str | None = None) -> DataFrame:
    """Trades priced far off the code's median price in the hour before."""
    return trade_order.price_outliers(valid_trades(spark, tables_dir, valid_table), lookback_minutes, least_trades, limit)


def trading_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 60, least_trades: int = 5,
                   valid_table: str | None = None) -> DataFrame:
    """Stretches in which a code's trades follow each other closely."""
    return trade_order.trading_bursts(valid_trades(spark, tables_dir, valid_table), gap_seconds, least_trades)


# DuckDB statements of what the jobs return, with the default parameters.

VOLUME_BARS_SQL = _VALID_SQL + """,
line AS (
  SELECT *, sum(qty) OVER (PARTITION BY code ORDER BY traded_at, seq, trade_id ROWS UNBOUNDED PRECEDING) AS upto FROM v),
parts AS (
  SELECT *, unnest(range(CAST(floor((upto - qty) / 10000) AS BIGINT), CAST(ceil(upto / 10000) AS BIGINT))) AS bar_no FROM line),
held AS (SELECT *, least(upto, (bar_no + 1) * 10000) - greatest(upto - qty, bar_no * 10000) AS held FROM parts)
SELECT code, bar_no, min(traded_at) AS start_at, max(traded_at) AS end_at,
       arg_min(price, (traded_at, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, seq, trade_id)) AS close, sum(held) AS volume, sum(price * held) / sum(held) AS vwap
FROM held GROUP BY code, bar_no
"""

TRADE_PRICE_OUTLIERS_SQL = _VALID_SQL + """,
recent AS (
  SELECT trade_id, code, traded_at, price, count(*) OVER w AS trades, median(price) OVER w AS recent_price FROM v
  WINDOW w AS (PARTITION BY code ORDER BY traded_at
               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT trade_id, code, traded_at, price, recent_price, round(price / recent_price - 1, 6) AS deviation
FROM recent WHERE trades >= 5 AND abs(round(price / recent_price - 1, 6)) > 0.015
"""

TRADING_BURSTS_SQL = _VALID_SQL + """,
b AS (
  SELECT *, coalesce(traded_at - lag(traded_at) OVER w > INTERVAL 60 SECOND, true) AS begins FROM v
  WINDOW w AS (PARTITION BY code ORDER BY traded_at, seq, trade_id)),
r AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY code ORDER BY traded_at, seq, trade_id ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT code, min(traded_at) AS start_at, max(traded_at) AS end_at, count(*) AS trades, sum(qty) AS qty,
       arg_min(price, (traded_at, seq, trade_id)) AS open, arg_max(price, (traded_at, seq, trade_id)) AS close
FROM r GROUP BY code, run HAVING count(*) >= 5
"""
