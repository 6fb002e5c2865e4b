"""Jobs over the trade feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.functions.timecols import day_start_instant, years_before
from kabuline.operators import listings as L
from kabuline.operators import responses as R
from kabuline.operators import ticks as K
from kabuline.plans.defaults import AS_OF, MONTH, RUN_ID
from kabuline.plans.response_jobs import COMPLETED_RUN_BARS_SQL
from kabuline.settings import EXCHANGE_TZ, LOOKBACK_YEARS
from kabuline.sources import stocks_table
from kabuline.sources.tables import listing_rows, price_responses, trade_ticks
from kabuline.workspace import fresh_location, shared_dir, unique_name


def checked_ticks(spark: SparkSession, tables_dir: str, days: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Deduplicated trades with their quarantine reason (null when valid).

    ``days`` keeps the trades of these local days and those between.  All
    deliveries of a trade carry its time, so the others needn't be read."""
    ticks = trade_ticks(spark, tables_dir)
    if days is not None:
        first, after = (day_start_instant(F.lit(day), EXCHANGE_TZ, more) for day, more in zip(days, (0, 1)))
        ticks = ticks.filter((F.col("traded_at") >= first) & (F.col("traded_at") < after))
    deduped = K.dedupe_ticks(ticks)
    listed = L.listed_codes(listing_rows(spark, tables_dir))
    return K.with_quarantine_reason(deduped, listed)


def valid_trades(spark: SparkSession, tables_dir: str, valid_table: str | None = None) -> DataFrame:
    """Deduplicated trades that break no validation rule.

    With ``valid_table`` (the valid-trades table written by
    :func:`ticks_quarantine`) the trades are read from it instead of being
    deduplicated and validated again from the raw feed, which at scale is
    the costly part of every trade rollup."""
    if valid_table is not None:
        return stocks_table.read_table(spark, valid_table).select(*K.TICK_COLUMNS)
    return K.valid_ticks(checked_ticks(spark, tables_dir))


def ticks_dedupe(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the trades table with each trade once and return it."""
    deduped = K.dedupe_ticks(trade_ticks(spark, tables_dir))
    root = out_root or fresh_location(spark, "ticks")
    return stocks_table.save_table(deduped, unique_name("trades"), root)


def write_trade_tables(spark: SparkSession, tables_dir: str, root: str, valid_name: str | None = None,
                       quarantine_name: str | None = None) -> tuple[str, str]:
    """Deduplicate and validate the feed once, writing the valid trades and
    the quarantined trades (with their reason) as two tables under ``root``.
    Returns their names; pass the first as ``valid_table`` to the rollups."""
    valid_name = valid_name or unique_name("trades_valid")
    quarantine_name = quarantine_name or unique_name("trades_quarantine")
    checked = checked_ticks(spark, tables_dir).withColumn("valid", F.col("reason").isNull())
    stocks_table.save_split(checked, "valid", {
        "true": (valid_name, K.TICK_COLUMNS), "false": (quarantine_name, ["trade_id", "code", "price", "qty", "reason"])}, root)
    return valid_name, quarantine_name


def ticks_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the valid and the quarantined trades from one pass over the
    feed, and return the quarantined ones."""
    root = out_root or fresh_location(spark, "ticks-checked")
    _, quarantine = write_trade_tables(spark, tables_dir, root)
    return stocks_table.read_table(spark, quarantine)


def daily_bars(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ,
        valid_table: str | None = None) -> DataFrame:
    """Daily bars per code and local trading date from the valid trades."""
    return K.daily_bars(valid_trades(spark, tables_dir, valid_table), tz)


def eligible_tick_bars(spark: SparkSession, tables_dir: str, month: str = MONTH,
                       as_of: str | _dt.date = AS_OF, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Trailing daily bars from trades for the codes eligible in one list.

    The code and date conditions are on the bar's grouping keys, so they are
    applied to the trades before the rollup; the dates also limit what is read."""
    end = R.as_date(as_of)
    start = spark.range(1).select(years_before(F.lit(end), years)).first()[0]
    valid = K.valid_ticks(checked_ticks(spark, tables_dir, (start, end)))
    codes = L.distinct_eligible_codes(listing_rows(spark, tables_dir), month)
    eligible = valid.join(codes, "code", "left_semi")
    return K.daily_bars(eligible, EXCHANGE_TZ)


def intraday_bars(spark: SparkSession, tables_dir: str, width_minutes: int = 5,
        valid_table: str | None = None) -> DataFrame:
    """Fixed-width intraday bars per code from the valid trades."""
    return K.intraday_bars(valid_trades(spark, tables_dir, valid_table), width_minutes)


def intraday_gaps(spark: SparkSession, tables_dir: str, width_minutes: int = 5,
        valid_table: str | None = None) -> DataFrame:
    """Session windows without a trade, per code and market day."""
    return K.intraday_gaps(valid_trades(spark, tables_dir, valid_table), width_minutes)


def turnover_share(spark: SparkSession, tables_dir: str, valid_table: str | None = None) -> DataFrame:
    """Each code's share of the day's traded value."""
    return K.turnover_share(valid_trades(spark, tables_dir, valid_table))


def daily_vwap(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ,
        valid_table: str | None = None) -> DataFrame:
    """Volume-weighted price, quantity and value per code and day."""
    return K.daily_vwap(valid_trades(spark, tables_dir, valid_table), tz)


def late_tick_report(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Trades whose first delivery came after the allowed lateness."""
    return K.late_ticks(K.dedupe_ticks(trade_ticks(spark, tables_dir)), tz)


def tick_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of the valid trades.

    The draw depends only on the trade id, so every delivery of a trade gets
    the same draw and sampling the raw feed first gives the same trades as
    sampling after the dedupe; only the sampled fraction is then shuffled."""
    sampled = K.sample_ticks(trade_ticks(spark, tables_dir), fraction, seed)
    listed = L.listed_codes(listing_rows(spark, tables_dir))
    return K.valid_ticks(K.with_quarantine_reason(K.dedupe_ticks(sampled), listed))


def approx_active_codes(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Estimated distinct codes traded per local day."""
    return K.approx_active_codes(trade_ticks(spark, tables_dir), tz)


def approx_price_quantiles(spark: SparkSession, tables_dir: str,
        valid_table: str | None = None) -> DataFrame:
    """Approximate price percentiles per code over the valid trades."""
    return K.approx_price_quantiles(valid_trades(spark, tables_dir, valid_table))


def write_price_sketches(spark: SparkSession, tables_dir: str, root: str | None = None, valid_table: str | None = None) -> str:
    """Store a sketch of the prices per code and day; returns the table's name."""
    name = unique_name("price_sketches")
    stocks_table.save_table(K.price_sketches(valid_trades(spark, tables_dir, valid_table)), name, root or fresh_location(spark, "price-sketches"))
    return name


def price_quantiles_between(spark: SparkSession, sketch_table: str, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Approximate price percentiles per code over the days from ``first`` to
    ``last``, from the stored sketches alone."""
    days = F.col("day").between(F.lit(R.as_date(first)), F.lit(R.as_date(last)))
    return K.sketched_quantiles(stocks_table.read_table(spark, sketch_table).filter(days), "code")


def monthly_price_quantiles(spark: SparkSession, tables_dir: str, sketch_table: str | None = None) -> DataFrame:
    """Approximate price percentiles per code and month, merged from the stored
    sketches of its days, which are written first if none are named."""
    stored = stocks_table.read_table(spark, sketch_table or write_price_sketches(spark, tables_dir))
    return K.sketched_quantiles(stored.withColumn("month", F.date_format("day", "yyyy-MM")), "code", "month")


def approx_top_traded(spark: SparkSession, tables_dir: str, k: int = 20,
        valid_table: str | None = None) -> DataFrame:
    """The codes with the largest traded value."""
    return K.top_traded(valid_trades(spark, tables_dir, valid_table), k)


def latest_sectors(rows: DataFrame) -> DataFrame:
    """Per code, the 33-sector of its row in the latest month listing it
    (ties: smallest book, row_no); ``-`` counts as no sector."""
    by_month = L.listing_by_month(rows)
    pick = F.max_by(F.col("sector33"), F.col("month"))
    return by_month.groupBy("code").agg(pick.alias("sector")).select(
        "code", F.when(F.col("sector") != "-", F.col("sector")).alias("sector")
    )


def sector_turnover(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ,
        valid_table: str | None = None) -> DataFrame:
    """Traded value, trades and codes per local day and sector."""
    sectors = latest_sectors(listing_rows(spark, tables_dir))
    return K.sector_turnover(valid_trades(spark, tables_dir, valid_table), sectors, tz)


def bar_reconciliation(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """Provider daily bars of one run against bars rolled up from trades.

    The trade bars (one row per code and day, far smaller than the feed) are
    checkpointed once to the shared folder: the span of days is read from
    them and they are joined without rolling the feed up twice."""
    shared_dir(spark)
    ticks = daily_bars(spark, tables_dir).checkpoint()
    lo, hi = ticks.agg(F.min("day"), F.max("day")).first()
    provider = R.run_bars_latest_fetch(price_responses(spark, tables_dir), run_id)
    provider = provider.filter((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(hi)))
    return K.compare_bars(provider, ticks, ["code", "day"])


# DuckDB statements of what the trade-feed jobs return, over views named
# after the landed tables, with the default parameters (Tokyo time).

_VALID_SQL = """
WITH dd AS (
  SELECT trade_id, arg_min_null(code, received_at) AS code, arg_min_null(traded_at, received_at) AS traded_at,
         arg_min_null(seq, received_at) AS seq, arg_min_null(price, received_at) AS price, arg_min_null(qty, received_at) AS qty,
         min(received_at) AS received_at
  FROM trade_ticks GROUP BY trade_id),
listed AS (SELECT DISTINCT cells[2] AS code FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
chk AS (
  SELECT dd.*,
    CASE WHEN dd.code IS NULL THEN 'null_code'
         WHEN dd.code NOT IN (SELECT code FROM listed) THEN 'unknown_code'
         WHEN price IS NULL THEN 'null_price' WHEN price <= 0 THEN 'nonpositive_price'
         WHEN qty IS NULL THEN 'null_qty' WHEN qty <= 0 THEN 'nonpositive_qty' END AS reason
  FROM dd),
v AS (SELECT *, CAST(timezone('Asia/Tokyo', traded_at) AS DATE) AS day FROM chk WHERE reason IS NULL)
"""

TICKS_DEDUPE_SQL = """
SELECT trade_id, arg_min_null(code, received_at) AS code, arg_min_null(traded_at, received_at) AS traded_at,
       arg_min_null(seq, received_at) AS seq, arg_min_null(price, received_at) AS price, arg_min_null(qty, received_at) AS qty,
       min(received_at) AS received_at
FROM trade_ticks GROUP BY trade_id
"""

TICKS_QUARANTINE_SQL = _VALID_SQL + "SELECT trade_id, code, price, qty, reason FROM chk WHERE reason IS NOT NULL"

DAILY_BARS_SQL = _VALID_SQL + """
SELECT code, day, arg_min(price, (traded_at, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, seq, trade_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM v GROUP BY code, day
"""

ELIGIBLE_TICK_BARS_SQL = DAILY_BARS_SQL.replace("FROM v GROUP BY code, day", """FROM v
WHERE day BETWEEN DATE '2025-12-30' - INTERVAL 3 YEAR AND DATE '2025-12-30'
  AND code IN (SELECT cells[2] FROM listing_rows
               WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_')
                 AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false))
GROUP BY code, day""")

INTRADAY_BARS_SQL = _VALID_SQL + """
SELECT code, to_timestamp(floor(epoch_us(traded_at) / 300000000) * 300) AS bar_start,
       arg_min(price, (traded_at, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, seq, trade_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM v GROUP BY ALL
"""

DAILY_VWAP_SQL = _VALID_SQL + """
SELECT code, day, sum(price * qty) / sum(qty) AS vwap, sum(qty) AS qty, sum(price * qty) AS value
FROM v GROUP BY code, day
"""

LATE_TICK_REPORT_SQL = """
WITH dd AS (
  SELECT trade_id, arg_min_null(code, received_at) AS code, arg_min_null(traded_at, received_at) AS traded_at,
         min(received_at) AS received_at
  FROM trade_ticks GROUP BY trade_id),
t AS (SELECT *, CAST(timezone('Asia/Tokyo', traded_at) AS DATE) AS day FROM dd)
SELECT trade_id, code, day, traded_at, received_at,
       (epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS delay_seconds
FROM t WHERE received_at >= timezone('Asia/Tokyo', CAST(day + 2 AS TIMESTAMP))
"""

APPROX_ACTIVE_CODES_SQL = """
SELECT CAST(timezone('Asia/Tokyo', traded_at) AS DATE) AS day, count(DISTINCT code) AS codes
FROM trade_ticks WHERE code IS NOT NULL GROUP BY 1
"""

APPROX_TOP_TRADED_SQL = _VALID_SQL + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, code) AS INT) AS rank, code, value FROM (
  SELECT code, sum(price * qty) AS value FROM v GROUP BY code) ORDER BY value DESC, code LIMIT 20
"""

SECTOR_TURNOVER_SQL = _VALID_SQL + """,
e AS (
  SELECT cells[2] AS code, regexp_extract(book, '^listed_(\\d{4}-\\d{2})_', 1) AS month, cells[6] AS sector, book, row_no
  FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
s AS (
  SELECT code, CASE WHEN sector = '-' THEN NULL ELSE sector END AS sector FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY month DESC, book, row_no) AS rn FROM e) WHERE rn = 1)
SELECT v.day, s.sector, sum(price * qty) AS value, count(*) AS trades, count(DISTINCT v.code) AS codes
FROM v LEFT JOIN s ON s.code = v.code GROUP BY v.day, s.sector
"""

BAR_RECONCILIATION_SQL = COMPLETED_RUN_BARS_SQL + """,
dd AS (
  SELECT trade_id, arg_min_null(code, received_at) AS code, arg_min_null(traded_at, received_at) AS traded_at,
         arg_min_null(seq, received_at) AS seq, arg_min_null(price, received_at) AS price,
         arg_min_null(qty, received_at) AS qty
  FROM trade_ticks GROUP BY trade_id),
listed AS (SELECT DISTINCT cells[2] AS code FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
v AS (
  SELECT *, CAST(timezone('Asia/Tokyo', traded_at) AS DATE) AS day FROM dd
  WHERE code IN (SELECT code FROM listed) AND price > 0 AND qty > 0),
tb AS (
  SELECT code, day, arg_min(price, (traded_at, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (traded_at, seq, trade_id)) AS close, sum(qty) AS volume
  FROM v GROUP BY code, day),
pb AS (
  SELECT code, day, open, high, low, close, volume FROM rb
  WHERE run_id = 2025123001 AND day BETWEEN (SELECT min(day) FROM tb) AND (SELECT max(day) FROM tb))
SELECT coalesce(pb.code, tb.code) AS code, coalesce(pb.day, tb.day) AS day,
       CASE WHEN tb.code IS NULL THEN 'only_provider' WHEN pb.code IS NULL THEN 'only_ticks'
            WHEN pb.open IS NOT DISTINCT FROM tb.open AND pb.high IS NOT DISTINCT FROM tb.high
                 AND pb.low IS NOT DISTINCT FROM tb.low AND pb.close IS NOT DISTINCT FROM tb.close
                 AND pb.volume IS NOT DISTINCT FROM tb.volume THEN 'match' ELSE 'mismatch' END AS status,
       pb.close AS provider_close, tb.close AS tick_close, pb.volume AS provider_volume, tb.volume AS tick_volume
FROM pb FULL OUTER JOIN tb ON pb.code = tb.code AND pb.day = tb.day
"""
