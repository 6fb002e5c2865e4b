"""Jobs over landed provider responses."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabuline.functions.text import strip_suffix, with_suffix
from kabuline.operators import listings as L
from kabuline.operators import responses as R
from kabuline.operators.requests import lacking_days
from kabuline.plans import ingest as I
from kabuline.plans.defaults import AS_OF, LOOKBACK_AS_OF, MONTH, RUN_ID
from kabuline.settings import EXCHANGE_TZ, EXCLUSION_WORDS, LOOKBACK_YEARS, SYMBOL_SUFFIX
from kabuline.sources import stocks_table
from kabuline.sources.tables import bar_store, listing_rows, price_responses
from kabuline.workspace import fresh_location, unique_name


def response_dedupe(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the responses with each provider call once and return them."""
    deduped = R.one_landing_per_fetch(price_responses(spark, tables_dir))
    root = out_root or fresh_location(spark, "responses")
    return stocks_table.save_table(deduped, unique_name("price_responses_dedup"), root)


def response_status(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH,
                    words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Status of each eligible listing row's response in one run."""
    return R.response_status(listing_rows(spark, tables_dir), price_responses(spark, tables_dir), run_id, month, words)


def fetch_errors(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH,
                 as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Failed and malformed symbols of one run: the ingest's side output."""
    spec = I.run_spec(run_id, month, as_of)
    status = I.ingest_status(listing_rows(spark, tables_dir), price_responses(spark, tables_dir), spec)
    return I.fetch_errors(status)


def usable_histories(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH) -> DataFrame:
    """Eligible listing rows of one run whose response has a usable history,
    with the history's bar count: the rows that go on to be exploded.  Failed
    and missing symbols are left out."""
    status = R.response_status(listing_rows(spark, tables_dir), price_responses(spark, tables_dir), run_id, month)
    return status.filter(F.col("status") == "ok").select("code", "symbol", "fetch_id", "bars")


def fetch_coverage(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, month: str = MONTH,
                   words: Sequence[str] = EXCLUSION_WORDS, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Eligible codes without a landed response, and landed symbols that are
    not eligible, for one run."""
    eligible = L.distinct_eligible_codes(listing_rows(spark, tables_dir), month, words).select(
        "code", with_suffix("code", suffix).alias("symbol"), F.lit(True).alias("is_eligible")
    )
    landed = (
        price_responses(spark, tables_dir)
        .filter(F.col("run_id") == run_id)
        .select("symbol")
        .distinct()
        .withColumn("is_landed", F.lit(True))
    )
    both = eligible.join(landed, "symbol", "full_outer")
    side = F.when(F.col("is_landed").isNull(), F.lit("not_landed")).when(F.col("is_eligible").isNull(), F.lit("not_eligible"))
    code = F.coalesce(F.col("code"), strip_suffix("symbol", suffix))
    return both.select(code.alias("code"), "symbol", side.alias("side")).filter(F.col("side").isNotNull())


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider run: symbols by deciding status, retries, bars delivered
    and the request time span."""
    src = R.with_usability(price_responses(spark, tables_dir).select(
        "fetch_id", "run_id", "symbol", "requested_at", "error", "payload"
    ))
    small = src.select(
        "fetch_id", "run_id", "symbol", "requested_at",
        R.response_state(F.col("error"), F.col("payload").isNull(), F.col("problem")).alias("status"),
        F.get(F.col("lengths"), 0).alias("n"),
    )
    per_symbol = small.groupBy("run_id", "symbol").agg(
        F.max_by(F.struct("status", "n"), F.struct("requested_at", "fetch_id")).alias("d"),
        F.countDistinct("fetch_id").alias("fetches"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    st = F.col("d.status")
    return per_symbol.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("symbols"),
        *[F.count(F.when(st == s, 1)).alias(s) for s in ("ok", "error", "missing", "malformed")],
        F.count(F.when(F.col("fetches") > 1, 1)).alias("retried"),
        F.coalesce(F.sum(F.when(st == "ok", F.col("d.n"))), F.lit(0)).cast("long").alias("bars"),
        F.min("first_request").alias("first_request"),
        F.max("last_request").alias("last_request"),
    )


def orphan_responses(spark: SparkSession, tables_dir: str, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Landed fetches whose symbol is no listed code followed by the suffix."""
    listed = L.listed_codes(listing_rows(spark, tables_dir)).select(with_suffix("code", suffix).alias("symbol"))
    fetches = price_responses(spark, tables_dir).select("fetch_id", "run_id", "symbol").distinct()
    return fetches.join(listed, "symbol", "left_anti").select("fetch_id", "run_id", "symbol")


def bars_with_segment(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID,
                      words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Completed bars of one run with the listing in force on each bar's day."""
    bars = R.run_bars_latest_fetch(price_responses(spark, tables_dir), run_id).select("code", "day", "close")
    return L.attach_listing_asof(bars, listing_rows(spark, tables_dir), words).select(
        "code", "day", "close", "list_date", "market", "eligible"
    )


def next_run_requests(spark: SparkSession, tables_dir: str, month: str = MONTH, as_of: str | _dt.date = AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """The days that the codes eligible in one list still lack."""
    codes = L.distinct_eligible_codes(listing_rows(spark, tables_dir), month)
    return lacking_days(codes, price_responses(spark, tables_dir), bar_store(spark, tables_dir), R.as_date(as_of), years)


def payload_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the responses whose payload cannot yield bars, with the reason."""
    bad = R.payload_quarantine(price_responses(spark, tables_dir))
    root = out_root or fresh_location(spark, "payload-quarantine")
    return stocks_table.save_table(bad, unique_name("payload_quarantine"), root)


def payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per array position of every usable fetch."""
    return R.payload_bars(price_responses(spark, tables_dir))


def bar_local_time(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Landed bar timestamps as local wall-clock time and date."""
    bars = R.with_local_time(R.payload_bars(price_responses(spark, tables_dir)), tz)
    return bars.select("fetch_id", "pos", "ts_ms", "datetime", "day")


def lookback_window(spark: SparkSession, tables_dir: str, as_of: str | _dt.date = LOOKBACK_AS_OF,
                    years: int = LOOKBACK_YEARS, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Landed bars whose local date lies in the trailing years up to ``as_of``."""
    bars = R.with_local_time(R.payload_bars(price_responses(spark, tables_dir)), tz)
    return R.lookback(bars, as_of, years).select("fetch_id", "run_id", "symbol", "pos", "day", "close")


def conform_bars(spark: SparkSession, tables_dir: str, tz: str = EXCHANGE_TZ,
                 suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Every usable landed bar in the seven stored columns."""
    bars = R.with_local_time(R.payload_bars(price_responses(spark, tables_dir)), tz)
    return R.conform(bars, suffix)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed bars whose values changed between successive runs, one row
    per changed field."""
    bars = R.run_bars_latest_fetch(price_responses(spark, tables_dir), None)
    w = Window.partitionBy("code", "day").orderBy("run_id")
    fields = ["open", "high", "low", "close", "volume"]
    prev = bars.select(
        "code", "day", "run_id",
        F.lag("run_id").over(w).alias("prev_run_id"),
        *[F.col(f).alias(f"new_{f}") for f in fields],
        *[F.lag(f).over(w).alias(f"old_{f}") for f in fields],
    ).filter(F.col("prev_run_id").isNotNull())
    changes = F.array(*[
        F.when(
            ~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}")),
            F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"), F.col(f"new_{f}").alias("new_value")),
        )
        for f in fields
    ])
    return prev.select(
        "code", "day", "run_id", "prev_run_id", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")
    ).select("code", "day", "run_id", "prev_run_id", "c.field", "c.old_value", "c.new_value")


# DuckDB statements of what the response jobs return, over views named after
# the landed tables, with the default parameters (run 2025123001, month
# 2025-12, Tokyo time).

_CLASSIFIED_SQL = """
WITH r AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, run_id, symbol, requested_at, error, payload
  FROM price_responses),
c AS (
  SELECT *, [len(payload['timestamp']), len(payload['open']), len(payload['high']), len(payload['low']),
             len(payload['close']), len(payload['volume'])] AS lengths
  FROM r),
k AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN 'error'
         WHEN payload IS NULL THEN 'missing'
         WHEN lengths[1] IS NULL OR lengths[2] IS NULL OR lengths[3] IS NULL OR lengths[4] IS NULL
              OR lengths[5] IS NULL OR lengths[6] IS NULL THEN 'malformed'
         WHEN list_min(lengths) <> list_max(lengths) THEN 'malformed'
         ELSE 'ok' END AS status
  FROM c)
"""

_ELIGIBLE_SQL = """
el AS (
  SELECT book, row_no, cells[2] AS code FROM listing_rows
  WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_')
    AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) AS rn
                 FROM k WHERE run_id = 2025123001) WHERE rn = 1),
st AS (
  SELECT el.book, el.row_no, el.code, el.code || '.T' AS symbol, latest.fetch_id,
         CASE WHEN latest.fetch_id IS NULL THEN 'missing' ELSE latest.status END AS status,
         latest.error AS message, latest.lengths, latest.payload
  FROM el LEFT JOIN latest ON latest.symbol = el.code || '.T')
"""

RESPONSE_STATUS_SQL = _CLASSIFIED_SQL + "," + _ELIGIBLE_SQL + """
SELECT book, row_no, code, symbol, fetch_id, status,
       CASE status WHEN 'error' THEN message WHEN 'malformed' THEN 'malformed payload' END AS error,
       CASE WHEN status = 'ok' THEN lengths[1] END AS bars
FROM st
"""

FETCH_ERRORS_SQL = _CLASSIFIED_SQL + "," + _ELIGIBLE_SQL + """
SELECT code, symbol, status, CASE status WHEN 'error' THEN message ELSE 'malformed payload' END AS error
FROM st WHERE status IN ('error', 'malformed')
"""

FETCH_COVERAGE_SQL = """
WITH el AS (
  SELECT DISTINCT cells[2] AS code FROM listing_rows
  WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_') AND cells[2] IS NOT NULL
    AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false)),
landed AS (SELECT DISTINCT symbol FROM price_responses WHERE run_id = 2025123001)
SELECT code, code || '.T' AS symbol, 'not_landed' AS side FROM el
WHERE code || '.T' NOT IN (SELECT symbol FROM landed)
UNION ALL
SELECT CASE WHEN suffix(symbol, '.T') THEN symbol[1:len(symbol) - 2] ELSE symbol END, symbol, 'not_eligible'
FROM landed WHERE symbol NOT IN (SELECT code || '.T' FROM el)
"""

RUN_SUMMARY_SQL = _CLASSIFIED_SQL + """,
per AS (
  SELECT run_id, symbol, arg_max_null(status, (requested_at, fetch_id)) AS status,
         arg_max_null(lengths[1], (requested_at, fetch_id)) AS n, count(*) AS fetches,
         min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM k GROUP BY run_id, symbol)
SELECT run_id, count(*) AS symbols, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'malformed') AS malformed, count(*) FILTER (WHERE fetches > 1) AS retried,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS bars,
       min(first_request) AS first_request, max(last_request) AS last_request
FROM per GROUP BY run_id
"""

ORPHAN_RESPONSES_SQL = """
SELECT DISTINCT fetch_id, run_id, symbol FROM price_responses
WHERE symbol NOT IN (SELECT cells[2] || '.T' FROM listing_rows
                     WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL)
"""

PAYLOAD_QUARANTINE_SQL = _CLASSIFIED_SQL + """
SELECT fetch_id, run_id, symbol,
       CASE WHEN lengths[1] IS NULL OR lengths[2] IS NULL OR lengths[3] IS NULL OR lengths[4] IS NULL
                 OR lengths[5] IS NULL OR lengths[6] IS NULL THEN 'null_array' ELSE 'length_mismatch' END AS reason,
       CAST(lengths AS INT[]) AS lengths
FROM k WHERE error IS NULL AND payload IS NOT NULL AND status = 'malformed'
"""

_BARS_SQL = _CLASSIFIED_SQL + """,
b AS (
  SELECT fetch_id, run_id, symbol, requested_at, CAST(i - 1 AS INT) AS pos,
         payload['timestamp'][i] AS ts_ms, payload['open'][i] AS open, payload['high'][i] AS high,
         payload['low'][i] AS low, payload['close'][i] AS close, payload['volume'][i] AS volume
  FROM k, range(1, coalesce(lengths[1], 0) + 1) AS t(i) WHERE status = 'ok'),
lb AS (
  SELECT *, CAST(timezone('Asia/Tokyo', make_timestamp(ts_ms * 1000)::TIMESTAMPTZ) AS TIMESTAMP) AS datetime
  FROM b)
"""

PAYLOAD_BARS_SQL = _BARS_SQL + """
SELECT fetch_id, run_id, symbol, pos, ts_ms, open, high, low, close, volume FROM lb
"""

BAR_LOCAL_TIME_SQL = _BARS_SQL + """
SELECT fetch_id, pos, ts_ms, datetime, CAST(datetime AS DATE) AS day FROM lb
"""

LOOKBACK_WINDOW_SQL = _BARS_SQL + """
SELECT fetch_id, run_id, symbol, pos, CAST(datetime AS DATE) AS day, close FROM lb
WHERE CAST(datetime AS DATE) BETWEEN DATE '2025-10-01' - INTERVAL 3 YEAR AND DATE '2025-10-01'
"""

CONFORM_BARS_SQL = _BARS_SQL + """
SELECT CASE WHEN suffix(symbol, '.T') THEN symbol[1:len(symbol) - 2] ELSE symbol END AS code, datetime,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM lb
"""

COMPLETED_RUN_BARS_SQL = _BARS_SQL + """,
cb AS (
  SELECT run_id, CASE WHEN suffix(symbol, '.T') THEN symbol[1:len(symbol) - 2] ELSE symbol END AS code,
         CAST(datetime AS DATE) AS day, datetime, fetch_id, requested_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM lb WHERE datetime = CAST(CAST(datetime AS DATE) AS TIMESTAMP) + INTERVAL 9 HOUR),
rb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, code, day ORDER BY requested_at DESC, fetch_id DESC) AS rn
                 FROM cb) WHERE rn = 1)
"""

# The latest run's completed bar for every code and day.
PROVIDER_DAYS_SQL = _BARS_SQL + """
SELECT symbol[1:len(symbol) - 2] AS code, CAST(datetime AS DATE) AS day,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM lb WHERE suffix(symbol, '.T') AND CAST(datetime AS TIME) = TIME '09:00:00'
QUALIFY row_number() OVER (PARTITION BY symbol, CAST(datetime AS DATE) ORDER BY run_id DESC, requested_at DESC, fetch_id DESC, pos DESC) = 1
"""

BAR_REVISIONS_SQL = COMPLETED_RUN_BARS_SQL + """,
pr AS (
  SELECT code, day, run_id, lag(run_id) OVER w AS prev_run_id,
         open, high, low, close, volume,
         lag(open) OVER w AS o0, lag(high) OVER w AS h0, lag(low) OVER w AS l0, lag(close) OVER w AS c0,
         lag(volume) OVER w AS v0
  FROM rb WINDOW w AS (PARTITION BY code, day ORDER BY run_id))
SELECT code, day, run_id, prev_run_id, 'open' AS field, o0 AS old_value, open AS new_value FROM pr
WHERE prev_run_id IS NOT NULL AND o0 IS DISTINCT FROM open
UNION ALL SELECT code, day, run_id, prev_run_id, 'high', h0, high FROM pr WHERE prev_run_id IS NOT NULL AND h0 IS DISTINCT FROM high
UNION ALL SELECT code, day, run_id, prev_run_id, 'low', l0, low FROM pr WHERE prev_run_id IS NOT NULL AND l0 IS DISTINCT FROM low
UNION ALL SELECT code, day, run_id, prev_run_id, 'close', c0, close FROM pr WHERE prev_run_id IS NOT NULL AND c0 IS DISTINCT FROM close
UNION ALL SELECT code, day, run_id, prev_run_id, 'volume', v0, volume FROM pr WHERE prev_run_id IS NOT NULL AND v0 IS DISTINCT FROM volume
"""

BARS_WITH_SEGMENT_SQL = COMPLETED_RUN_BARS_SQL + """,
lst AS (
  SELECT cells[2] AS code, strptime(cells[1], '%Y%m%d')::DATE AS list_date, cells[4] AS market, book, row_no
  FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
bars AS (SELECT code, day, close FROM rb WHERE run_id = 2025123001),
m AS (
  SELECT bars.code, bars.day, bars.close, lst.list_date, lst.market,
         row_number() OVER (PARTITION BY bars.code, bars.day ORDER BY lst.list_date DESC, lst.book, lst.row_no) AS rn
  FROM bars LEFT JOIN lst ON lst.code = bars.code AND lst.list_date <= bars.day)
SELECT code, day, close, list_date, market,
       CASE WHEN list_date IS NULL THEN NULL
            ELSE NOT coalesce(contains(market, 'ETF・ETN') OR contains(market, 'PRO Market'), false) END AS eligible
FROM m WHERE rn = 1
"""

INGEST_DAILY_HISTORY_SQL = _CLASSIFIED_SQL + "," + _ELIGIBLE_SQL + """,
okr AS (SELECT * FROM st WHERE status = 'ok'),
b AS (
  SELECT okr.code, payload['timestamp'][i] AS ts_ms, payload['open'][i] AS open, payload['high'][i] AS high,
         payload['low'][i] AS low, payload['close'][i] AS close, payload['volume'][i] AS volume
  FROM okr, range(1, lengths[1] + 1) AS t(i)),
lb AS (
  SELECT *, CAST(timezone('Asia/Tokyo', make_timestamp(ts_ms * 1000)::TIMESTAMPTZ) AS TIMESTAMP) AS datetime FROM b)
SELECT code, datetime,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM lb WHERE CAST(datetime AS DATE) BETWEEN DATE '2025-12-30' - INTERVAL 3 YEAR AND DATE '2025-12-30'
"""

USABLE_HISTORIES_SQL = _CLASSIFIED_SQL + "," + _ELIGIBLE_SQL + """
SELECT code, symbol, fetch_id, lengths[1] AS bars FROM st WHERE status = 'ok'
"""

NEXT_RUN_REQUESTS_SQL = _CLASSIFIED_SQL + """,
codes AS (
  SELECT DISTINCT cells[2] AS code FROM listing_rows
  WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_') AND cells[2] IS NOT NULL
    AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false)),
days AS (SELECT code, CAST(unnest(range(DATE '2022-12-30', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM codes),
spans AS (
  SELECT symbol[1:len(symbol) - 2] AS code, CAST(d - to_years(period_years) AS DATE) AS first, d - 1 AS last
  FROM (SELECT *, CAST(timezone('Asia/Tokyo', requested_at) AS DATE) AS d FROM k JOIN (SELECT DISTINCT fetch_id, period_years FROM price_responses) USING (fetch_id)
        WHERE status = 'ok') WHERE suffix(symbol, '.T')
  UNION ALL SELECT code, min(CAST(datetime AS DATE)), max(CAST(datetime AS DATE)) - 1 FROM bar_store GROUP BY code),
lacking AS (SELECT * FROM days WHERE NOT EXISTS (FROM spans WHERE spans.code = days.code AND day BETWEEN first AND last))
SELECT code, code || '.T' AS symbol, min(day) AS from_day, max(day) AS to_day
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY code ORDER BY day) AS INT) AS run FROM lacking) GROUP BY code, run
"""
