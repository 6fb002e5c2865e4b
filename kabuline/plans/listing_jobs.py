"""Jobs over the monthly listing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kabuline.operators import listings as L
from kabuline.plans.defaults import MONTH
from kabuline.settings import EXCLUSION_WORDS, SYMBOL_SUFFIX
from kabuline.sources import stocks_table
from kabuline.sources.tables import listing_rows
from kabuline.workspace import fresh_location, unique_name


def listing_load(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Code and market by position of every list row (all months by default)."""
    return L.listing_load(listing_rows(spark, tables_dir), month)


def eligible_codes(spark: SparkSession, tables_dir: str, month: str = MONTH,
                   words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Rows of one monthly list whose market holds no exclusion word."""
    return L.eligible_codes(listing_rows(spark, tables_dir), month, words)


def exclusion_flags(spark: SparkSession, tables_dir: str, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Exclusion flag and matched-word count of every list row."""
    return L.exclusion_flags(listing_rows(spark, tables_dir), words)


def ticker_symbols(spark: SparkSession, tables_dir: str, month: str = MONTH,
                   suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Provider symbol of each eligible row of one monthly list."""
    return L.ticker_symbols(L.eligible_codes(listing_rows(spark, tables_dir), month), suffix)


def listing_bad_rows(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine unusable list rows into a side table and return it."""
    bad = L.listing_bad_rows(listing_rows(spark, tables_dir))
    root = out_root or fresh_location(spark, "listing-quarantine")
    return stocks_table.save_table(bad, unique_name("listing_bad_rows"), root)


def duplicate_listing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in one book."""
    return L.duplicate_listing_codes(listing_rows(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the listing validity-interval table and return it."""
    hist = L.listing_history(listing_rows(spark, tables_dir))
    root = out_root or fresh_location(spark, "listing-history")
    return stocks_table.save_table(hist, unique_name("listing_history"), root)


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing, delisting and segment events between consecutive lists."""
    return L.listing_changes(listing_rows(spark, tables_dir))



# DuckDB statements of what the listing jobs return, over views named after
# the landed tables, with the default parameters.  Lists are 1-based there:
# cells[2] is the code, cells[4] the market.

LISTING_LOAD_SQL = """
SELECT book, row_no, cells[1] AS list_date, cells[2] AS code, cells[4] AS market
FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2
"""

ELIGIBLE_CODES_SQL = """
SELECT book, row_no, cells[2] AS code
FROM listing_rows
WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_')
  AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false)
"""

EXCLUSION_FLAGS_SQL = """
SELECT book, row_no, cells[4] AS market,
       coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false) AS excluded,
       CAST(coalesce(CAST(contains(cells[4], 'ETF・ETN') AS INT), 0)
            + coalesce(CAST(contains(cells[4], 'PRO Market') AS INT), 0) AS INT) AS matched
FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2
"""

TICKER_SYMBOLS_SQL = """
SELECT book, row_no, cells[2] AS code, cells[2] || '.T' AS symbol
FROM listing_rows
WHERE sheet = 'Sheet1' AND row_no >= 2 AND starts_with(book, 'listed_2025-12_')
  AND NOT coalesce(contains(cells[4], 'ETF・ETN') OR contains(cells[4], 'PRO Market'), false)
"""

DUPLICATE_LISTING_CODES_SQL = """
SELECT book, cells[2] AS code, count(*) AS rows, list_sort(list(row_no)) AS row_nos
FROM listing_rows
WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL
GROUP BY book, cells[2] HAVING count(*) >= 2
"""

LISTING_BAD_ROWS_SQL = """
WITH e AS (
  SELECT book, row_no, cells, cells[2] AS code,
         array_to_string(list_transform(cells, lambda c: coalesce(c, '')), '|') AS cells_text,
         min(row_no) OVER (PARTITION BY book, cells[2]) AS first_row
  FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2)
SELECT book, row_no, 'blank_code' AS reason, cells_text FROM e
WHERE code IS NULL OR regexp_full_match(code, '[\\s\\p{Z}]*')
UNION ALL
SELECT book, row_no, 'short_row', cells_text FROM e WHERE len(cells) < 4
UNION ALL
SELECT book, row_no, 'duplicate_code', cells_text FROM e WHERE code IS NOT NULL AND row_no > first_row
"""

_BY_MONTH_SQL = """
WITH e AS (
  SELECT cells[2] AS code, regexp_extract(book, '^listed_(\\d{4}-\\d{2})_', 1) AS month,
         cells[3] AS name, cells[4] AS market, cells[6] AS sector33, book, row_no
  FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2 AND cells[2] IS NOT NULL),
m AS (
  SELECT code, month, arg_min_null(name, (book, row_no)) AS name, arg_min_null(market, (book, row_no)) AS market,
         arg_min_null(sector33, (book, row_no)) AS sector33
  FROM e GROUP BY code, month),
months AS (SELECT month, CAST(dense_rank() OVER (ORDER BY month) - 1 AS INT) AS idx FROM (SELECT DISTINCT month FROM m)),
bm AS (SELECT m.*, idx FROM m JOIN months USING (month))
"""

LISTING_CHANGES_SQL = _BY_MONTH_SQL + """
SELECT months.month, coalesce(c.code, p.code) AS code,
       CASE WHEN p.code IS NULL THEN 'listed' WHEN c.code IS NULL THEN 'delisted' ELSE 'segment_change' END AS event,
       p.market AS old_market, c.market AS new_market
FROM (SELECT * FROM bm WHERE idx > 0) c
FULL OUTER JOIN (SELECT code, idx + 1 AS idx, market FROM bm) p ON c.code = p.code AND c.idx = p.idx
JOIN months ON months.idx = coalesce(c.idx, p.idx)
WHERE p.code IS NULL OR c.code IS NULL OR c.market IS DISTINCT FROM p.market
"""

LISTING_HISTORY_SQL = _BY_MONTH_SQL + """,
flagged AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
                  AND lag(market) OVER w IS NOT DISTINCT FROM market
                  AND lag(sector33) OVER w IS NOT DISTINCT FROM sector33 THEN 0 ELSE 1 END AS starts
  FROM bm WINDOW w AS (PARTITION BY code ORDER BY idx)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY code ORDER BY idx) AS stretch FROM flagged)
SELECT code, any_value(name) AS name, any_value(market) AS market, any_value(sector33) AS sector33,
       min(month) AS valid_from, max(month) AS valid_to,
       max(month) = (SELECT max(month) FROM bm) AS current
FROM s GROUP BY code, stretch
"""


def code_and_market(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Code (column B) and market (column D) of every list row, as text."""
    return L.with_entry_columns(L.list_rows(listing_rows(spark, tables_dir), month)).select("code", "market")

CODE_AND_MARKET_SQL = """
SELECT cells[2] AS code, cells[4] AS market FROM listing_rows WHERE sheet = 'Sheet1' AND row_no >= 2
"""
