"""Defaults of the ingest, stated once.

All of them are parameters of the functions that use them; these are only the
values used when a caller passes nothing.
"""

# Market segment texts whose listings are not fetched: exchange traded funds
# and notes, and the professional-investor market.  Matched as literal,
# case-sensitive substrings; the dot in the first word is U+30FB.
EXCLUSION_WORDS = ("ETF・ETN", "PRO Market")

# Provider symbol suffix of the Tokyo exchange.
SYMBOL_SUFFIX = ".T"

# Wall-clock zone of the exchange.
EXCHANGE_TZ = "Asia/Tokyo"

# The sheet of a listing workbook that holds the list; row 1 is its header.
LISTING_SHEET = "Sheet1"
FIRST_DATA_ROW = 2

# Cell positions in a listing row (0-based): list date, code, name, market
# segment, 33-sector code and name, 17-sector code and name, size code and name.
CELL_LIST_DATE = 0
CELL_CODE = 1
CELL_NAME = 2
CELL_MARKET = 3
CELL_SECTOR33 = 5

# A history request covers this many years back from the as-of date.
LOOKBACK_YEARS = 3

# Trades whose first delivery arrives this many days after the start of their
# Tokyo trading day are late.
LATE_AFTER_DAYS = 2
