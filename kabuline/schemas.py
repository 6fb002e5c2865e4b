"""Declared schemas of every table the library reads or writes.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

LISTING_ROWS = T.StructType([
    T.StructField("book", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

PAYLOAD = T.StructType([
    T.StructField("timestamp", T.ArrayType(T.LongType())),
    T.StructField("open", T.ArrayType(T.DoubleType())),
    T.StructField("high", T.ArrayType(T.DoubleType())),
    T.StructField("low", T.ArrayType(T.DoubleType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("volume", T.ArrayType(T.DoubleType())),
])

PAYLOAD_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]

PRICE_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("period_years", T.IntegerType()),
    T.StructField("frequency_days", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", PAYLOAD),
])

TRADE_TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

# The stored price table: seven columns, no key, every column nullable.
STOCKS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

STOCKS_COLUMNS = [f.name for f in STOCKS.fields]
BAR_STORE = STOCKS

TABLE_SCHEMAS = {
    "listing_rows": LISTING_ROWS,
    "price_responses": PRICE_RESPONSES,
    "trade_ticks": TRADE_TICKS,
    "bar_store": BAR_STORE,
}

# Side outputs of the ingest.
FETCH_ERRORS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run_id", T.LongType()),
])

PAYLOAD_QUARANTINE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("lengths", T.ArrayType(T.IntegerType())),
])

# One row per landed batch and run: the run's earliest request in that batch.
RUN_FIRST_REQUESTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("first_request", T.TimestampType()),
])
