"""kabuline: a Spark-native daily stock price ingest and analytics library.

The library reads exchange listing workbooks, keeps the codes whose market
segment is eligible, pairs them with landed provider price histories, turns the
histories into typed open/high/low/close/volume bars and appends them to a
Parquet ``stocks`` table.  Around that ingest it offers the read side (one
stock's history, chart frames, screens, returns, resampling), trade-feed
rollups, data quality reports and Structured Streaming versions of the feeds.

Every function takes and returns DataFrames; nothing is computed on import.
"""

__version__ = "0.1.0"
