"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

STOCK_TABLES = ("listing_rows", "price_responses", "trade_ticks", "bar_store")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STOCK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_res, duck_res, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 decimals), else a short report."""
    s_cols, s_rows = spark_res
    d_cols, d_rows = duck_res
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_s}; only duckdb: {only_d}"
