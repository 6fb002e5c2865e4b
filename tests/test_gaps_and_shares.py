"""Gaps between trades and turnover shares on a few made-up trades."""

import datetime as dt

import pytest

from kabuline.operators.ticks import intraday_gaps, turnover_share

TRADES = [  # code, Tokyo time, price, qty
    ("a", "2025-07-01 09:00:00", 10.0, 100.0), ("a", "2025-07-01 09:04:59", 10.0, 100.0), ("a", "2025-07-03 15:29:00", 5.0, 100.0),
    ("a", "2025-07-01 12:00:00", 1.0, 1.0), ("b", "2025-07-02 12:30:00", 20.0, 50.0), ("b", "2025-07-01 11:30:00", 1.0, 999.0),
]


def trades(spark):
    rows = [(c, dt.datetime.fromisoformat(t + "+09:00"), p, q) for c, t, p, q in TRADES]
    return spark.createDataFrame(rows, "code string, traded_at timestamp, price double, qty double")


def test_gaps_and_traded_windows_fill_each_market_day(spark):
    gaps = intraday_gaps(trades(spark))
    counts = {(r.code, str(r.day)): r["count"] for r in gaps.groupBy("code", "day").count().collect()}
    assert counts == {("a", "2025-07-01"): 65, ("a", "2025-07-02"): 66, ("a", "2025-07-03"): 65, ("b", "2025-07-02"): 65}
    starts = [r[0] for r in gaps.where("code = 'a' AND day = DATE '2025-07-01'").selectExpr(
        "date_format(from_utc_timestamp(to_utc_timestamp(window_start, current_timezone()), 'Asia/Tokyo'), 'HH:mm')").collect()]
    assert min(starts) == "09:05" and max(starts) == "15:25" and "11:30" not in starts and "12:30" in starts


def test_shares_of_the_day(spark):
    got = {(r.code, str(r.day)): r.share for r in turnover_share(trades(spark)).collect()}
    assert got == {("a", "2025-07-01"): pytest.approx(2001 / 3000), ("b", "2025-07-01"): pytest.approx(999 / 3000),
                   ("b", "2025-07-02"): 1.0, ("a", "2025-07-03"): 1.0}


def test_gaps_read_the_trades_once(spark, tmp_path):
    trades(spark).write.parquet(f"{tmp_path}/trades")
    gaps = intraday_gaps(spark.read.parquet(f"{tmp_path}/trades"))
    assert gaps.count() == 261 and gaps.inputFiles() == []
