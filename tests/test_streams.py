"""Trade streams over made-up feeds: clocks that differ, wrong stamps, silence
and restarts."""

import datetime as dt
import tempfile

from kabuline.schemas import LISTING_ROWS, PRICE_RESPONSES, TRADE_TICKS
from kabuline.sources import stocks_table
from kabuline.streaming.bar_checks import start_bar_check
from kabuline.workspace import unique_name

OPEN = dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc)  # 09:00 in Tokyo


def at(minutes, **more):
    return OPEN + dt.timedelta(minutes=minutes, **more)


def listing(spark, codes):
    cells = [["20250630", c, "Made up", "Prime", "1", "Sector"] for c in codes]
    return spark.createDataFrame([("listed_2025-07_vol000.xlsx", "Sheet1", i + 2, c) for i, c in enumerate(cells)], LISTING_ROWS)


def land(spark, folder, name, trades):
    """``trades``: (id, code, traded_at, received_at)."""
    rows = [(i, c, t, i, 10.0, 100.0, r) for i, c, t, r in trades]
    spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def table(spark, folder, schema):
    name = unique_name("stream_test")
    stocks_table.new_table(spark, name, folder, spark.createDataFrame([], schema).schema)
    return name


def drain(*queries):
    for q in queries:
        q.processAllAvailable()
        q.stop()


def test_trade_bars_are_checked_against_the_provider(spark):
    folder = tempfile.mkdtemp()
    day = lambda n: dt.date(2025, 7, 1) + dt.timedelta(days=n)
    bars = table(spark, folder, "code string, day date, open double, high double, low double, close double, volume double, trades long")
    checks = table(spark, folder, "code string, day date, status string, provider_close double, tick_close double, provider_volume double, tick_volume double")

    def trade_bars(name, rows):
        frame = spark.createDataFrame([(c, day(n), *[price] * 4, 100.0, 1) for c, n, price in rows], stocks_table.read_table(spark, bars).schema)
        stocks_table.append(frame, bars, commit_id=name)

    def response(name, fetch_id, symbol, asked, held):
        stamps = [int(at(24 * 60 * n).timestamp() * 1000) for n, _ in held]
        prices = [float(price) for _, price in held]
        payload = (stamps, prices, prices, prices, prices, [100.0] * len(held))
        rows = [(fetch_id, 1, symbol, at(24 * 60 * asked + 600), 3, 1, None, payload)] * 2  # landed twice
        spark.createDataFrame(rows, PRICE_RESPONSES).coalesce(1).write.parquet(f"{folder}/responses/{name}")

    def check():
        drain(start_bar_check(spark, bars, f"{folder}/responses/*", checks, f"{folder}/check", wait_days=3))
        return sorted((r.code, (r.day - day(0)).days, r.status, r.provider_close, r.tick_close) for r in stocks_table.read_table(spark, checks).collect())

    trade_bars("one", [("a", 0, 10.0), ("a", 1, 11.0), ("b", 0, 20.0)])
    response("one", 1, "a.T", 1, [(-30, 5), (0, 10), (1, 12)])  # the bar of a month before isn't checked
    assert check() == []
    trade_bars("two", [("a", 2, 12.0), ("b", 2, 21.0)])
    response("two", 2, "a.T", 2, [(0, 10), (1, 11), (2, 13)])  # corrects day 1
    response("three", 3, "c.T", 2, [(2, 30)])
    response("four", 4, "b.T", 9, [(0, 20), (9, 22)])  # too late for day 0
    trade_bars("closing", [("z", 100, 1.0)])
    response("five", 5, "z.T", 100, [(100, 1)])
    assert check() == [("a", 0, "match", 10.0, 10.0), ("a", 1, "match", 11.0, 11.0), ("a", 2, "mismatch", 13.0, 12.0),
                       ("b", 0, "only_ticks", None, 20.0), ("b", 2, "only_ticks", None, 21.0), ("b", 9, "only_provider", 22.0, None),
                       ("c", 2, "only_provider", 30.0, None)]
    assert len(check()) == 7
