"""Stored-bar analytics, trade rollups and the ingest from files against rows
worked out by hand.  All input is made up."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kabuline.operators import forecast, history, requests, store as S, ticks as K
from kabuline.plans.file_ingest import ingest_files
from kabuline.schemas import LISTING_ROWS, PRICE_RESPONSES, STOCKS
from kabuline.sources import stocks_table
from kabuline.workspace import unique_name
from test_workbooks import book

D = dt.date.fromisoformat


def stored(spark, rows):
    return spark.createDataFrame([(c, dt.datetime.fromisoformat(t), *map(float, x)) for c, t, *x in rows], STOCKS)


@pytest.fixture(scope="module")
def bars(spark):
    return stored(spark, [  # open, high, low, close, volume
        ("1301", "2024-01-05T09:00", 10, 14, 9, 12, 100), ("1301", "2024-01-05T09:00", 10, 14, 9, 12, 100),
        ("1301", "2024-01-08T09:00", 12, 13, 8, 9, 50), ("1301", "2024-01-09T09:00", 8, 11, 7, 10, 70),
        ("1301", "2024-01-09T10:15", 9, 12, 6, 11, 30)])


def test_stored_bars(bars):
    weeks = {r.week_start: tuple(r)[2:] for r in S.weekly_bars(bars).collect()}
    assert weeks == {D("2024-01-01"): (10, 14, 9, 12, 100, 1), D("2024-01-08"): (12, 13, 6, 11, 80, 2)}
    returns = {r.day: r.ret for r in S.daily_returns(bars).collect()}
    assert returns == {D("2024-01-05"): None, D("2024-01-08"): pytest.approx(-0.25), D("2024-01-09"): pytest.approx(2 / 9)}
    assert [tuple(r) for r in S.max_drawdown(bars).collect()] == [("1301", 0.25, D("2024-01-05"), D("2024-01-08"))]
    averages = S.moving_averages(bars, (2,)).orderBy("day").collect()
    assert [r.ma2 for r in averages] == [None, 10.5, 10.0]


def test_screen(spark, bars):
    cells = ["20240131", "1301", "Made-up Fisheries", "PRO Market", "50", "Fishery"]
    rows = spark.createDataFrame([("listed_2024-01_vol000.xlsx", "Sheet1", n, cells) for n in (2, 3)], LISTING_ROWS)
    assert [tuple(r) for r in history.stock_screen(bars, rows).collect()] == [(
        "1301", "Made-up Fisheries", "PRO Market", "Fishery", False, D("2024-01-09"), 11.0, pytest.approx(2 / 9), None, None, None, 14.0, 6.0, 0.25)]


def test_trade_rollups(spark):
    utc = dt.timezone.utc
    trades = [(1, "a", dt.datetime(2025, 7, 1, 0, 1, tzinfo=utc), 1, 10.0, 100.0), (2, "a", dt.datetime(2025, 7, 1, 0, 1, tzinfo=utc), 2, 13.0, 200.0),
              (3, "a", dt.datetime(2025, 7, 1, 6, 0, tzinfo=utc), 1, 9.0, 100.0), (4, "a", dt.datetime(2025, 7, 1, 15, 0, tzinfo=utc), 9, 5.0, 1.0)]
    valid = spark.createDataFrame(trades, "trade_id long, code string, traded_at timestamp, seq long, price double, qty double")
    assert {tuple(r) for r in K.daily_bars(valid).collect()} == {
        ("a", D("2025-07-01"), 10.0, 13.0, 9.0, 9.0, 400.0, 3), ("a", D("2025-07-02"), 5.0, 5.0, 5.0, 5.0, 1.0, 1)}
    assert {r.day: r.vwap for r in K.daily_vwap(valid).collect()} == {D("2025-07-01"): 11.25, D("2025-07-02"): 5.0}
    opens = [(r.open, r.close, r.trades) for r in K.intraday_bars(valid).orderBy("bar_start").collect()]
    assert opens == [(10.0, 13.0, 2), (9.0, 9.0, 1), (5.0, 5.0, 1)]


def response(fetch_id, run_id, symbol, requested_at, days, closes, error=None):
    stamps = [int(dt.datetime.fromisoformat(f"{d}T00:00+00:00").timestamp() * 1000) for d in days]
    payload = None if error else {"timestamp": stamps, **{c: closes for c in ("open", "high", "low", "close", "volume")}}
    return {"fetch_id": fetch_id, "run_id": run_id, "symbol": symbol, "requested_at": requested_at, "period_years": 3,
            "frequency_days": 1, "error": error, "payload": payload}


def test_history_takes_a_whole_bar_from_the_best_source(spark):
    rows = [response(1, 1, "1301.T", "2024-01-09T01:00:00Z", ["2024-01-05", "2024-01-08"], [1.0, 2.0]),
            response(2, 2, "1301.T", "2024-01-10T01:00:00Z", ["2024-01-08", "2024-01-09"], [3.0, math.nan]),
            response(3, 3, "1301", "2024-01-11T01:00:00Z", ["2024-01-08"], [9.0])]
    for r in rows:
        r["requested_at"] = dt.datetime.fromisoformat(r["requested_at"])
    held = stored(spark, [("1301", "2024-01-09T09:00", 4, 4, 4, 4, 4), ("1301", "2024-01-09T10:00", 5, 5, 5, 5, 5), ("1301", "2024-01-10T11:00", 6, 6, 6, 6, 6)])
    trades = spark.createDataFrame([("1301", D("2024-01-10"), *[7.0] * 5, 1), ("1301", D("2024-01-09"), *[8.0] * 5, 1)],
                                   "code string, day date, open double, high double, low double, close double, volume double, trades long")
    got = history.complete_price_history(spark.createDataFrame(rows, PRICE_RESPONSES), held, trades)
    assert {r.day: (r.close, r.source) for r in got.collect()} == {
        D("2024-01-05"): (1.0, "provider"), D("2024-01-08"): (3.0, "provider"), D("2024-01-09"): (4.0, "stored"), D("2024-01-10"): (7.0, "trades")}


def test_a_damaged_listing_stops_only_its_own_run(spark):
    folder = tempfile.mkdtemp(prefix="file-ingest-")
    listed = book({"Sheet1": '<row r="2"><c r="B2"><v>1301</v></c></row><row r="3"><c r="B3"><v>1302</v></c></row>'}, [])
    workbooks = {"listed_2024-01_vol000.xlsx": listed, "listed_2024-02_vol000.xlsx": listed[:99], "listed_2024-03_vol000.xlsx": book({"List": ""}, [])}
    os.mkdir(f"{folder}/books")
    for name, content in workbooks.items():
        with open(f"{folder}/books/{name}", "wb") as f:
            f.write(content)
    runs = [response(m, m, "1301.T", f"2024-0{m}-20T01:00:00Z", ["2024-01-05"], [1.0]) for m in (1, 2, 3, 4)]
    runs.append(response(9, 1, "1302.T", "2024-01-20T02:00:00Z", [], [], error="no data"))
    os.mkdir(f"{folder}/responses")
    with open(f"{folder}/responses/part.jsonl", "w") as f:
        f.write("\n".join([*map(json.dumps, runs), "not a response"]))

    names = [unique_name(n) for n in ("stocks", "fetch_errors", "rejected_lines")]
    first = {r.run_id: (r.appended, r.error) for r in ingest_files(spark, f"{folder}/books", f"{folder}/responses", *names).collect()}
    assert first == {1: (True, None), 2: (False, "listed_2024-02_vol000.xlsx is unreadable"), 3: (False, "listed_2024-03_vol000.xlsx is no_sheet"),
                     4: (False, "there is no listing workbook for 2024-04")}
    again = ingest_files(spark, f"{folder}/books", f"{folder}/responses", *names)
    assert not again.where("appended").count()
    stocks, errors, rejected = (stocks_table.read_table(spark, n).collect() for n in names)
    assert [(r.code, r.datetime, r.close) for r in stocks] == [("1301", dt.datetime(2024, 1, 5, 9), 1.0)]
    assert [(r.code, r.error, r.run_id) for r in errors] == [("1302", "no data", 1)]
    assert {r.line for r in rejected} == {"not a response"}


def test_runs_that_land_in_parts_end_as_if_landed_at_once(spark):
    # Made up for the test.
    folder = tempfile.mkdtemp(prefix="late-files-")
    sheet = {"Sheet1": '<row r="2"><c r="B2"><v>1301</v></c></row><row r="3"><c r="B3"><v>1302</v></c></row>'}
    for d in ("books", "responses"):
        os.mkdir(f"{folder}/{d}")
    names = [unique_name(n) for n in ("stocks", "fetch_errors", "rejected_lines")]

    def land(n, months, lines):
        for m in months:
            with open(f"{folder}/books/listed_2024-0{m}_vol000.xlsx", "wb") as f:
                f.write(book(sheet, []))
        with open(f"{folder}/responses/{n}.jsonl", "w") as f:
            f.write("\n".join([*map(json.dumps, lines), f"no response {n}"]))
        report = {r.run_id: (r.appended, r.error is None) for r in ingest_files(spark, f"{folder}/books", f"{folder}/responses", *names).collect()}
        stocks, errors, rejected = (stocks_table.read_table(spark, t).collect() for t in names)
        return report, sorted((r.code, r.datetime.month, r.close) for r in stocks), sorted((r.code, r.run_id) for r in errors), len(rejected)

    one, two = ("2024-01-20T01:00:00Z", ["2024-01-05"]), ("2024-02-20T01:00:00Z", ["2024-02-05"])
    first = [response(1, 1, "1301.T", *one, [1.0]), response(2, 1, "1302.T", *one, [], error="no data"), response(5, 2, "1301.T", *two, [5.0])]
    assert land(0, [1], first) == ({1: (True, True), 2: (False, False)}, [("1301", 1, 1.0)], [("1302", 1)], 1)
    again = response(3, 1, "1302.T", "2024-01-20T05:00:00Z", ["2024-01-05"], [3.0])
    assert land(1, [2], [again, first[0]]) == (
        {1: (True, True), 2: (True, True)}, [("1301", 1, 1.0), ("1301", 2, 5.0), ("1302", 1, 3.0)], [], 2)
    assert land(2, [], [response(4, 1, "1301.T", "2024-01-20T06:00:00Z", ["2024-01-05"], [4.0])])[:2] == (
        {1: (True, True), 2: (False, True)}, [("1301", 1, 4.0), ("1301", 2, 5.0), ("1302", 1, 3.0)])
    location = stocks_table.table_location(spark, names[0])
    assert land(3, [], [again])[0] == {1: (False, True), 2: (False, True)}
    assert stocks_table.table_location(spark, names[0]) == location


def test_splits_between_landings_are_undone(spark):
    # Made up for the test: one share became two between the first and the second run, and two became six before the third.
    runs = [(1, ["2024-01-05", "2024-01-08"], [60.0, 66.0]), (2, ["2024-01-08", "2024-01-09"], [33.0, 36.0]), (3, ["2024-01-09", "2024-01-10"], [12.0, 13.0])]
    rows = [response(n, n, "1301.T", dt.datetime(2024, 1, 10 + n, tzinfo=dt.timezone.utc), days, closes) for n, days, closes in runs]
    held = stored(spark, [("1301", "2024-01-04T09:00", 54, 54, 54, 54, 54), ("1301", "2024-01-05T09:00", 60, 60, 60, 60, 60), ("9999", "2024-01-04T09:00", 7, 7, 7, 7, 7)])
    got = history.split_adjusted_history(spark.createDataFrame(rows, PRICE_RESPONSES), held).collect()
    assert {(r.code, r.day.isoformat()): (round(r.close, 9), round(r.factor, 9)) for r in got} == {
        ("1301", "2024-01-04"): (9.0, 0.166666667), ("1301", "2024-01-05"): (10.0, 0.166666667), ("1301", "2024-01-08"): (11.0, 0.333333333),
        ("1301", "2024-01-09"): (12.0, 1.0), ("1301", "2024-01-10"): (13.0, 1.0), ("9999", "2024-01-04"): (7.0, 1.0)}
    assert [round(r.volume) for r in got if r.day == D("2024-01-04") and r.code == "1301"] == [324]


def test_forecast_ranges_hold_nine_of_ten_closes(spark, data_dir):
    held = spark.read.parquet(f"{data_dir}/sf0.01/bar_store.parquet")
    rows = {(r.origin, r.code, r.step): r for r in forecast.forecast_ranges(held).collect()}
    closes = {(r.code, r.day): r.close for r in S.with_day(S.dedupe_store(held)).where("close > 0").collect()}
    spread = {r.code: r.sd for r in S.daily_returns(held).groupBy("code").agg(F.stddev("ret").alias("sd")).collect()}
    middle = sorted(spread.values())[len(spread) // 2]
    hits = [(spread[r.code] < middle, r.low <= closes[r.code, r.day] <= r.high) for r in rows.values() if (r.code, r.day) in closes]
    share = lambda found: sum(found) / len(found)
    assert 0.86 <= share([hit for _, hit in hits]) <= 0.94
    assert all(0.84 <= share([hit for calm, hit in hits if calm == half]) <= 0.96 for half in (True, False))
    assert all(0 < r.low <= r.predicted_close <= r.high < math.inf for r in rows.values())

    origin = sorted({o for o, _, _ in rows})[20]
    plain = {(r.code, r.step): (r.day, round(r.predicted_close, 6)) for r in forecast.forecast_closes(held, origin).collect()}
    assert plain == {(c, n): (r.day, round(r.predicted_close, 6)) for (o, c, n), r in rows.items() if o == origin}
    later = held.withColumn("close", F.when(F.to_date("datetime") > F.lit(origin), F.col("close") * 7).otherwise(F.col("close")))
    changed = {(r.origin, r.code, r.step): r for r in forecast.forecast_ranges(later).where(F.col("origin") <= F.lit(origin)).collect()}
    assert changed == {k: r for k, r in rows.items() if k[0] <= origin}


def test_next_requests_ask_for_what_is_lacking(spark):
    # Made up for the test.
    day = lambda n: (dt.datetime(2024, 3, 1, 3, tzinfo=dt.timezone.utc) + dt.timedelta(days=n))
    rows = [response(1, 1, "1301.T", day(0), ["2024-01-05"], [1.0]), response(2, 1, "1302.T", day(0), [], [], error="no data"),
            response(3, 2, "1301.T", day(9), ["2024-01-05"], [1.0]), response(4, 2, "1303", day(9), ["2024-01-05"], [1.0])]
    rows = [{**r, "period_years": 1} for r in rows]
    held = stored(spark, [("1301", "2024-03-15T09:00", 1, 1, 1, 1, 1), ("1301", "2024-03-20T09:00", 1, 1, 1, 1, 1), ("1304", "2020-01-01T09:00", 1, 1, 1, 1, 1), ("1304", "2024-04-09T09:00", 1, 1, 1, 1, 1)])
    codes = spark.createDataFrame([(c,) for c in ("1301", "1302", "1303", "1304")], "code string")
    got = requests.lacking_days(codes, spark.createDataFrame(rows, PRICE_RESPONSES), held, D("2024-04-01"), 2)
    assert {(r.code, r.symbol, r.from_day.isoformat(), r.to_day.isoformat()) for r in got.collect()} == {
        ("1301", "1301.T", "2022-04-01", "2023-02-28"), ("1301", "1301.T", "2024-03-10", "2024-03-14"), ("1301", "1301.T", "2024-03-20", "2024-04-01"),
        ("1302", "1302.T", "2022-04-01", "2024-04-01"), ("1303", "1303.T", "2022-04-01", "2024-04-01")}
