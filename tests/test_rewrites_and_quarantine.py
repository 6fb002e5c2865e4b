"""Table rewrites keep their commit records, bad input is set aside, and
forecasts honour any horizon and window.  All rows are made up."""

import datetime as dt
import json
import math

import pytest

from kabuline.operators.forecast import forecast_closes
from kabuline.operators.store import top_movers
from kabuline.sources import stocks_table
from kabuline.sources.response_files import read_response_files
from kabuline.workspace import fresh_location, unique_name


def bars(spark, closes, start=dt.datetime(2024, 1, 1, 9)):
    rows = [("1301", start + dt.timedelta(days=i), c, c, c, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "code string, datetime timestamp_ntz, open double, high double, low double, close double, volume double")


def test_a_compacted_table_takes_no_run_twice(spark):
    name = unique_name("stocks_test")
    stocks_table.ensure_table(spark, name)
    day = bars(spark, [10.0])
    assert stocks_table.append(day, name, commit_id="run-1")
    for _ in range(2):
        stocks_table.replace(stocks_table.read_table(spark, name), name, sort_by=["code", "datetime"])
        assert not stocks_table.append(day, name, commit_id="run-1")
    assert stocks_table.append(day, name, commit_id="run-2")
    assert stocks_table.read_table(spark, name).count() == 2


def test_forecast_covers_every_weekday_and_the_whole_window(spark):
    closes = [100 * math.exp(0.01 * i if i < 80 else 0.01 * 80) for i in range(200)]
    as_of = dt.date(2024, 7, 18)
    rows = forecast_closes(bars(spark, closes), as_of, horizon=30, window=150, damping=1.0).orderBy("step").collect()
    want = [d for d in (as_of + dt.timedelta(days=i) for i in range(1, 60)) if d.weekday() < 5][:30]
    assert [r.day for r in rows] == want
    drift = math.log(closes[199] / closes[50]) / 149
    assert rows[9].predicted_close == pytest.approx(closes[199] * math.exp(10 * drift))


def test_lines_with_more_than_one_object_are_quarantined(spark):
    path = fresh_location(spark, "lines")
    lines = [json.dumps({"fetch_id": 1}), '{"fetch_id": 3}{"fetch_id": 4}', '{"fetch_id": 5}, {"fetch_id": 6}', "no json"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    valid, bad = read_response_files(spark, path)
    assert [r.fetch_id for r in valid.collect()] == [1]
    assert sorted(r.line for r in bad.collect()) == sorted(lines[1:])


def test_top_movers_by_hand(spark):
    day = dt.date(2024, 1, 4)
    rows = [("a", day, 0.1), ("b", day, -0.2), ("c", day, 0.1), ("d", day, None), ("e", day, 0.3)]
    got = top_movers(spark.createDataFrame(rows, "code string, day date, ret double"), 2)
    assert sorted((r.side, r.rank, r.code) for r in got.collect()) == [("down", 1, "b"), ("down", 2, "a"), ("up", 1, "e"), ("up", 2, "a")]
