"""Response classification, payload explosion and stored-table writes on
rows built here (values invented for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from kabuline.operators import responses as R
from kabuline.operators import store as S
from kabuline.plans import ingest as I
from kabuline.schemas import LISTING_ROWS, PRICE_RESPONSES, STOCKS
from kabuline.sources import stocks_table
from kabuline.workspace import fresh_location, unique_name

NAN = float("nan")
T0 = dt.datetime(2022, 3, 10, 1, 0, tzinfo=dt.timezone.utc)


def _payload(ts, o, h=None, lo=None, c=None, v=None):
    return (ts, o, h if h is not None else o, lo if lo is not None else o, c if c is not None else o, v if v is not None else o)


def responses(spark):
    rows = [
        (1, 1, "1301.T", T0, 3, 1, None, _payload([1646697600000, 1646784000000, 1646870400123],
                                                   [100.0, None, 104.0], [105.0, None, 108.0], [99.0, None, 103.0],
                                                   [103.0, None, 107.0], [1000.0, NAN, 0.0])),
        (2, 1, "1306.T", T0, 3, 1, None, _payload([1646697600000], [1.0])),
        (3, 1, "1403.T", T0, 3, 1, "request failed", None),
        (4, 1, "1404.T", T0, 3, 1, None, None),
        (5, 1, "1405.T", T0, 3, 1, None, ([1646697600000, 1646784000000], [1.0], [1.0], [1.0], [1.0], [1.0])),
        (6, 1, "130A.T", T0, 3, 1, None, ([], [], [], [], [], [])),
        (6, 1, "130A.T", T0, 3, 1, None, ([], [], [], [], [], [])),
        (7, 1, "1406.T", T0, 3, 1, None, ([1], None, [1.0], [1.0], [1.0], [1.0])),
    ]
    return spark.createDataFrame(rows, PRICE_RESPONSES)


def listing(spark):
    cells = [("1301", "プライム"), ("1301", "プライム"), ("1306", "ETF・ETN"), ("1403", "pro market"),
             ("1404", None), ("1405", "ETF･ETN"), ("130A", "グロース"), (None, "プライム")]
    rows = [("listed_2022-03_vol000.xlsx", "Sheet1", i + 2, ["20220301", c, "name", m]) for i, (c, m) in enumerate(cells)]
    return spark.createDataFrame(rows, LISTING_ROWS)


def test_status_per_listing_row(spark):
    st = R.response_status(listing(spark), responses(spark), 1, "2022-03")
    got = sorted((r.row_no, r.code, r.status, r.error, r.bars) for r in st.collect())
    assert got == [
        (2, "1301", "ok", None, 3), (3, "1301", "ok", None, 3), (5, "1403", "error", "request failed", None),
        (6, "1404", "missing", None, None), (7, "1405", "malformed", "malformed payload", None),
        (8, "130A", "ok", None, 0), (9, None, "missing", None, None),
    ]


def test_ingest_rows_conform_and_repeat(spark):
    spec = I.run_spec(1, "2022-03", "2022-03-10")
    got = sorted(tuple(r) for r in I.ingest_rows(listing(spark), responses(spark), spec).collect())
    one = [
        ("1301", dt.datetime(2022, 3, 8, 9, 0), 100.0, 105.0, 99.0, 103.0, 1000.0),
        ("1301", dt.datetime(2022, 3, 9, 9, 0), None, None, None, None, None),
        ("1301", dt.datetime(2022, 3, 10, 9, 0, 0, 123000), 104.0, 108.0, 103.0, 107.0, 0.0),
    ]
    assert got == sorted(one * 2)


def test_payload_rows_equal_array_lengths(spark):
    bars = R.payload_bars(responses(spark))
    per = {r.fetch_id: r["count"] for r in bars.groupBy("fetch_id").count().collect()}
    assert per == {1: 3, 2: 1}
    nan_kept = bars.filter(F.isnan("volume")).count()
    assert nan_kept == 1
    quarantine = sorted((r.fetch_id, r.reason) for r in R.payload_quarantine(responses(spark)).collect())
    assert quarantine == [(5, "length_mismatch"), (7, "null_array")]


def _stocks_rows(spark):
    rows = [
        ("1301", dt.datetime(2025, 3, 31, 9), 1.0, 2.0, 0.5, 1.5, 10.0),
        ("1301", dt.datetime(2025, 3, 31, 9), 1.0, 2.0, 0.5, 1.5, 10.0),
        ("1301", dt.datetime(2025, 4, 1, 9), 1.0, 2.0, 0.5, 1.6, 10.0),
        ("1301", dt.datetime(2025, 4, 1, 10, 30), 1.0, 2.0, 0.5, 1.7, 20.0),
        ("1301", dt.datetime(2025, 4, 1, 10, 30), 1.0, 2.0, 0.5, None, 25.0),
    ]
    return spark.createDataFrame(rows, STOCKS)


def test_store_dedupe_takes_latest_then_volume(spark):
    got = sorted(tuple(r) for r in S.dedupe_store(_stocks_rows(spark)).collect())
    assert got == [
        ("1301", dt.datetime(2025, 3, 31, 9), 1.0, 2.0, 0.5, 1.5, 10.0),
        ("1301", dt.datetime(2025, 4, 1, 10, 30), 1.0, 2.0, 0.5, None, 25.0),
    ]


def test_table_create_append_resume(spark):
    name = unique_name("stocks_t")
    stocks_table.new_table(spark, name, fresh_location(spark, "t"))
    assert stocks_table.read_table(spark, name).count() == 0
    rows = _stocks_rows(spark)
    stocks_table.append(rows, name)
    stocks_table.ensure_table(spark, name)
    stocks_table.append(rows, name)
    assert stocks_table.read_table(spark, name).count() == 10
    stocks_table.stage(rows.limit(1), name, "run-9")
    assert stocks_table.read_table(spark, name).count() == 10
    assert stocks_table.append(rows, name, commit_id="run-9")
    assert not stocks_table.append(rows, name, commit_id="run-9")
    assert stocks_table.read_table(spark, name).count() == 15
    before = sorted(map(tuple, stocks_table.read_table(spark, name).collect()), key=str)
    stocks_table.replace(stocks_table.read_table(spark, name), name, sort_by=["code", "datetime"])
    after = sorted(map(tuple, stocks_table.read_table(spark, name).collect()), key=str)
    assert before == after


def test_upsert_is_idempotent(spark):
    target = _stocks_rows(spark)
    new = spark.createDataFrame([("1301", dt.datetime(2025, 4, 1, 9), 9.0, 9.0, 9.0, 9.0, 9.0),
                                 ("1302", dt.datetime(2025, 4, 1, 9), 8.0, 8.0, 8.0, 8.0, 8.0)], STOCKS)
    once = I.upsert(target, new)
    twice = I.upsert(once, new)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 3


def test_forward_horizon_zero_days(spark):
    assert S.forward_horizon(_stocks_rows(spark), "2025-04-01", 0).count() == 0
    assert S.forward_horizon(_stocks_rows(spark), "2025-04-01", 5).count() == 5
