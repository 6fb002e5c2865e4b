"""Column functions and single operators on small rows built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from kabuline.functions.text import contains_any, count_contained, strip_suffix, with_suffix
from kabuline.functions.timecols import epoch_ms_to_local, years_before
from kabuline.operators import listings as L

WORDS = ["ETF・ETN", "PRO Market"]


def test_contains_any_edges(spark):
    df = spark.createDataFrame([("x",), (None,)], "t string")
    got = df.select(
        contains_any("t", []).alias("none"), contains_any("t", [""]).alias("empty"),
        count_contained("t", ["x", "", "y"]).alias("n"),
    ).collect()
    assert [tuple(r) for r in got] == [(False, True, 2), (False, False, 0)]


def test_market_words_match_literally(spark):
    markets = ["プライム", "ETF・ETN", "PRO Market", "TOKYO PRO Market", "pro market", None, "ETF･ETN", " PRO Market ", ""]
    df = spark.createDataFrame([(m,) for m in markets], "m string")
    got = [r[0] for r in df.select(contains_any("m", WORDS)).collect()]
    assert got == [False, True, True, True, False, False, False, True, False]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abETF・･ N", max_size=6), max_size=4), st.text(alphabet="abETF・･ N", max_size=12))
def test_contains_any_equals_python(spark, words, text):
    got = spark.createDataFrame([(text,)], "t string").select(contains_any("t", words)).first()[0]
    assert got == any(w in text for w in words)


def test_epoch_ms_to_local_keeps_millis_and_ignores_session_zone(spark):
    df = spark.createDataFrame([(1646924400123,)], "ms long")
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        tokyo, utc = df.select(epoch_ms_to_local("ms", "Asia/Tokyo"), epoch_ms_to_local("ms", "UTC")).first()
        assert tokyo == dt.datetime(2022, 3, 11, 0, 0, 0, 123000)
        assert utc == dt.datetime(2022, 3, 10, 15, 0, 0, 123000)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_years_before_maps_leap_day(spark):
    d = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 12, 30),)], "d date")
    got = [r[0] for r in d.select(years_before("d", 3)).collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2022, 12, 30)]


def test_suffix_round_trip(spark):
    df = spark.createDataFrame([("1301",), ("130A",), (None,), (" 1301",)], "c string")
    out = df.select("c", with_suffix("c", ".T").alias("s")).select("c", "s", strip_suffix("s", ".T").alias("back"))
    for c, s, back in out.collect():
        assert back == c and (s is None) == (c is None)
    kept = spark.createDataFrame([("8784.t",)], "s string").select(strip_suffix("s", ".T")).first()[0]
    assert kept == "8784.t"


def test_eligible_rows_keep_blank_market_and_repeats(spark):
    # Listing rows made up for the test.
    rows = [
        ("listed_2025-12_vol000.xlsx", "Sheet1", 1, ["日付", "コード", "銘柄名", "市場・商品区分"]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 2, ["20251228", "1301", "A", "プライム"]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 3, ["20251228", "1301", "A", "プライム"]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 4, ["20251228", "1306", "B", "ETF・ETN"]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 5, ["20251228", "1404", "C", None]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 6, ["20251228", "1405"]),
        ("listed_2025-12_vol000.xlsx", "Sheet1", 7, ["20251228", None, "D", "グロース"]),
        ("listed_2025-12_vol000.xlsx", "Sheet2", 2, ["note", "9999", "x", "プライム"]),
        ("listed_2025-11_vol000.xlsx", "Sheet1", 2, ["20251128", "7777", "E", "プライム"]),
    ]
    df = spark.createDataFrame(rows, "book string, sheet string, row_no int, cells array<string>")
    got = sorted(tuple(r) for r in L.eligible_codes(df, "2025-12", WORDS).collect())
    assert got == [
        ("listed_2025-12_vol000.xlsx", 2, "1301"),
        ("listed_2025-12_vol000.xlsx", 3, "1301"),
        ("listed_2025-12_vol000.xlsx", 5, "1404"),
        ("listed_2025-12_vol000.xlsx", 6, "1405"),
        ("listed_2025-12_vol000.xlsx", 7, None),
    ]
    more = L.eligible_codes(df, "2025-12", WORDS + ["プライム"]).count()
    assert more <= len(got)
    bad = sorted((r.row_no, r.reason) for r in L.listing_bad_rows(df).collect() if r.book.startswith("listed_2025-12"))
    assert bad == [(3, "duplicate_code"), (6, "short_row"), (7, "blank_code")]


def test_blank_code_includes_full_width_space(spark):
    rows = [("b.xlsx", "Sheet1", 2, ["d", "　 ", "n", "m"]), ("b.xlsx", "Sheet1", 3, ["d", "", "n", "m"])]
    df = spark.createDataFrame(rows, "book string, sheet string, row_no int, cells array<string>")
    assert sorted(r.reason for r in L.listing_bad_rows(df).collect()) == ["blank_code", "blank_code"]


def test_listing_in_force_on_each_bar_day(spark):
    # Listing rows and bars made up for the test.
    rows = [
        ("listed_2025-07_vol001.xlsx", "Sheet1", 2, ["20250701", "1301", "A", "PRO Market"]),
        ("listed_2025-07_vol000.xlsx", "Sheet1", 3, ["20250701", "1301", "A", "プライム"]),
        ("listed_2025-08_vol000.xlsx", "Sheet1", 2, ["20250801", "1301", "A", None]),
        ("listed_2025-08_vol000.xlsx", "Sheet2", 2, ["20250801", "1301", "A", "ETF・ETN"]),
    ]
    listing = spark.createDataFrame(rows, "book string, sheet string, row_no int, cells array<string>")
    bars = spark.createDataFrame(
        [("1301", dt.date(2025, 6, 30), 1.0), ("1301", dt.date(2025, 7, 1), 2.0),
         ("1301", dt.date(2025, 7, 31), 3.0), ("1301", dt.date(2025, 8, 1), 4.0), ("9999", dt.date(2025, 8, 1), 5.0)],
        "code string, day date, close double",
    )
    got = sorted(tuple(r) for r in L.attach_listing_asof(bars, listing, WORDS).collect())
    assert got == [
        ("1301", dt.date(2025, 6, 30), 1.0, None, None, None),
        ("1301", dt.date(2025, 7, 1), 2.0, dt.date(2025, 7, 1), "プライム", True),
        ("1301", dt.date(2025, 7, 31), 3.0, dt.date(2025, 7, 1), "プライム", True),
        ("1301", dt.date(2025, 8, 1), 4.0, dt.date(2025, 8, 1), None, True),
        ("9999", dt.date(2025, 8, 1), 5.0, None, None, None),
    ]
