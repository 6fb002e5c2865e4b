"""Properties on generated rows (all values invented by the generators)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from kabuline.operators import responses as R
from kabuline.operators import store as S
from kabuline.plans import ingest as I
from kabuline.schemas import PRICE_RESPONSES, STOCKS

T0 = dt.datetime(2025, 1, 6, 1, 0, tzinfo=dt.timezone.utc)
prices = st.one_of(st.none(), st.floats(min_value=1, max_value=1e5, allow_nan=False), st.just(float("nan")))


@st.composite
def payloads(draw):
    n = draw(st.integers(0, 5))
    broken = draw(st.sampled_from(["none", "null_array", "short"]))
    arrays = [[1735689600000 + 86400000 * i for i in range(n)]] + [
        [draw(prices) for _ in range(n)] for _ in range(5)
    ]
    if broken == "null_array" and draw(st.booleans()):
        arrays[draw(st.integers(1, 5))] = None
    if broken == "short" and n and draw(st.booleans()):
        arrays[draw(st.integers(1, 5))] = arrays[1][:-1] if arrays[1] else []
    return tuple(arrays)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(payloads(), st.integers(1, 3)), min_size=1, max_size=6))
def test_exploded_rows_equal_usable_array_lengths(spark, fetches):
    rows = []
    expected = 0
    for fid, (payload, copies) in enumerate(fetches):
        for _ in range(copies):
            rows.append((fid, 1, f"{1300 + fid}.T", T0, 3, 1, None, payload))
        lengths = [None if a is None else len(a) for a in payload]
        if None not in lengths and len(set(lengths)) == 1:
            expected += lengths[0]
    df = spark.createDataFrame(rows, PRICE_RESPONSES)
    assert R.payload_bars(df).count() == expected


bars = st.tuples(
    st.sampled_from(["1301", "130A", " 1301"]),
    st.builds(lambda d, h: dt.datetime(2025, 3, d, h), st.integers(1, 3), st.sampled_from([9, 10])),
    *[st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False)) for _ in range(5)],
)


@settings(max_examples=10, deadline=None)
@given(st.lists(bars, max_size=12))
def test_store_dedupe_is_idempotent_with_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, STOCKS)
    once = S.dedupe_store(df)
    keys = {(r[0], r[1].date()) for r in rows}
    got = once.collect()
    assert len(got) == len(keys) == len({(r.code, r.datetime.date()) for r in got})
    twice = sorted(map(tuple, S.dedupe_store(once).collect()), key=str)
    assert sorted(map(tuple, got), key=str) == twice
    assert all(tuple(r) in set(rows) for r in got)


@settings(max_examples=8, deadline=None)
@given(st.lists(bars, max_size=8), st.lists(bars, max_size=8))
def test_upsert_keeps_every_key_and_prefers_new_rows(spark, old, new):
    merged = I.upsert(spark.createDataFrame(old, STOCKS), spark.createDataFrame(new, STOCKS)).collect()
    new_keys = {(r[0], r[1].date()) for r in new}
    keys = {(r[0], r[1].date()) for r in old} | new_keys
    assert {(r.code, r.datetime.date()) for r in merged} == keys
    for r in merged:
        if (r.code, r.datetime.date()) in new_keys:
            assert tuple(r) in set(new)
