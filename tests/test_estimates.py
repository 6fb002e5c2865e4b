"""Queries that estimate: checked against exact answers computed here."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kabuline.plans import store_jobs, tick_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quantiles_within_one_percent_of_rank(spark, folder):
    valid = tick_jobs.valid_trades(spark, folder)
    est = {r.code: r for r in tick_jobs.approx_price_quantiles(spark, folder).collect()}
    ranked = valid.select("code", "price", F.row_number().over(Window.partitionBy("code").orderBy("price")).alias("rank"),
                          F.count(F.lit(1)).over(Window.partitionBy("code")).alias("n"))
    by_code = {}
    for r in ranked.collect():
        by_code.setdefault(r.code, [None] * r.n)[r.rank - 1] = r.price
    assert set(est) == set(by_code)
    for code, prices in by_code.items():
        n = len(prices)
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, est[code].p50), (0.9, est[code].p90), (0.99, est[code].p99)):
            exact = math.ceil(q * n)
            window = prices[max(0, exact - 1 - slack): min(n, exact + slack)]
            assert got in window, (code, q)


def test_stored_sketches_answer_any_days_within_one_percent_of_rank(spark, folder):
    table = tick_jobs.write_price_sketches(spark, folder)
    trades = tick_jobs.valid_trades(spark, folder).select(
        "code", "price", F.to_date(F.from_utc_timestamp("traded_at", "Asia/Tokyo")).alias("day")).toPandas()
    spans = [("2025-07-01", "2025-12-30"), ("2025-08-05", "2025-09-18"), ("2025-10-01", "2025-10-01")]
    got = [(first, last, r) for first, last in spans for r in tick_jobs.price_quantiles_between(spark, table, first, last).collect()]
    months = tick_jobs.monthly_price_quantiles(spark, folder, table).collect()
    got += [(f"{r.month}-01", f"{r.month}-31", r) for r in months]
    assert len(months) == len({(c, d.strftime("%Y-%m")) for c, d in zip(trades.code, trades.day)})
    by_code = {code: (rows.day.map(str), rows.price) for code, rows in trades.groupby("code")}
    for first, last, r in got:
        days, prices = by_code[r.code]
        prices = prices[(days >= first) & (days <= last)]
        assert r.trades == len(prices)
        for q, price in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = 0.01 * len(prices) + 1
            assert (prices < price).sum() - slack <= q * len(prices) <= (prices <= price).sum() + slack, (r, q)


def test_active_codes_within_five_percent(spark, folder):
    est = {r.day: r.codes for r in tick_jobs.approx_active_codes(spark, folder).collect()}
    ticks = spark.read.parquet(os.path.join(folder, "trade_ticks.parquet"))
    exact = {r.day: r.n for r in ticks.filter(F.col("code").isNotNull())
             .groupBy(F.to_date(F.from_utc_timestamp("traded_at", "Asia/Tokyo")).alias("day"))
             .agg(F.countDistinct("code").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_top_traded_bounds(spark, folder):
    top = tick_jobs.approx_top_traded(spark, folder, k=20).orderBy("rank").collect()
    totals = {r.code: r.v for r in tick_jobs.valid_trades(spark, folder).groupBy("code")
              .agg(F.sum(F.col("price") * F.col("qty")).alias("v")).collect()}
    kth = sorted(totals.values(), reverse=True)[min(20, len(totals)) - 1]
    assert [r.rank for r in top] == list(range(1, min(20, len(totals)) + 1))
    assert len({r.code for r in top}) == len(top)
    for r in top:
        assert abs(r.value - totals[r.code]) <= 0.01 * totals[r.code]
        assert totals[r.code] >= 0.98 * kth


def test_sample_is_reproducible_and_proportional(spark, folder):
    f = 0.01
    a = tick_jobs.tick_sample(spark, folder, f, seed=7)
    b = tick_jobs.tick_sample(spark, folder, f, seed=7)
    assert sorted(r.trade_id for r in a.collect()) == sorted(r.trade_id for r in b.collect())
    valid = tick_jobs.valid_trades(spark, folder)
    assert a.select("trade_id").distinct().count() == a.count()
    assert a.exceptAll(valid).count() == 0
    n_by = {r.code: r["count"] for r in valid.groupBy("code").count().collect()}
    k_by = {r.code: r["count"] for r in a.groupBy("code").count().collect()}
    for code, n in n_by.items():
        k = k_by.get(code, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_forecast_beats_last_close_bar(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fc = store_jobs.price_forecast(spark, folder, as_of="2025-03-24")
    closes = store_jobs.daily_returns(spark, folder).select("code", "day", "close")
    last = (closes.filter(F.col("day") <= "2025-03-24").groupBy("code")
            .agg(F.max_by("close", "day").alias("last")))
    joined = fc.join(closes, ["code", "day"]).join(last, "code").collect()
    assert joined
    for r in joined:
        assert r.predicted_close > 0 and math.isfinite(r.predicted_close)
    mape = sum(abs(r.predicted_close - r.close) / r.close for r in joined) / len(joined)
    naive = sum(abs(r.last - r.close) / r.close for r in joined) / len(joined)
    assert mape <= 1.05 * naive


def test_sampling_before_dedupe_equals_after(spark, data_dir):
    from kabuline.operators import ticks as K

    folder = os.path.join(data_dir, "odd")
    early = tick_jobs.tick_sample(spark, folder, 0.05, seed=3)
    late = K.sample_ticks(tick_jobs.valid_trades(spark, folder), 0.05, seed=3)
    assert early.exceptAll(late).count() == 0 and late.exceptAll(early).count() == 0
