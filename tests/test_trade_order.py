"""Volume bars, price outliers, bursts and similar stocks against plain loops
over made-up rows, for slices and blocks of any size."""

import datetime as dt
import math
import random
from statistics import correlation, median

import pytest

from kabuline.operators import similar, trade_order

START = dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
COLUMNS = "trade_id long, code string, traded_at timestamp, seq long, price double, qty double"


@pytest.fixture(scope="module")
def trades():
    """One busy code, a quiet one, equal instants, a night between days and one huge trade."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        code = "hot" if i % 6 else "calm"
        second = rng.choice([0, 86_400]) + rng.randrange(0, 9000, 15)
        rows.append((i, code, START + dt.timedelta(seconds=second), rng.randrange(3), rng.choice([100.0, 101.0, 103.0, 90.0]), float(rng.choice([100, 300, 1]))))
    return [*rows, (600, "hot", START + dt.timedelta(seconds=61), 9, 100.0, 12_345.0), (601, "one", START, 1, 5.0, 2000.0)]


def by_code(trades):
    for code in {t[1] for t in trades}:
        yield code, sorted((t for t in trades if t[1] == code), key=lambda t: (t[2], t[3], t[0]))


def rows(df):
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else round(v, 6) if isinstance(v, float) else v
    return sorted(tuple(map(utc, r)) for r in df.collect())


@pytest.mark.parametrize("minutes", [1, 45, 10_000])
def test_volume_bars(spark, trades, minutes):
    want = []
    for code, own in by_code(trades):
        bars, upto = {}, 0.0
        for t in own:
            left = t[5]
            while left:
                n = int(upto // 1000)
                held = min(left, (n + 1) * 1000 - upto)
                bars.setdefault(n, []).append((t, held))
                upto, left = upto + held, left - held
        for n, parts in bars.items():
            prices, volume = [t[4] for t, _ in parts], sum(h for _, h in parts)
            want.append((code, n, parts[0][0][2], parts[-1][0][2], prices[0], max(prices), min(prices), prices[-1], volume,
                         round(sum(t[4] * h for t, h in parts) / volume, 6)))
    got = rows(trade_order.volume_bars(spark.createDataFrame(trades[::-1], COLUMNS), 1000.0, minutes))
    assert got == sorted(want)


@pytest.mark.parametrize("minutes", [1, 45, 10_000])
def test_price_outliers(spark, trades, minutes):
    want = []
    for code, own in by_code(trades):
        for t in own:
            recent = [o[4] for o in own if t[2] - dt.timedelta(minutes=10) <= o[2] < t[2]]
            if len(recent) >= 5 and abs(t[4] / median(recent) - 1) > 0.015:
                want.append((t[0], code, t[2], t[4], median(recent), round(t[4] / median(recent) - 1, 6)))
    got = rows(trade_order.price_outliers(spark.createDataFrame(trades[::-1], COLUMNS), 10, slice_minutes=minutes))
    assert want and got == sorted(want)


@pytest.mark.parametrize("minutes", [1, 45, 10_000])
def test_bursts(spark, trades, minutes):
    want = []
    for code, own in by_code(trades):
        run = []
        for t in [*own, None]:
            if run and (t is None or t[2] - run[-1][2] > dt.timedelta(seconds=30)):
                if len(run) >= 5:
                    want.append((code, run[0][2], run[-1][2], len(run), sum(x[5] for x in run), run[0][4], run[-1][4]))
                run = []
            run.append(t)
    got = rows(trade_order.trading_bursts(spark.createDataFrame(trades[::-1], COLUMNS), 30, slice_minutes=minutes))
    assert want and got == sorted(want)


@pytest.mark.parametrize("block", [2, 100])
def test_similar_stocks(spark, block):
    rng = random.Random(5)
    market = [rng.gauss(0, 0.01) for _ in range(40)]
    own = {f"c{i}": {d: (0.2 * i) * m + rng.gauss(0, 0.01) for d, m in enumerate(market) if rng.random() < 0.9} for i in range(7)}
    own |= {"flat": dict.fromkeys(range(40), 0.013), "short": {1: 0.1, 2: 0.2}, "twin": own["c1"]}
    day = dt.date(2025, 1, 1)
    frame = spark.createDataFrame([(c, day + dt.timedelta(d), r) for c, x in own.items() for d, r in x.items()]
                                  + [("c1", dt.date(2025, 6, 1), None), ("c2", dt.date(2025, 6, 1), math.nan), ("none", day, math.inf)], "code string, day date, ret double")
    want = []
    for code, x in own.items():
        found = []
        for peer, y in own.items():
            common = sorted(x.keys() & y.keys())
            if peer != code and len(common) >= 20 and "flat" not in (code, peer):
                found.append((-round(correlation([x[d] for d in common], [y[d] for d in common]), 6), peer, len(common)))
        want += [(code, rank, peer, -c, n) for rank, (c, peer, n) in enumerate(sorted(found)[:3], 1)]
    assert rows(similar.similar_stocks(frame, 3, 20, block)) == sorted(want)
    assert similar.similar_stocks(frame.limit(0)).count() == 0


def test_bursts_sum_trades_up_before_they_sort_them(spark, trades):
    plan = trade_order.trading_bursts(spark.createDataFrame(trades, COLUMNS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Window")


def test_two_blocks_are_compared_with_each_other_only():
    rng = random.Random(7)
    series = [[rng.gauss(0, 1) for _ in range(30)] for _ in range(5)]
    sides = [similar.series_matrix([range(30)] * len(x), x, 30) for x in (series[:2], series[2:])]
    corr, common = similar.correlations(*sides)
    assert corr.shape == (2, 3) and (common == 30).all()
    assert corr.tolist() == [[pytest.approx(correlation(x, y)) for y in series[2:]] for x in series[:2]]
