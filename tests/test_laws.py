"""Laws the writing jobs must keep, on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from kabuline.plans import ingest_jobs, listing_jobs, response_jobs, store_jobs, tick_jobs
from kabuline.sources.tables import bar_store, price_responses, trade_ticks


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_response_dedupe_one_row_per_fetch(spark, folder):
    got = response_jobs.response_dedupe(spark, folder)
    raw = price_responses(spark, folder)
    assert got.count() == raw.select("fetch_id").distinct().count()
    assert got.exceptAll(raw).count() == 0


def test_ticks_dedupe_one_row_per_trade(spark, folder):
    got = tick_jobs.ticks_dedupe(spark, folder)
    raw = trade_ticks(spark, folder)
    assert got.count() == raw.select("trade_id").distinct().count()
    first = raw.groupBy("trade_id").agg(F.min("received_at").alias("received_at"))
    assert got.select("trade_id", "received_at").exceptAll(first).count() == 0


def test_quarantine_and_valid_partition_trades(spark, folder):
    bad = tick_jobs.ticks_quarantine(spark, folder)
    valid = tick_jobs.valid_trades(spark, folder)
    total = trade_ticks(spark, folder).select("trade_id").distinct().count()
    assert bad.count() + valid.count() == total
    assert bad.join(valid, "trade_id").count() == 0


def test_store_dedupe_one_row_per_code_day(spark, folder):
    got = store_jobs.store_dedupe(spark, folder)
    keys = bar_store(spark, folder).select("code", F.to_date("datetime").alias("d")).distinct().count()
    assert got.count() == keys
    assert got.exceptAll(bar_store(spark, folder)).count() == 0


def test_upsert_twice_is_the_same(spark, folder):
    from kabuline.plans import ingest as I
    from kabuline.plans.defaults import AS_OF, MONTH, RUN_ID
    from kabuline.sources import stocks_table
    from kabuline.workspace import fresh_location, unique_name
    from kabuline.operators.store import dedupe_store

    spec = I.run_spec(RUN_ID, MONTH, AS_OF)
    name = unique_name("keyed_t")
    stocks_table.save_table(dedupe_store(bar_store(spark, folder)), name, fresh_location(spark, "k"))
    ingest_jobs.merge_run(spark, folder, name, spec)
    once = sorted(map(tuple, stocks_table.read_table(spark, name).collect()), key=str)
    ingest_jobs.merge_run(spark, folder, name, spec)
    twice = sorted(map(tuple, stocks_table.read_table(spark, name).collect()), key=str)
    assert once == twice
    keys = {(r[0], r[1].date()) for r in once}
    assert len(keys) == len(once)


def test_adding_a_word_never_adds_rows(spark, folder):
    base = listing_jobs.eligible_codes(spark, folder).count()
    more = listing_jobs.eligible_codes(spark, folder, words=["ETF・ETN", "PRO Market", "プライム"]).count()
    assert more <= base


def test_listing_history_write_reads_back(spark, folder):
    assert listing_jobs.listing_history(spark, folder).count() > 0
    assert listing_jobs.listing_bad_rows(spark, folder).filter(F.col("reason").isNull()).count() == 0


def test_reconciliation_statuses(spark, folder):
    got = tick_jobs.bar_reconciliation(spark, folder)
    assert {r.status for r in got.select("status").distinct().collect()} <= {"only_provider", "only_ticks", "match", "mismatch"}
    assert got.count() == got.select("code", "day").distinct().count()


def test_rollups_from_the_written_valid_table(spark, folder):
    from frames import normalize, spark_rows
    from kabuline.workspace import fresh_location

    valid, _ = tick_jobs.write_trade_tables(spark, folder, fresh_location(spark, "trades"))
    for job in (tick_jobs.daily_bars, tick_jobs.daily_vwap, tick_jobs.sector_turnover):
        direct = normalize(spark_rows(job(spark, folder))[1])
        via_table = normalize(spark_rows(job(spark, folder, valid_table=valid))[1])
        assert direct == via_table
