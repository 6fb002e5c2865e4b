"""Results do not depend on how the input is partitioned or shuffled."""

import os

import pytest

from frames import normalize, spark_rows
from kabuline.plans import ingest_jobs, store_jobs, tick_jobs


@pytest.mark.parametrize("job", [
    tick_jobs.daily_bars, tick_jobs.ticks_dedupe, store_jobs.store_dedupe, store_jobs.max_drawdown,
    ingest_jobs.ingest_daily_history, store_jobs.forward_fill_closes,
])
def test_same_rows_with_one_or_many_partitions(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    results = []
    for parts, max_bytes in (("1", str(128 * 1024 * 1024)), ("13", "65536")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            results.append(normalize(spark_rows(job(spark, folder))[1]))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_eligible_bars_read_only_their_days(spark, data_dir):
    from kabuline.plans.tick_jobs import eligible_tick_bars

    plan = eligible_tick_bars(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(traded_at" in plan
