"""Every job with a DuckDB statement returns the same rows as DuckDB, on the
small tables and on the copy with nulls, repeats and repeated keys, under
more than one session time zone."""

import os

import pytest

from frames import diff, duckdb_rows, spark_rows
from statements import PAIRS

CASES = [("sf0.001", "Asia/Tokyo"), ("odd", "America/New_York")]


@pytest.mark.parametrize("folder,zone", CASES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, data_dir, folder, zone, name):
    job, sql = PAIRS[name]
    path = os.path.join(data_dir, folder)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark_rows(job(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert diff(got, duckdb_rows(path, sql)) is None
