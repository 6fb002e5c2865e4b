"""The ingest from files: a folder of listing workbooks and a folder of landed
provider responses in, one stocks table out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.operators.listings import book_month
from kabuline.plans import ingest as I
from kabuline.schemas import FETCH_ERRORS
from kabuline.settings import LISTING_SHEET
from kabuline.sources import stocks_table
from kabuline.sources.response_files import read_response_files
from kabuline.sources.workbooks import check_workbooks, scan_workbooks, workbook_rows
from kabuline.workspace import fresh_location, unique_name


class ListingNotUsable(ValueError):
    """A month's listing is absent, or one of its workbooks can't be used."""


def require_listing(month: str, books: dict[str, list[str]]) -> None:
    """Stop unless the month has workbooks and all are ok.  ``books`` holds by
    month the workbooks that are not, with what is wrong."""
    if month not in books:
        raise ListingNotUsable(f"there is no listing workbook for {month}")
    if books[month]:
        raise ListingNotUsable("; ".join(books[month]))


def books_by_month(checked: DataFrame) -> dict[str, list[str]]:
    """``check_workbooks`` by month, for ``require_listing``: one short entry per
    monthly list."""
    fault = F.when(F.col("status") != "ok", F.concat_ws(" is ", "book", "status"))
    months = checked.groupBy(book_month().alias("month")).agg(F.sort_array(F.collect_list(fault)).alias("faults"))
    return {r.month: r.faults for r in months.filter("month IS NOT NULL").collect()}


def landed_specs(landed: DataFrame, listing: DataFrame) -> list[I.RunSpec]:
    """One spec per run.  Its revision is a digest of the run's fetches and its
    month's listing rows, so it changes when more of either lands, and not with
    their order, their files or their repeats."""
    fetches = landed.groupBy("run_id", "fetch_id").agg(F.min("requested_at").alias("first"))
    runs = fetches.groupBy("run_id").agg(F.min("first").alias("first_request"), F.bit_xor(F.xxhash64("fetch_id")).alias("digest"))
    lines = listing.select(book_month().alias("month"), "book", "row_no", "cells").distinct()
    months = {r.month: r.digest for r in lines.groupBy("month").agg(F.bit_xor(F.xxhash64("book", "row_no", "cells")).alias("digest")).collect()}
    digests = {r.run_id: r.digest for r in runs.select("run_id", "digest").collect()}
    return [replace(s, revision=(digests[s.run_id] ^ months.get(s.month, 0)) & (2**63 - 1)) for s in I.run_specs(runs)]


def ingest_files(spark: SparkSession, workbooks: str, responses: str, table: str = "stocks",
                 errors_table: str = "fetch_errors", rejected_table: str = "rejected_response_lines",
                 sheet: str = LISTING_SHEET) -> DataFrame:
    """Bring ``table`` up to date with every run in the response files.

    Workbooks and responses may land late, in parts and in any order: call it
    after each landing with the same folders.  A run is appended in one commit,
    and a run of which more has landed since takes the place of its earlier rows
    in one step, so readers never miss it.  Nothing new changes nothing.

    Tables that are absent are created.  Failed fetches go to ``errors_table``
    and lines that are no responses, once each, to ``rejected_table``.  A run
    whose monthly listing is missing or damaged waits, adds nothing and stops no
    other run.  Returns one row per run: ``run_id``, ``month``, ``appended`` and
    the ``error`` that stopped it.
    """
    root = fresh_location(spark, "file-ingest")
    valid, rejected = read_response_files(spark, responses)
    stocks_table.ensure_table(spark, rejected_table, schema=rejected.schema)
    known = stocks_table.read_table(spark, rejected_table)
    stocks_table.append(rejected.distinct().join(known, ["file", "line"], "left_anti"), rejected_table)
    landed = stocks_table.save_table(valid, unique_name("landed_responses"), root)
    books = books_by_month(check_workbooks(spark, workbooks, sheet))
    rows = workbook_rows(scan_workbooks(spark, workbooks, sheet)).withColumn("sheet", F.lit(LISTING_SHEET))
    listing = stocks_table.save_table(rows, unique_name("landed_listing"), root)

    stocks_table.ensure_table(spark, table)
    stocks_table.ensure_table(spark, errors_table, schema=FETCH_ERRORS)
    done = {t: stocks_table.commits(spark, t) for t in (errors_table, table)}
    fresh: dict[str, dict[str, DataFrame]] = {t: {} for t in done}
    earlier: dict[str, set[str]] = {t: set() for t in done}
    report, cached = [], []
    for spec in landed_specs(landed, listing):
        try:
            require_listing(spec.month, books)
        except ListingNotUsable as reason:
            report.append((spec.run_id, spec.month, False, str(reason)))
            continue
        report.append((spec.run_id, spec.month, spec.commit_id not in done[table], None))
        if all(spec.commit_id in ids for ids in done.values()):
            continue
        status = I.ingest_status(listing, landed, spec).cache()
        cached.append(status)
        outputs = {errors_table: I.fetch_errors(status).withColumn("run_id", F.lit(spec.run_id).cast("long")),
                   table: I.ingest_rows(listing, landed, spec, status)}
        for name, ids in done.items():
            if spec.commit_id not in ids:
                before = {c for c in ids if c == f"run-{spec.run_id}" or c.startswith(f"run-{spec.run_id}-")}
                earlier[name] |= before
                if before:
                    fresh[name][spec.commit_id] = outputs[name]
                else:
                    stocks_table.append(outputs[name], name, spec.commit_id)
    for name, writes in fresh.items():
        if writes:
            stocks_table.supersede(writes, name, earlier[name])
    for status in cached:
        status.unpersist()
    return spark.createDataFrame(report, "run_id long, month string, appended boolean, error string")
