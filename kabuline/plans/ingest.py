"""The ingest of one provider run into the stocks table, and keyed merges.

Plan of :func:`ingest_rows`::

    listing rows ── eligible (month, words) ── symbol = code + suffix ─┐
    responses ── run R, small columns only ── latest fetch per symbol ─┴─ left join
        └─ status per listing row ─┬─ error / malformed  → fetch errors (side output)
                                   └─ ok → one landing (file, row) per chosen fetch (small)
    responses ── semi join chosen landings ── explode arrays ── local time ── lookback
        ── conform ── join back to the listing rows (repeats repeat) → stocks rows

Decisions are taken on the small columns (ids, request times, array
lengths).  The payload arrays are read by a scan that keeps one landing of
each chosen fetch, identified by file and row index, and are exploded where
they are read: they are never shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuline.functions.timecols import local_date
from kabuline.operators import responses as R
from kabuline.operators.store import with_day
from kabuline.schemas import STOCKS_COLUMNS
from kabuline.settings import EXCHANGE_TZ, EXCLUSION_WORDS, LOOKBACK_YEARS, SYMBOL_SUFFIX
from kabuline.sources import stocks_table


@dataclass(frozen=True)
class RunSpec:
    """One provider run: its id, the listing month it serves and its as-of date.
    A run that lands in parts has a new ``revision`` with each of them."""

    run_id: int
    month: str
    as_of: _dt.date
    years: int = LOOKBACK_YEARS
    tz: str = EXCHANGE_TZ
    words: tuple[str, ...] = EXCLUSION_WORDS
    suffix: str = SYMBOL_SUFFIX
    revision: int | None = None

    @property
    def commit_id(self) -> str:
        return f"run-{self.run_id}" if self.revision is None else f"run-{self.run_id}-{self.revision}"


def run_spec(run_id: int, month: str, as_of: str | _dt.date, years: int = LOOKBACK_YEARS,
             tz: str = EXCHANGE_TZ, words: Sequence[str] = EXCLUSION_WORDS,
             suffix: str = SYMBOL_SUFFIX) -> RunSpec:
    return RunSpec(run_id, month, R.as_date(as_of), years, tz, tuple(words), suffix)


def run_specs(first_requests: DataFrame, tz: str = EXCHANGE_TZ) -> list[RunSpec]:
    """One spec per run, by rising id: its as-of date is the local date of its
    earliest request, its month that date's.  ``first_requests`` holds a
    ``run_id`` and ``first_request`` for each part in which a run landed; their
    number is the run's revision."""
    firsts = first_requests.groupBy("run_id").agg(F.min("first_request").alias("first"), F.count("*").alias("parts"))
    dated = firsts.select("run_id", local_date("first", tz).alias("as_of"), "parts").orderBy("run_id")
    return [RunSpec(r.run_id, r.as_of.strftime("%Y-%m"), r.as_of, tz=tz, revision=r.parts) for r in dated.collect()]


def ingest_status(rows: DataFrame, responses: DataFrame, spec: RunSpec) -> DataFrame:
    """Status of every eligible listing row of the run, with the small
    columns of its deciding response (see
    :func:`kabuline.operators.responses.status_detail`)."""
    return R.status_detail(rows, responses, spec.run_id, spec.month, spec.words, spec.suffix)


def fetch_errors(status: DataFrame) -> DataFrame:
    """Eligible rows whose call failed or returned a malformed payload."""
    return status.filter(F.col("status").isin("error", "malformed")).select(
        "code", "symbol", "status", F.col("message").alias("error")
    )


def ingest_rows(rows: DataFrame, responses: DataFrame, spec: RunSpec,
                status: DataFrame | None = None) -> DataFrame:
    """The stocks rows of one run: for each ok eligible listing row, its bars
    whose local date lies in the lookback window, conformed to the seven
    stored columns.  Repeated listing rows repeat their rows.

    The ok rows (one per eligible listing row, so small) both select the
    payloads to read and are joined back to the bars; callers pass a cached
    ``status`` so it is computed once."""
    status = status if status is not None else ingest_status(rows, responses, spec)
    ok = status.filter(F.col("status") == "ok").select("fetch_id", "code", *R.LANDING)
    own = responses.filter(F.col("run_id") == spec.run_id)  # reaches the payload scan
    bars = R.with_local_time(R.fetch_bars(own, ok), spec.tz)
    bars = R.lookback(bars, spec.as_of, spec.years)
    listing = ok.select("fetch_id", "code")
    return R.conform(bars.drop("symbol").join(listing, "fetch_id"), spec.suffix)


@dataclass
class IngestResult:
    errors: DataFrame
    appended: bool
    status: DataFrame

    def release(self) -> None:
        """Drop the cached status once the side outputs are written."""
        self.status.unpersist()


def ingest_run(rows: DataFrame, responses: DataFrame, spec: RunSpec, table: str = "stocks",
               location: str | None = None) -> IngestResult:
    """Ingest one run into ``table``: create it if absent (keeping its rows),
    append the run's rows in one commit, and return the failed symbols as a
    side output.  A run whose commit is already published is skipped before
    anything is planned, so a restart after a stop never doubles rows."""
    spark = rows.sparkSession
    stocks_table.ensure_table(spark, table, location)
    status = ingest_status(rows, responses, spec)
    if stocks_table.is_committed(spark, table, spec.commit_id):
        return IngestResult(fetch_errors(status), False, status)
    status = status.cache()
    appended = stocks_table.append(ingest_rows(rows, responses, spec, status), table, commit_id=spec.commit_id)
    return IngestResult(fetch_errors(status), appended, status)


def upsert(target: DataFrame, *runs: DataFrame) -> DataFrame:
    """Merge the rows of ``runs`` into a table keyed by code and local date: the
    bar of the last run that has the key stays, else the stored one.  Within a
    run the store rule decides, so merging the same rows twice gives the same
    table.  One grouped aggregation does it all."""
    parts = [df.select(*STOCKS_COLUMNS, F.lit(place).alias("place")) for place, df in enumerate((target, *runs))]
    order = F.struct("place", "datetime", "volume", "close", "open", "high", "low")
    return (with_day(reduce(DataFrame.union, parts)).groupBy("code", "day")
            .agg(F.max_by(F.struct(*STOCKS_COLUMNS), order).alias("b")).select("b.*"))
