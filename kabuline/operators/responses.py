"""Operators over landed provider responses.

A response row is one provider call: six parallel arrays (epoch-millisecond
timestamps and open, high, low, close, volume) in a struct, or an error, or
nothing.  Payload arrays are the bulk of the bytes, so the operators decide
everything they can from the small columns (ids, symbol, request time, array
lengths) and touch the arrays only for the fetches that are finally used.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kabuline.functions.text import strip_suffix, with_suffix
from kabuline.functions.timecols import epoch_ms_to_local, years_before
from kabuline.operators.listings import eligible_rows
from kabuline.schemas import PAYLOAD_FIELDS
from kabuline.settings import EXCHANGE_TZ, EXCLUSION_WORDS, LOOKBACK_YEARS, SYMBOL_SUFFIX

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
RESPONSE_COLUMNS = [
    "fetch_id", "run_id", "symbol", "requested_at", "period_years", "frequency_days", "error", "payload",
]


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per provider call: repeated landings of a fetch are identical,
    so any copy serves.  Retries are other fetch ids and all stay."""
    return responses.dropDuplicates(["fetch_id"])


def payload_lengths(payload: str = "payload") -> Column:
    """The six array lengths in payload order, null for a null array."""
    return F.array(*[
        F.when(F.col(f"{payload}.{f}").isNotNull(), F.size(F.col(f"{payload}.{f}"))) for f in PAYLOAD_FIELDS
    ])


def payload_problem(lengths: str = "lengths") -> Column:
    """``null_array`` when an array is null, ``length_mismatch`` when the
    lengths differ, else null.  Apply to non-null payloads only."""
    ln = F.col(lengths)
    has_null = F.exists(ln, lambda x: x.isNull())
    uneven = F.array_max(ln) != F.array_min(ln)
    return F.when(has_null, F.lit("null_array")).when(uneven, F.lit("length_mismatch"))


def with_usability(responses: DataFrame) -> DataFrame:
    """Add ``lengths``, ``problem`` and ``usable`` (no error, a payload, six
    non-null arrays of one length)."""
    out = responses.withColumn("lengths", F.when(F.col("payload").isNotNull(), payload_lengths()))
    out = out.withColumn("problem", F.when(F.col("payload").isNotNull(), payload_problem()))
    usable = F.col("error").isNull() & F.col("payload").isNotNull() & F.col("problem").isNull()
    return out.withColumn("usable", usable)


def response_state(error: Column, payload_is_null: Column, problem: Column) -> Column:
    """The first that applies: error, missing (no payload), malformed, ok."""
    return (
        F.when(error.isNotNull(), F.lit("error"))
        .when(payload_is_null, F.lit("missing"))
        .when(problem.isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def payload_quarantine(responses: DataFrame) -> DataFrame:
    """Fetches without an error and with a payload that cannot yield bars.
    The arrays are reduced to their lengths before repeated landings are
    dropped, so only small columns are shuffled."""
    checked = with_usability(responses.select("fetch_id", "run_id", "symbol", "error", "payload")).select(
        "fetch_id", "run_id", "symbol", "error", F.col("payload").isNull().alias("payload_null"), "lengths", "problem"
    )
    bad = checked.filter(F.col("error").isNull() & ~F.col("payload_null") & F.col("problem").isNotNull())
    return bad.dropDuplicates(["fetch_id"]).select(
        "fetch_id", "run_id", "symbol", F.col("problem").alias("reason"), "lengths"
    )


LANDING = ["landing_file", "landing_row"]


def landing_columns(df: DataFrame) -> list[Column] | None:
    """The physical identity of each landed row (file and row index) when
    ``df`` reads files directly, else None.  Repeated landings of a fetch are
    identical rows; picking one landing by identity lets the payloads be
    filtered to one copy without shuffling them."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return None
    return [F.col("_metadata.file_path").alias("landing_file"), F.col("_metadata.row_index").alias("landing_row")]


def latest_fetch_per_symbol(responses: DataFrame, run_id: int | None = None) -> DataFrame:
    """Per (run, symbol), the deciding fetch: latest ``requested_at``, then
    largest ``fetch_id``.  Carries only small columns: ids, error, whether the
    payload is null, its lengths and problem, and one landing of the fetch.
    Repeated landings collapse in the partial aggregation before the shuffle."""
    src = responses if run_id is None else responses.filter(F.col("run_id") == run_id)
    landing = landing_columns(src) or [F.lit(None).cast("string").alias(LANDING[0]),
                                       F.lit(None).cast("long").alias(LANDING[1])]
    small = with_usability(src.select("fetch_id", "run_id", "symbol", "requested_at", "error", "payload", *landing)).select(
        "fetch_id", "run_id", "symbol", "requested_at", "error",
        F.col("payload").isNull().alias("payload_null"), "lengths", "problem", *LANDING,
    )
    pick = F.max_by(
        F.struct("fetch_id", "requested_at", "error", "payload_null", "lengths", "problem", *LANDING),
        F.struct("requested_at", "fetch_id"),
    )
    return small.groupBy("run_id", "symbol").agg(pick.alias("f")).select("run_id", "symbol", "f.*")


def explode_payload(responses: DataFrame) -> DataFrame:
    """One row per array position of each fetch: the six arrays zipped by
    position.  Null elements stay null and NaN stays NaN; empty arrays give no
    rows.  Expects usable fetches (equal lengths, no null array)."""
    p = F.col("payload")
    zipped = F.arrays_zip(
        p["timestamp"].alias("ts_ms"),
        *[p[f].alias(f) for f in PRICE_FIELDS],
    )
    keep = [c for c in responses.columns if c != "payload"]
    return responses.select(*keep, F.posexplode(zipped).alias("pos", "bar")).select(
        *keep, "pos", "bar.ts_ms", *[F.col(f"bar.{f}") for f in PRICE_FIELDS]
    )


def one_landing_per_fetch(responses: DataFrame) -> DataFrame:
    """Each provider call once.  When the rows come straight from files, one
    landing per fetch id is chosen from the small columns (file and row
    index) and the full rows are filtered to it with a semi join, which Spark
    broadcasts while the keys are few, so payload arrays are not shuffled; otherwise repeated
    landings are dropped by fetch id."""
    landing = landing_columns(responses)
    if landing is None:
        return dedupe_responses(responses)
    keys = (
        responses.select("fetch_id", *landing)
        .groupBy("fetch_id")
        .agg(F.min(F.struct(*LANDING)).alias("l"))
        .select("l.*")
    )
    cols = responses.columns
    return responses.select(*cols, *landing).join(keys, LANDING, "left_semi").select(*cols)


def payload_bars(responses: DataFrame) -> DataFrame:
    """Bars of every usable fetch, each fetch once."""
    usable = with_usability(one_landing_per_fetch(responses)).filter("usable")
    return explode_payload(usable.select("fetch_id", "run_id", "symbol", "payload"))


def with_local_time(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Add ``datetime`` (wall clock in ``tz`` of ``ts_ms``, milliseconds kept,
    no zone) and ``day`` (its date).  Independent of the session zone."""
    local = epoch_ms_to_local(F.col("ts_ms"), tz)
    return bars.withColumn("datetime", local).withColumn("day", F.to_date(F.col("datetime")))


def lookback(bars: DataFrame, as_of: str | _dt.date, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Bars whose ``day`` lies in [as_of minus ``years``, as_of], both ends
    inclusive; February 29 minus years becomes February 28."""
    end = F.lit(_as_date(as_of))
    return bars.filter((F.col("day") >= years_before(end, years)) & (F.col("day") <= end))


def conform(bars: DataFrame, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """The seven stored columns: bare code, local datetime, and prices and
    volume as doubles with NaN stored as null."""
    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v).alias(c)

    code = F.col("code") if "code" in bars.columns else strip_suffix("symbol", suffix)
    return bars.select(code.alias("code"), F.col("datetime"), *[clean(c) for c in PRICE_FIELDS])


def completed_bars(conformed: DataFrame) -> DataFrame:
    """Bars stamped at exactly 09:00:00.000, i.e. finished trading days rather
    than in-progress bars stamped with the request time."""
    t = F.col("datetime")
    nine = F.timestamp_add("HOUR", F.lit(9), F.to_date(t).cast("timestamp_ntz"))
    return conformed.filter(t == nine)


def run_bars_latest_fetch(responses: DataFrame, run_id: int | None, tz: str = EXCHANGE_TZ,
                          suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Completed bars per run, one per (run, code, day), taken from the fetch
    with the latest request time (then the largest fetch id) among the run's
    usable fetches that carry that day.  ``run_id`` None takes every run.

    Repeated landings of a fetch give identical candidates, so the ``max_by``
    aggregation absorbs them map-side and no separate dedupe shuffle of the
    payloads is needed.  Columns: ``run_id``, the seven stored columns,
    ``day``, ``fetch_id``.
    """
    src = responses if run_id is None else responses.filter(F.col("run_id") == run_id)
    run = with_usability(src).filter("usable")
    bars = with_local_time(explode_payload(run.select("fetch_id", "run_id", "symbol", "requested_at", "payload")), tz)
    shaped = bars.select(
        "run_id", strip_suffix("symbol", suffix).alias("code"), "fetch_id", "requested_at", "datetime", "day",
        *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in PRICE_FIELDS],
    )
    pick = F.max_by(F.struct("datetime", *PRICE_FIELDS, "fetch_id"), F.struct("requested_at", "fetch_id"))
    return completed_bars(shaped).groupBy("run_id", "code", "day").agg(pick.alias("b")).select(
        "run_id", "code", "b.datetime", *[F.col(f"b.{c}") for c in PRICE_FIELDS], "day", "b.fetch_id"
    )


def status_detail(rows: DataFrame, responses: DataFrame, run_id: int, month: str,
                  words: Sequence[str] = EXCLUSION_WORDS, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Each eligible listing row of ``month`` paired with the deciding run
    response of its symbol, with ``status`` and the small response columns
    (including the chosen landing).  Repeated listing rows stay."""
    eligible = eligible_rows(rows, month, words).select(
        "book", "row_no", "code", with_suffix("code", suffix).alias("symbol")
    )
    latest = latest_fetch_per_symbol(responses, run_id).drop("run_id")
    paired = eligible.join(latest, "symbol", "left")
    state = F.when(F.col("code").isNull() | F.col("fetch_id").isNull(), F.lit("missing")).otherwise(
        response_state(F.col("error"), F.col("payload_null"), F.col("problem"))
    )
    return paired.withColumn("status", state).withColumn(
        "message",
        F.when(F.col("status") == "error", F.col("error"))
        .when(F.col("status") == "malformed", F.lit("malformed payload")),
    )


def response_status(rows: DataFrame, responses: DataFrame, run_id: int, month: str,
                    words: Sequence[str] = EXCLUSION_WORDS, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Pair each eligible listing row of ``month`` with the deciding run
    response of its symbol and classify it.

    Columns: book, row_no, code, symbol, fetch_id, status, error, bars.
    ``error`` is the provider message, or ``malformed payload``; ``bars`` is
    the array length of an ok response.  Repeated listing rows stay.
    """
    detail = status_detail(rows, responses, run_id, month, words, suffix)
    return detail.select(
        "book", "row_no", "code", "symbol", "fetch_id", "status", F.col("message").alias("error"),
        F.when(F.col("status") == "ok", F.get(F.col("lengths"), 0)).alias("bars"),
    )


def _as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def as_date(d: str | _dt.date) -> _dt.date:
    """A date parameter given as ``YYYY-MM-DD`` text or a date."""
    return _as_date(d)


def fetch_bars(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """Exploded bars of the chosen fetches only.

    ``chosen`` is small (one row per chosen call), so Spark sends it to the
    tasks and the payload arrays are filtered at the scan side.  When
    ``chosen`` names one landing per fetch and ``responses`` reads files
    directly, the payloads are matched by that landing and exploded with no
    shuffle at all; otherwise repeated landings are dropped by fetch id."""
    landing = landing_columns(responses)
    has_landing = landing is not None and set(LANDING) <= set(chosen.columns)
    if has_landing:
        keys = chosen.filter(F.col(LANDING[0]).isNotNull()).select(*LANDING).distinct()
        src = responses.select("fetch_id", "run_id", "symbol", "payload", *landing)
        picked = src.join(keys, LANDING, "left_semi")
        return explode_payload(picked.select("fetch_id", "run_id", "symbol", "payload"))
    ids = chosen.select("fetch_id").distinct()
    picked = dedupe_responses(responses.join(ids, "fetch_id", "left_semi"))
    return explode_payload(picked.select("fetch_id", "run_id", "symbol", "payload"))
