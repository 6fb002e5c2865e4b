"""Operators over the rows of monthly listing workbooks.

A listing row is a positional array of cell texts.  Cells are picked by
position with ``get`` so a short row gives null instead of an error, and text
is kept exactly as read: nothing is trimmed, case-folded or width-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuline.functions.text import contains_any, count_contained, with_suffix
from kabuline.settings import (
    CELL_CODE,
    CELL_LIST_DATE,
    CELL_MARKET,
    CELL_NAME,
    CELL_SECTOR33,
    EXCLUSION_WORDS,
    FIRST_DATA_ROW,
    LISTING_SHEET,
    SYMBOL_SUFFIX,
)

_MONTH_OF_BOOK = r"^listed_(\d{4}-\d{2})_"


def book_month(book: str = "book"):
    """The ``YYYY-MM`` month in a book name such as ``listed_2025-12_vol000.xlsx``."""
    m = F.regexp_extract(F.col(book), _MONTH_OF_BOOK, 1)
    return F.when(m != "", m)


def list_rows(rows: DataFrame, month: str | None = None, sheet: str = LISTING_SHEET) -> DataFrame:
    """Data rows of the list sheet, optionally of the books of one month.

    Header rows (row 1) and other sheets, which hold notes, are dropped.  The
    filters reach the Parquet scan.
    """
    out = rows.filter((F.col("sheet") == sheet) & (F.col("row_no") >= FIRST_DATA_ROW))
    if month is not None:
        out = out.filter(F.startswith(F.col("book"), F.lit(f"listed_{month}_")))
    return out


def with_entry_columns(rows: DataFrame) -> DataFrame:
    """Add the positional fields of a listing entry as columns."""
    cells = F.col("cells")
    return rows.select(
        "*",
        F.get(cells, CELL_LIST_DATE).alias("list_date"),
        F.get(cells, CELL_CODE).alias("code"),
        F.get(cells, CELL_NAME).alias("name"),
        F.get(cells, CELL_MARKET).alias("market"),
        F.get(cells, CELL_SECTOR33).alias("sector33"),
        book_month().alias("month"),
    )


def listing_load(rows: DataFrame, month: str | None = None) -> DataFrame:
    """Code and market by position of every data row, blank rows included."""
    return with_entry_columns(list_rows(rows, month)).select(
        "book", "row_no", "list_date", "code", "market"
    )


def exclusion_flags(rows: DataFrame, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Whether each listing row's market contains an exclusion word, and how many."""
    entries = with_entry_columns(list_rows(rows))
    return entries.select(
        "book",
        "row_no",
        "market",
        contains_any("market", words).alias("excluded"),
        count_contained("market", words).alias("matched"),
    )


def eligible_rows(rows: DataFrame, month: str | None, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Listing rows of ``month`` whose market holds no exclusion word.

    A null market is eligible; repeated and null codes stay as their own rows.
    Columns: all entry columns of :func:`with_entry_columns`.
    """
    entries = with_entry_columns(list_rows(rows, month))
    return entries.filter(~contains_any("market", words))


def eligible_codes(rows: DataFrame, month: str | None, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Book, row and code of each eligible row."""
    return eligible_rows(rows, month, words).select("book", "row_no", "code")


def ticker_symbols(eligible: DataFrame, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Provider symbol of each eligible row: its code followed by ``suffix``."""
    return eligible.select("book", "row_no", "code", with_suffix("code", suffix).alias("symbol"))


def distinct_eligible_codes(rows: DataFrame, month: str | None, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Distinct non-null eligible codes of one month."""
    return (
        eligible_rows(rows, month, words)
        .filter(F.col("code").isNotNull())
        .select("code")
        .distinct()
    )


def listed_codes(rows: DataFrame) -> DataFrame:
    """Distinct non-null codes of every list sheet in any book."""
    return (
        with_entry_columns(list_rows(rows))
        .filter(F.col("code").isNotNull())
        .select("code")
        .distinct()
    )


def listing_bad_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot serve as a listing entry, one row per reason.

    ``blank_code``: the code cell is absent, null or only white space (any
    Unicode space, the full-width one included).  ``short_row``: fewer than
    four cells, so no market.  ``duplicate_code``: the same code text appears
    in an earlier row of the same book; the first occurrence is not reported.
    """
    entries = with_entry_columns(list_rows(rows)).withColumn(
        "first_row", F.min("row_no").over(Window.partitionBy("book", "code"))
    )
    first_row = F.col("first_row")
    reasons = F.array(
        F.when(
            F.col("code").isNull() | F.regexp_like(F.col("code"), F.lit(r"(?U)^\s*$")),
            F.lit("blank_code"),
        ),
        F.when(F.size("cells") < 4, F.lit("short_row")),
        F.when(F.col("code").isNotNull() & (F.col("row_no") > first_row), F.lit("duplicate_code")),
    )
    return (
        entries.select(
            "book",
            "row_no",
            F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
            F.array_join(F.col("cells"), "|", "").alias("cells_text"),
        )
    )


def duplicate_listing_codes(rows: DataFrame) -> DataFrame:
    """Codes that occur in two or more rows of the same book."""
    entries = with_entry_columns(list_rows(rows)).filter(F.col("code").isNotNull())
    return (
        entries.groupBy("book", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("row_no")).alias("row_nos"))
        .filter(F.col("rows") >= 2)
    )


def listing_by_month(rows: DataFrame) -> DataFrame:
    """One row per code and month: name, market and 33-sector of the row with
    the smallest (book, row_no)."""
    entries = with_entry_columns(list_rows(rows)).filter(F.col("code").isNotNull())
    first = F.min_by(
        F.struct("name", "market", "sector33", "list_date", "book", "row_no"),
        F.struct("book", "row_no"),
    )
    return (
        entries.groupBy("code", "month")
        .agg(first.alias("r"))
        .select("code", "month", "r.name", "r.market", "r.sector33", "r.list_date", "r.book", "r.row_no")
    )


def _months(by_month: DataFrame) -> list[str]:
    """The months present in the input, in order.  One per monthly list, so
    this is a short piece of metadata, read once to number the months."""
    return sorted(r[0] for r in by_month.select("month").where("month IS NOT NULL").distinct().collect())


def _month_number(months: list[str]):
    """0-based position of ``month`` among the present months."""
    if not months:
        return F.lit(None).cast("int")
    return (F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")) - 1).cast("int")


def listing_history(rows: DataFrame) -> DataFrame:
    """Validity intervals of each code's (name, market, sector33) over the
    monthly lists, a slowly changing dimension of type 2.

    A stretch ends when a month without the code intervenes or an attribute
    changes (null equals null).
    """
    by_month = listing_by_month(rows)
    months = _months(by_month)
    latest = months[-1] if months else None
    w = Window.partitionBy("code").orderBy("idx")

    def prev(c: str):
        return F.lag(c).over(w)

    same = (
        (prev("idx") == F.col("idx") - 1)
        & prev("name").eqNullSafe(F.col("name"))
        & prev("market").eqNullSafe(F.col("market"))
        & prev("sector33").eqNullSafe(F.col("sector33"))
    )
    marked = by_month.withColumn("idx", _month_number(months)).withColumn(
        "starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)
    )
    stretched = marked.withColumn("stretch", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stretched.groupBy("code", "stretch")
        .agg(
            F.first("name").alias("name"),
            F.first("market").alias("market"),
            F.first("sector33").alias("sector33"),
            F.min("month").alias("valid_from"),
            F.max("month").alias("valid_to"),
        )
        .select(
            "code", "name", "market", "sector33", "valid_from", "valid_to",
            (F.col("valid_to") == F.lit(latest)).alias("current"),
        )
    )


def listing_changes(rows: DataFrame) -> DataFrame:
    """Listing events between consecutive monthly lists: ``listed``,
    ``delisted`` and ``segment_change`` (exact text, null differs from text)."""
    by_month = listing_by_month(rows)
    months = _months(by_month)
    keyed = by_month.select("code", _month_number(months).alias("idx"), "market")
    cur = keyed.filter(F.col("idx") > 0).select("code", "idx", F.col("market").alias("new_market"), F.lit(True).alias("in_cur"))
    prev = keyed.filter(F.col("idx") < len(months) - 1).select(
        "code", (F.col("idx") + 1).alias("idx"), F.col("market").alias("old_market"), F.lit(True).alias("in_prev")
    )
    both = cur.join(prev, ["code", "idx"], "full_outer").withColumn(
        "month", F.element_at(F.array(*[F.lit(m) for m in months] or [F.lit(None).cast("string")]), F.col("idx") + 1)
    )
    event = (
        F.when(F.col("in_prev").isNull(), F.lit("listed"))
        .when(F.col("in_cur").isNull(), F.lit("delisted"))
        .when(~F.col("old_market").eqNullSafe(F.col("new_market")), F.lit("segment_change"))
    )
    return (
        both.select(F.col("month"), "code", event.alias("event"), "old_market", "new_market")
        .filter(F.col("event").isNotNull())
    )


def attach_listing_asof(bars: DataFrame, rows: DataFrame, words: Sequence[str] = EXCLUSION_WORDS) -> DataFrame:
    """Attach to each bar (code, day, ...) the listing in force on its day: the
    list row of its code with the greatest list date on or before the day
    (ties: smallest book, row_no).

    An as-of join written as one timeline per code: listing rows and bars are
    unioned, ordered by date with listings first, and each bar takes the last
    listing seen.  No pairs of bars and listings are formed, and the work per
    code is bounded by its own bar and listing count.
    """
    listing = (
        with_entry_columns(list_rows(rows))
        .filter(F.col("code").isNotNull())
        .select(
            "code",
            F.try_to_date(F.col("list_date"), "yyyyMMdd").alias("at"),
            F.struct(
                F.try_to_date(F.col("list_date"), "yyyyMMdd").alias("list_date"),
                F.col("market"),
            ).alias("listing"),
            F.lit(0).alias("kind"),
            F.col("book").alias("tie_book"),
            F.col("row_no").alias("tie_row"),
        )
        .filter(F.col("at").isNotNull())
    )
    bar_cols = [c for c in bars.columns]
    timeline = bars.select(
        F.col("code"),
        F.col("day").alias("at"),
        F.lit(None).cast(listing.schema["listing"].dataType).alias("listing"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("tie_book"),
        F.lit(None).cast("int").alias("tie_row"),
        F.struct(*bar_cols).alias("bar"),
    ).unionByName(listing, allowMissingColumns=True)
    w = (
        Window.partitionBy("code")
        .orderBy("at", "kind", F.col("tie_book").desc(), F.col("tie_row").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seen = timeline.withColumn("in_force", F.last("listing", ignorenulls=True).over(w))
    market = F.col("in_force.market")
    return seen.filter(F.col("kind") == 1).select(
        "bar.*",
        F.col("in_force.list_date").alias("list_date"),
        market.alias("market"),
        F.when(F.col("in_force").isNotNull(), ~contains_any(market, words)).alias("eligible"),
    )
