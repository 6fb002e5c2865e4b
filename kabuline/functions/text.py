"""Text predicates on columns, matched literally and case-sensitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column | str, words: Sequence[str]) -> Column:
    """True when some word is a literal substring of ``text``.

    No words gives false, a null text gives false, and an empty word is a
    substring of every non-null text.  Nothing is trimmed or folded.
    """
    text = _col(text)
    if not words:
        return F.lit(False)
    hit = None
    for w in words:
        term = F.contains(text, F.lit(w))
        hit = term if hit is None else (hit | term)
    return F.coalesce(hit, F.lit(False))


def count_contained(text: Column | str, words: Sequence[str]) -> Column:
    """Number of words that are literal substrings of ``text`` (0 for null)."""
    text = _col(text)
    total = F.lit(0)
    for w in words:
        total = total + F.when(F.contains(text, F.lit(w)), 1).otherwise(0)
    return F.coalesce(total.cast("int"), F.lit(0))


def with_suffix(code: Column | str, suffix: str) -> Column:
    """``code`` followed by ``suffix`` exactly; null stays null."""
    return F.concat(_col(code), F.lit(suffix))


def strip_suffix(symbol: Column | str, suffix: str) -> Column:
    """``symbol`` without a trailing ``suffix``; other symbols are kept whole."""
    symbol = _col(symbol)
    keep = F.length(symbol) - F.lit(len(suffix))
    return F.when(F.endswith(symbol, F.lit(suffix)), symbol.substr(F.lit(1), keep)).otherwise(symbol)
