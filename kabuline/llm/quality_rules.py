"""Quality rules as a short-circuit cascade.

Rules differ in cost and in how much they reject.  The cascade times each rule
and counts its rejections on a few hundred texts, then runs the rules in order
of rejections per second, and a document leaves at the first rule it breaks.
The order changes only the speed: a document is kept if it breaks no rule.

A null text is an empty one and has no words; it breaks the word-count rule.
Repeated rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.tables import id_and_text, load, ready, text_slices, words

SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 300
SAMPLE_CHARS = 20_000


class Measures:
    """Counts of one text, each made when a rule first asks for it."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.data)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: bytes that start a character, less white space."""
        raw = np.frombuffer(self.data, np.uint8)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        return int(np.count_nonzero(((raw & 0xC0) != 0x80) & ~space))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.data.split(b"\n") if x and not x.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a three-word window found twice or more."""
        n = self.n_words
        if n < 4:
            return 0
        h = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        odd = np.uint64(0x9E3779B97F4A7C15)
        key = (h[:-2] * odd + h[1:-1]) * odd + h[2:]
        order = np.argsort(key)
        same = np.flatnonzero(key[order][1:] == key[order][:-1])
        twice = np.zeros(n - 2, bool)
        twice[order[same]] = twice[order[same + 1]] = True
        inside = np.zeros(n, bool)
        for shift in range(3):
            inside[shift:n - 2 + shift] |= twice
        return int(np.count_nonzero(inside))

    @cached_property
    def n_lettered(self) -> int:
        """Words with a letter: an ASCII letter or any character beyond ASCII."""
        return sum(not w.isascii() or w.lower() != w.upper() for w in self.words)


class Rule(NamedTuple):
    name: str
    breaks: Callable[[Measures], bool]


def too_few_words(m: Measures) -> bool:
    return m.n_words < 50


def mostly_repeated(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 50 * m.n_words


def symbol_heavy(m: Measures) -> bool:
    return 10 * m.n_symbols > m.n_words


def odd_word_length(m: Measures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 20 * m.n_words


def repeated_lines(m: Measures) -> bool:
    return 2 * m.n_dup_lines > len(m.lines)


def few_lettered_words(m: Measures) -> bool:
    return 5 * m.n_lettered < 4 * m.n_words


BASE_RULES = (Rule("too_few_words", too_few_words), Rule("mostly_repeated", mostly_repeated))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("odd_word_length", odd_word_length),
    Rule("repeated_lines", repeated_lines),
    Rule("few_lettered_words", few_lettered_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on up to ``sample_rows`` texts of at
    most ``SAMPLE_CHARS`` characters, the only rows the driver sees."""
    text = F.col(text_col)
    sample = docs.where(F.length(text) <= SAMPLE_CHARS).select(text.cast("binary").alias("text")).take(sample_rows)

    def worth(rule: Rule) -> float:
        fresh = [Measures(bytes(r.text)) for r in sample]
        began = time.perf_counter()
        rejected = sum(rule.breaks(m) for m in fresh)
        return (rejected + 0.5) / (time.perf_counter() - began + 1e-6)

    return sorted(rules, key=worth, reverse=True)


def keeps(m: Measures, ordered: Sequence[Rule]) -> bool:
    return not any(rule.breaks(m) for rule in ordered)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its counts, whether it breaks a base rule, and
    whether the cascade keeps it."""
    ready(docs)
    ordered = order_rules(docs, rules, text_col)
    source = id_and_text(docs, id_col, text_col)
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, "
              "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4_000_000):
            rows = []
            for data in batch.column("text"):
                m = Measures(data.as_py())
                failed = any(r.breaks(m) for r in BASE_RULES)
                rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words,
                             failed, not failed and keeps(m, ordered)))
            *counts, failed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(failed), pa.array(kept)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept"])

    return source.mapInArrow(run, schema)


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    ready(docs)
    ordered = order_rules(docs, rules, text_col)
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keeps(Measures(x.as_py().encode() if x.is_valid else None), ordered) for x in batch.column(position)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return measure(load(spark, tables_dir, "documents"))
