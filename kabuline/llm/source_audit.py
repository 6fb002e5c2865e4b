"""How far the sources of a language differ in their words.

Terms are counted in one pass over the texts.  Each task keeps the counts of a
block of documents in memory until they are ``BLOCK_POSTINGS``, then gives them
out as runs in the order of terms, one for each shard of terms.  A shard's runs
are merged through a heap into the frequencies of its terms.  Sources are then
compared as if no term occurred in any of them, and a second pass over the
frequencies corrects each pair of sources by the terms that do occur.

A term's share p of a source is ``1 + floor(SCALE * (count + 2) / (all + 2 * terms))``,
and two shares p and q differ by ``floor((p - q)**2 / (p + q))``.  All sums are
exact integers.

Null texts, languages and sources count as empty.  A source without terms is
compared like any other, every repeated row counts, and an empty table gives no
rows.  A language without kept terms has pairs of value 0.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabuline.llm.tables import load, ready, saved, text_slices

#: Terms are runs of letters and of all characters beyond ASCII, A to Z in lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LEAST_DOCS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
#: Counts that a task holds before it gives them out.
BLOCK_POSTINGS = 400_000
#: Runs merged at a time.
FAN_IN = 256
#: Cells of the matrix of terms and sources that a task compares at a time.
CELLS = 1_000_000
RUNS = pa.schema([("shard", pa.int32()), ("lang", pa.string()), ("terms", pa.list_(pa.binary())), ("docs", pa.list_(pa.int64())),
                  ("sizes", pa.list_(pa.int32())), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


def block_runs(counts: dict, docs: dict, shards: int) -> Iterator[pa.RecordBatch]:
    """A block's postings by language, one run for each shard, in order of terms.

    ``sizes`` says how many of the run's ``sources`` and ``counts`` belong to each term."""
    for lang, spread in docs.items():
        postings: dict = {term: ([], []) for term in spread}
        for (of, source), found in counts.items():
            if of == lang:
                for term, n in found.items():
                    sources, numbers = postings[term]
                    sources.append(source)
                    numbers.append(n)
        runs: list = [[] for _ in range(shards)]
        for term in sorted(postings):
            runs[crc32(term) % shards].append(term)
        out = [{"shard": shard, "lang": lang, "terms": run, "docs": [spread[t] for t in run], "sizes": [len(postings[t][0]) for t in run],
                "sources": [s for t in run for s in postings[t][0]], "counts": [n for t in run for n in postings[t][1]]}
               for shard, run in enumerate(runs) if run]
        yield pa.RecordBatch.from_pylist(out, RUNS)


def postings(found: list, docs: list, sizes: list, sources: list, counts: list) -> Iterator[tuple]:
    """Each term of a run with its documents, sources and counts."""
    at = 0
    for term, n, size in zip(found, docs, sizes):
        yield term, n, sources[at:at + size], counts[at:at + size]
        at += size


def merged(runs: list, least_docs: int = 0) -> Iterator[tuple]:
    """The postings of sorted runs in order, added up for each term that has
    enough documents."""
    for term, same in groupby(heapq.merge(*runs), itemgetter(0)):
        parts = list(same)
        docs = sum(part[1] for part in parts)
        if docs >= least_docs:
            total: dict = {}
            for _, _, sources, counts in parts:
                for source, n in zip(sources, counts):
                    total[source] = total.get(source, 0) + n
            yield term, docs, list(total), list(total.values())


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCS, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``lang``, ``term``, and its ``counts`` in the ``sources`` that have it,
    for terms in at least ``least_docs`` documents of the language."""
    shards = int(ready(docs).conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, spread = defaultdict(Counter), defaultdict(Counter)
        for batch in text_slices(batches, 1_000_000):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = terms(text)
                counts[lang, source].update(found)
                spread[lang].update(set(found))
            if sum(map(len, counts.values())) >= block_postings:
                yield from block_runs(counts, spread, shards)
                counts, spread = defaultdict(Counter), defaultdict(Counter)
        yield from block_runs(counts, spread, shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(len(batch)) for row in zip(*(c.to_pylist() for c in batch.slice(i, 1).columns)))
        for (_, lang), same in groupby(rows, itemgetter(0, 1)):
            runs: list = []
            for _, _, *columns in same:
                runs.append(postings(*columns))
                if len(runs) == FAN_IN:
                    runs = [list(merged(runs))]
            kept = [{"lang": lang, "term": term.decode(), "sources": sources, "counts": counts}
                    for term, _, sources, counts in merged(runs, least_docs)]
            yield pa.RecordBatch.from_pylist(kept, FREQUENCIES)

    runs = texts(docs).mapInArrow(index, "shard int, lang string, terms array<binary>, docs array<long>, sizes array<int>, sources array<string>, counts array<long>")
    return runs.repartition(shards, "shard").sortWithinPartitions("shard", "lang").mapInArrow(
        merge, "lang string, term string, sources array<string>, counts array<long>")


FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and UTF-8 ``text``, with nulls as empty."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return docs.select(empty("lang").alias("lang"), empty("source").alias("source"), empty("text").cast("binary").alias("text"))


def shares(counts: np.ndarray, every: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 2) / every)``, by long division so that no
    step exceeds 64 bits."""
    rest, out = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // every
        rest = rest % every
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(words: list[str], counts: np.ndarray, totals: np.ndarray, kept: int) -> tuple[np.ndarray, list[list[tuple[int, str]]]]:
    """For a language's terms and their ``counts`` by source: what each pair of
    sources differs by beyond sources without any term, and each source's
    terms that stand out most from the language."""
    every = totals + 2 * kept
    p, without = shares(counts, every), shares(np.zeros_like(totals), every)
    q = shares(counts.sum(1), np.int64(totals.sum() + 2 * kept))
    pairs, standing = np.zeros((len(totals), len(totals)), np.int64), []
    for s in range(len(totals)):
        has = np.flatnonzero(counts[:, s])
        more = difference(p[has, s, None], p[has]) - difference(without[s], without)
        more[(counts[has] > 0) & (np.arange(len(totals)) < s)] = 0  # the other source has counted it
        pairs[s] += more.sum(0)
        pairs[:, s] += more.sum(0)
        over = has[p[has, s] > q[has]]
        value = difference(p[over, s], q[over])
        if len(value) > TOP_TERMS:
            least = np.partition(value, -TOP_TERMS)[-TOP_TERMS]
            over, value = over[value >= least], value[value >= least]
        best = heapq.nsmallest(TOP_TERMS, ((-v, words[i].encode()) for v, i in zip(value.tolist(), over.tolist())))
        standing.append([(-v, word.decode()) for v, word in best])
    return pairs, standing


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """For each ``lang`` and ``source``: as part ``pair`` every other source of
    the language, and as part ``term`` the ``TOP_TERMS`` terms that stand out,
    with their ``value`` and ``rank``."""
    frequencies = saved(term_frequencies(docs, least_docs, block_postings), "frequencies")
    kept = frequencies.groupBy("lang").agg(F.count("*").alias("kept"))
    counted = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
               .groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("total")))
    groups = saved(texts(docs).select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(kept, "lang", "left")
                   .fillna(0, ["total", "kept"]), "sources")
    # The result has a row for each pair of these, so they are few.
    by_lang: dict = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        by_lang[row.lang].append((row.source, row.total, row.kept))

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for start, stop in zip(cuts, cuts[1:]):
                sources, totals, kept = zip(*by_lang[langs[start]])
                place = {s: i for i, s in enumerate(sources)}
                for at in range(start, stop, step := max(1, CELLS // len(sources))):
                    part = batch.slice(at, min(step, stop - at))
                    counts = np.zeros((len(part), len(sources)), np.int64)
                    listed = part.column("sources")
                    line = np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())
                    counts[line, [place[s] for s in listed.flatten().to_pylist()]] = part.column("counts").flatten().to_numpy()
                    more, standing = compare(part.column("term").to_pylist(), counts, np.array(totals, np.int64), kept[0])
                    pairs[langs[start]] = pairs.get(langs[start], 0) + more
                    yield rows([(langs[start], s, "term", word, v) for s, best in zip(sources, standing) for v, word in best])
        for lang, more in pairs.items():
            sources = [s for s, *_ in by_lang[lang]]
            yield rows([(lang, s, "pair", t, int(v)) for s, line in zip(sources, more) for t, v in zip(sources, line) if s != t])

    found = saved(frequencies.mapInArrow(correct, "lang string, source string, part string, item string, value long"), "divergence")
    p = F.expr(f"1 + (2 * {SCALE}) div greatest(total + 2 * kept, 1)")
    one = groups.select("lang", "source", "kept", p.alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), p.alias("q"))
    corrections = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("more"))
    pairs = (one.join(other, "lang").where("source != item").join(corrections, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.expr("kept * (((p - q) * (p - q)) div (p + q)) + coalesce(more, 0)").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(found.where("part = 'term'")).where(F.col("rank") <= TOP_TERMS))


def rows(found: list[tuple]) -> pa.RecordBatch:
    names = ("lang", "source", "part", "item", "value")
    return pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in found],
                                      pa.schema([*((c, pa.string()) for c in names[:4]), ("value", pa.int64())]))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return divergence(load(spark, tables_dir, "documents"))
