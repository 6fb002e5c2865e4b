"""Interpolated modified Kneser-Ney language model of any order from two words on.

Counting runs in Spark.  The model lives in the session's shared folder as
sorted arrays, which scoring tasks map into memory instead of loading them:

* ``words``: 64-bit hashes of the training words, with their counts and numbers.
  Frequent words have small numbers, so runs of them take few bytes.
* For runs of two words up to the order: hashes of the runs, with ``SUMS``.  The longest runs have only their count in the texts; for others
  the count is in how many longer runs they come last.  The other sums tell
  what follows a run: how often anything does, and how many words do once,
  twice, and more often.
* The same sums for single words, by word number.

Each array is cut into shards by the leading bits of the hash, so that sorted
keys read them from front to back, and a word after which a third of the corpus
comes spreads over all shards.  The shared folder must be mounted at the same
path on the driver and every worker (a local, NFS or FUSE path).

A text is its words and one end mark, after marks of the start.  Null and empty
texts are the end mark alone.  Repeated rows are counted and scored each on its
own.  Without training rows every text scores zero, as only one outcome is known.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kabuline.llm.tables import id_and_text, load, lower_words, ready, text_slices
from kabuline.workspace import fresh_location

END = np.int64(xxh64_intdigest(b"\n") - (1 << 63))
COUNT_BYTES, SCORE_BYTES = 16_000_000, 5_000_000
SHARD_TOKENS = 2_000_000
BUCKETS = 1 << 16
ORDER = 3
SUMS = ("count", "followed", "once", "twice", "more")
HELD_OUT = (7, 2)


def word_hashes(data: bytes | None) -> np.ndarray:
    """Signed 64-bit hashes of the lower-case words and the end mark."""
    found = lower_words(data)
    h = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    return np.append((h ^ np.uint64(1 << 63)).view(np.int64), END)


def pair_hashes(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Signed 64-bit hashes of pairs of word numbers, or of a run's hash and a number."""
    h = previous.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    for shift in (32, 29):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(32))).view(np.int64)


def run_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Signed 64-bit hashes of runs of word numbers; of one word, its number."""
    return reduce(pair_hashes, words)


def distinct_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` with the inverse, faster where keys repeat often."""
    code, distinct = pd.factorize(keys)
    order = np.argsort(distinct)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return distinct[order], place[code]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; it grows with the key."""
    return ((keys >> 32) + (1 << 31)) * shards >> 32


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys)
    held = keys[order]
    return order, np.flatnonzero(np.append(True, held[1:] != held[:-1]))


def local_path(location: str) -> str:
    """The path of a shared folder as the workers' file system has it."""
    scheme, colon, rest = location.partition(":")
    if not colon:
        return location
    if scheme != "file":
        raise ValueError(f"the model is mapped into memory and needs a mounted shared folder, not {location}")
    return "/" + rest.lstrip("/")


@dataclass(frozen=True)
class SortedArrays:
    """Sorted 64-bit keys with counts, in ``sizes`` entries by shard.  A key's
    number is its rank by count in its shard, times the shards, plus its shard."""

    folder: str
    name: str
    sizes: tuple[int, ...]

    def file(self, shard: int, part: str) -> str:
        return os.path.join(self.folder, f"{self.name}-{shard:06d}.{part}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted ``keys``: each key's number, or -1, and its count, or 0."""
        number, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        ends = np.searchsorted(shard_of(keys, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for shard, size in enumerate(self.sizes):
            mine = slice(ends[shard], ends[shard + 1])
            if not size or mine.start == mine.stop:
                continue
            held = np.memmap(self.file(shard, "keys"), np.int64, "r")
            at = np.minimum(np.searchsorted(held, keys[mine]), size - 1)
            hit = held[at] == keys[mine]
            ranks, counts = (mapped(self.file(shard, part), size)[at].astype(np.int64) for part in ("ranks", "counts"))
            number[mine] = np.where(hit, ranks * len(self.sizes) + shard, -1)
            count[mine] = np.where(hit, counts, 0)
        return number, count

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        ranks = np.empty_like(counts)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        write_array(self.file(shard, "keys"), keys)
        write_array(self.file(shard, "ranks"), smallest(ranks))
        write_array(self.file(shard, "counts"), smallest(counts))


def smallest(values: np.ndarray) -> np.ndarray:
    """The values, none below 0, in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(values.max()))


def mapped(path: str, size: int) -> np.ndarray:
    """A file of ``size`` numbers that ``smallest`` made."""
    raw = np.memmap(path, np.uint8, "r")
    return raw.view(f"u{len(raw) // size}")


def write_array(path: str, values: np.ndarray) -> None:
    """Write under another name first, so that a task which is run again, or
    twice at once, never leaves half a file."""
    attempt = f"{path}.{os.getpid()}.{np.random.default_rng().integers(1 << 62):x}"
    values.tofile(attempt)
    os.replace(attempt, path)


PACKED = "shard int, size int, widths binary, planes binary"


def packed(shard: np.ndarray, words: list[np.ndarray], sums: list[np.ndarray]) -> pa.RecordBatch:
    """One row per shard with its part of the columns, compressed.  They are
    sorted by their first words, of which only the steps are kept, and the first
    bytes of all numbers lie together, then the second: runs of words are most
    of what is shuffled."""
    order = np.argsort(words[0] if len(words) == 1 else words[0] * (words[1].max() + 1) + words[1])
    order = order[np.argsort(smallest(shard)[order], kind="stable")]
    shard, columns = shard[order], [x[order].astype(np.int64, copy=False) for x in (*words, *sums)]
    cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    steps = np.diff(columns[0], prepend=0)
    steps[cuts] = columns[0][cuts]
    columns[0] = steps
    widths = [-(-int(x.view(np.uint64).max()).bit_length() // 8) for x in columns]
    planes = np.concatenate([x.view(np.uint8).reshape(-1, 8)[:, :w].T for x, w in zip(columns, widths)])
    codec, ends = pa.Codec("zstd", 1), np.append(cuts[1:], len(shard))
    data = [codec.compress(planes[:, a:b].tobytes(), asbytes=True) for a, b in zip(cuts, ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[cuts], pa.int32()), pa.array(ends - cuts, pa.int32()), pa.array([bytes(widths)] * len(cuts), pa.binary()), pa.array(data, pa.binary())],
        names=["shard", "size", "widths", "planes"])


def unpacked(size: int, widths: bytes, data: pa.Buffer) -> list[np.ndarray]:
    """The columns of one row of ``packed``."""
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, size * sum(widths)), np.uint8).reshape(-1, size)
    columns, at = [], 0
    for width in widths:
        column = np.zeros((size, 8), np.uint8)
        column[:, :width] = planes[at:at + width].T
        columns.append(column.view(np.int64)[:, 0])
        at += width
    return [np.cumsum(columns[0]), *columns[1:]]


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Shard by shard, the columns that ``packed`` was given, of batches sorted by shard."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for shard, parts in groupby(rows, key=lambda row: row[0].as_py()):
        held = [unpacked(size.as_py(), widths.as_py(), data.as_buffer()) for _, size, widths, data in parts]
        yield shard, [np.concatenate(column) for column in zip(*held)]


@dataclass(frozen=True)
class Runs:
    """Runs of ``length`` words with their ``SUMS``, in files by shard.

    Single words lie in the order of their numbers.  Longer runs lie in buckets
    by the leading bits of their hash, and of the rest 32 bits are kept: a run
    that is not there is taken for another once in some 100 million times.  Few
    combinations of sums differ, so a run has the place of its own in a table."""

    folder: str
    length: int
    shards: int
    block: int
    longer: bool

    def file(self, shard: int, part: str) -> str:
        return os.path.join(self.folder, f"runs{self.length}-{shard:06d}.{part}")

    def shard(self, words: list[np.ndarray]) -> np.ndarray:
        keys = run_hashes(words)
        return (keys % self.shards if self.length == 1 else shard_of(keys, self.shards)).astype(np.int32)

    def write(self, shard: int, keys: np.ndarray, sums: np.ndarray) -> None:
        """Write a shard's distinct keys, or numbers, and their sums; and how
        many counts are 1 to 4, and above 0."""
        if self.length == 1:
            dense = np.zeros((len(sums), self.block), np.int64)
            dense[:, keys // self.shards] = sums
            sums = dense
        else:
            bucket, rest = shard_of(keys, self.shards * BUCKETS) % BUCKETS, keys & 0xFFFFFFFF
            order = np.argsort(bucket << 32 | rest)
            sums = sums[:, order]
            write_array(self.file(shard, "keys"), rest[order].astype(np.uint32))
            write_array(self.file(shard, "buckets"), np.searchsorted(bucket[order], np.arange(BUCKETS + 1)).astype(np.uint32))
        order, cuts = grouped(run_hashes(list(sums)))
        row = np.empty(len(order), np.int64)
        row[order] = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(order)))
        write_array(self.file(shard, "rows"), smallest(row))
        write_array(self.file(shard, "table"), sums[:, order[cuts]].T)
        count = sums[0]
        write_array(self.file(shard, "kinds"), np.array([*((count == k).sum() for k in range(1, 5)), (count > 0).sum(), count.sum()], np.int64))

    def kinds(self) -> tuple[int, ...]:
        """What ``write`` says of the counts, over all shards."""
        files = [self.file(shard, "kinds") for shard in range(self.shards)]
        return tuple(sum((np.fromfile(f, np.int64) for f in files if os.path.exists(f)), np.zeros(6, np.int64)).tolist())

    def place(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Where the keys would lie in a shard, whether they do, and its size."""
        if self.length == 1:
            return keys // self.shards, np.full(len(keys), True), self.block
        held, starts = (np.memmap(self.file(shard, part), np.uint32, "r") for part in ("keys", "buckets"))
        bucket, rest = shard_of(keys, self.shards * BUCKETS) % BUCKETS, (keys & 0xFFFFFFFF).astype(np.uint32)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        high, last = end, len(held) - 1
        for _ in range(int((end - low).max()).bit_length()):
            middle = (low + high) >> 1
            above = (low < high) & (held[np.minimum(middle, last)] < rest)
            low, high = np.where(above, middle + 1, low), np.where(above, high, middle)
        at = np.minimum(low, last)
        return at, (low < end) & (held[at] == rest), len(held)

    def find(self, words: list[np.ndarray]) -> np.ndarray:
        """The sums of each run; 0 for runs that are not there or have a word
        of number -1."""
        sums = len(SUMS) if self.longer else 1
        out = np.zeros((len(words[0]), sums), np.int64)
        keys = run_hashes(words)
        shard = np.where(np.min(words, 0) >= 0, self.shard(words), -1)
        order = np.argsort(keys)
        order = order[np.argsort(shard[order], kind="stable")]
        keys, shard = keys[order], shard[order]
        found = np.zeros_like(out)
        for s in np.unique(shard[shard >= 0]):
            if not os.path.exists(self.file(s, "kinds")):
                continue
            mine = slice(*np.searchsorted(shard, [s, s + 1]))
            at, hit, size = self.place(s, keys[mine])
            table = np.memmap(self.file(s, "table"), np.int64, "r").reshape(-1, sums)
            found[mine] = table[mapped(self.file(s, "rows"), size)[at]] * hit[:, None]
        out[order] = found
        return out.T


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the ``kinds`` of counts for runs of each length."""

    words: SortedArrays
    runs: tuple[Runs, ...]
    tokens: int
    kinds: tuple[tuple[int, ...], ...]

    @property
    def distinct(self) -> int:
        """Distinct training tokens."""
        return sum(self.words.sizes)

    def log_probabilities(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts laid end to end and the places where they start: each
        token's count in training and log10 probability after those before."""
        word, back = distinct_sorted(hashes)
        number, count = (x[back] for x in self.words.find(word))
        start = start_mark(self.words)
        words = before(number, starts, len(self.runs), start)
        # The run before a token's last word is that of the token before, or only marks of the start.
        previous, held = np.arange(-1, len(hashes) - 1), None
        previous[starts] = len(hashes)
        p = np.full(len(hashes), 1 / (self.distinct + 1))
        for runs, kinds in zip(self.runs, self.kinds):
            off = discounts(kinds)
            if runs.length == 1:
                total, taken = kinds[5], off[1:] @ [*kinds[:2], kinds[4] - sum(kinds[:2])]
            else:
                total, *follow = held[1:, previous]
                taken = off[1:] @ follow
            held = runs.find([np.append(w, start) for w in words[-runs.length:]])
            seen = held[0, :-1]
            known = np.maximum(total, 1)
            p = np.where(total > 0, (np.maximum(seen - off[np.minimum(seen, 3)], 0) + taken * p) / known, p)
        return count, np.log10(p)


def start_mark(words: SortedArrays) -> int:
    """The number of the mark of the start, above those of all words."""
    return max(words.sizes) * len(words.sizes)


def before(number: np.ndarray, starts: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    """The word numbers ``order - 1`` to 0 places before each token; ``start``
    stands for places before a text."""
    place = np.arange(len(number)) - np.repeat(starts, np.diff(starts, append=len(number)))
    return [np.where(place >= back, np.roll(number, back), start) for back in range(order - 1, -1, -1)]


def discounts(n: tuple[int, ...]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more,
    from how many entries have counts of 1 to 4.  Where too few entries tell,
    a half of the count, at most one and a half, stands in."""
    out = np.array([0, 0.5, 1.0, 1.5])
    if all(n[:4]):
        y = n[0] / (n[0] + 2 * n[1])
        for k in (1, 2, 3):
            d = k - (k + 1) * y * n[k] / n[k - 1]
            if 0 < d < k:
                out[k] = d
    return out


def _texts(batches: Iterator[pa.RecordBatch], max_bytes: int = COUNT_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with their word hashes end to end and where each starts."""
    for batch in text_slices(batches, max_bytes):
        each = [word_hashes(x.as_py()) for x in batch.column("text")]
        sizes = np.array([len(x) for x in each])
        yield batch, np.concatenate(each), np.cumsum(sizes) - sizes


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def shorter(words: list[np.ndarray], count: np.ndarray, runs: Runs) -> pa.RecordBatch:
    """What distinct runs with their counts add to the ``runs`` that are one
    word shorter: to those they begin with, and to those they end with."""
    zero, one = np.zeros(len(count), bool), np.ones(len(count), bool)
    begin = [zero, count, count == 1, count == 2, count > 2]
    both = [np.concatenate(pair) for pair in zip(words[:-1], words[1:])]
    order, cuts = grouped(run_hashes(both))
    sums = [np.add.reduceat(np.concatenate(pair)[order], cuts, dtype=np.int64) for pair in zip(begin, [one, zero, zero, zero, zero])]
    both = [w[order[cuts]] for w in both]
    return packed(runs.shard(both), both, sums)


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """Count the texts and write the model to the shared folder."""
    spark = ready(docs)
    folder = local_path(fresh_location(spark, "ngram-model"))
    os.makedirs(folder, exist_ok=True)
    source = docs.select(F.col(text_col).cast("binary").alias("text"))
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrays = SortedArrays(folder, "words", ())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _texts(batches):
            word, back = distinct_sorted(hashes)
            yield packed(shard_of(word, least), [word], [np.bincount(back)])

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word, n) in by_shard(batches):
            order, cuts = grouped(word)
            n = np.add.reduceat(n[order], cuts)
            arrays.write(shard, word[order[cuts]], n)
            yield _batch(shard=np.array([shard], np.int32), size=np.array([len(n)]), n=np.array([n.sum()]))

    sizes, tokens = [0] * least, 0
    counted = source.mapInArrow(count_words, PACKED).repartitionById(least, "shard")
    for row in counted.mapInArrow(write_words, "shard int, size long, n long").collect():
        sizes[row.shard] = row.size
        tokens += row.n
    words = SortedArrays(folder, "words", tuple(sizes))
    start, shards = start_mark(words), max(least, tokens // SHARD_TOKENS)
    runs = tuple(Runs(folder, k, least if k == 1 else shards, max(sizes) + 1, k < order) for k in range(1, order + 1))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, starts in _texts(batches):
            word, back = distinct_sorted(hashes)
            own = before(words.find(word)[0][back], starts, order, start)
            place, cuts = grouped(run_hashes(own))
            own = [w[place[cuts]] for w in own]
            yield packed(runs[-1].shard(own), own, [np.diff(cuts, append=len(place))])

    def write_runs(own: Runs):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, columns in by_shard(batches):
                held, sums = columns[:own.length], columns[own.length:]
                keys = run_hashes(held)
                place, cuts = grouped(keys)
                sums = np.array([np.add.reduceat(x[place], cuts) for x in sums])
                first = place[cuts]
                own.write(shard, keys[first], sums)
                if own.length > 1 and (real := sums[0] > 0).any():
                    yield shorter([w[first[real]] for w in held], sums[0][real], runs[own.length - 2])

        return run

    found = source.mapInArrow(count_runs, PACKED)
    for own in reversed(runs):
        found = found.repartitionById(own.shards, "shard").mapInArrow(write_runs(own), PACKED)
    found.count()
    return Model(words, runs, tokens, tuple(r.kinds() for r in runs))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: tokens, those known from training, log10 probability under
    add-one word counts (``base_score``) and under the model (``score``), and
    the model's ``perplexity``."""
    ready(docs)
    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, starts in _texts(batches, SCORE_BYTES):
            count, log_p = model.log_probabilities(hashes, starts)
            size = np.diff(starts, append=len(hashes))
            base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
            total = np.add.reduceat(log_p, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (
                    size, np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                    total, 10 ** np.minimum(-total / size, 300)))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return source.mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def held_out(id_col: str = "doc_id", folds: int = HELD_OUT[0], fold: int = HELD_OUT[1]) -> Column:
    """Whether a row is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str, order: int = ORDER) -> DataFrame:
    """Train on six of seven folds of the documents and score all of them."""
    docs = load(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), order=order)
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
