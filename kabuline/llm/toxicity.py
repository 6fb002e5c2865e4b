"""Toxicity scores that see through disguised spelling.

Words with digits, signs or separators among their letters, repeated letters, or
letters set apart by white space are read as the output of a noisy channel; plain
numbers are not.  A Viterbi search over the
lattice of plain letters that each sign may stand for, with repeats and
separators left out, finds the most likely spelling under a character trigram
model.  The text is then scored on its words as written and as restored.

The classifier is a short list of words and word beginnings that mark toxic
texts, learnt from a bounded sample of ``SAMPLE_ROWS`` labelled texts.  What
counts as evidence is after how many different words an entry first comes in
toxic and in other texts, so neither a long text nor one that was copied a
thousand times turns its harmless words into marks.  The letters are counted in all texts, and everything
else reads every text from end to end, too.

Null and empty texts have no marks and get the score of such texts.  Repeated
rows are scored alike.  Without labels nothing is a mark.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.tables import load, ready, saved, text_slices

SAMPLE_ROWS = 40_000
#: A mark comes after so many different words in toxic texts, so many times as
#: often there as in others, with so much ``evidence`` for it and less against it.
LEAST_PLACES, LEAST_ODDS, LEAST_EVIDENCE, MOST_DOUBT = 8, 2, 25, 10
HELD_OUT = (5, 0)
STEMS = (4, 5, 6)

#: Letters that a sign is written for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = " .-_,~"
SIGN_COST, DROPPED_SIGN_COST, REPEAT_COST = -0.7, -12.0, -1.5

_sign = "[" + re.escape("".join(SIGNS)) + "]"
#: What ``restore`` can undo; it returns any other word as it is.
DISGUISED = re.compile(rf"{_sign}|[{re.escape(SEPARATORS)}]|(.)\1")
NUMBER = re.compile(r"[$(+~|*#\-]*\d[\d.,:/\-+*_~|()]*[%$!]?")
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+*])(?:\s++(?:[^\W_]|[@$!|+*])){2,}(?!\S)")
EDGES = ".,;:!?\"'()[]{}<>|#*$%&-_~@+=/\\`"


def letter(ch: str) -> int:
    """1 to 26 for a to z, 27 for any other character."""
    return ord(ch) - 96 if "a" <= ch <= "z" else 27


def trigrams(word: str) -> Iterator[tuple[int, int, int]]:
    a = b = 0
    for ch in word:
        c = letter(ch)
        yield a, b, c
        a, b = b, c
    yield a, b, 0


def restore(word: str, model: np.ndarray) -> str:
    """The most likely plain spelling of a disguised word; ``model`` holds the
    log probability of each letter after two others.  Spellings share what they
    begin with, so the work grows with the length of the word."""
    start = (0.0, None)  # cost, then (letters before, last letter)
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): start}
    for ch in word:
        found: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def reach(state: tuple[int, int], cost: float, spelling: tuple | None) -> None:
            if state not in found or found[state][0] < cost:
                found[state] = cost, spelling

        for (a, b), (cost, spelling) in paths.items():
            if ch in SEPARATORS:
                reach((a, b), cost, spelling)
                continue
            if spelling and spelling[1] == ch:
                reach((a, b), cost + REPEAT_COST, spelling)
            if ch in SIGNS:
                reach((a, b), cost + DROPPED_SIGN_COST, spelling)
            for plain in SIGNS.get(ch, ch):
                c = letter(plain)
                reach((b, c), cost + model[a, b, c] + SIGN_COST * (ch in SIGNS), (spelling, plain))
        paths = found
    spelling = max(((cost + model[a, b, 0], a, b) for (a, b), (cost, _) in paths.items()))
    spelling, letters = paths[spelling[1:]][1], []
    while spelling:
        spelling, last = spelling
        letters.append(last)
    return "".join(reversed(letters))


def features(word: str) -> set[str]:
    """The word, and its beginnings marked with a dash."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) >= n)} if len(word) > 2 else set()


@dataclass
class Reader:
    """Finds marks in texts; words once seen are remembered."""

    marks: dict[str, float]
    model: np.ndarray
    longest: int = field(init=False)
    harmless: set[str] = field(default_factory=set)
    marked: dict[str, tuple[set[str], str]] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.marks), default=0)

    def word(self, word: str) -> tuple[set[str], str]:
        """Marks of a word and, if it was disguised, its restored spelling."""
        core = word.strip(EDGES)
        if found := features(core) & self.marks.keys():
            return found, ""
        for written in dict.fromkeys((word.rstrip(".,;:!?\"'"), core)):  # signs at the edges may be letters or not
            if DISGUISED.search(written) and not NUMBER.fullmatch(written):
                plain = restore(written, self.model).strip(EDGES)
                if found := features(plain) & self.marks.keys():
                    return found, plain
        return set(), ""

    def read(self, text: str) -> tuple[set[str], set[str]]:
        """The marks in a text and the restored spellings that hold some."""
        text = text.lower()
        words = set(text.split())
        marks, restored = set(), set()
        if len(self.harmless) > 300_000:
            self.harmless = set()
        for run in {"".join(m[0].split()) for m in SPACED.finditer(text)}:
            if run.isdecimal():
                continue
            plain = restore(run, self.model)
            for start in range(len(plain) - 2):  # one-letter words may come before
                rest = plain[start:start + self.longest + 1]  # no mark is longer
                if hits := features(rest) & self.marks.keys():
                    marks |= hits
                    restored.add(rest)
        for word in words - self.harmless:
            if word not in self.marked:
                found = self.word(word)
                if not found[0]:
                    self.harmless.add(word)
                    continue
                self.marked[word] = found
            hits, plain = self.marked[word]
            marks |= hits
            restored |= {plain} if plain else set()
        return marks, restored


@dataclass(frozen=True)
class Classifier:
    """``marks``: how surely each marks a toxic text; ``rest``: the share of
    toxic texts among those without marks; ``model``: character trigrams."""

    marks: dict[str, float]
    rest: float
    model: np.ndarray

    def score(self, marks: Iterable[str]) -> float:
        return 1 - (1 - self.rest) * math.prod(1 - self.marks[m] for m in marks)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w.strip(EDGES) for w in (text or "").lower().split()}
            (toxic if label else clean).update(set().union(*map(features, words)))
    names = list(toxic)
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()),
                                      pa.array([clean[x] for x in names], pa.int64())], names=["feature", "toxic", "clean"])
    names = [x for x in clean if x not in toxic]
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([0] * len(names), pa.int64()),
                                      pa.array([clean[x] for x in names], pa.int64())], names=["feature", "toxic", "clean"])


def letter_counts(words: Iterable[str]) -> np.ndarray:
    """How often each letter follows two others in the words, as ``trigrams``
    has them, by place in a flat 28 x 28 x 28 table."""
    codes = np.frombuffer("\0\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes == 0, 0, np.where((codes >= 97) & (codes <= 122), codes - 96, 27))
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    within = (b > 0) | (c > 0)  # two marks in a row only part the words
    return np.bincount((a * 28 + b)[within] * 28 + c[within], minlength=28 ** 3)


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A word counts once in a slice of texts."""
    counts = np.zeros(28 ** 3, np.int64)
    for batch in text_slices(batches, 4_000_000):
        words = set().union(*((text or "").lower().split() for text in batch.column("text").to_pylist()))
        counts += letter_counts({w.strip(EDGES).replace("\0", "?") for w in words} - {""})
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])


def evidence(toxic: float, clean: float, usual: float) -> float:
    """How surely a feature found ``toxic`` and ``clean`` times tells toxic texts
    from those where a share of ``usual`` would be toxic: twice the logarithm of
    the likelihood ratio, negative if it is the rarer in toxic ones."""
    share = toxic / (toxic + clean)
    part = lambda n, p, q: n * math.log(p / q) if n else 0.0
    return math.copysign(2 * (part(toxic, share, usual) + part(clean, 1 - share, 1 - usual)), share - usual)


def choose_marks(places: dict[str, tuple[int, int]], usual: float = 0.05) -> dict[str, float]:
    """From after how many different words each feature comes in toxic and in
    other texts: the features that mark toxic texts, with their sureness, the
    share of toxic ones smoothed by one harmless place.  ``usual`` is the share
    for any word.

    Wrong labels put the plainest marks in texts said to be harmless.  The feature
    with the most evidence tells how many are wrong, and others are marks unless
    they are found in harmless texts more often than that explains.  A
    beginning gives way to a longer one that is found nearly as often; of the
    rest, those that a shorter beginning covers are left out."""
    weight = {f: evidence(t, c, usual) for f, (t, c) in places.items() if t >= LEAST_PLACES and t > LEAST_ODDS * c}
    plainest = max(weight, key=lambda f: (weight[f], f), default=None)
    wrong = (places[plainest][1] + 1) / (sum(places[plainest]) + 2) if weight else 0
    sure = {f: t / (t + c + 1) for f, (t, c) in places.items()
            if weight.get(f, 0) > LEAST_EVIDENCE and evidence(c, t, wrong) < MOST_DOUBT}

    def longer(stem: str) -> bool:
        return any(len(f) > len(stem) and f.startswith(stem[:-1]) and f.endswith("-") and places[f][0] > 0.9 * places[stem][0]
                   for f in sure)

    stems = {f for f in sure if f.endswith("-") and not longer(f)}
    return {f: p for f, p in sorted(sure.items()) if (f in stems or not f.endswith("-"))
            and not any(f[:n] + "-" in stems for n in STEMS if n <= len(f.rstrip("-")) and f[:n] + "-" != f)}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from up to ``sample_rows`` labelled texts, picked by a hash of
    their id.  Labels other than 0 and 1 are left out."""
    ready(docs)
    picked = (labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_col).alias("doc_id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = saved(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic").distinct(), "labelled-texts")

    counted = sample.mapInArrow(_labelled_features, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = saved(counted, "labelled-features")
    likely = {r.feature for r in counted.where(f"toxic >= {LEAST_PLACES} AND toxic > clean").select("feature").collect()}
    found = counted.agg(F.sum("toxic"), F.sum("clean")).first()
    usual = ((found[0] or 0) + 1) / ((found[0] or 0) + (found[1] or 0) + 2)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[str, str, int]] = set()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words, first = (text or "").lower().split(), {}
                for before, word in zip(["", *words], words):
                    for f in features(word.strip(EDGES)) & likely:
                        first.setdefault(f, before)
                found.update((f, before, label) for f, before in first.items())
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32())],
                                         names=["feature", "before", "toxic"])

    seen = sample.mapInArrow(places, "feature string, before string, toxic int").distinct().groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    marks = choose_marks({r.feature: (r.toxic, r.clean) for r in seen.collect()}, usual)

    def unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not any(features(w.strip(EDGES)) & marks.keys() for w in (t or "").lower().split())
                                         for t in batch.column("text").to_pylist()], pa.bool_()))

    left = sample.mapInArrow(unmarked, sample.schema).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    rest = ((left.toxic or 0) + 0.5) / (left["all"] + 50)

    letters = np.full(28 ** 3, 0.01)
    for r in texts.select(F.col("text").cast("string")).mapInArrow(_letter_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        letters[r["at"]] += r.n
    letters = letters.reshape(28, 28, 28)
    return Classifier(marks, rest, np.log(letters / letters.sum(2, keepdims=True)))


def score(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text its toxicity ``score`` from 0 to 1 and ``restored``, the
    disguised words that count as toxic in their plain spelling."""
    ready(docs)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(classifier.marks, classifier.model)
        for batch in text_slices(batches, 16_000_000):
            found = [reader.read(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([classifier.score(marks) for marks, _ in found], pa.float64()),
                 pa.array([sorted(restored) for _, restored in found], pa.list_(pa.string()))],
                names=["doc_id", "score", "restored"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double, restored array<string>")


def drop_toxic(docs: DataFrame, classifier: Classifier, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    ready(docs)
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(classifier.marks, classifier.model)
        for batch in batches:
            kept = [classifier.score(reader.read(x.as_py() or "")[0]) < threshold for x in batch.column(position)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id", folds: int = HELD_OUT[0], fold: int = HELD_OUT[1]) -> Column:
    """Whether a row's label is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four of five folds of the labels and score every document."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    found = score(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "restored")
