"""Near duplicates by SimHash fingerprints and BK-trees.

A fingerprint has a bit set if more than half of the text's shingle hashes
have it.  Texts are near duplicates if their fingerprints differ in few bits.

Two fingerprints that differ in at most ``radius`` bits agree on at least
``m`` of ``radius + m`` blocks of bits.  So fingerprints are dealt to shards by
the value of every choice of ``m`` blocks, and only members of a shard need
comparing.  Each shard holds its fingerprints in BK-trees, whose children are
keyed by their Hamming distance to the parent; a search follows only the edges
within the radius.  A shard of more than ``tree_size`` fingerprints is cut into
several trees, and each tree is sent to the other parts of the shard, so one
large family of copies is spread over many tasks.  Trees go to the tasks that
can match them instead of to every task, because all trees together grow with
the corpus.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows share a component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kabuline.llm.components import connected
from kabuline.llm.tables import id_and_text, load, lower_words, ready, saved, text_slices

SHINGLE_WORDS = 3
RADIUS = 3
TREE_SIZE = 512
HASH_SEED = 42


def fingerprint(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text."""
    w = lower_words(data)
    if not w:
        return 0
    total = max(1, len(w) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 65_536):
        part = w[start:start + 65_536 + shingle_words - 1]
        shingles = list(map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))) or [b" ".join(part)]
        h = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(shingles))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (its bits as a signed long)."""
    ready(docs)
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 8_000_000):
            fps = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp long")


class BKTree:
    """Fingerprints; each node's children are keyed by distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, fp: int) -> None:
        if self.root is None:
            self.root = (fp, {})
            return
        node = self.root
        while (d := (node[0] ^ fp).bit_count()) and d in node[1]:
            node = node[1][d]
        if d:
            node[1][d] = (fp, {})

    def near(self, fp: int, radius: int) -> Iterator[int]:
        """Members within ``radius`` bits.  By the triangle inequality they lie
        below edges within ``radius`` of the distance to the node."""
        stack = [self.root] if self.root else []
        while stack:
            value, children = stack.pop()
            d = (value ^ fp).bit_count()
            if d <= radius:
                yield value
            stack += [child for edge, child in children.items() if -radius <= edge - d <= radius]


def spanning_links(left: list[int], right: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs of ``left`` and ``right`` within
    ``radius`` bits connect: one fewer than the members at most, not all pairs.
    With no ``right``, ``left`` is held against itself."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (p := parent.get(x, x)) != x:
            parent[x] = x = parent.get(p, p)
        return x

    tree = BKTree()
    if right:
        for fp in left:
            tree.add(fp)
    for fp in right or left:
        for other in tree.near(fp, radius):
            if (a := top(fp)) != (b := top(other)):
                parent[a] = b
                yield fp, other
        if not right:
            tree.add(fp)


def block_masks(radius: int, members: int, tree_size: int = TREE_SIZE) -> list[int]:
    """Masks of 64 bits such that any two values within ``radius`` bits agree
    under one of them, with enough bits each that random fingerprints fill a
    shard with fewer than ``tree_size`` members."""
    m = 1
    while members / 2 ** (64 * m // (radius + m)) > tree_size / 4 and m < 4:
        m += 1
    cuts = [64 * i // (radius + m) for i in range(radius + m + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, m)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(fps: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp``."""
    masks = block_masks(radius, fps.count(), tree_size)
    fp = F.col("fp")
    keys = fps.select(fp, F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), fp.bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)
    ))).alias("key")).select("fp", "key.*")
    shared = keys.groupBy("mask", "bits").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / tree_size).cast("int")
    part = F.col("part")
    cells = (
        keys.join(shared, ["mask", "bits"])
        .select("fp", "mask", "bits", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("mask", "bits", F.least(part, "other").alias("i"), F.greatest(part, "other").alias("j"), "part", "fp")
    )
    cell = ["mask", "bits", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[int, int]] = []
        for (_, _, i, j), members in groupby(rows, key=lambda r: r[:4]):
            sides: tuple[list[int], list[int]] = ([], [])
            for *_, at, value in members:
                sides[at != i].append(value & 0xFFFFFFFFFFFFFFFF)
            if i == j or all(sides):
                out += spanning_links(*sides, radius)
            if len(out) >= 50_000:
                yield _link_batch(out)
                out = []
        if out:
            yield _link_batch(out)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(links, np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document its ``fingerprint`` as 16 hex digits and ``component_id``,
    the smallest id reachable over links of at most ``radius`` bits."""
    ready(docs)
    fps = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(near_links(distinct.select("fp"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")  # so that the join can split a large one
    component = rooted.join(smallest, "root").select("fp", "component_id")
    return fps.join(component, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest
    id, with all its columns.  Rows that repeat that id are one document: one
    of them stays.  Rows without an id aren't compared and all stay."""
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, radius)
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(load(spark, tables_dir, "documents"))
