"""Exact nearest vectors by inner product through a vector-approximation file.

Vectors are rounded to integers.  The approximation file holds for each one the
cell of every component, a byte each.  A search scans the cells alone, which
bound each score from above and below, and then reads exact vectors in the order
of their upper bounds: first the best ``k``, and after these only vectors whose
bound reaches the kth exact score, which makes the result certain.

Queries and vectors are dealt to blocks by a hash of their id, and each pair of
blocks is one task's work, so memory is bounded and no vector is sent to every
task.  The blocks are scanned in passes, each over ``PASS_GROWTH`` times as many
vectors as all passes before it.  A query takes along the kth best lower bound
found so far, and a block reports only vectors that can still beat it.  So a
query has about the same number of candidates in each pass, and the number of
passes grows with the logarithm of the vectors.

Of equal vectors only the ``k + 1`` with the smallest ids can be among the
results of a query, so a vector that is repeated without end costs no more.

Vectors that are null, or hold null or non-finite components, take no part.
Where lengths differ, missing components count as zero.  Of rows with the same
id and different vectors all take part; equal rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabuline.llm.tables import load, ready, saved

SCALE = 64
TOP = 20
CELLS = 256
VECTOR_BLOCK, QUERY_BLOCK = 2048, 1024
PASS_GROWTH = 7


def rounded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, each component x of a valid vector as floor(scale * x)."""
    x = F.col(vector_col).cast("array<double>")
    valid = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(valid, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")).distinct())


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def approximate(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The approximation file: ``vec_id`` and ``cells``, a byte for each
    component; and by component the lowest value and the width of its cells."""
    ready(vectors)
    bounds = vectors.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("at").collect()
    low = np.array([min(0.0, b.low) for b in bounds])
    width = np.maximum(1.0, np.ceil((np.array([max(0.0, b.high) for b in bounds]) - low + 1) / CELLS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((matrix(batch.column("v"), len(low)) - low) // width, 0, CELLS - 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in cells], pa.binary())], names=["vec_id", "cells"])

    return vectors.mapInArrow(run, "vec_id long, cells binary"), low, width


def bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each query with the vectors of these cells."""
    floor = low + cells * width
    middle = queries @ (floor + (width - 1) / 2).T
    reach = (np.abs(queries) @ ((width - 1) / 2))[:, None]
    reach = reach + 1e-12 * (np.abs(queries) @ np.abs(floor).max(0, initial=0))[:, None]  # rounding of sums
    return middle - reach, middle + reach


def kth_bound(least: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """By query (row) the kth greatest of ``least`` and its id, smaller ids first
    among equals.  The columns are in the order of ``ids``.  Nothing is known
    (minus infinity) with fewer than ``k`` columns."""
    if len(ids) < k:
        return np.full(len(least), -np.inf), np.full(len(least), np.iinfo(np.int64).max)
    kth = np.partition(least, -k, 1)[:, -k]
    wanted = k - (least > kth[:, None]).sum(1)
    return kth, ids[(np.cumsum(least == kth[:, None], 1) >= wanted[:, None]).argmax(1)]


def can_reach(most: np.ndarray, ids: np.ndarray, kth: np.ndarray, kth_id: np.ndarray) -> np.ndarray:
    """Which vectors can still come before the kth best, ties to the smaller id."""
    return (most > kth[:, None]) | ((most == kth[:, None]) & (ids <= kth_id[:, None]))


def _block(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def scan(queries: DataFrame, coded: DataFrame, low: np.ndarray, width: np.ndarray, k: int, vector_blocks: int, query_blocks: int) -> DataFrame:
    """``query_id``, ``vec_id`` and the bounds ``least`` and ``most`` of their
    score, for all vectors that the cells don't rule out."""
    def tile(q: pa.Table, c: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 2 + [np.empty(0)] * 2
        if len(q) and len(c):
            c = c.sort_by("vec_id")
            ids, others = q["vec_id"].to_numpy(), c["vec_id"].to_numpy()
            cells = np.frombuffer(b"".join(c["cells"].to_pylist()), np.uint8).reshape(len(c), -1)
            least, most = bounds(matrix(q["v"].combine_chunks(), len(low)), cells, low, width)
            least[ids[:, None] == others] = most[ids[:, None] == others] = -np.inf
            fits = can_reach(most, others, q["kth"].to_numpy(), q["kth_id"].to_numpy()) & can_reach(most, others, *kth_bound(least, others, k))
            row, column = np.nonzero(fits & (most > -np.inf))
            found = [ids[row], others[column], least[row, column], most[row, column]]
        return pa.table(dict(zip(("query_id", "vec_id", "least", "most"), found)))

    candidates, done = None, 0
    while done < vector_blocks:
        until = min(vector_blocks, done + max(1, PASS_GROWTH * done))
        blocks = F.explode(F.sequence(F.lit(done), F.lit(until - 1)))
        if candidates is None:
            asked = queries.select("vec_id", "v", F.lit(float("-inf")).alias("kth"), F.lit(2**63 - 1).alias("kth_id"))
        else:
            order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least"), "vec_id"))
            kth = candidates.withColumn("n", order).where(F.col("n") == k).select(
                F.col("query_id").alias("vec_id"), F.col("least").alias("kth"), F.col("vec_id").alias("kth_id"))
            asked = queries.join(kth, "vec_id", "left").select(
                "vec_id", "v", F.coalesce("kth", F.lit(float("-inf"))).alias("kth"), F.coalesce("kth_id", F.lit(2**63 - 1)).alias("kth_id"))
        left = asked.select("*", _block(query_blocks).alias("q"), blocks.alias("b"))
        right = coded.where(F.col("b").between(done, until - 1)).select(
            "vec_id", "cells", "b", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
        found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(tile, "query_id long, vec_id long, least double, most double")
        found = saved(found, "candidates")
        candidates, done = found if candidates is None else candidates.union(found), until
    return candidates


def nearest(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the ``k`` other vectors of greatest inner product, ties to
    the smaller id.  Both frames are ``rounded``."""
    ready(vectors)
    least_ids = Window.partitionBy("v").orderBy("vec_id")
    held = saved(vectors.withColumn("n", F.row_number().over(least_ids)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    asked = saved(queries, "queries")
    coded, low, width = approximate(held)
    vector_blocks, query_blocks = -(-held.count() // VECTOR_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    coded = saved(coded.withColumn("b", _block(vector_blocks)), "cells")
    candidates = scan(asked, coded, low, width, k, vector_blocks, query_blocks)

    values = held.select("vec_id", "v")
    query_values = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))

    def exact(pairs: DataFrame) -> DataFrame:
        dot = F.aggregate(F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0.0)).cast("decimal(38,0)")),
                          F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x).cast("decimal(38,0)"))
        return pairs.join(values, "vec_id").join(query_values, "query_id").select("query_id", "vec_id", dot.cast("long").alias("score"))

    best_bound = Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id")
    first = candidates.withColumn("n", F.row_number().over(best_bound)).where(F.col("n") <= k)
    kth = exact(first).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    needed = candidates.join(kth, "query_id").where(F.col("kth").isNull() | (F.col("most") >= F.col("kth")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return exact(needed).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """Nearest embeddings of those whose id is divisible by ``every``."""
    vectors = rounded(load(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
