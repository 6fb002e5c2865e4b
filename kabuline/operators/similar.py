"""Stocks whose daily returns move alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Codes whose returns make one side of a matrix product.
BLOCK_CODES = 500


def series_matrix(days: list, returns: list, own: int) -> tuple[np.ndarray, np.ndarray]:
    """A row per series with its returns less their mean by day, and where it has any.

    Days are numbers from 0 up to ``own``."""
    x, has = np.zeros((len(days), own)), np.zeros((len(days), own))
    for i, (d, r) in enumerate(zip(days, returns)):
        x[i, d] = r - np.mean(r)
        has[i, d] = 1
    return x, has


def correlations(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and common days of each series of ``left`` with each of ``right``
    over exactly their common days; NaN if either is constant there."""
    (x, has_x), (y, has_y) = left, right
    common = has_x @ has_y.T

    def spread(a: np.ndarray, has_a: np.ndarray, has_b: np.ndarray, days: np.ndarray, total: np.ndarray) -> np.ndarray:
        squares = (a * a) @ has_b.T
        out = squares - total**2 / days
        # Sums of a constant leave a rest of rounding, so these pairs are looked at.
        for i, j in np.argwhere((days > 0) & (out <= 1e-9 * squares)):
            both = (has_a[i] * has_b[j]) > 0
            out[i, j] = np.nan if np.ptp(a[i, both]) == 0 else np.sum((a[i, both] - a[i, both].mean())**2)
        return out

    with np.errstate(divide="ignore", invalid="ignore"):
        total_x, total_y = x @ has_y.T, y @ has_x.T
        scale = np.sqrt(spread(x, has_x, has_y, common, total_x) * spread(y, has_y, has_x, common.T, total_y).T)
        return (x @ y.T - total_x * total_y.T / common) / scale, common


def similar_stocks(returns: DataFrame, k: int = 10, least_days: int = 250, block_codes: int = BLOCK_CODES) -> DataFrame:
    """The ``k`` codes whose daily returns correlate most with each code's,
    over at least ``least_days`` common days.

    Codes are dealt to blocks.  Each pair of blocks is one matrix product that
    keeps every code's ``k`` best, so pairs of codes are never rows."""
    finite = returns.where("ret IS NOT NULL AND NOT isnan(ret) AND abs(ret) < double('infinity')")
    series = finite.groupBy("code").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "ret"))).alias("s")).where(
        F.size("s") >= least_days)
    blocks = -(-returns.select("code").distinct().count() // block_codes) or 1
    block = F.pmod(F.xxhash64("code"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = series.select("code", F.col("s.day").alias("day"), F.col("s.ret").alias("ret"), block.alias("block"), other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    names = pa.schema([("code", pa.string()), ("peer", pa.string()), ("corr", pa.float64()), ("days", pa.int64())])

    def best(group: pa.Table) -> pa.Table:
        group = group.sort_by("code")
        start = min(d[0].as_py() for d in group.column("day"))
        own = max(d[-1].as_py() for d in group.column("day")) - start + 1
        sides = []
        for block in pc.unique(group.column("block")):
            part = group.filter(pc.equal(group.column("block"), block))
            days, returns = ([x.values.to_numpy() for x in part.column(c)] for c in ("day", "ret"))
            sides.append((part.column("code").to_pylist(), series_matrix([d - start for d in days], returns, own)))
        if len(sides) == 1 and group.column("low")[0] != group.column("high")[0]:
            return names.empty_table()  # the other block has no series
        (codes, x), (peers, y) = sides[0], sides[-1]
        corr, common = correlations(x, y)
        corr = np.round(corr, 6)
        corr[np.isnan(corr) | (common < least_days)] = -np.inf
        if len(sides) == 1:
            np.fill_diagonal(corr, -np.inf)
        found = []
        for codes, peers, corr, common in ((codes, peers, corr, common), (peers, codes, corr.T, common.T))[:len(sides)]:
            for i, row in enumerate(corr):
                found += [(codes[i], peers[j], row[j], int(common[i, j])) for j in np.argsort(-row, kind="stable")[:k] if row[j] > -np.inf]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 4, names)], names)

    pairs = dealt.groupBy("low", "high").applyInArrow(best, "code string, peer string, corr double, days long")
    rank = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("corr"), "peer"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("code", "rank", "peer", "corr", "days")
