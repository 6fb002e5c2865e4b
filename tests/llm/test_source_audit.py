"""Differences of sources against a plain count in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kabuline.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, least):
    """Every row for ``[(lang, source, text), ...]``."""
    docs = [tuple(x or "" for x in d) for d in docs]
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {d[0] for d in docs}:
        own = [(s, TERM.findall(t.translate(UPPER))) for g, s, t in docs if g == lang]
        spread = Counter(w for _, ws in own for w in set(ws))
        kept = sorted(w for w, n in spread.items() if n >= least)
        count = defaultdict(Counter)
        for s, ws in own:
            count[s].update(w for w in ws if spread[w] >= least)
            count[None].update(w for w in ws if spread[w] >= least)
        p = {s: {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept} for s, c in count.items()}
        for s in count.keys() - {None}:
            pairs = [(-sum(f(p[s][w], p[t][w]) for w in kept), t.encode()) for t in count if t not in (None, s)]
            words = [(-f(p[s][w], p[None][w]), w.encode()) for w in kept if count[s][w] and p[s][w] > p[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:10])):
                yield from ((lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1))


@pytest.mark.parametrize("block", [1, 50, 10**6])
def test_differences_equal_a_plain_count(spark, block):
    rng = random.Random(block)
    words = ["The", "the", "ÉTÉ", "été", "don't", "x1y", "日本語", "a-b", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [(rng.choice(["en", "fr"]), f"s{rng.randrange(5)}", " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(40)))) for _ in range(150)]
    docs += [("en", "silent", "12 34"), ("en", None, None), (None, "alone", "one two"), (None, "beside", ""), ("de", "only", "the"), ("en", "s0", "the " * 5000)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, source string, text string, kept int, rank int")
    got = source_audit.divergence(frame.repartition(4), 3, block)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain(docs, 3))


def test_no_documents(spark):
    frame = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.divergence(frame).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    counts, every = np.array([0, 10**13 - 7, 5 * 10**14]), np.int64(10**15 + 3)
    assert source_audit.shares(counts, every).tolist() == [1 + 10**9 * (c + 2) // int(every) for c in counts.tolist()]
