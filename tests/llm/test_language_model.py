"""The Kneser-Ney model against its textbook formula on small texts."""

import math
from collections import Counter

import numpy as np
import pytest

from kabuline.llm import ngram_lm
from rows import documents

TEXTS = ["a b a b c", "a b c d", "the a b", "a a a a", "b c d e f g h i j", "", "x y A B", "a b c", "a c", "d e", "d e", "q r s t u", "q r", None]


def tokens(text):
    return (text or "").lower().split() + ["</s>"]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_formula(spark, order):
    model = ngram_lm.train(documents(spark, TEXTS).repartition(3), order=order)
    held = [tokens(t) for t in TEXTS]
    words = Counter(w for t in held for w in t)
    marked = lambda t: ["<s>"] * (order - 1) + t
    runs = lambda t: [tuple(marked(t)[i:i + order]) for i in range(len(t))]
    counts = {order: Counter(r for t in held for r in runs(t))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(r[1:] for r in counts[k + 1])
    kinds = {k: tuple(sum(n == i for n in c.values()) for i in range(1, 5)) for k, c in counts.items()}
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))
    assert [k[:4] for k in model.kinds] == [kinds[k] for k in sorted(kinds)]
    off = {k: ngram_lm.discounts(kinds[k]) for k in kinds}

    def probability(run):
        k = len(run)
        if not k:
            return 1 / (len(words) + 1)
        after = [n for r, n in counts[k].items() if r[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        seen = counts[k][run]
        return (max(seen - off[k][min(seen, 3)], 0) + sum(off[k][min(n, 3)] for n in after) * probability(run[1:])) / sum(after)

    for context in (("a",), ("<s>",), ("a", "b"), ("never seen", "b"), ("b", "c", "d")):
        if len(context) < order:
            assert sum(probability((*context, w)) for w in [*words, "unknown"]) == pytest.approx(1)
    asked = [*TEXTS, "new words a b", "b zz a", "a b zz c d e", "a " * 500]
    got = {r.doc_id: r for r in ngram_lm.score(documents(spark, asked), model).collect()}
    for i, text in enumerate(asked):
        t = tokens(text)
        assert got[i].score == pytest.approx(sum(math.log10(probability(r)) for r in runs(t)))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (model.tokens + len(words) + 1)) for w in t))
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(w in words for w in t))


def test_without_training_texts(spark):
    model = ngram_lm.train(documents(spark, ["a"]).limit(0))
    assert {r.score for r in ngram_lm.score(documents(spark, TEXTS), model).collect()} == {0.0}


def test_held_out_texts_are_likelier_than_under_word_counts(spark, data_dir):
    rows = ngram_lm.score_documents(spark, f"{data_dir}/sf0.01").where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert rows["sum(score)"] > rows["sum(base_score)"]


def test_runs_of_words_are_passed_on_in_few_bytes():
    rng = np.random.default_rng(3)
    words = [rng.zipf(1.3, 50_000) % 30_000 for _ in range(3)]
    shard, n = words[2] % 4, rng.integers(1, 3, 50_000)
    rows = ngram_lm.packed(shard, words, [n])
    assert rows.nbytes < 8 * 50_000
    got = [(s, *row) for s, columns in ngram_lm.by_shard([rows]) for row in zip(*columns)]
    assert sorted(got) == sorted(zip(shard, *words, n))


def test_a_model_takes_few_bytes_a_run(tmp_path):
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(-(1 << 63), 1 << 63, 400_000))
    count = rng.zipf(2, len(keys)) % 1000
    for length, longer in ((3, False), (2, True)):
        runs = ngram_lm.Runs(str(tmp_path), length, 1, 0, longer)
        sums = np.array([count, count * 2, count % 3, count % 2, count % 5] if longer else [count])
        runs.write(0, keys, sums)
        at, hit, size = runs.place(0, keys)
        rows = ngram_lm.mapped(runs.file(0, "rows"), size)[at]
        table = np.fromfile(runs.file(0, "table"), np.int64).reshape(-1, len(sums))
        assert hit.all() and (table[rows].T == sums).all()
        assert not runs.place(0, keys ^ 1)[1].any()
        assert sum(f.stat().st_size for f in tmp_path.glob(f"runs{length}-*")) < 7.5 * len(keys)
