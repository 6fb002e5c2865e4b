"""Openings of conversations against a plain count over all prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from kabuline.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_openings(convs):
    """The rows for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda node: [x for x in members if x[:len(node)] == node]
    for node, ids in members.items():
        inside = below(node)
        parents = {x[:-1] for x in members if x}
        ends = sorted(c for c in ids if len(convs[c]) == len(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(x) == len(node) + 1 for x in inside),
               sum(x not in parents for x in inside), sum((len(members[x]) - 1) * len((x[-1][1] if x else "").encode().split()) for x in inside),
               sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.mark.parametrize("tree_keys", [1, 7, 10_000])
def test_openings_equal_a_plain_count(spark, tree_keys):
    rng = random.Random(tree_keys)
    # Chat turns made up for the test.
    turns = [("user", "hello there"), ("user", ""), ("bot", "hello there"), ("bot", "good day  to you"), ("", "one word"), ("user", "ça va ?")]
    convs = {i * 40_000: [rng.choice(turns[:2 + d]) for d in range(rng.randrange(5))] for i in range(150)}
    convs |= {7: [turns[0]] * 90, 8: [turns[0]] * 90, 9: [turns[0]] * 70}
    convs |= {10 + i: [("user", f"question {i}"), turns[3]] for i in range(60)}  # more children than small nodes hold
    rows = [(c, d - 1 if d else None, r or None, t or None, "x") for c, ts in convs.items() for d, (r, t) in enumerate(ts)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5)
    convs = {c: ts for c, ts in convs.items() if ts}
    got = prefix_trie.prefix_nodes(prefix_trie.turn_sequences(frame), tree_keys)
    assert got.columns == list(COLUMNS)
    order = lambda x: (x[1], x[0], str(x))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(plain_openings(convs), key=order)


def test_turnless_and_no_conversations(spark):
    none = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
    assert list(map(tuple, prefix_trie.prefix_nodes(none).collect())) == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,5").hexdigest())]
    assert prefix_trie.prefix_nodes(none.limit(0)).count() == 0


def test_repeated_turns_stay_in_order(spark):
    # Made up for the test.
    rows = [(1, 0, "user", "b"), (1, 0, "bot", "c"), (1, None, "user", "a"), (1, 0, "user", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = prefix_trie.turn_sequences(frame).first().turns
    one = lambda role, text: prefix_trie.turn_sequences(spark.createDataFrame([(1, 0, role, text)], frame.schema)).first().turns[0]
    assert turns == [one("user", "a"), one("bot", "c"), one("user", "b"), one("user", "b")]
