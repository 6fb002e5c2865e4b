"""Quotation links, exact vector search and WARC archives on small rows."""

import hashlib
import random
from base64 import b32encode
from math import floor, inf, isfinite, nan

from kabuline.llm import quote_links, vector_search, warc

# A made-up exchange of mails.
MAILS = [
    (1, "Plan", "Shall we meet?\nFriday suits me."), (2, "Re: Plan", "Yes.\n\nOn Monday A wrote:\n> Shall we  meet?\n> Friday suits me."),
    (3, "RE: Plan", "Good.\nOn Tuesday B wrote:\n> Yes.\n>\n> On Monday A wrote:\n>> Shall we meet?\n>> Friday suits me."),
    (4, "Re: Plan", "No.\n> Shall we meet?\n> Friday suits me."), (5, "Other", "> Shall we meet?\n> Friday suits me.\nWho said this?"),
    (6, None, None), (6, None, None), (7, "Plan", ""), (None, "Plan", "lost"), (8, "Plan", "Shall we meet?\nFriday suits me."),
]


def test_conversations_follow_the_quotes(spark):
    mails = spark.createDataFrame([(*m, 0) for m in MAILS], "message_id long, subject string, text string, depth int")
    rows = {r.message_id: r for r in quote_links.conversations(mails).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in rows.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None), 8: (8, 0, None)}
    assert [rows[i].text for i in (2, 3, 5, 6)] == ["Yes.", "Good.", "Who said this?", ""]
    assert quote_links.conversations(mails.limit(0)).count() == 0


def test_replies_that_quote_a_part_find_their_message(spark):
    # A made-up exchange of mails.
    first = "Hello all,\n\nshall we meet on Friday\nin the small room?\n\nWho brings the cake?\n\n-- \nAnn"
    mails = [
        (1, "Hello all,\n\nthe room is booked.\n\n-- \nAnn"), (2, first),
        (3, "I do.\nOn Monday Ann wrote:\n> Who brings the cake?"),  # trimmed to one paragraph
        (4, "> Hello all,\n>\n> shall we meet on Friday\nYes.\n> Who brings the cake?\nNot me."),  # answers in between
        (5, "Fine.\n> Hello all,\n>\n> shall we meet\n> on Friday in the small room?"),  # lines broken anew, no signature
        (6, "Thanks!\nOn Tuesday Bob wrote:\n> Not me.\n>> Who brings the cake?"), (7, "> --\n> Nobody wrote this.\nIndeed."),
    ]
    rows = quote_links.conversations(spark.createDataFrame([(i, "Plan", t) for i, t in mails], "message_id long, subject string, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in rows} == {
        1: (1, None), 2: (2, None), 3: (2, 2), 4: (2, 2), 5: (2, 2), 6: (2, 4), 7: (7, None)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(2)
    same = [rng.gauss(0, 1) for _ in range(8)]
    vectors = [(i, same if i % 3 == 0 else [rng.gauss(0, 1) * (1000 if i == 7 else 1) for _ in range(8)]) for i in range(150)]
    vectors += [(200, None), (201, [None] * 8), (202, [nan] * 8), (203, [inf] * 8), (204, []), (205, [1.0, 2.0]), vectors[5]]
    frame = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, score int")
    values = vector_search.rounded(frame)
    got = vector_search.nearest(values.where("vec_id % 10 = 0"), values, 7).collect()
    whole = {i: [floor(64 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.nearest(values.limit(0), values.limit(0)).count() == 0


def test_passes_over_many_blocks_keep_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rng = random.Random(4)
    vectors = [(i, [0.0] * 6 if i == 20 else [float(rng.randint(-9, 9)) for _ in range(6)]) for i in range(900)]
    values = vector_search.rounded(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), scale=1)
    want = []
    for q, x in vectors[::20]:  # the zero vector ties with all others
        scores = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in vectors if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, vector_search.nearest(values.where("vec_id % 20 = 0"), values, 5).collect())) == sorted(want)


def test_archives_give_every_page_back(spark):
    html = ["<p>one</p>", "", None, "<p>one</p>", "é\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "long " * 300_000]
    pages = spark.createDataFrame([(i, "http://example.org/ a", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    index = warc.normalise(warc.write_archives(pages.repartition(3)))
    payloads = [(h or "").encode() for h in html]
    last = {p: i for i, p in enumerate(payloads)}
    want = [(i, len(p), b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
            for i, p in enumerate(payloads)]
    assert sorted(map(tuple, warc.read(index).collect())) == want
    assert warc.read(warc.normalise(warc.write_archives(pages.limit(0)))).count() == 0
