"""Reply links against a plain search over random threads.  All made up."""

import random
import re

from kabuline.llm import quote_links

SIGN_OFF = "Best wishes from all of us"


def parse(text):
    """``{level: passage}`` of the levels with text."""
    levels = {}
    for line in text.split("\n"):
        marks = re.match(r"[ \t]*>[> \t]*", line)
        levels.setdefault(marks[0].count(">") if marks else 0, []).append(line[marks.end():] if marks else line)
    return {n: "\n".join(lines).strip(" \t\n") for n, lines in sorted(levels.items()) if "".join(lines).strip()}


def pieces(passage):
    parts = passage.split("\n") + re.split(r"\n\s*\n", passage)
    return {" ".join(p.lower().split()) for p in parts if re.search(r"\w", p)}


def plain_parents(mails):
    parsed = {i: parse(t) for i, t in mails.items()}
    wrote = {i: pieces(p.get(0, "")) for i, p in parsed.items()}
    quotes = lambda i, up: {(n - up, x) for n, p in parsed[i].items() if n > up for x in pieces(p)}
    kinds = {}  # messages with the same pieces stand as one
    for i in sorted(mails):
        kinds.setdefault((frozenset(wrote[i]), frozenset(quotes(i, 0))), i)
    parents = {}
    for i in mails:
        asked = [(n - 1, " ".join(p.lower().split())) for n, p in parsed[i].items() if n]
        held = lambda j: [(n, " ".join(p.lower().split())) for n, p in parsed[j].items()]
        whole = [(-d, j) for j in mails if j < i for d in range(1, len(asked) + 1) if held(j)[:d] == asked[:d]]
        direct = pieces(parsed[i].get(1, ""))
        writers = {x: [j for j in kinds.values() if x in wrote[j]] for x in direct}
        known = {x: js for x, js in writers.items() if js and min(js) < i}
        least = min(map(len, known.values()), default=0)
        score = lambda j: (-len(direct & wrote[j]), -len(quotes(i, 1) & quotes(j, 0)), j)
        # of equally rare pieces any may be the one that is followed
        partial = {min((j for j in js if j < i), key=score) for js in known.values() if len(js) == least} or {None}
        parents[i] = {min(whole)[1]} if whole else partial
    return parents


def quoted(text):
    return "\n".join("> " + line for line in text.split("\n"))


def test_random_threads_equal_a_plain_search(spark):
    rng, mails = random.Random(8), {}
    words = lambda: " ".join(rng.choice("red green blue two ten old new cat dog sun".split()) for _ in range(rng.choice([2, 5, 9])))
    for i in range(160):
        own = rng.choice(["", words(), f"{words()}\n{words()}", f"{words()}\n\n{words()}\n{SIGN_OFF}"])
        if i < 8 or rng.random() < 0.1:
            mails[i] = own
            continue
        answered = mails[rng.choice([i - 1] * 6 + [rng.randrange(i)])]
        lines = quoted(answered).split("\n")
        if rng.random() < 0.3:  # only some of the lines
            lines = [x for x in lines if rng.random() < 0.6]
        mails[i] = "\n".join([own, *lines])
    assert max(max(parse(t), default=0) for t in mails.values()) >= 10
    frame = spark.createDataFrame([(i, None, t) for i, t in mails.items()], "message_id long, subject string, text string")
    got = {r.message_id: r.parent_id for r in quote_links.link_replies(frame).collect()}
    want = plain_parents(mails)
    assert {i: (got[i], w) for i, w in want.items() if got[i] not in w} == {}


def test_deep_threads_stay_apart(spark):
    mails, text = [], {}
    for thread in (0, 1):  # two threads that differ in their first message only
        text[thread] = f"Shall we meet in room {thread}?"
        mails.append((thread, text[thread]))
        for n in range(1, 11):
            text[thread] = f"Answer {n}\n" + quoted(text[thread])
            mails.append((2 * n + thread, text[thread]))
    mails += [(90, ""), (91, ">> hello there"), (92, "> " + SIGN_OFF + "\nNo."), (93, ">" * 5000 + " deep")]
    frame = spark.createDataFrame([(i, "Plan", t) for i, t in mails], "message_id long, subject string, text string")
    rows = {r.message_id: r for r in quote_links.conversations(frame).collect()}
    assert all(rows[i].conversation_id == i % 2 and rows[i].depth == i // 2 for i in range(22))
    assert {rows[i].parent_id for i in (90, 91, 92, 93)} == {None}


def test_a_line_that_very_many_wrote_leads_to_its_first_writer(spark):
    mails = [(i, f"Note {i}\n{SIGN_OFF}") for i in range(30)] + [(40, f"Thanks!\n> {SIGN_OFF}"), (41, f"Thanks!\n> {SIGN_OFF}\n> Note 7")]
    frame = spark.createDataFrame([(i, "Plan", t) for i, t in mails], "message_id long, subject string, text string")
    parents = {r.message_id: r.parent_id for r in quote_links.link_replies(frame).collect()}
    assert {i: p for i, p in parents.items() if p is not None} == {40: 0, 41: 7}


def test_the_writer_of_most_quoted_lines_is_answered_however_common_they_are(spark):
    # All made up: 300 wrote each of two lines, and only message 650 wrote both.
    mails = [(i, f"Note {i}\n{('Kind regards', SIGN_OFF)[i % 2]}") for i in range(600)]
    mails += [(650, f"Note 650\nKind regards\n{SIGN_OFF}"), (700, f"Fine.\n> Kind regards\n> {SIGN_OFF}"), (640, f"Fine.\n> Kind regards\n> {SIGN_OFF}")]
    frame = spark.createDataFrame([(i, "Plan", t) for i, t in mails], "message_id long, subject string, text string")
    parents = {r.message_id: r.parent_id for r in quote_links.link_replies(frame).collect()}
    assert {i: p for i, p in parents.items() if p is not None} == {640: 0, 700: 650}
