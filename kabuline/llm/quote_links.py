"""Rebuild conversations from messages that quote each other.

Replies carry what they answer as quoted lines (``> ``, nested ``>> `` for what
that message quoted itself).  Each message is parsed into passages by quote
level, however deep, and the passages are normalised and hashed.  A reply answers
a message whose own text and quotations are, one level up, the first passages that
it quotes; the longest such match decides, then the smallest id.  Ids grow
with time, so only an earlier message can be answered.  Levels without text
never match.

A reply may also quote only a part of a message.  If no whole passage matches, it
is compared with those who wrote the rarest line or paragraph that it quotes
directly, and answers the one that wrote most of them; then what both quote from
earlier messages decides, then the smallest id.

Messages whose subjects differ, apart from ``Re:`` and the like, don't match.  A null
subject or text is an empty one.  A message that quotes nothing, or nothing
known, begins a conversation.  Repeated rows are one message; rows with the same
id and other texts are, too, and the smallest text stays.  Rows without an id
are left out.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuline.llm.tables import saved

QUOTE_MARKS = r"^[ \t]*>[> \t]*"
INTRODUCTION = r"^(?:On\b.*\bwrote|Am\b.*\bschrieb.*|Le\b.*\ba écrit|El\b.*\bescribió) ?:\s*$"


def quote_level(line: Column) -> Column:
    """How many ``>`` lead the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))


def normalised(text: Column) -> Column:
    """Lower case, with each run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(text: Column) -> Column:
    """The text's lines by quote level, from 0 for its own words, as (level,
    passage) without quote marks, lines that introduce a quotation and levels
    without text."""
    lines = F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        quote_level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("line")))
    kept = F.filter(lines, lambda x: ~x["line"].rlike(INTRODUCTION))

    def passage(held: Column, level: Column) -> Column:
        own = F.transform(F.filter(held, lambda x: x["level"] == level), lambda x: x["line"])
        return F.struct(level.alias("level"), F.btrim(F.array_join(own, "\n"), F.lit(" \t\n")).alias("passage"))

    # a lambda's argument is worked out once for all levels
    found = F.flatten(F.transform(F.array(kept), lambda held: F.transform(
        F.array_sort(F.array_distinct(F.transform(held, lambda x: x["level"]))), lambda level: passage(held, level))))
    return F.filter(found, lambda p: F.length(p["passage"]) > 0)


def chain(parts: Column) -> Column:
    """A hash over the first d of (level, hash) for each d, from the first on."""
    def step(keys: Column, part: Column) -> Column:
        return F.array_append(keys, F.xxhash64(F.coalesce(F.try_element_at(keys, F.lit(-1)), F.lit(0)), part["level"], part["hash"]))

    return F.aggregate(parts, F.array().cast("array<bigint>"), step)


def pieces(passage: Column) -> Column:
    """Hashes of the passage's distinct lines and paragraphs with a letter or digit.
    Paragraphs match even if a mail program has broken their lines anew."""
    parts = F.concat(F.split(passage, r"\n"), F.split(passage, r"\n\s*\n"))
    return F.array_distinct(F.transform(F.filter(parts, lambda x: x.rlike(r"[\p{L}\p{N}]")), lambda x: F.xxhash64(normalised(x))))


def link_partial_quotes(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of replies that share lines or paragraphs
    with an earlier message.

    A reply is compared with all who wrote the rarest piece that it quotes.
    Messages with the same pieces stand as one, and so do replies that quote the
    same known pieces, as those that quote a mere sign-off do.  Only replies with
    older quotations of their own are each compared with all writers of a common line."""
    originals = messages.groupBy("subject", "own", "quoted").agg(F.min("message_id").alias("original"))
    wrote = originals.select("subject", "original", F.explode("own").alias("piece"))
    writers = wrote.groupBy("subject", "piece").agg(F.count("*").alias("n"), F.min("original").alias("first"))
    asked = replies.select("message_id", "subject", F.explode("direct").alias("piece"))
    found = asked.join(writers, ["subject", "piece"]).where("first < message_id").groupBy("message_id", "subject").agg(
        F.min_by("piece", F.struct("n", "piece")).alias("piece"), F.sort_array(F.collect_set("piece")).alias("direct"))
    found = saved(found.join(replies.select("message_id", F.sort_array("deeper").alias("deeper")), "message_id").withColumn(
        "quote", F.xxhash64("subject", "direct", "piece", F.size("direct"), "deeper")), "quoted-pieces")
    quotes = found.drop("message_id").dropDuplicates(["quote"])
    both = quotes.join(wrote, ["subject", "piece"]).join(originals.select("original", "own", "quoted"), "original")
    own, earlier = F.size(F.array_intersect("direct", "own")), F.size(F.array_intersect("deeper", "quoted"))
    # The first writer of each score is enough: if a reply is older than that one, it is older than the others.
    best = both.groupBy("quote", own.alias("shared"), earlier.alias("earlier")).agg(F.min("original").alias("original"))
    return found.select("message_id", "quote").join(best, "quote").where("original < message_id").groupBy("message_id").agg(
        F.min_by("original", F.struct(-F.col("shared"), -F.col("earlier"), "original")).alias("parent_id"))


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", subject_col: str = "subject") -> DataFrame:
    """``message_id``, ``parent_id`` (null if it answers none) and its own ``text``."""
    texts = messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("message_id")).agg(
        F.min(F.struct(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(subject_col), F.lit("")).alias("subject"))).alias("m"))
    parts = texts.select("message_id", passages(F.col("m.text")).alias("parts"),
                         F.regexp_replace(normalised(F.col("m.subject")), r"^(?:(?:re|aw|fwd?|wg|sv) ?: ?)+", "").alias("subject"))

    def seen_from(level: int) -> Column:
        """The levels from ``level`` on as the message that wrote it has them."""
        return F.transform(F.filter("parts", lambda p: p["level"] >= level), lambda p: F.struct(
            (p["level"] - level).alias("level"), F.xxhash64(normalised(p["passage"])).alias("hash")))

    def at(level: int) -> Column:
        return F.coalesce(F.get(F.transform(F.filter("parts", lambda p: p["level"] == level), lambda p: p["passage"]), F.lit(0)), F.lit(""))

    def beyond(level: int) -> Column:
        """Pieces of all levels beyond ``level``, hashed with how far beyond they are."""
        return F.flatten(F.transform(F.filter("parts", lambda p: p["level"] > level), lambda p: F.transform(
            pieces(p["passage"]), lambda x: F.xxhash64(p["level"] - level, x))))

    parsed = saved(parts.select(
        "message_id", "subject", at(0).alias("text"), chain(seen_from(0)).alias("written"), chain(seen_from(1)).alias("answered"),
        pieces(at(0)).alias("own"), pieces(at(1)).alias("direct"), beyond(0).alias("quoted"), beyond(1).alias("deeper")), "parsed-messages")
    originals = parsed.select("message_id", "subject", F.explode("written").alias("key")).groupBy("subject", "key").agg(F.min("message_id").alias("original"))
    asked = parsed.select("message_id", "subject", F.posexplode("answered").alias("depth", "key"))
    whole = saved(asked.join(originals, ["subject", "key"]).where("original < message_id").groupBy("message_id")
                  .agg(F.max_by("original", "depth").alias("parent_id")), "whole-quotes")
    parents = whole.union(link_partial_quotes(parsed.where("size(direct) > 0").join(whole, "message_id", "left_anti"), parsed))
    return parsed.select("message_id", "text").join(parents, "message_id", "left").select("message_id", "parent_id", "text")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", subject_col: str = "subject") -> DataFrame:
    """Messages without their quotations, sorted by conversation and by how many
    replies lie between them and its first message (``depth``).

    Every message looks up the ancestor that its ancestor has found so far, so
    the distance covered doubles with each pass.  Those that have reached a
    first message take no part in later passes."""
    linked = saved(link_replies(messages, id_col, text_col, subject_col), "reply-links")
    answers = F.col("parent_id").isNotNull()
    climb = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                          answers.cast("long").alias("depth"), answers.alias("climbing"))
    while not climb.where("climbing").isEmpty():
        above = climb.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        higher = climb.where("climbing").join(above, "top").select(
            "message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("climbing"))
        climb = saved(climb.where("NOT climbing").union(higher), "ancestors")
    climb = climb.drop("climbing")
    return (linked.join(climb.withColumnRenamed("top", "conversation_id"), "message_id")
            .select("conversation_id", "depth", "message_id", "parent_id", "text").orderBy("conversation_id", "depth", "message_id"))
