"""Find secrets in texts through a trigram index.

Every rule is a regular expression.  From each one comes a Boolean query of the
trigrams that its matches must contain.  The index lists, for each such
trigram, the documents that contain it; intersecting these lists leaves the few
documents on which a rule has to run.  A rule without mandatory trigrams runs on
every document.  All of it is Spark SQL expressions.

Spans are code points, end exclusive.  A null text is an empty one.  Documents
that share an id, or have none, share their index entries, which may add
documents to verify but changes no result.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.tables import load, saved
from kabuline.llm.trigram_query import mandatory


class Rule(NamedTuple):
    """``least`` characters are needed in group ``group`` of a match; a shorter
    match is dropped, and the search goes on behind it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key: its first line, headers, up to 1,000 lines of base64 of which the last may be
#: short, a checksum and its END line.  All but the first line may be missing, as in
#: a text cut short, and nothing else may stand between them, so text that only names
#: both lines keeps what lies between.  Line breaks may be written as ``\\n``, and
#: lines quoted.
BREAK = r"""(?:\\[nr]|[\s>"',]){0,64}+"""
PRIVATE_KEY = (  # repetitions are bounded, as Java's search goes one call deeper with each
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    + "(?:" + BREAK + r"(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+){0,16}+"
    + "(?:(?:" + BREAK + r"[A-Za-z0-9+/=]{16,}+){1,1000}+"
    r"""(?:(?:\\[nr]|\r?\n)[ \t>"']*+[A-Za-z0-9+/=]++(?![^\s"'\\]|[ \t]++\S))?+"""
    r"""(?:(?:\\[nr]|\r?\n)[ \t>"']*+=[A-Za-z0-9+/]{4}+(?![^\s"'\\]))?+)?+"""
    + "(?:" + BREAK + r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----)?+")

BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[baprs]-[A-Za-z0-9-]{10,}"),
)
MASK = "[secret]"


def build_index(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``trigram``, ``doc_id`` for the trigrams that the rules ask for."""
    wanted = sorted({t for rule in rules for clause in mandatory(rule.pattern) for chosen in clause for t in chosen})
    held = F.transform(  # a lambda's argument is worked out once for all trigrams
        F.array(F.lower(F.col(text_col))), lambda text: F.array(*(F.when(text.contains(t), t) for t in wanted)).cast("array<string>"))
    trigrams = F.array_compact(F.flatten(held))
    return docs.select(F.explode(trigrams).alias("trigram"), F.col(id_col).alias("doc_id"))


def candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose queries its postings meet."""
    def meets(rule: Rule) -> Column:
        has = lambda t: F.array_contains("trigrams", t)
        return reduce(and_, (reduce(or_, (reduce(and_, map(has, sorted(chosen))) for chosen in clause)) for clause in mandatory(rule.pattern)))

    indexed = [rule for rule in rules if mandatory(rule.pattern)]
    kinds = F.array_compact(F.array(*(F.when(meets(rule), rule.kind) for rule in indexed)).cast("array<string>"))
    return (index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def spans_of(text: Column, rule: Rule) -> Column:
    """The rule's matches as an array of (start, end).  What lies between the
    matches and the matches themselves alternate, so their lengths tell where
    each one starts."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    kept = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x) >= rule.least)
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["between"]
        end = start + match["whole"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["kept"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    matches = F.filter(F.arrays_zip(between.alias("between"), whole.alias("whole"), kept.alias("kept")), lambda m: m["whole"].isNotNull())
    begun = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, begun, step, lambda done: done["spans"])).otherwise(empty)


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text",
                 as_column: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, rule, kind, end) for all secrets, in
    order of their start and then of the rules."""
    found = candidates(saved(build_index(docs, rules, id_col, text_col), "trigram-index"), rules)
    found = found.select(F.col("doc_id").alias("_indexed_id"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_indexed_id"]), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))

    def tagged(number: int, rule: Rule) -> Column:
        spans = spans_of(text, rule)
        if mandatory(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans)
        return F.coalesce(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), s["end"].alias("end"))),
            F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>"))

    secrets = F.array_sort(F.concat(*(tagged(i, rule) for i, rule in enumerate(rules))))
    return joined.select(*(docs[c] for c in docs.columns), secrets.alias(as_column))


def mask(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``MASK``."""
    name = next(n for n in ("secrets", *(f"secrets_{i}" for i in range(len(docs.columns) + 1))) if n not in docs.columns)
    text = F.col(text_col)

    def step(done: Column, secret: Column) -> Column:
        ahead = secret["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, secret["start"] - done["at"])
        return F.struct(F.greatest(done["at"], secret["end"]).alias("at"),
                        F.when(ahead, F.concat(done["text"], gap, F.lit(MASK))).otherwise(done["text"]).alias("text"))

    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(name, begun, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    found = with_secrets(docs, rules, id_col, text_col, name)
    return found.withColumn(text_col, F.when(F.size(name) > 0, masked).otherwise(text)).drop(name)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = with_secrets(load(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
