"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written to the shared folder and read back as the next stage's documents.  All
stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm import packing, quality_rules, secret_scan, simhash_dups, toxicity
from kabuline.llm.tables import load, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier learnt from the labels rejects."""
    labels = load(spark, tables_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dups.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts, and state the new lengths."""
    masked = secret_scan.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
