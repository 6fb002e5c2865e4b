"""What the text operators share: reading tables, shipping code to the
executors, keeping intermediate tables, and splitting texts into words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import kabuline
from kabuline.sources.tables import table_path
from kabuline.workspace import fresh_location, ship_package


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, with the schema its files carry."""
    return spark.read.parquet(table_path(tables_dir, name))


def ready(df: DataFrame) -> SparkSession:
    """The frame's session, once its executors can import this library."""
    spark = df.sparkSession
    ship_package(spark, kabuline)
    return spark


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps, and tasks repeated after a lost executor, don't compute it again."""
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns the operators read, as ``doc_id`` and UTF-8 ``text``;
    every other column of ``docs`` is left alone, whatever its name."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def words(data: bytes | None) -> list[bytes]:
    """Maximal runs of bytes other than the space and \\t\\n\\v\\f\\r."""
    return data.split() if data else []


def lower_words(data: bytes | None) -> list[bytes]:
    """``words`` with A-Z in lower case; other letters keep their case."""
    return data.lower().split() if data else []


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of at most ``max_bytes`` of text; a
    longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
