"""Read landed provider responses from JSON-lines files.

Lines are read as text and parsed with the declared response schema (no
inference), so a line that is not a JSON object of that shape lands in the
corrupt-record column instead of failing the job.  Valid lines become
response rows; invalid ones go to a quarantine with their file and text.
Quoted ``"NaN"`` values of price arrays parse to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuline.schemas import PRICE_RESPONSES

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(PRICE_RESPONSES.fields + [T.StructField(_CORRUPT, T.StringType())])


def parse_response_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every non-blank line under ``path`` with its file, text and parse."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    lines = lines.filter(F.trim(F.col("line")) != "")
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    # As an array the line must parse to one element: text after the first
    # object would otherwise be ignored.
    alone = F.size(F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<struct<fetch_id:bigint>>", {"mode": "PERMISSIVE"})) == 1
    return lines.select("file", "line", F.from_json("line", _PARSE_SCHEMA, opts).alias("r"), F.coalesce(alone, F.lit(False)).alias("alone"))


def valid_responses(parsed: DataFrame) -> DataFrame:
    """Rows of the lines that parsed, with the response columns."""
    return parsed.filter(F.col(f"r.{_CORRUPT}").isNull() & F.col("alone")).select(
        *[F.col(f"r.{f.name}").alias(f.name) for f in PRICE_RESPONSES.fields]
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """File and text of every line that did not parse."""
    return parsed.filter(F.col(f"r.{_CORRUPT}").isNotNull() | ~F.col("alone")).select("file", "line")


def read_response_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(valid responses, quarantined lines) of the JSON-lines files under ``path``."""
    parsed = parse_response_lines(spark, path)
    return valid_responses(parsed), quarantined_lines(parsed)
