"""Read a folder of listing workbooks (.xlsx) in parallel.

Files are listed and loaded by Spark's ``binaryFile`` source; each file is
decoded inside a task by :func:`decode_workbook`, so work spreads over the
cluster one file per row.  A workbook is a zip of XML parts: the workbook
part names the sheets, its relationships give each sheet's part, shared
strings hold the text of string cells.  Decoding resolves the sheet by name,
places cells by their reference (blank cells are omitted from the file),
skips phonetic runs, and writes integer numbers as plain digits.

Files that cannot be decoded are reported as rows with an ``error`` and do
not stop the others.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.settings import FIRST_DATA_ROW, LISTING_SHEET
from kabuline.workspace import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_INTEGER = re.compile(r"^-?\d+$")

DECODED_SCHEMA = "book string, row_no int, cells array<string>, error string"


class MissingSheet(ValueError):
    """The workbook can be read but has no sheet of the wanted name."""


def column_index(letters: str) -> int:
    """0-based column index of column letters (A is 0, Z is 25, AA is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ET.Element) -> str:
    """Text of a string item: its own ``t`` or its runs' ``t``, without
    phonetic (``rPh``) runs."""
    own = node.find(f"{_MAIN}t")
    if own is not None:
        return own.text or ""
    return "".join((r.findtext(f"{_MAIN}t") or "") for r in node.findall(f"{_MAIN}r"))


def _number_text(v: str) -> str:
    if _INTEGER.match(v):
        return v
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and "e" not in v.lower() and abs(f) < 1e15:
        return str(int(f))
    return v


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL}id")
            break
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def decode_workbook(content: bytes, sheet: str = LISTING_SHEET) -> list[tuple[int, list[str | None]]]:
    """Rows of ``sheet`` as (row number, cell texts from column A through the
    last non-empty cell, empty cells None).  All-empty rows are left out.  A
    workbook without the sheet is an error."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            raise MissingSheet(f"no sheet named {sheet}")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall(f"{_MAIN}si")]
        root = ET.fromstring(zf.read(part))
    out = []
    row_no = 0
    for row in root.iter(f"{_MAIN}row"):
        row_no = int(row.get("r") or row_no + 1)
        values: dict[int, str] = {}
        next_col = 0
        for c in row.findall(f"{_MAIN}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                val = _text(node) if node is not None else None
            else:
                raw = c.findtext(f"{_MAIN}v")
                if raw is None:
                    val = None
                elif kind == "s":
                    val = shared[int(raw)]
                elif kind == "n":
                    val = _number_text(raw)
                elif kind == "b":
                    val = "TRUE" if raw == "1" else "FALSE"
                else:
                    val = raw
            if val is not None:
                values[col] = val
        if not values:
            continue
        width = max(values) + 1
        out.append((row_no, [values.get(i) for i in range(width)]))
    return out


def _decode_batches(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            books, rows, cells, errors = [], [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                book = posixpath.basename(path)
                try:
                    decoded = decode_workbook(bytes(content), sheet)
                except Exception as exc:  # a broken file is reported, not fatal
                    books.append(book)
                    rows.append(None)
                    cells.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    continue
                for row_no, values in decoded:
                    books.append(book)
                    rows.append(row_no)
                    cells.append(values)
                    errors.append(None)
            yield pd.DataFrame({"book": books, "row_no": pd.array(rows, dtype="Int32"), "cells": cells, "error": errors})

    return run


def scan_workbooks(spark: SparkSession, folder: str, sheet: str = LISTING_SHEET) -> DataFrame:
    """Decode every ``*.xlsx`` under ``folder``: one row per non-empty row of
    ``sheet`` (``book``, ``row_no``, ``cells``) plus one row per unreadable
    file with its ``error``."""
    return _files(spark, folder, "*.xlsx").mapInPandas(_decode_batches(sheet), DECODED_SCHEMA)


def workbook_stream(spark: SparkSession, folder: str, sheet: str = LISTING_SHEET, files_per_batch: int | None = None) -> DataFrame:
    """``scan_workbooks`` as a stream: each workbook is read once, when it lands.
    Files must land whole, by a rename, and a corrected book under a new name."""
    import kabuline

    ship_package(spark, kabuline)
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("path", "content").mapInPandas(_decode_batches(sheet), DECODED_SCHEMA)


def check_workbooks(spark: SparkSession, folder: str, sheet: str = LISTING_SHEET) -> DataFrame:
    """One row per file under ``folder``: ``status`` is ``unreadable`` if it is
    not a workbook, ``no_sheet`` if it lacks a sheet of exactly that name, else
    ``ok`` with the number of non-empty ``rows`` below the header."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for content in pdf["content"]:
                try:
                    rows = decode_workbook(bytes(content), sheet)
                    found.append(("ok", sum(row_no >= FIRST_DATA_ROW for row_no, _ in rows)))
                except MissingSheet:
                    found.append(("no_sheet", None))
                except Exception:  # whatever is wrong with the file, the others go on
                    found.append(("unreadable", None))
            status, rows = zip(*found) if found else ((), ())
            yield pd.DataFrame({"book": pdf["path"].map(posixpath.basename), "status": status, "rows": pd.array(rows, dtype="Int64")})

    return _files(spark, folder, "*").mapInPandas(run, "book string, status string, rows long")


def _files(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Path and content of the files whose names match."""
    import kabuline

    ship_package(spark, kabuline)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", names)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """The decoded rows of readable files."""
    return decoded.filter(F.col("error").isNull()).select("book", "row_no", "cells")


def unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """One row per file that could not be decoded, with the reason."""
    return decoded.filter(F.col("error").isNotNull()).select("book", "error")
