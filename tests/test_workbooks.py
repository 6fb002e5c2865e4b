"""Workbook decoding on small workbooks built here (all content made up for
the test)."""

import io
import os
import tempfile
import zipfile

import pytest

from kabuline.sources import stocks_table
from kabuline.sources.workbooks import DECODED_SCHEMA, column_index, decode_workbook, scan_workbooks, unreadable_workbooks, workbook_rows
from kabuline.streaming.listings import start_workbook_load
from kabuline.workspace import unique_name

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A workbook whose sheets are given as raw sheetData XML.  Sheets are
    stored in reverse order so lookup must go by name."""
    names = list(sheets)
    parts = {}
    for k, name in enumerate(names):
        parts[f"xl/worksheets/s{len(names) - k}.xml"] = f"<worksheet {NS}><sheetData>{sheets[name]}</sheetData></worksheet>"
    sheet_xml = "".join(f'<sheet name="{n}" sheetId="{k + 1}" r:id="rId{k + 1}"/>' for k, n in enumerate(names))
    parts["xl/workbook.xml"] = f"<workbook {NS} {RNS}><sheets>{sheet_xml}</sheets></workbook>"
    rels = "".join(
        f'<Relationship Id="rId{k + 1}" Type="{REL}/worksheet" Target="worksheets/s{len(names) - k}.xml"/>'
        for k in range(len(names))
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships {PKG}>{rels}</Relationships>"
    parts["xl/sharedStrings.xml"] = f"<sst {NS}>{''.join(shared)}</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n, x in parts.items():
            zf.writestr(n, x)
    return buf.getvalue()


SHARED = [
    "<si><t>コード</t></si>",
    # A name with a phonetic reading run that must be skipped.
    "<si><r><t>極東</t></r><r><t>商事</t></r><rPh sb=\"0\" eb=\"2\"><t>キョクトウ</t></rPh></si>",
    '<si><t xml:space="preserve"> プライム </t></si>',
]
LIST = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2"><v>20251228</v></c><c r="B2"><v>1301.0</v></c>'
    '<c r="C2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>'
    '<row r="4"><c r="B4" t="inlineStr"><is><t>130A</t></is></c><c r="E4"><v>2.5</v></c></row>'
    '<row r="5"><c r="C5"/></row>'
)
NOTES = '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row>'


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_decode_by_sheet_name_and_position():
    content = book({"Sheet1": LIST, "Sheet2": NOTES}, SHARED)
    rows = decode_workbook(content, "Sheet1")
    assert rows == [
        (1, ["コード"]),
        (2, ["20251228", "1301", "極東商事", " プライム "]),
        (4, [None, "130A", None, None, "2.5"]),
    ]
    assert decode_workbook(content, "Sheet2") == [(1, ["note"])]
    with pytest.raises(ValueError, match="Missing"):
        decode_workbook(content, "Missing")


def test_scan_reports_unreadable_files(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    with open(os.path.join(folder, "listed_2025-12_vol000.xlsx"), "wb") as fh:
        fh.write(book({"Sheet1": LIST}, SHARED))
    with open(os.path.join(folder, "damaged.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive (made up for the test)")
    decoded = scan_workbooks(spark, folder)
    rows = sorted((r.book, r.row_no, tuple(r.cells)) for r in workbook_rows(decoded).collect())
    assert rows[0] == ("listed_2025-12_vol000.xlsx", 1, ("コード",))
    assert len(rows) == 3
    bad = unreadable_workbooks(decoded).collect()
    assert [r.book for r in bad] == ["damaged.xlsx"] and bad[0].error


def test_new_workbooks_are_read_once(spark):
    root = tempfile.mkdtemp(prefix="books-")
    table = unique_name("workbook_test")
    stocks_table.new_table(spark, table, f"{root}/tables", spark.createDataFrame([], DECODED_SCHEMA).schema)
    landings = [("a", book({"Sheet1": LIST}, SHARED)), ("b", b"not a zip archive (made up for the test)"), ("c", book({"Sheet1": NOTES}, SHARED))]
    os.mkdir(f"{root}/landing")
    for name, content in landings:  # the stream stops after each of them
        with open(f"{root}/landing/{name}.xlsx", "wb") as fh:
            fh.write(content)
        query = start_workbook_load(spark, f"{root}/landing", table, f"{root}/checkpoint")
        query.processAllAvailable()
        query.stop()
    rows = stocks_table.read_table(spark, table).collect()
    assert sorted((r.book, r.row_no or 0, r.error is None) for r in rows) == [
        ("a.xlsx", 1, True), ("a.xlsx", 2, True), ("a.xlsx", 4, True), ("b.xlsx", 0, False), ("c.xlsx", 1, True)]
