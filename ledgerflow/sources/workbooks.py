"""Workbook files (``.xlsx``), held whole in a table, read into the cell table that the sheet jobs take."""

from __future__ import annotations

import base64
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = pa.schema([
    ("file_name", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int32()), ("col_no", pa.int32()),
    ("cell_type", pa.string()), ("value", pa.string()),
])
CELLS_SQL = "file_name string, sheet_name string, row_no int, col_no int, cell_type string, value string"

#: Numbers of the built-in date and time formats.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Parts of a format code that are shown as they are, and colours, locales and conditions in brackets (not ``[h]``).
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.I)


def shows_date(code: str) -> bool:
    """Whether a number format shows a date or time."""
    return bool(re.search("[dmyhs]", re.sub("General", "", _LITERAL.sub("", code), flags=re.I), re.I))


def _parts(archive: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of a part, one by one; each is emptied after use."""
    with archive.open(name) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _text(element: ElementTree.Element) -> str:
    """Text of all runs, without reading aids."""
    runs = [element, *element.findall("{*}r")]
    return "".join(t.text or "" for run in runs for t in run.findall("{*}t"))


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Places of the cell styles that show dates or times."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): shows_date(f.get("formatCode", "")) for f in root.findall("{*}numFmts/{*}numFmt")}
    formats = [int(style.get("numFmtId", 0)) for style in root.findall("{*}cellXfs/{*}xf")]
    return {place for place, number in enumerate(formats) if own.get(number, number in DATE_FORMATS)}


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number


def _cell(cell: ElementTree.Element, texts: list[str], dates: set[int]) -> tuple[str, str] | None:
    """Type and value of a cell, or None where it holds none."""
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        kind, value = "s", _text(inline) if inline is not None else None
    elif kind == "s" and value:
        value = texts[int(value)]
    elif kind == "str":
        kind = "s"
    elif kind == "n" and int(cell.get("s", 0)) in dates:
        kind = "d"
    return (kind, value) if value and kind != "e" else None


def workbook_cells(content: bytes) -> Iterator[tuple[str, int | None, int | None, str | None, str | None]]:
    """Sheet name, row, column, type and value of every cell that holds a value, after a row with the name alone."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        targets = {r.get("Id"): (r.get("Type", ""), r.get("Target", "")) for r in _parts(archive, "xl/_rels/workbook.xml.rels", "Relationship")}
        sheets = [(s.get("name"), targets[s.get(_RELATION)]) for s in _parts(archive, "xl/workbook.xml", "sheet")]
        texts = [_text(t) for t in _parts(archive, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in archive.namelist() else []
        dates = _date_styles(archive)
        for name, (kind, target) in sheets:
            if not kind.endswith("/worksheet"):
                continue
            yield name, None, None, None, None
            row_no = 0
            for row in _parts(archive, posixpath.join("/xl", target)[1:], "row"):
                row_no, col_no = int(row.get("r", row_no + 1)), 0
                for cell in row.findall("{*}c"):
                    col_no = _column(cell.get("r")) if cell.get("r") else col_no + 1
                    held = _cell(cell, texts, dates)
                    if held:
                        yield name, row_no, col_no, *held


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unreadable = (ValueError, KeyError, IndexError, EOFError, NotImplementedError, RuntimeError, zipfile.BadZipFile, zlib.error, ElementTree.ParseError)
    for batch in batches:
        for name, content in zip(*(batch.column(c).to_pylist() for c in ("file_name", "content")), strict=True):
            try:
                cells = list(workbook_cells(base64.b64decode(content or "")))
            except unreadable:
                cells = [(None,) * 5]
            columns = list(zip(*((name, *cell) for cell in cells), strict=True)) or [()] * len(CELLS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CELLS, strict=True)], schema=CELLS)


def read_workbooks(files: DataFrame) -> DataFrame:
    """One row per cell of every sheet of Base64 workbook files (``file_name``, ``content``).

    ``cell_type`` is ``s`` (text), ``n`` (number), ``d`` (number shown as a date or time) or ``b`` (truth value).  Each sheet
    also has a row without a cell, so that empty ones are known, and a file that isn't a readable workbook has one without a
    sheet.
    """
    return files.select("file_name", "content").mapInArrow(_read, CELLS_SQL)
