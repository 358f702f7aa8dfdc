"""Uploaded CSV and JSON files, held whole in a table, read into one table of values.

Every file has columns of its own, so each value becomes a row: file, column, place and text.  Files are spread over
tasks; a task holds one file at a time.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Text that stands for a missing value in CSV files.
MISSING = {
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "null", "NULL", "None", "nan", "NaN", "-nan", "-NaN",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}

VALUES = "file_name string, column_no int, column_name string, row_no long, kind string, value string"
_SCHEMA = pa.schema([
    ("file_name", pa.string()), ("column_no", pa.int32()), ("column_name", pa.string()),
    ("row_no", pa.int64()), ("kind", pa.string()), ("value", pa.string()),
])
_END = "\x00end of file\x00"
BYTE_ORDER_MARK = "\ufeff"


def _distinct_names(header: list[str]) -> list[str]:
    """Header names; one that comes again gets a number, and an empty one is named by its place."""
    names: list[str] = []
    for place, name in enumerate(header):
        name = own = name or f"column {place + 1}"
        again = 0
        while own in names:
            again += 1
            own = f"{name}.{again}"
        names.append(own)
    return names


def read_csv(content: str) -> tuple[list[str], list[list[tuple[str, str] | None]]]:
    """Column names and rows of (kind, value), None where missing; raises ValueError for a malformed file."""
    csv.field_size_limit(sys.maxsize)
    # A quoted value that is never closed swallows the line added at the end.
    lines = list(csv.reader(io.StringIO(f"{content.removeprefix(BYTE_ORDER_MARK)}\n{_END}", newline="")))
    if lines.pop() != [_END]:
        raise ValueError("a quoted value is not closed")
    lines = [line for line in lines if line and not (len(line) == 1 and line[0].isspace())]
    if not lines:
        raise ValueError("no columns")
    names = _distinct_names(lines[0])
    if any(len(line) > len(names) for line in lines):
        raise ValueError("a line has more values than the header")
    width = len(names)
    return names, [[None if v in MISSING else ("string", v) for v in line + [""] * (width - len(line))] for line in lines[1:]]


def _json_value(value: object) -> tuple[str, str] | None:
    if value is None or value != value:
        return None
    if isinstance(value, str):
        return "string", value
    kind = {bool: "boolean", dict: "object", list: "array"}.get(type(value), "number")
    return kind, json.dumps(value, sort_keys=True, ensure_ascii=False)


def read_json(content: str) -> tuple[list[str], list[list[tuple[str, str] | None]]]:
    """As :func:`read_csv`, for an array of objects; columns stand in the order in which they first come."""
    records = json.loads(content.removeprefix(BYTE_ORDER_MARK))
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        raise ValueError("not an array of objects")
    names = list(dict.fromkeys(name for record in records for name in record))
    if not names:
        raise ValueError("no columns")
    return names, [[_json_value(record.get(name)) for name in names] for record in records]


READERS = {"csv": read_csv, "json": read_json}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            name = file["file_name"]
            reader = READERS.get(name.rpartition(".")[2].lower() if name else "")
            try:
                if reader is None or file["content"] is None:
                    raise ValueError("neither CSV nor JSON")
                names, rows = reader(file["content"])
            except (ValueError, csv.Error, RecursionError):
                yield pa.RecordBatch.from_pylist([{"file_name": name}], _SCHEMA)
                continue
            n = len(rows) + 1
            for place, column in enumerate(names):
                cells = [("column", None), *(row[place] or (None, None) for row in rows)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * n, pa.string()), pa.array([place] * n, pa.int32()), pa.array([column] * n, pa.string()),
                        pa.array(range(n), pa.int64()), pa.array([c[0] for c in cells], pa.string()), pa.array([c[1] for c in cells], pa.string()),
                    ],
                    schema=_SCHEMA,
                )


def file_values(files: DataFrame) -> DataFrame:
    """One row per value of every file (``file_name``, ``content``).

    ``kind`` is the JSON type, ``string`` in CSV files and null where the value is missing.  Row 0 of a column names it
    and has the kind ``column``.  An unreadable file gives one row without a column.
    """
    return files.select("file_name", "content").mapInArrow(_read, VALUES)
