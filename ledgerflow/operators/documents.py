"""The structure of stored JSON documents: every path, at any depth, with the types of its values."""

from __future__ import annotations

import json
import json.decoder
import json.scanner
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}

PATH_SCHEMA = "source string, path string, type string, found bigint"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _reader(deep: bool = False) -> json.JSONDecoder:
    """A reader that skips numbers' values; the ``deep`` one is slower and follows any nesting that memory holds."""
    reader = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_constant)
    if deep:
        reader.scan_once = json.scanner.py_make_scanner(reader)
    return reader


def _parse(text: str) -> object:
    try:
        return _reader().decode(text)
    except RecursionError:
        before = sys.getrecursionlimit()
        sys.setrecursionlimit(max(before, 4 * len(text) + 1000))
        try:
            return _reader(deep=True).decode(text)
        finally:
            sys.setrecursionlimit(before)


def value_types(text: str | None) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs in one document; nothing for text that is not one valid JSON value.

    The outermost value is ``$``; members add ``.key`` and elements ``[]``.  Of a repeated key the last value counts.
    """
    found: Counter[tuple[str, str]] = Counter()
    try:
        open_values = [("$", _parse(text))] if text else []
    except ValueError:
        return found
    while open_values:
        path, value = open_values.pop()
        found[path, TYPES.get(type(value), "number")] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def schema_catalog(documents: DataFrame) -> DataFrame:
    """Paths and types over all documents (``source``, ``content``), with their values and documents counted.

    Each document is counted where it is read, so only its distinct paths are shuffled, never texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows = [(source, path, kind, n) for (path, kind), n in value_types(content).items()]
                if rows:
                    # A lone half of a surrogate pair can be escaped in JSON but not stored as UTF-8.
                    sources, paths, kinds, counts = zip(*rows, strict=True)
                    clean = [path.encode("utf-8", "replace").decode() for path in paths]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(sources, pa.string()), pa.array(clean, pa.string()), pa.array(kinds, pa.string()), pa.array(counts, pa.int64())],
                        ["source", "path", "type", "found"],
                    )

    found = documents.select("source", "content").mapInArrow(run, PATH_SCHEMA)
    return found.groupBy("source", "path", "type").agg(F.sum("found").alias("value_count"), F.count("*").alias("document_count"))
