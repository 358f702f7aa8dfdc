"""Text expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space and the four
# ASCII separator controls \x1c-\x1f.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (spaces, tabs, newlines, no-break spaces) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_unicode(c) == "")


def snake_case_name(name: str) -> str:
    """Lower-case a header, turn each non-alphanumeric into `_`, strip outer `_`.

    Runs are not collapsed: ``Unit Price ($)`` becomes ``unit_price____``
    stripped to ``unit_price``.
    """
    return re.sub(r"[^a-z0-9]", "_", name.lower()).strip("_")


def snake_case_expr(col: Column) -> Column:
    """The same rule as :func:`snake_case_name`, as a column expression."""
    return F.regexp_replace(F.regexp_replace(F.lower(col), "[^a-z0-9]", "_"), "^_+|_+$", "")


def table_name_for_sheet(sheet_name: str) -> str:
    """Default table name of a sheet: lower case, each non-alphanumeric as `_` (not stripped)."""
    return re.sub(r"[^a-z0-9]", "_", sheet_name.lower())
