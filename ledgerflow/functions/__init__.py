"""Column expressions shared by the operators; all are built-in Spark functions."""

from ledgerflow.functions.dates import floor_days_between, parse_iso_timestamp, truncate_to_seconds
from ledgerflow.functions.numbers import nan_to_null, percent, round_half_even
from ledgerflow.functions.text import is_blank, strip_unicode

__all__ = [
    "floor_days_between",
    "is_blank",
    "nan_to_null",
    "parse_iso_timestamp",
    "percent",
    "round_half_even",
    "strip_unicode",
    "truncate_to_seconds",
]
