"""Date and time expressions for text dates as source systems send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date, optionally followed by `T` or a space and HH:MM:SS[.fraction],
# optionally followed by `Z` or a +HH:MM / -HH:MM offset (dropped, not applied).
# Group 1 is the wall-clock time, so that one match per value is enough.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:\d{2})?$"
)

MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse ISO date or date-time text to TIMESTAMP_NTZ; anything else is NULL.

    A trailing UTC offset is dropped without converting, so the wall-clock time
    the source wrote is kept.  Impossible dates (``2024-02-30``) are NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def is_bad_date(col: Column | str) -> Column:
    """True when the text is present but does not parse as an ISO timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_iso_timestamp(c).isNull()


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed days from start to end, fractions counted, floored (INT).

    ``datediff`` counts midnights and ``timestampdiff(DAY)`` truncates toward
    zero; flooring the microsecond difference gives -1 for a two-hour step back.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")


def truncate_to_seconds(col: Column) -> Column:
    """Cut a TIMESTAMP_NTZ to whole seconds, keeping the NTZ type."""
    return F.date_trunc("second", col).cast("timestamp_ntz")


def month_start(col: Column) -> Column:
    """First instant of the timestamp's month, as TIMESTAMP_NTZ."""
    return F.date_trunc("month", col).cast("timestamp_ntz")
