"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL (Spark orders NaN above every number, pandas treats it as missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, unscale."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 as double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def text_to_double(col: Column) -> Column:
    """Text read as a decimal number, blanks around it allowed; anything else, such as ``3d``, is NULL."""
    text = F.trim(col)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


# Money and ratings carry at most four decimals (amount x whole-percent
# probability), so summing them as decimal(30,4) is exact and the result no
# longer depends on how rows were partitioned.
_EXACT = "decimal(30,4)"


def exact_sum(col: Column) -> Column:
    """Sum of a double column computed exactly in decimal; NULL when no non-null term."""
    return F.sum(nan_to_null(col).try_cast(_EXACT)).cast("double")


def exact_sum_or_zero(col: Column) -> Column:
    """As :func:`exact_sum`, but 0 when nothing is summed (pandas semantics)."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def exact_avg(col: Column) -> Column:
    """Mean of the values that are numbers of up to 26 digits: exact decimal sum over their count, as double."""
    c = nan_to_null(col).try_cast(_EXACT)
    return F.sum(c).cast("double") / F.count(c).cast("double")


def mean(col: Column) -> Column:
    """Mean of all values that are numbers, whatever their size and places; NULL without any."""
    return F.avg(nan_to_null(col))
