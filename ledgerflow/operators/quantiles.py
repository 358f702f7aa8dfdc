"""Exact quantiles of columns of any size, by counting values below two candidates and narrowing the range between them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates are sketched with a rank error of one in this many values.
ACCURACY = 10_000

#: So few values are gathered and sorted at once.
FEW = 10_000


@dataclass
class _Search:
    """The value at a ``rank`` counted from 0 among ``size`` values that lie strictly between ``low`` and ``high``."""

    column: str
    rank: int
    size: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self, value: Column) -> Column:
        if self.low is not None:
            value = F.when(value > F.lit(self.low), value)
        return value if self.high is None else F.when(value < F.lit(self.high), value)

    def narrow(self, first: float, second: float, counts: list[int]) -> None:
        """Go on in one of five parts, given the candidates and how many values are below, at, between and at them."""
        edges = [(self.low, first), first, (first, second), second, (second, self.high)]
        for part, count in zip(edges, [*counts, self.size - sum(counts)], strict=True):
            if self.rank < count:
                if isinstance(part, tuple):
                    self.low, self.high = part
                    self.size = count
                else:
                    self.value = part
                return
            self.rank -= count


def _candidates(search: _Search, value: Column) -> Column:
    """Two values around the rank, or the value itself where few are left."""
    inside = search.inside(value)
    if search.size <= FEW:
        found = F.get(F.sort_array(F.collect_list(inside)), F.lit(search.rank))
        return F.array(found)
    share, margin = search.rank / search.size, 2 / ACCURACY
    return F.percentile_approx(inside, [max(share - margin, 0.0), min(share + margin, 1.0)], ACCURACY)


def _counts(search: _Search, value: Column, first: float, second: float) -> Column:
    inside, a, b = search.inside(value), F.lit(first), F.lit(second)
    at_second = F.count_if(inside == b) if first < second else F.lit(0)
    return F.array(F.count_if(inside < a), F.count_if(inside == a), F.count_if((inside > a) & (inside < b)), at_second)


def exact_quantiles(df: DataFrame, columns: dict[str, Column], fractions: list[float]) -> dict[str, list[float] | None]:
    """The quantiles of each column of doubles without NaN, interpolated as ``percentile`` does; None for one without values.

    ``percentile`` keeps every distinct value in memory.  Here a task holds a sketch or a few thousand values, at the price of
    reading the columns again: two more passes for each factor of some 2,000 in the number of values.
    """
    sizes = df.agg(*(F.count(value).alias(name) for name, value in columns.items())).first()
    searches: dict[tuple[str, int], _Search] = {}
    for name in columns:
        for position in (p * (sizes[name] - 1) for p in fractions if sizes[name]):
            for rank in (math.floor(position), math.ceil(position)):
                searches[name, rank] = _Search(name, rank, sizes[name])
    while left := [s for s in searches.values() if s.value is None]:
        found = df.agg(*(_candidates(s, columns[s.column]).alias(f"s{i}") for i, s in enumerate(left))).first()
        pairs = [(s, *found[i]) for i, s in enumerate(left) if len(found[i]) == 2]
        for s, values in zip(left, found, strict=True):
            if len(values) == 1:
                s.value = values[0]
        if pairs:
            counts = df.agg(*(_counts(s, columns[s.column], a, b).alias(f"s{i}") for i, (s, a, b) in enumerate(pairs))).first()
            for (s, a, b), count in zip(pairs, counts, strict=True):
                s.narrow(a, b, count)

    def quantile(name: str, p: float) -> float:
        position = p * (sizes[name] - 1)
        lower, upper = math.floor(position), math.ceil(position)
        low, high = searches[name, lower].value, searches[name, upper].value
        return low if low == high else (upper - position) * low + (position - lower) * high

    return {name: [quantile(name, p) for p in fractions] if sizes[name] else None for name in columns}
