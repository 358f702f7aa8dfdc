"""Carry a caller's columns through an operator under one name, so that none of them can clash with working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHERS = "_others"


def seal(rows: DataFrame, *own: str) -> DataFrame:
    """Keep the columns ``own`` under these names and all others in one struct."""
    others = [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns if name.lower() not in own]
    return rows.select(*(F.col(name).alias(name) for name in own), F.struct(*others or [F.lit(0).alias("none")]).alias(_OTHERS))


def unseal(sealed: DataFrame, columns: list[str], results: dict[str, Column], *own: str) -> DataFrame:
    """Give back ``columns`` in their order; ``results`` takes the place of those with the same name, or follows."""
    taken = {name.lower() for name in columns}

    def restored(name: str) -> Column:
        if name.lower() in results:
            return results[name.lower()]
        return F.col(name) if name.lower() in own else F.col(_OTHERS).getField(name)

    added = [value.alias(name) for name, value in results.items() if name not in taken]
    return sealed.select(*(restored(name).alias(name) for name in columns), *added)
