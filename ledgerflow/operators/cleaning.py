"""Generic cleaning of record tables: names, sentinels, lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import snake_case_name

# Text values that mean "missing" in record files; exact and case-sensitive.
SENTINELS = ["", "null", "None"]


def lower_strip_columns(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; on a collision the last column wins."""
    names = [c.strip().lower() for c in df.columns]
    last = {n: i for i, n in enumerate(names)}
    renamed = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return renamed.select(*[F.col(f"_c{i}").alias(n) for n, i in last.items()])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Snake-case column names; two columns mapping to one name is an error."""
    names = [snake_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after snake-casing: {names}")
    return df.toDF(*names)


def nullify_sentinels(df: DataFrame, cols: list[str] | None = None, tokens: list[str] = SENTINELS) -> DataFrame:
    """Exact sentinel strings become NULL in the given (default: all string) columns."""
    targets = cols if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in targets})


def add_lineage(df: DataFrame, source: Column, run_ts: Column, ts_name: str = "processed_date", source_name: str = "data_source") -> DataFrame:
    return df.withColumns({ts_name: run_ts, source_name: source})
