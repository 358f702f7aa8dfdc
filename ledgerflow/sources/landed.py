"""Landed raw tables: one Parquet dataset per table under a source folder.

Export envelopes arrive already split into ``exports`` (one row per landed file)
and one records table per entity, each record carrying ``source_file`` and its
0-based ``record_no`` in that file's array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENTITY_TABLES = {
    "opportunities": "opportunity_records",
    "feedback": "feedback_records",
    "inventory": "inventory_records",
}

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORD_SCHEMAS = {
    "opportunities": _schema(
        [("opportunity_id", _S), ("name", _S), ("customer", _S), ("product", _S), ("amount", _D),
         ("probability", _I), ("stage", _S), ("region", _S), ("sales_rep", _S), ("created_date", _S),
         ("close_date", _S), ("actual_revenue", _D), ("notes", _S), ("last_modified", _S),
         ("source_file", _S), ("record_no", _I)]
    ),
    "feedback": _schema(
        [("feedback_id", _S), ("customer", _S), ("feedback_type", _S), ("rating", _D), ("comment", _S),
         ("submitted_date", _S), ("responded", _B), ("response_days", _S), ("source", _S),
         ("source_file", _S), ("record_no", _I)]
    ),
    "inventory": _schema(
        [("item_id", _S), ("sku", _S), ("product", _S), ("category", _S), ("quantity", _I), ("status", _S),
         ("location", _S), ("reorder_point", _I), ("unit_cost", _D), ("unit_price", _D),
         ("last_updated", _S), ("supplier", _S), ("lead_time_days", _I), ("source_file", _S),
         ("record_no", _I)]
    ),
}
EXPORTS_SCHEMA = _schema(
    [("file_name", _S), ("export_date", _S), ("export_timestamp", _S), ("source_system", _S),
     ("environment", _S),
     ("record_counts", _schema([("opportunities", _I), ("feedback", _I), ("inventory", _I)]))]
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read the records table of an entity (`opportunities`, `feedback`, `inventory`)."""
    return read_table(spark, source_dir, ENTITY_TABLES[entity])
