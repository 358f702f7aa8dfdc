"""Keyed warehouse tables built from landed export records.

* :func:`split_rejects` marks records that cannot load (missing key, bad date).
* :func:`newest_versions` keeps, per key, the version from the file with the
  latest export date, then the greatest file name, then the greatest record
  number; so a late file with an older export never replaces newer data and a
  file landed twice counts once.
* :func:`conform` projects enriched rows to the fixed warehouse schema.
* :func:`upsert` merges an incoming batch into the current table rows with the
  same rule, the stored row winning an exact tie, whole row replaced.

Ranking uses ``row_number() = 1`` per key, which Spark plans with a partial
group limit before the shuffle, so even a very hot key is cut to one row per
map partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_bad_date, parse_iso_timestamp, truncate_to_seconds
from ledgerflow.functions.text import is_blank
from ledgerflow.operators import entities as E
from ledgerflow.sources.keyedtable import KeyedTable

LINEAGE = ["_export_ts", "_source_file", "_record_no"]

WAREHOUSE_COLUMNS = {
    "opportunities": [
        "opportunity_id", "name", "customer", "product", "amount", "probability", "stage",
        "region", "sales_rep", "created_date", "close_date", "actual_revenue", "notes",
        "weighted_amount", "days_to_close", "deal_size", "high_value", "created_month",
        "created_year", "loaded_at",
    ],
    "feedback": [
        "feedback_id", "customer", "feedback_type", "rating", "comment", "submitted_date",
        "responded", "response_days", "source", "sentiment", "has_comment",
        "responded_within_2days", "submitted_month", "loaded_at",
    ],
    "inventory": [
        "item_id", "sku", "product", "category", "quantity", "status", "location",
        "reorder_point", "unit_cost", "unit_price", "last_updated", "supplier",
        "lead_time_days", "inventory_value", "potential_revenue", "margin", "margin_percent",
        "needs_reorder", "health_score", "turnover_category", "loaded_at",
    ],
}
WAREHOUSE_TABLE_NAMES = {
    "opportunities": "opportunities",
    "feedback": "customer_feedback",
    "inventory": "inventory",
}


def file_export_dates(exports: DataFrame) -> DataFrame:
    """One row per landed file name with its parsed export date (copies collapse)."""
    return exports.groupBy("file_name").agg(
        F.max(parse_iso_timestamp("export_date")).alias("_export_ts")
    )


def reject_reason(entity: str, bad_date: Callable[[str], Column] = is_bad_date) -> Column:
    """Why a record cannot load, or NULL when it can; ``bad_date`` tells whether a date column holds an unreadable date."""
    expr = F.when(is_blank(E.ENTITY_KEYS[entity]), F.lit("missing_key"))
    for col in E.ENTITY_DATES[entity]:
        expr = expr.when(bad_date(col), F.lit(f"bad_date:{col}"))
    return expr


def accepted(records: DataFrame, entity: str) -> DataFrame:
    return records.filter(reject_reason(entity).isNull())


def rejects(records: DataFrame, entity: str) -> DataFrame:
    """Rejected records with their reason, one row per distinct record."""
    return (
        records.select(
            F.lit(entity).alias("entity"), "source_file", "record_no",
            reject_reason(entity).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["source_file", "record_no"])
    )


def with_version(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach the version order columns (_export_ts, _source_file, _record_no)."""
    order = file_export_dates(exports)
    return (
        records.join(order, records["source_file"] == order["file_name"], "left")
        .drop("file_name")
        .withColumn("_source_file", F.col("source_file"))
        .withColumn("_record_no", F.col("record_no"))
    )


def version_order(priority: Column | None = None) -> list[Column]:
    cols = [
        F.col("_export_ts").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        F.col("_record_no").desc_nulls_last(),
    ]
    if priority is not None:
        cols.append(priority.desc())
    return cols


def newest_versions(versions: DataFrame, key: str, priority: Column | None = None) -> DataFrame:
    """Keep the newest version per key (see module docstring)."""
    w = Window.partitionBy(key).orderBy(*version_order(priority))
    return versions.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def conform(enriched: DataFrame, entity: str, run_ts: Column | None = None) -> DataFrame:
    """Project enriched rows to the warehouse schema, timestamps cut to seconds."""
    loaded_at = run_ts if run_ts is not None else F.localtimestamp()
    cols = []
    for name in WAREHOUSE_COLUMNS[entity]:
        if name == "loaded_at":
            cols.append(loaded_at.cast("timestamp_ntz").alias("loaded_at"))
        elif name in ("created_date", "close_date", "submitted_date", "last_updated"):
            cols.append(truncate_to_seconds(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return enriched.select(*cols, *LINEAGE)


_ENRICH = {
    "opportunities": E.opportunity_columns,
    "feedback": E.feedback_columns,
    "inventory": E.inventory_columns,
}


def enrich_for_load(records: DataFrame, entity: str) -> DataFrame:
    return _ENRICH[entity](records)


def current_rows(
    records: DataFrame, exports: DataFrame, entity: str, run_ts: Column | None = None
) -> DataFrame:
    """Warehouse rows of a full load: accepted, newest per key, enriched, conformed.

    The ranking runs before enrichment so only winning versions are enriched.
    Keeps the lineage columns ``_export_ts, _source_file, _record_no``.
    """
    key = E.ENTITY_KEYS[entity]
    newest = newest_versions(with_version(accepted(records, entity), exports), key)
    return conform(enrich_for_load(newest, entity), entity, run_ts)


def upsert(target: DataFrame | None, incoming: DataFrame, entity: str) -> DataFrame:
    """Merge conformed incoming rows into the current table rows by key.

    Both sides carry the lineage columns; per key the newest version wins and
    the stored row wins an exact tie, so that loading a file again changes
    nothing.  The winner replaces the whole row.
    """
    key = E.ENTITY_KEYS[entity]
    if target is None:
        both = incoming.withColumn("_incoming", F.lit(1))
    else:
        both = target.withColumn("_incoming", F.lit(0)).unionByName(
            incoming.withColumn("_incoming", F.lit(1))
        )
    return newest_versions(both, key, -F.col("_incoming")).drop("_incoming")


def stored_table(root: str, entity: str) -> KeyedTable:
    """The keyed table of an entity in the warehouse under ``root``."""
    return KeyedTable(f"{root}/{WAREHOUSE_TABLE_NAMES[entity]}", E.ENTITY_KEYS[entity], tuple(LINEAGE))


def public_columns(df: DataFrame, entity: str) -> DataFrame:
    """Drop lineage columns: the table as users query it."""
    return df.select(*WAREHOUSE_COLUMNS[entity])


def load_history_rows(
    records: DataFrame, entity: str, run_ts: Column | None = None
) -> DataFrame:
    """One history row per source file: accepted and rejected distinct records."""
    loaded_at = run_ts if run_ts is not None else F.localtimestamp()
    reason = reject_reason(entity)
    # Copies of a record share (source_file, record_no) and its verdict, so one
    # grouping collapses them; the second counts per file with partial aggregation.
    per_record = records.groupBy("source_file", "record_no").agg(
        F.max(reason.isNull()).alias("_ok")
    )
    return per_record.groupBy("source_file").agg(
        F.count_if(F.col("_ok")).cast("bigint").alias("records_loaded"),
        F.count_if(~F.col("_ok")).cast("bigint").alias("records_rejected"),
    ).select(
        "source_file",
        F.lit(entity).alias("entity"),
        "records_loaded",
        "records_rejected",
        F.lit("success").alias("status"),
        loaded_at.cast("timestamp_ntz").alias("load_timestamp"),
    )
