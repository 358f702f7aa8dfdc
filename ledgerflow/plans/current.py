"""Current warehouse rows computed straight from the landed export tables.

A full load's result: accepted records, newest version per key, enriched and
conformed.  Reports read these; the daily load writes the same rows as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerflow.operators import warehouse as W
from ledgerflow.sources.landed import read_records, read_table


def current_table(
    spark: SparkSession, source_dir: str, entity: str, run_ts: Column | None = None
) -> DataFrame:
    records = read_records(spark, source_dir, entity)
    exports = read_table(spark, source_dir, "exports")
    return W.current_rows(records, exports, entity, run_ts)


def current_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_table(spark, source_dir, "opportunities")


def current_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_table(spark, source_dir, "feedback")


def current_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_table(spark, source_dir, "inventory")


def opportunity_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct accepted opportunity record with its version order columns."""
    records = W.accepted(read_records(spark, source_dir, "opportunities"), "opportunities")
    exports = read_table(spark, source_dir, "exports")
    return W.with_version(records.dropDuplicates(["source_file", "record_no"]), exports)
