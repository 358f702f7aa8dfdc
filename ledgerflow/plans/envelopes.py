"""Jobs on raw JSON export files: load them into the warehouse, directly or through scored staging, and watch their fields."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import entities as E
from ledgerflow.operators import envelopes as V
from ledgerflow.operators import staging as S
from ledgerflow.operators import warehouse as W
from ledgerflow.plans import loading as L
from ledgerflow.sources import tablestore as T
from ledgerflow.sources.landed import ENTITY_TABLES, read_records, read_table
from ledgerflow.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

#: The flag counted for each entity in the monthly result.
FLAGS = {"opportunities": "high_value", "feedback": "responded_within_2days", "inventory": "needs_reorder"}
MONTHS = {"opportunities": "created_date", "feedback": "submitted_date", "inventory": "last_updated"}


def land_envelopes(files: DataFrame, folder: str) -> DataFrame:
    """Split raw export files into the landed tables under ``folder``, which all loading jobs read.

    Returns the number of array elements by ``source_file`` and ``entity``, unknown entities included.
    """
    spark = files.sparkSession
    envelopes = V.open_envelopes(files)
    envelopes.drop("data").write.parquet(f"{folder}/exports.parquet")
    V.envelope_records(envelopes).write.parquet(f"{folder}/raw_records")
    records = spark.read.parquet(f"{folder}/raw_records")
    for entity, table in ENTITY_TABLES.items():
        V.typed_records(records, entity).write.parquet(f"{folder}/{table}.parquet")
    return records.groupBy("source_file", "entity").agg(F.count("*").alias("records"))


def load_envelopes(spark: SparkSession, files: DataFrame, warehouse_root: str) -> DataFrame:
    """Load raw export files; returns what became of every file and entity.

    The three warehouse tables are upserted, rejected records and unreadable files are written with the reason, and the
    load history gains a row for each file and entity not logged before.
    """
    layout = L.WarehouseLayout(warehouse_root)
    landed = new_run_dir(spark, "landed")
    counts = land_envelopes(files, landed)
    unreadable = read_table(spark, landed, "exports").where("export_date IS NULL").select("file_name")
    T.write_new_version(unreadable, layout.unreadable)
    T.write_new_version(L.all_rejects(spark, landed), layout.rejects)
    verdicts = []
    for entity in L.ENTITIES:
        L.upsert_entity(spark, landed, warehouse_root, entity)
        current = layout.table(entity).read(spark).groupBy(F.col("_source_file").alias("source_file")).agg(F.count("*").alias("current"))
        refused = read_records(spark, landed, entity).groupBy("source_file").agg(F.count(W.reject_reason(entity)).alias("rejected"))
        verdicts.append(refused.join(current, "source_file", "left").select(F.lit(entity).alias("entity"), "source_file", "rejected", F.coalesce("current", F.lit(0)).alias("current")))
    L.append_load_history(spark, L.history_rows(spark, landed), layout.load_history)
    known = verdicts[0].unionByName(verdicts[1]).unionByName(verdicts[2])
    loaded = counts.join(known, ["source_file", "entity"], "left").select(
        F.col("source_file").alias("file_name"), "entity",
        F.when(F.col("entity").isin(L.ENTITIES), "loaded").otherwise("unknown_entity").alias("status"),
        "records", "rejected", "current",
    )
    return loaded.unionByName(unreadable.withColumn("status", F.lit("unreadable")), allowMissingColumns=True)


def load_through_staging(spark: SparkSession, files: DataFrame, warehouse_root: str, threshold: float = 0.95) -> DataFrame:
    """Stage raw export files as scored batches and load those that pass; returns records and flags by month.

    Batches under ``threshold`` are written to ``held_back`` whole; an id keeps its newest version among passing batches.
    """
    landed, run = new_run_dir(spark, "landed"), new_run_dir(spark, "staging")
    unknown = land_envelopes(files, landed).where(~F.col("entity").isin(L.ENTITIES)).count()
    if unknown:
        log.warning("%d batches of unknown entities were left out", unknown)
    S.quality_gate(L.stage_batches(spark, landed, run), threshold).write.parquet(f"{run}/scores")
    gate = spark.read.parquet(f"{run}/scores")
    exports = read_table(spark, landed, "exports")
    months = []
    for entity in L.ENTITIES:
        schema = S.enriched_batch_rows(read_records(spark, landed, entity), entity).schema.add("export_day", "string")
        staged = spark.read.schema(schema).parquet(f"{run}/{entity}")
        verdicts = gate.where(F.col("entity") == entity)
        staged.join(verdicts.where("NOT passed"), "source_file", "left_semi").write.parquet(f"{run}/held_back/{entity}")
        passing = staged.join(verdicts.where("passed"), "source_file", "left_semi").where("reject_reason IS NULL")
        newest = W.newest_versions(W.with_version(passing, exports), E.ENTITY_KEYS[entity])
        table = L.merge_rows(spark, W.conform(newest, entity), warehouse_root, entity)
        months.append(
            table.groupBy(F.lit(entity).alias("entity"), F.date_format(MONTHS[entity], "yyyy-MM").alias("month")).agg(
                F.count("*").alias("records"), F.count_if(F.col(FLAGS[entity])).alias("flagged")
            )
        )
    return months[0].unionByName(months[1]).unionByName(months[2])


def export_envelope_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all raw export files into a fresh warehouse and report on each file and entity."""
    return load_envelopes(spark, read_table(spark, source_dir, "export_envelopes"), new_run_dir(spark, "warehouse"))


def warehouse_load_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a fresh warehouse from the raw export files' batches that pass the quality gate."""
    return load_through_staging(spark, read_table(spark, source_dir, "export_envelopes"), new_run_dir(spark, "warehouse"))


def export_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fields of all raw export records, to catch new, vanished and retyped ones."""
    return V.field_drift(V.envelope_records(V.open_envelopes(read_table(spark, source_dir, "export_envelopes"))))
