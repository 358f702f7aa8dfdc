"""Stream newly landed export files into the keyed warehouse.

Each entity's records folder is read as a file stream with a fixed schema;
``trigger(availableNow=True)`` processes whatever has landed and stops, and
the checkpoint remembers finished files, so a restart reprocesses none.
Every micro-batch appends its rows to the warehouse table, whose readers take the
newest version of each key, and appends load history for files not logged
before, so a replayed micro-batch changes nothing.  Export files must land in the
``exports`` folder before their records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reports as R
from ledgerflow.operators import warehouse as W
from ledgerflow.sources import tablestore as TS
from ledgerflow.sources.landed import ENTITY_TABLES, EXPORTS_SCHEMA, RECORD_SCHEMAS


def _upsert_batch(spark: SparkSession, batch: DataFrame, landing_dir: str, warehouse_root: str, entity: str) -> None:
    run_ts = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    exports = spark.read.schema(EXPORTS_SCHEMA).parquet(f"{landing_dir}/exports")
    incoming = W.current_rows(batch, exports, entity, run_ts)
    W.stored_table(warehouse_root, entity).append(incoming)
    # Each entity appends to its own partition folder of the history table, so
    # the entity streams never write into the same folder at once.
    history_dir = f"{warehouse_root}/load_history/entity={entity}"
    rows = W.load_history_rows(batch, entity, run_ts)
    if TS.path_exists(spark, f"{history_dir}/_SUCCESS"):  # a first write that was cut off leaves none
        logged = spark.read.parquet(history_dir).select("source_file")
        rows = rows.join(logged, ["source_file"], "left_anti")
    TS.append(rows.drop("entity"), history_dir)


def _satisfaction_report(spark: SparkSession, warehouse_root: str) -> None:
    current = W.stored_table(warehouse_root, "feedback").read(spark)
    if current is not None:
        TS.write_new_version(R.customer_satisfaction(current), f"{warehouse_root}/satisfaction")


def ingest_exports(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    checkpoint_root: str,
    entities: tuple[str, ...] = ("opportunities", "feedback", "inventory"),
    satisfaction_report: bool = False,
) -> None:
    """Process every newly landed records file once, then stop (available-now trigger)."""
    queries = []
    for entity in entities:
        stream = spark.readStream.schema(RECORD_SCHEMAS[entity]).parquet(
            f"{landing_dir}/{ENTITY_TABLES[entity]}"
        )

        def handle(batch: DataFrame, epoch_id: int, entity: str = entity) -> None:
            if batch.isEmpty():
                return
            _upsert_batch(spark, batch, landing_dir, warehouse_root, entity)
            if satisfaction_report and entity == "feedback":
                _satisfaction_report(spark, warehouse_root)

        queries.append(
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{checkpoint_root}/{entity}")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()


def current_table(spark: SparkSession, warehouse_root: str, entity: str) -> DataFrame | None:
    return W.stored_table(warehouse_root, entity).read(spark)


def current_opportunity_versions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The winning version of each opportunity after ingest, with its origin."""
    opps = current_table(spark, warehouse_root, "opportunities")
    return opps.select(
        "opportunity_id", "stage", "amount", "probability", "region", "created_month",
        F.col("_source_file").alias("source_file"), F.col("_record_no").alias("record_no"),
    )


def load_history(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse_root}/load_history")


def satisfaction(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return TS.read_current(spark, f"{warehouse_root}/satisfaction")
