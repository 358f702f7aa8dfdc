"""List-service jobs: sync plans, change application, exports and write-back."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import lists as L
from ledgerflow.operators import payloads as P
from ledgerflow.operators.reconcile import differences
from ledgerflow.sources.landed import read_table
from ledgerflow.sources.workspace import new_run_dir


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.list_items(read_table(spark, source_dir, "api_pages"))


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "list_changes")


def list_sync_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.sync_plan(_changes(spark, source_dir), _items(spark, source_dir))


def list_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resulting items of every list; ignored changes are written aside with a reason."""
    items, ignored = L.apply_changes(_changes(spark, source_dir), _items(spark, source_dir))
    out = new_run_dir(spark, "list_changes")
    ignored.write.parquet(f"{out}/ignored")
    return items


def list_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What differs between the local copy of each list, with all changes applied, and the items that the service holds."""
    remote = _items(spark, source_dir)
    local, _ = L.apply_changes(_changes(spark, source_dir), remote)
    created = local.where("create_change_id IS NOT NULL").select(
        "list_name", "item_id", "create_change_id", F.lit("new").alias("difference"), F.lit(None).cast("array<string>").alias("changed_fields")
    )
    found = differences(
        local.where("create_change_id IS NULL"), L.existing_items(remote), ["list_name", "item_id"], list(L.PATCH_FIELDS.values())
    )
    return found.withColumn("create_change_id", F.lit(None).cast("bigint")).select(created.columns).unionByName(created)


def list_change_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.change_requests(_changes(spark, source_dir)).select(
        "change_id", "method", "x_http_method", "path", "body", "idempotency_key"
    )


#: Items that the list service returns for one export.
SERVICE_CAP = 5000


def list_export_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export up to ``SERVICE_CAP`` items per list; one CSV file with a header per list that has items.

    The number of items that the cap leaves out is written per list beside the files.
    """
    items = _items(spark, source_dir)
    exported = L.export_items(items, SERVICE_CAP)
    out = out_dir or new_run_dir(spark, "list_export")
    left_out = F.greatest(F.count("*") - SERVICE_CAP, F.lit(0)).alias("left_out")
    items.groupBy("list_name").agg(left_out).write.parquet(f"{out}_left_out")
    (
        exported.repartition("list_name")
        .write.partitionBy("list_name")
        .option("header", True)
        .option("escape", '"')
        .csv(out)
    )
    return exported


Sender = Callable[[pd.DataFrame], pd.DataFrame]

RESPONSE_SCHEMA = "change_id bigint, idempotency_key bigint, status int, sent_at timestamp"


def send_requests(requests: DataFrame, send: Sender) -> DataFrame:
    """Send write requests with ``send`` (a pandas batch -> responses function).

    Requests of one item go to one task in change order, so per-item order
    holds; a retried task resends its batch, which the service de-duplicates
    by ``idempotency_key`` (at-least-once delivery).
    """
    # Creates have no item yet and need no order, so they are spread by their own id.
    alone = F.when(F.coalesce("item_id", F.lit(0)) == 0, F.col("change_id"))
    ordered = requests.repartition("list_name", "item_id", alone).sortWithinPartitions(
        "list_name", "item_id", "requested_at", "change_id"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield send(batch)

    return ordered.mapInPandas(run, RESPONSE_SCHEMA)


def list_write_back(spark: SparkSession, source_dir: str, send: Sender | None = None) -> DataFrame:
    """Write every change request to an outbox, then deliver it if a ``send`` function is given.

    The outbox is landed first, so a failed delivery resends the same requests with the same idempotency keys.  Returns
    the outbox; responses are written beside it.
    """
    out = new_run_dir(spark, "list_outbox")
    L.change_requests(_changes(spark, source_dir)).write.parquet(f"{out}/outbox")
    outbox = spark.read.parquet(f"{out}/outbox")
    if send is not None:
        send_requests(outbox, send).write.parquet(f"{out}/responses")
    return outbox
