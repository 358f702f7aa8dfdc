"""Changes to remote lists: sync plans, requests, and applying a change feed.

Applying a feed is an ordered fold per item, expressed as aggregates: per
item the first delete, and per field the last supplied value before it, each
found with ``min``/``max_by`` over the change order (requested_at, change_id).
No item's history is gathered into one place, so a very busy item costs no
more than an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Supplied field name in a change -> item column.
PATCH_FIELDS = {"Title": "title", "Status": "status", "Notes": "notes"}
_INT_MAX = 2**62


def existing_ids(items: DataFrame) -> DataFrame:
    """Distinct (list_name, item_id) of existing items with a truthy id."""
    return (
        items.filter(F.col("item_id").isNotNull() & (F.col("item_id") != 0))
        .select("list_name", "item_id")
        .distinct()
    )


def existing_items(items: DataFrame) -> DataFrame:
    """The items that the service lists, each once, in the form of a local copy; they have no notes yet."""
    once = items.filter(F.col("item_id").isNotNull()).groupBy("list_name", "item_id").agg(F.max(F.struct("title", "status")).alias("item"))
    return once.select("list_name", "item_id", "item.*", F.lit(None).cast("string").alias("notes"))


def sync_plan(changes: DataFrame, items: DataFrame) -> DataFrame:
    """External rows (no action): update when the id is an existing item, else create."""
    external = changes.filter(F.col("action").isNull())
    ids = existing_ids(items).withColumn("_exists", F.lit(True))
    marked = external.join(ids, ["list_name", "item_id"], "left")
    is_update = F.coalesce(F.col("_exists"), F.lit(False))
    return marked.groupBy("list_name").agg(
        F.count_if(~is_update).alias("created"),
        F.count_if(is_update).alias("updated"),
        F.lit(0).cast("bigint").alias("skipped"),
    )


def effective_action(action: Column, item_id: Column) -> Column:
    """A missing action means update when an id is given (non-zero), else create."""
    return F.coalesce(
        action,
        F.when(item_id.isNotNull() & (item_id != 0), F.lit("update")).otherwise(F.lit("create")),
    )


def change_requests(changes: DataFrame) -> DataFrame:
    """The write request each change becomes, keyed for idempotent delivery."""
    act = effective_action(F.col("action"), F.col("item_id"))
    base = F.concat(F.lit("/lists/getbytitle('"), F.col("list_name"), F.lit("')/items"))
    path = F.when(act == "create", base).otherwise(
        F.concat(base, F.lit("("), F.col("item_id").cast("string"), F.lit(")"))
    )
    meta = F.concat(
        F.lit('"__metadata": {"type": "SP.Data.'),
        F.regexp_replace(F.regexp_replace(F.col("list_name"), " ", ""), r'(["\\])', r"\\$1"),
        F.lit('ListItem"}'),
    )
    fields = F.trim(F.coalesce(F.col("fields"), F.lit("{}")))
    inner = F.regexp_replace(F.regexp_replace(fields, r"^\{", ""), r"\}$", "")
    create_body = F.when(F.trim(inner) == "", F.concat(F.lit("{"), meta, F.lit("}"))).otherwise(
        F.concat(F.lit("{"), meta, F.lit(", "), inner, F.lit("}"))
    )
    body = F.when(act == "create", create_body).when(act == "update", F.col("fields"))
    return changes.select(
        "change_id",
        F.lit("POST").alias("method"),
        F.when(act == "update", F.lit("MERGE")).when(act == "delete", F.lit("DELETE")).alias("x_http_method"),
        path.alias("path"),
        body.alias("body"),
        F.col("change_id").alias("idempotency_key"),
        "list_name", "item_id", "requested_at",
    )


def apply_changes(changes: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resulting items, ignored changes with a reason).

    Items: one row per surviving existing item (patched) and per created item.
    """
    fields = F.from_json(F.col("fields"), "map<string,string>")
    order = F.struct(F.col("requested_at"), F.col("change_id"))
    existing = existing_items(items).withColumn("_exists", F.lit(True))
    ch = changes.withColumn("_f", fields).withColumn("_ord", order)
    on_items = ch.filter(F.col("item_id").isNotNull() & (F.col("item_id") != 0)).join(
        existing.select("list_name", "item_id", "_exists"), ["list_name", "item_id"], "left"
    ).withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    # Per existing item: when it is deleted (first delete in order), if ever.
    deletes = on_items.filter(F.col("_exists") & (F.col("action") == "delete")).groupBy(
        "list_name", "item_id"
    ).agg(F.min("_ord").alias("_deleted_at"))
    marked = on_items.join(deletes, ["list_name", "item_id"], "left")
    alive = F.col("_exists") & (F.col("_deleted_at").isNull() | (F.col("_ord") < F.col("_deleted_at")))
    # Without an action, a change to an item that the service has listed is an update, even if it was deleted since.
    act = F.coalesce(F.col("action"), F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("create")))
    marked = marked.withColumn("_act", act).withColumn("_alive", alive)
    updates = marked.filter((F.col("_act") == "update") & F.col("_alive"))
    patch_aggs = []
    for key, col in PATCH_FIELDS.items():
        supplied = F.coalesce(F.map_contains_key("_f", key), F.lit(False))
        patch_aggs += [
            F.max(F.when(supplied, F.col("_ord"))).alias(f"_{col}_at"),
            F.max_by(F.when(supplied, F.struct(F.element_at("_f", key).alias("v"))), F.when(supplied, F.col("_ord"))).alias(f"_{col}_v"),
        ]
    patches = updates.groupBy("list_name", "item_id").agg(*patch_aggs)
    survivors = (
        existing.join(deletes, ["list_name", "item_id"], "left_anti")
        .join(patches, ["list_name", "item_id"], "left")
    )
    kept = survivors.select(
        "list_name", "item_id", F.lit(None).cast("bigint").alias("create_change_id"),
        *[
            F.when(F.col(f"_{c}_at").isNotNull(), F.col(f"_{c}_v.v")).otherwise(F.col(c)).alias(c)
            for c in PATCH_FIELDS.values()
        ],
    )
    creates_on_ids = marked.filter(F.col("_act") == "create")
    creates_plain = ch.filter(F.col("item_id").isNull() | (F.col("item_id") == 0)).filter(
        effective_action(F.col("action"), F.col("item_id")) == "create"
    )
    created = _new_items(creates_on_ids).unionByName(_new_items(creates_plain))
    applied_delete = F.coalesce((F.col("_act") == "delete") & (F.col("_ord") == F.col("_deleted_at")), F.lit(False))
    ignored = marked.filter(F.col("_act").isin("update", "delete") & ~F.col("_alive") & ~applied_delete).select(
        "change_id", "list_name", "item_id", "_act",
        F.when(~F.col("_exists"), F.lit("no_such_item")).otherwise(F.lit("item_deleted")).alias("reason"),
    ).withColumnRenamed("_act", "action")
    ignored_zero = ch.filter(
        (F.col("item_id").isNull() | (F.col("item_id") == 0)) & F.col("action").isin("update", "delete")
    ).select("change_id", "list_name", "item_id", "action", F.lit("no_item_id").alias("reason"))
    return kept.unionByName(created), ignored.unionByName(ignored_zero)


def _new_items(creates: DataFrame) -> DataFrame:
    """Items added by create changes: no id yet, fields as supplied."""
    return creates.select(
        "list_name", F.lit(None).cast("bigint").alias("item_id"), F.col("change_id").alias("create_change_id"),
        *[F.element_at("_f", k).alias(c) for k, c in PATCH_FIELDS.items()],
    )


def export_items(items: DataFrame, cap: int | None = None) -> DataFrame:
    """Items as exported: all, or per list the ``cap`` items with the smallest id (a per-partition limited top-k)."""
    if cap is None:
        return items.select("list_name", "item_id", "title", "status", "created", "modified", "author_id")
    w = Window.partitionBy("list_name").orderBy("item_id")
    return (
        items.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= cap)
        .select("list_name", "item_id", "title", "status", "created", "modified", "author_id")
    )
