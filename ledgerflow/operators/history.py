"""Histories: opportunity versions over time, forecasts against outcomes, and periods without stock.

Versions of an opportunity are first cut to one for each export day, by a ranking that Spark cuts per task before the
shuffle; everything after that works on these few narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import MICROS_PER_DAY, floor_days_between, parse_iso_timestamp
from ledgerflow.functions.numbers import nan_to_null
from ledgerflow.operators import warehouse as W

CLOSED = ["Closed Won", "Closed Lost"]


def _last(rows: DataFrame, *keys: str) -> DataFrame:
    """The last version of each key, by export date, file name and record number."""
    ranked = Window.partitionBy(*keys).orderBy(*W.version_order())
    return rows.withColumn("_rn", F.row_number().over(ranked)).where("_rn = 1").drop("_rn")


def daily_versions(records: DataFrame, exports: DataFrame) -> DataFrame:
    """The last accepted version of each opportunity on each export day: stage, amount and probability."""
    versions = W.with_version(W.accepted(records, "opportunities"), exports).where("_export_ts IS NOT NULL")
    narrow = versions.select(
        "opportunity_id", F.to_date("_export_ts").alias("day"), "stage", nan_to_null("amount").alias("amount"), "probability", *W.LINEAGE
    )
    return _last(narrow, "opportunity_id", "day").drop(*W.LINEAGE)


def opportunity_periods(versions: DataFrame) -> DataFrame:
    """Join neighbouring daily versions that agree into periods without gaps; the last one is current."""
    by_day = Window.partitionBy("opportunity_id").orderBy("day")
    state = F.struct("stage", "amount", "probability")
    starts = versions.withColumn("before", F.lag(state).over(by_day)).where(~F.col("before").eqNullSafe(state))
    following = F.lead("day").over(by_day)
    return starts.select(
        "opportunity_id", F.col("day").alias("valid_from"), following.alias("valid_to"),
        "stage", "amount", "probability", following.isNull().alias("is_current"),
    )


def forecast_calibration(versions: DataFrame) -> DataFrame:
    """How often closed deals were won, by the last probability forecast while they were open, in bands of ten percent."""
    is_open = ~F.col("stage").isin(CLOSED) & F.col("probability").isNotNull()
    deals = versions.groupBy("opportunity_id").agg(
        F.max(F.struct("day", "stage"))["stage"].alias("outcome"),
        F.max(F.when(is_open, F.struct("day", "probability")))["probability"].alias("forecast"),
    )
    won = F.count_if(F.col("outcome") == "Closed Won")
    return (
        deals.where(F.col("outcome").isin(CLOSED) & F.col("forecast").isNotNull())
        .groupBy((F.floor(F.col("forecast") / 10) * 10).cast("int").alias("band"))
        .agg(F.count("*").alias("deals"), won.alias("won"), (won / F.count("*") * 100).alias("won_pct"), F.avg("forecast").alias("mean_forecast"))
    )


def stage_durations(versions: DataFrame, exports: DataFrame) -> DataFrame:
    """How long opportunities stay in each stage, from the first export day that shows it to the first that shows the next."""
    by_day = Window.partitionBy("opportunity_id").orderBy("day")
    starts = versions.where("stage IS NOT NULL").withColumn("before", F.lag("stage").over(by_day)).where("before IS NULL OR before != stage")
    stays = starts.select("stage", "day", F.datediff(F.lead("day").over(by_day), "day").alias("days"))
    unfinished = F.col("days").isNull()
    latest = exports.select(F.max(F.to_date(parse_iso_timestamp("export_date")))).scalar()
    stages = stays.groupBy("stage").agg(
        F.count("*").alias("stays"), F.count_if(unfinished).alias("unfinished"),
        F.median("days").alias("median_days"), F.avg("days").alias("mean_days"), F.min(F.when(unfinished, F.col("day"))).alias("since"),
    )
    return stages.withColumn("longest_unfinished_days", F.datediff(latest, "since")).drop("since")


def _snapshots(records: DataFrame, exports: DataFrame, *columns: str) -> DataFrame:
    """Stock snapshots with a time and a quantity, one for each item and time."""
    snapshots = W.with_version(W.accepted(records, "inventory"), exports).select(
        "item_id", parse_iso_timestamp("last_updated").alias("at"), "quantity", *columns, *W.LINEAGE
    )
    return _last(snapshots.where("quantity IS NOT NULL AND at IS NOT NULL"), "item_id", "at")


def reorder_plan(records: DataFrame, exports: DataFrame) -> DataFrame:
    """When each item runs out if stock goes on falling as before, and by when it must be ordered.

    Falls from one snapshot to the next are use, rises are deliveries.  Items with a single snapshot have no forecast.
    """
    in_order = Window.partitionBy("item_id").orderBy("at")
    fall = F.greatest(F.lag("quantity").over(in_order).cast("bigint") - F.col("quantity"), F.lit(0))
    moves = _snapshots(records, exports, "supplier", "lead_time_days").withColumn("fall", fall)
    items = moves.groupBy("item_id").agg(
        F.max_by(F.struct("supplier", "quantity", "lead_time_days"), "at").alias("last"),
        F.sum("fall").alias("used"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
    ).where("first_at < last_at")
    days = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) / F.lit(float(MICROS_PER_DAY))
    plan = items.select("item_id", "last.*", (F.col("used") / days).alias("daily_use"), "last_at")
    plan = plan.withColumn("days_of_cover", F.try_divide(F.greatest("quantity", F.lit(0)).cast("double"), "daily_use"))
    epoch = F.lit("1970-01-01")
    last_day = F.timestamp_diff("MICROSECOND", epoch.cast("timestamp_ntz"), F.col("last_at")) / F.lit(float(MICROS_PER_DAY))
    due = F.floor(last_day + F.col("days_of_cover") - F.col("lead_time_days"))
    return plan.select(
        "item_id", "supplier", "quantity", "lead_time_days", "daily_use", "days_of_cover",
        F.date_add(epoch.cast("date"), due.cast("int")).alias("order_by"),
        F.coalesce(F.col("days_of_cover") <= F.col("lead_time_days"), F.lit(False)).alias("urgent"),
    )


def stockouts(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Each unbroken run of snapshots of an item without stock, and when the item was next in stock."""
    in_order = Window.partitionBy("item_id").orderBy("at")
    turns = (
        _snapshots(records, exports, "product", "location")
        .withColumn("out", F.col("quantity") <= 0)
        .withColumns({
            "n": F.row_number().over(in_order),
            "was_out": F.coalesce(F.lag("out").over(in_order), F.lit(False)),
            "in_all": F.count("*").over(Window.partitionBy("item_id")),
        })
        .where("out != was_out")
        .withColumns({"restocked": F.lead("at").over(in_order), "until": F.coalesce(F.lead("n").over(in_order), F.col("in_all") + 1)})
    )
    return turns.where("out").select(
        "item_id", F.col("at").alias("started"), "restocked", (F.col("until") - F.col("n")).cast("bigint").alias("snapshots"),
        floor_days_between(F.col("at"), F.col("restocked")).cast("bigint").alias("days_out"), "product", "location",
    )
