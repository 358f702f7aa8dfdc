"""Enrichment of the three business entities: opportunities, feedback, inventory.

Every function here is a narrow projection (no shuffle) except the optional
removal of copies: records landed twice share ``(source_file, record_no)``.
Flags are null-safe: a missing input gives ``false``, as pandas compares it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import floor_days_between, parse_iso_timestamp
from ledgerflow.functions.numbers import nan_to_null, round_half_even, text_to_double
from ledgerflow.functions.text import strip_unicode

RECORD_KEY = ["source_file", "record_no"]

OPPORTUNITY_FIELDS = [
    "opportunity_id", "name", "customer", "product", "amount", "probability", "stage",
    "region", "sales_rep", "created_date", "close_date", "actual_revenue", "notes",
    "last_modified",
]
FEEDBACK_FIELDS = [
    "feedback_id", "customer", "feedback_type", "rating", "comment", "submitted_date",
    "responded", "response_days", "source",
]
INVENTORY_FIELDS = [
    "item_id", "sku", "product", "category", "quantity", "status", "location",
    "reorder_point", "unit_cost", "unit_price", "last_updated", "supplier", "lead_time_days",
]

ENTITY_FIELDS = {
    "opportunities": OPPORTUNITY_FIELDS,
    "feedback": FEEDBACK_FIELDS,
    "inventory": INVENTORY_FIELDS,
}
ENTITY_KEYS = {"opportunities": "opportunity_id", "feedback": "feedback_id", "inventory": "item_id"}
ENTITY_DATES = {
    "opportunities": ["created_date", "close_date"],
    "feedback": ["submitted_date"],
    "inventory": ["last_updated"],
}

# Deal size bands: upper bounds (exclusive) and labels.
DEAL_SIZE_BANDS = [(50_000, "Small"), (100_000, "Medium"), (250_000, "Large")]
HIGH_VALUE_AMOUNT = 100_000
# Stock status -> health score; any other status (including NULL) scores 0.
HEALTH_SCORES = {"In Stock": 100, "Low Stock": 50, "On Order": 25}


#: Names of files with copies that are fetched and used as a filter; where there are more, all rows are compared.
MOST_COPIED_FILES = 10_000


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row per (source_file, record_no): a file landed twice repeats its rows.

    A first job looks at these two columns only and names the files with copies.  The rows of all other files pass
    without a shuffle.
    """
    copied = df.groupBy(*RECORD_KEY).count().where("count > 1").select("source_file").distinct()
    names = [row[0] for row in copied.limit(MOST_COPIED_FILES + 1).collect()]
    if not names:
        return df
    if len(names) > MOST_COPIED_FILES:
        return df.dropDuplicates(RECORD_KEY)
    # Rows without a file name are compared as well.
    in_copied = F.coalesce(F.col("source_file").isin([n for n in names if n is not None]), F.lit(True))
    return df.where(~in_copied).unionByName(df.where(in_copied).dropDuplicates(RECORD_KEY))


def _flag(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def deal_size(amount: Column) -> Column:
    expr = F.when(amount.isNull(), F.lit("Unknown"))
    for bound, label in DEAL_SIZE_BANDS:
        expr = expr.when(amount < bound, F.lit(label))
    return expr.otherwise(F.lit("Enterprise"))


def sentiment(rating: Column) -> Column:
    return (
        F.when(rating <= 2, "Negative")
        .when(rating == 3, "Neutral")
        .when(rating >= 4, "Positive")
        .otherwise("Unknown")
    )


def health_score(status: Column) -> Column:
    expr = None
    for label, score in HEALTH_SCORES.items():
        expr = (F.when if expr is None else expr.when)(status == label, F.lit(score))
    return expr.otherwise(F.lit(0))


def turnover_category(quantity: Column, reorder_point: Column) -> Column:
    return (
        F.when(quantity > reorder_point * 3, "High")
        .when(quantity > reorder_point, "Medium")
        .otherwise("Low")
    )


def opportunity_columns(df: DataFrame) -> DataFrame:
    """Cleaned and derived opportunity columns, all raw columns kept (narrow)."""
    amount = nan_to_null("amount")
    return df.withColumns(
        {
            "customer": strip_unicode("customer"),
            "product": strip_unicode("product"),
            "amount": amount,
            "notes": strip_unicode(F.coalesce(F.col("notes"), F.lit(""))),
            "created_date": parse_iso_timestamp("created_date"),
            "close_date": parse_iso_timestamp("close_date"),
        }
    ).withColumns(
        {
            "days_to_close": floor_days_between(F.col("created_date"), F.col("close_date")),
            "weighted_amount": F.col("amount") * (F.col("probability") / F.lit(100)),
            "deal_size": deal_size(F.col("amount")),
            "high_value": _flag(F.col("amount") > HIGH_VALUE_AMOUNT),
            "created_month": F.date_format("created_date", "yyyy-MM"),
            "created_year": F.year("created_date"),
            "created_month_name": F.date_format("created_date", "MMMM"),
        }
    )


def feedback_columns(df: DataFrame, strip_customer: bool = False) -> DataFrame:
    """Cleaned and derived feedback columns, all raw columns kept (narrow)."""
    comment = F.col("comment")
    out = df.withColumns(
        {
            "has_comment": _flag(comment.isNotNull() & (comment != "")),
            "comment": strip_unicode(F.coalesce(comment, F.lit(""))),
            "submitted_date": parse_iso_timestamp("submitted_date"),
            "response_days": text_to_double(F.col("response_days")),
            "sentiment": sentiment(F.col("rating")),
        }
    ).withColumns(
        {
            "responded_within_2days": _flag(F.col("response_days") <= 2),
            "submitted_month": F.date_format("submitted_date", "yyyy-MM"),
        }
    )
    if strip_customer:
        out = out.withColumn("customer", strip_unicode("customer"))
    return out


def inventory_columns(df: DataFrame) -> DataFrame:
    """Derived inventory columns, all raw columns kept; text is not stripped (narrow)."""
    q, cost, price = F.col("quantity"), F.col("unit_cost"), F.col("unit_price")
    margin = price - cost
    return df.withColumns(
        {
            "last_updated": parse_iso_timestamp("last_updated"),
            "inventory_value": q * cost,
            "potential_revenue": q * price,
            "margin": margin,
            "margin_percent": round_half_even(
                F.when(price != 0, margin / price * F.lit(100.0)), 2
            ),
            "needs_reorder": _flag(q <= F.col("reorder_point")),
            "health_score": health_score(F.col("status")),
            "turnover_category": turnover_category(q, F.col("reorder_point")),
        }
    )


ENRICHED_OPPORTUNITY_COLUMNS = [
    "source_file", "record_no", "opportunity_id", "customer", "product", "amount",
    "probability", "stage", "region", "created_date", "close_date", "notes",
    "days_to_close", "weighted_amount", "deal_size", "high_value", "created_month",
    "created_year", "created_month_name",
]
ENRICHED_FEEDBACK_COLUMNS = [
    "source_file", "record_no", "feedback_id", "customer", "feedback_type", "rating",
    "comment", "submitted_date", "responded", "response_days", "source", "has_comment",
    "sentiment", "responded_within_2days", "submitted_month",
]
ENRICHED_INVENTORY_COLUMNS = [
    "source_file", "record_no", "item_id", "product", "category", "quantity", "status",
    "reorder_point", "unit_cost", "unit_price", "last_updated", "inventory_value",
    "potential_revenue", "margin", "margin_percent", "needs_reorder", "health_score",
    "turnover_category",
]


def drop_empty_opportunities(df: DataFrame) -> DataFrame:
    """Drop records whose raw opportunity values are all missing (NaN counts as missing)."""
    present = [
        (nan_to_null(c) if c in ("amount", "actual_revenue") else F.col(c)).isNotNull()
        for c in OPPORTUNITY_FIELDS
    ]
    any_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
    return df.filter(any_present)


def enrich_opportunities(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Deal metrics and calendar fields for every raw opportunity record."""
    df = drop_copies(records) if dedupe else records
    return opportunity_columns(drop_empty_opportunities(df)).select(
        *ENRICHED_OPPORTUNITY_COLUMNS
    )


def enrich_feedback(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Sentiment, comment and response flags for every raw feedback record."""
    df = drop_copies(records) if dedupe else records
    return feedback_columns(df).select(*ENRICHED_FEEDBACK_COLUMNS)


def enrich_inventory(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Stock value, margin, reorder and health fields for every raw inventory snapshot."""
    df = drop_copies(records) if dedupe else records
    return inventory_columns(df).select(*ENRICHED_INVENTORY_COLUMNS)
