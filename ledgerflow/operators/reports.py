"""Business reports over the current warehouse tables.

Every report is a hash aggregate (partial, then final) over a keyed table;
shares and ranks are computed over the grouped rows, whose count is bounded by
the number of groups (stages, regions, categories), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.numbers import (
    exact_avg,
    exact_sum,
    exact_sum_or_zero,
    mean,
    nan_to_null,
    percent,
    round_half_even,
)

WON = "Closed Won"
LOST = "Closed Lost"
CLOSED_STAGES = [WON, LOST]


def _won(df_stage: Column | None = None) -> Column:
    return F.coalesce((df_stage if df_stage is not None else F.col("stage")) == WON, F.lit(False))


def _closed() -> Column:
    return F.coalesce(F.col("stage").isin(*CLOSED_STAGES), F.lit(False))


def _over_all() -> Window:
    # A window over the grouped rows only: their count is the number of groups.
    return Window.partitionBy(F.lit(0))


# --- opportunities -----------------------------------------------------------


def sales_summary(opps: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Monthly sales summary by region (the warehouse ``sales_summary`` table).

    ``win_rate`` keeps the historical formula of the summary table (1.0 when any deal closed, else
    NULL); ``won_share`` is the real won / closed ratio.
    """
    closed = _closed()
    won = _won()
    return opps.groupBy(
        F.col("created_month").alias("report_date"), F.col("region")
    ).agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        exact_sum(F.col("amount")).alias("total_amount"),
        exact_sum(F.col("amount") * F.col("probability") / F.lit(100)).alias("weighted_amount"),
        exact_sum(F.when(won, F.col("actual_revenue")).otherwise(F.lit(0.0))).alias("won_amount"),
        exact_sum(
            F.when(F.coalesce(F.col("stage") == LOST, F.lit(False)), F.col("amount")).otherwise(
                F.lit(0.0)
            )
        ).alias("lost_amount"),
        F.avg(F.when(closed, F.lit(1.0))).alias("win_rate"),
        F.try_divide(F.count_if(won).cast("double"), F.count_if(closed).cast("double")).alias(
            "won_share"
        ),
        exact_avg(F.col("amount")).alias("avg_deal_size"),
    )


def monthly_deal_summary(opps: DataFrame) -> DataFrame:
    closed = _closed()
    return opps.groupBy(
        month_start(F.col("created_date")).alias("month"), F.col("region")
    ).agg(
        F.count(F.lit(1)).alias("total_deals"),
        exact_sum(F.col("amount")).alias("pipeline_value"),
        exact_sum(F.col("weighted_amount")).alias("weighted_value"),
        F.avg(F.when(closed, F.lit(1.0))).alias("close_rate"),
        (F.count_if(closed) / F.count(F.lit(1))).alias("closed_share"),
    )


def stage_distribution(opps: DataFrame) -> DataFrame:
    grouped = (
        opps.filter(F.col("stage").isNotNull())
        .groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("opportunity_count"),
            exact_sum_or_zero(F.col("amount")).alias("total_amount"),
        )
    )
    return grouped.select(
        "stage",
        "opportunity_count",
        percent(F.col("opportunity_count"), F.sum("opportunity_count").over(_over_all())).alias(
            "share_pct"
        ),
        "total_amount",
    ).orderBy(F.desc("opportunity_count"), "stage")


def deal_value_totals(opps: DataFrame) -> DataFrame:
    return opps.agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        exact_sum_or_zero(F.col("amount")).alias("total_pipeline"),
        exact_sum_or_zero(F.col("weighted_amount")).alias("weighted_pipeline"),
    )


def win_loss_kpis(opps: DataFrame) -> DataFrame:
    closed, won = _closed(), _won()
    return opps.agg(
        F.count_if(closed).alias("closed_deals"),
        F.count_if(won).alias("won_deals"),
        exact_avg(F.when(won, F.col("amount"))).alias("avg_won_amount"),
        F.avg(F.when(closed, F.col("days_to_close"))).alias("avg_days_to_close"),
    ).select(
        "closed_deals",
        "won_deals",
        F.coalesce(percent(F.col("won_deals"), F.col("closed_deals")), F.lit(0.0)).alias(
            "win_rate_pct"
        ),
        "avg_won_amount",
        "avg_days_to_close",
    )


def win_rate_by_region(opps: DataFrame) -> DataFrame:
    return (
        opps.filter(F.col("region").isNotNull() & _closed())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("closed_deals"), F.count_if(_won()).alias("won_deals"))
        .withColumn("win_rate_pct", percent(F.col("won_deals"), F.col("closed_deals")))
        .orderBy(F.desc("win_rate_pct"), "region")
    )


def deal_size_by_outcome(opps: DataFrame) -> DataFrame:
    return (
        opps.filter(F.col("stage").isin(*CLOSED_STAGES))
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("deals"), exact_avg(F.col("amount")).alias("avg_amount"))
    )


def days_to_close_by_region(opps: DataFrame) -> DataFrame:
    return (
        opps.filter(_won() & F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.avg("days_to_close").alias("avg_days_to_close"),
        )
        .orderBy(F.asc_nulls_last("avg_days_to_close"), "region")
    )


def monthly_trends(opps: DataFrame) -> DataFrame:
    return (
        opps.filter(F.col("created_month").isNotNull())
        .groupBy(F.col("created_month").alias("month"))
        .agg(
            F.count("opportunity_id").alias("opportunity_count"),
            exact_sum_or_zero(F.col("amount")).alias("total_amount"),
            exact_sum_or_zero(F.col("weighted_amount")).alias("weighted_amount"),
        )
        .orderBy("month")
    )


def monthly_won_revenue(opps: DataFrame) -> DataFrame:
    return (
        opps.filter(_won() & F.col("created_month").isNotNull())
        .groupBy(F.col("created_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            exact_sum_or_zero(F.col("amount")).alias("won_amount"),
        )
    )


def top_regions(opps: DataFrame, k: int = 3) -> DataFrame:
    grouped = (
        opps.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(exact_sum(F.col("amount")).alias("total_amount"))
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("total_amount"), "region")
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("rank", "region", "total_amount")
    )


def stage_transitions(versions: DataFrame) -> DataFrame:
    """Stage changes between consecutive versions of each opportunity.

    ``versions`` holds one row per distinct accepted record with the version
    order columns ``_export_ts, _source_file, _record_no``.
    """
    w = Window.partitionBy("opportunity_id").orderBy(
        F.col("_export_ts").asc_nulls_first(), "_source_file", "_record_no"
    )
    steps = versions.filter(F.col("stage").isNotNull()).select(
        "opportunity_id",
        F.lag("stage").over(w).alias("from_stage"),
        F.col("stage").alias("to_stage"),
    )
    return (
        steps.filter(F.col("from_stage").isNotNull() & (F.col("from_stage") != F.col("to_stage")))
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct("opportunity_id").alias("opportunities"),
        )
    )


def deal_book_month_end(versions: DataFrame, year: int = 2024) -> DataFrame:
    """The opportunity book at each month end of ``year``, totalled by stage.

    Each version is the state of its id from its export day until the next
    version's export day (in version order).  The month ends inside that
    interval are generated per version (at most twelve), so the book is rebuilt
    without joining every id to every month.
    """
    w = Window.partitionBy("opportunity_id").orderBy(
        F.col("_export_ts").asc(), F.col("_source_file").asc(), F.col("_record_no").asc()
    )
    dated = versions.filter(F.col("_export_ts").isNotNull()).select(
        "opportunity_id",
        "stage",
        nan_to_null(F.col("amount")).alias("amount"),
        "probability",
        F.to_date("_export_ts").alias("_from"),
        F.to_date(F.lead("_export_ts").over(w)).alias("_until"),
    )
    month_end = "last_day(make_date({y}, k, 1))".format(y=int(year))
    covered = F.expr(
        f"filter(sequence(1, 12), k -> {month_end} >= _from "
        f"AND (_until IS NULL OR {month_end} < _until))"
    )
    book = dated.select(
        "stage", "amount", "probability", F.explode(covered).alias("k")
    ).withColumn("month_end", F.expr(month_end))
    return (
        book.filter(F.col("stage").isNotNull())
        .groupBy("month_end", "stage")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            exact_sum(F.col("amount")).alias("total_amount"),
            exact_sum(F.col("amount") * F.col("probability") / F.lit(100)).alias(
                "weighted_amount"
            ),
        )
    )


# --- feedback ----------------------------------------------------------------


def customer_satisfaction(fb: DataFrame) -> DataFrame:
    return fb.groupBy(
        month_start(F.col("submitted_date")).alias("month"), F.col("feedback_type")
    ).agg(
        mean(F.col("rating")).alias("avg_rating"),
        F.count(F.lit(1)).alias("total_feedback"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_count"),
        mean(F.col("response_days")).alias("avg_response_days"),
    )


def rating_distribution(fb: DataFrame) -> DataFrame:
    return (
        fb.filter(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("feedback_count"))
        .orderBy("rating")
    )


def rating_by_type(fb: DataFrame) -> DataFrame:
    return (
        fb.filter(F.col("feedback_type").isNotNull())
        .groupBy("feedback_type")
        .agg(F.count(F.lit(1)).alias("feedback_count"), mean(F.col("rating")).alias("avg_rating"))
        .orderBy(F.desc_nulls_last("avg_rating"), "feedback_type")
    )


def _distribution(df: DataFrame, label: str, count_name: str) -> DataFrame:
    grouped = df.filter(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return grouped.withColumn(
        "share_pct", percent(F.col(count_name), F.sum(count_name).over(_over_all()))
    )


def sentiment_distribution(fb: DataFrame) -> DataFrame:
    return _distribution(fb, "sentiment", "feedback_count")


def feedback_kpis(fb: DataFrame) -> DataFrame:
    responded = F.col("responded")
    return fb.agg(
        F.count(F.lit(1)).alias("feedback_count"),
        mean(F.col("rating")).alias("avg_rating"),
        F.count_if(F.col("has_comment")).alias("with_comment"),
        F.count_if(responded).alias("_responded"),
        F.count(responded).alias("_answered_known"),
        mean(F.when(responded, F.col("response_days"))).alias("avg_response_days"),
        F.count_if(F.col("responded_within_2days")).alias("within_2days"),
    ).select(
        "feedback_count",
        "avg_rating",
        "with_comment",
        percent(F.col("with_comment"), F.col("feedback_count")).alias("comment_pct"),
        percent(F.col("_responded"), F.col("_answered_known")).alias("response_rate_pct"),
        "avg_response_days",
        "within_2days",
        percent(F.col("within_2days"), F.col("feedback_count")).alias("within_2days_pct"),
    )


def response_time_histogram(fb: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins of response days over answered feedback; empty bins kept.

    The range is a one-row aggregate fetched first (two numbers); each value's
    bin is then computed in place and counted with a partial aggregate, and the
    bin frame is generated from the range so empty bins stay.
    """
    values = fb.filter(F.coalesce(F.col("responded"), F.lit(False))).select(
        nan_to_null(F.col("response_days")).alias("v")
    ).filter(F.col("v").isNotNull())
    spark = fb.sparkSession
    rng = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lower double, upper double, feedback_count bigint"
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(rng["lo"]), float(rng["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # The quotient picks a bin; comparing with that bin's edges settles values
    # that rounding put one bin off, and the top value joins the last bin.
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width))
    lower = F.lit(lo) + guess * F.lit(width)
    upper = F.lit(lo) + (guess + 1) * F.lit(width)
    fixed = F.when(F.col("v") < lower, guess - 1).when(F.col("v") >= upper, guess + 1).otherwise(guess)
    binned = values.select(
        F.greatest(F.least(fixed.cast("int"), F.lit(bins - 1)), F.lit(0)).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("feedback_count"))
    frame = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper",
        F.coalesce("feedback_count", F.lit(0)).cast("bigint").alias("feedback_count"),
    )


def response_rate_by_type(fb: DataFrame) -> DataFrame:
    return (
        fb.filter(F.col("feedback_type").isNotNull())
        .groupBy("feedback_type")
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            F.count_if(F.col("responded")).alias("_yes"),
            F.count("responded").alias("_known"),
        )
        .select("feedback_type", "feedback_count", percent(F.col("_yes"), F.col("_known")).alias("response_rate_pct"))
    )


# --- inventory ---------------------------------------------------------------


def inventory_status_distribution(inv: DataFrame) -> DataFrame:
    return _distribution(inv, "status", "item_count")


def inventory_value_by_category(inv: DataFrame) -> DataFrame:
    return (
        inv.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            exact_sum_or_zero(F.col("inventory_value")).alias("inventory_value"),
        )
        .orderBy(F.desc("inventory_value"), "category")
    )


def reorder_status(inv: DataFrame) -> DataFrame:
    labelled = inv.select(
        F.when(F.col("needs_reorder"), F.lit("Needs Reorder")).otherwise(F.lit("OK")).alias(
            "reorder_label"
        )
    )
    return _distribution(labelled, "reorder_label", "item_count")


def margin_by_category(inv: DataFrame) -> DataFrame:
    return (
        inv.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            exact_avg(F.col("margin_percent")).alias("avg_margin_percent"),
        )
        .orderBy(F.desc_nulls_last("avg_margin_percent"), "category")
    )


def top_inventory_items(inv: DataFrame, k: int = 10) -> DataFrame:
    """Top-k items by stock value; Spark plans this as a take-ordered (per-partition top-k)."""
    top = (
        inv.filter(F.col("inventory_value").isNotNull())
        .orderBy(F.desc("inventory_value"), F.asc("item_id"))
        .limit(k)
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("inventory_value"), F.asc("item_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "item_id", "product", "inventory_value", "quantity", "status",
    )


# --- across entities ---------------------------------------------------------


def product_performance(opps: DataFrame, inv: DataFrame) -> DataFrame:
    """Won-deal revenue per product beside stock per product (full outer join).

    Both sides are aggregated to one row per product before the join, so the
    join input is bounded by the number of products.
    """
    sales = (
        opps.filter(_won() & F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            round_half_even(exact_sum(F.col("amount")), 2).alias("total_revenue"),
            F.count(nan_to_null(F.col("amount"))).alias("units_sold"),
        )
    )
    stock = (
        inv.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            exact_sum(F.col("inventory_value")).alias("stock_value"),
            F.sum("quantity").cast("bigint").alias("stock_units"),
            exact_avg(F.col("margin_percent")).alias("avg_margin_percent"),
        )
    )
    return sales.join(stock, "product", "full_outer").select(
        "product",
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("stock_value", F.lit(0.0)).alias("stock_value"),
        F.coalesce("stock_units", F.lit(0)).cast("bigint").alias("stock_units"),
        F.coalesce("avg_margin_percent", F.lit(0.0)).alias("avg_margin_percent"),
    )


PERFORMANCE_METRICS = [
    "total_revenue", "units_sold", "stock_value", "stock_units", "avg_margin_percent",
]


def product_correlations(perf: DataFrame) -> DataFrame:
    """Sample Pearson correlation for each ordered pair of performance metrics.

    One aggregate pass computes every pair; a constant metric or fewer than two
    products gives NULL.  The 25 results are unpivoted to long form.
    """
    m = PERFORMANCE_METRICS
    aggs = []
    for a in m:
        for b in m:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            cov = F.covar_samp(xa, xb)
            den = F.stddev_samp(xa) * F.stddev_samp(xb)
            corr = F.when(
                (F.count(F.lit(1)) >= 2) & (F.stddev_samp(xa) > 0) & (F.stddev_samp(xb) > 0),
                F.try_divide(cov, den),
            )
            if a == b:
                corr = F.when(corr.isNotNull(), F.lit(1.0))
            aggs.append(corr.alias(f"{a}__{b}"))
    wide = perf.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("metric_a"),
                        F.lit(b).alias("metric_b"),
                        F.col(f"{a}__{b}").alias("correlation"),
                    )
                    for a in m
                    for b in m
                ]
            )
        ).alias("p")
    ).select("p.metric_a", "p.metric_b", "p.correlation")


EXECUTIVE_METRICS = [
    "total_pipeline", "weighted_pipeline", "win_rate", "avg_rating", "response_rate",
    "inventory_value", "reorder_items", "avg_margin",
]
_MONEY = {"total_pipeline", "weighted_pipeline", "inventory_value"}
_PCT = {"win_rate", "response_rate", "avg_margin"}


def _metric_rows(one_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into (metric_order, metric, value, display) rows."""
    rows = []
    for name in one_row.columns:
        v = F.col(name).cast("double")
        if name in _MONEY:
            display = F.concat(F.lit("$"), F.format_number(v, 0))
        elif name in _PCT:
            display = F.concat(F.format_number(v, 1), F.lit("%"))
        elif name == "reorder_items":
            display = F.format_number(v, 0)
        else:
            display = F.format_number(v, 2)
        rows.append(
            F.struct(
                F.lit(EXECUTIVE_METRICS.index(name) + 1).alias("metric_order"),
                F.lit(name).alias("metric"),
                v.alias("value"),
                display.alias("display"),
            )
        )
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def executive_summary(opps: DataFrame, fb: DataFrame, inv: DataFrame) -> DataFrame:
    """Eight headline metrics, one row each, with display text.

    Three one-row aggregates (one pass over each table) are unpivoted and
    stacked; nothing is joined.
    """
    closed, won = _closed(), _won()
    o = opps.agg(
        exact_sum_or_zero(F.col("amount")).alias("total_pipeline"),
        exact_sum_or_zero(F.col("weighted_amount")).alias("weighted_pipeline"),
        F.coalesce(percent(F.count_if(won), F.count_if(closed)), F.lit(0.0)).alias("win_rate"),
    )
    f = fb.agg(
        exact_avg(F.col("rating")).alias("avg_rating"),
        percent(F.count_if(F.col("responded")), F.count("responded")).alias("response_rate"),
    )
    i = inv.agg(
        exact_sum_or_zero(F.col("inventory_value")).alias("inventory_value"),
        F.count_if(F.col("needs_reorder")).cast("double").alias("reorder_items"),
        exact_avg(F.col("margin_percent")).alias("avg_margin"),
    )
    return _metric_rows(o).unionByName(_metric_rows(f)).unionByName(_metric_rows(i))


def customer_account_overview(opps: DataFrame, fb: DataFrame) -> DataFrame:
    """Pipeline, wins and feedback per customer account (full outer join of two aggregates)."""
    from ledgerflow.functions.text import strip_unicode

    o = (
        opps.withColumn("customer", strip_unicode("customer"))
        .filter(F.col("customer").isNotNull() & (F.col("customer") != ""))
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("opportunities"),
            exact_sum_or_zero(F.col("amount")).alias("pipeline_amount"),
            exact_sum_or_zero(F.when(_won(), F.col("amount"))).alias("won_amount"),
        )
    )
    f = (
        fb.withColumn("customer", strip_unicode("customer"))
        .filter(F.col("customer").isNotNull() & (F.col("customer") != ""))
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("feedback_items"),
            exact_avg(F.col("rating")).alias("avg_rating"),
            F.count_if(F.col("sentiment") == "Negative").alias("negative_feedback"),
        )
    )
    return o.join(f, "customer", "full_outer").select(
        "customer",
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce("pipeline_amount", F.lit(0.0)).alias("pipeline_amount"),
        F.coalesce("won_amount", F.lit(0.0)).alias("won_amount"),
        F.coalesce("feedback_items", F.lit(0)).cast("bigint").alias("feedback_items"),
        "avg_rating",
        F.coalesce("negative_feedback", F.lit(0)).cast("bigint").alias("negative_feedback"),
    )


def dashboard_panels(opps: DataFrame, fb: DataFrame, inv: DataFrame) -> DataFrame:
    """The panels of the executive dashboard as rows of ``panel``, ``label`` and ``value``; rows without a label are left out."""

    def panel(name: str, rows: DataFrame, label: str, value: Column) -> DataFrame:
        groups = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(value.cast("double").alias("value"))
        return groups.select(F.lit(name).alias("panel"), "label", "value")

    total = exact_sum_or_zero(F.col("amount"))
    low = F.count_if("needs_reorder")
    reorder = inv.agg(low.alias("low"), (F.count("*") - low).alias("fine")).selectExpr(
        "'reorder_status' AS panel", "stack(2, 'Needs Reorder', CAST(low AS DOUBLE), 'OK', CAST(fine AS DOUBLE)) AS (label, value)"
    )
    panels = [
        panel("sales_pipeline", opps, "stage", F.count("*")),
        panel("customer_sentiment", fb, "sentiment", F.count("*")),
        panel("inventory_health", inv, "status", F.count("*")),
        panel("monthly_revenue", opps.where(_won()), "created_month", total),
        panel("top_regions", opps, "region", total).orderBy(F.desc("value"), "label").limit(3),
    ]
    for rows in panels:
        reorder = reorder.unionByName(rows)
    return reorder
