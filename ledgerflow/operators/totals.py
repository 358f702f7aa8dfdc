"""Summaries that follow changes: a new version of a row is added to its group, and the version it replaces is taken out."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import nan_to_null
from ledgerflow.operators.reports import LOST, WON

#: Sums are kept exactly, so that taking a row out leaves no trace of it.
_EXACT = "decimal(38,12)"


def _signed(value: Column) -> Column:
    return F.when(F.col("sign") > 0, value).otherwise(-value)


@dataclass(frozen=True)
class Summary:
    """What to total, as SQL expressions: the rows' ``groups``, the ``amounts`` to sum, and the ``flags`` to count.

    ``finish`` turns stored totals into the columns of the report.
    """

    name: str
    entity: str
    groups: dict[str, str]
    amounts: dict[str, str]
    flags: dict[str, str]
    finish: Callable[[], list[Column]]

    def totals(self, rows: DataFrame) -> DataFrame:
        """Totals of rows with a ``sign``: 1 for rows that join their group and -1 for those that leave."""
        sums = [F.sum("sign").alias("n_rows")]
        for name, value in self.amounts.items():
            exact = exact_amount(value)
            sums += [F.sum(_signed(exact)).alias(name), F.coalesce(F.sum(F.when(exact.isNotNull(), F.col("sign"))), F.lit(0)).alias(f"n_{name}")]
        sums += [F.coalesce(F.sum(F.when(F.expr(flag), F.col("sign"))), F.lit(0)).alias(name) for name, flag in self.flags.items()]
        return rows.groupBy(*(F.expr(value).alias(name) for name, value in self.groups.items())).agg(*sums)

    def add(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """The totals after the changes; groups without rows are left out."""
        kept = [name for name in changes.columns if name not in self.groups]
        both = stored.select(*changes.columns).unionByName(changes)
        return both.groupBy(*self.groups).agg(*(F.sum(name).alias(name) for name in kept)).where("n_rows > 0")

    def report(self, totals: DataFrame) -> DataFrame:
        return totals.select(*self.groups, *self.finish())


def exact_amount(value: str) -> Column:
    """The value of an expression as an exact decimal; null if it is no number, or one of more than 26 whole digits."""
    return nan_to_null(F.expr(value).cast("double")).try_cast(_EXACT)


def _sum(name: str) -> Column:
    return F.when(F.col(f"n_{name}") > 0, F.coalesce(F.col(name).cast("double"), F.lit(0.0)))


def _mean(name: str) -> Column:
    return F.try_divide(F.col(name).cast("double"), F.col(f"n_{name}").cast("double"))


#: The warehouse's monthly sales summary by region; ``win_rate`` is 1.0 once any deal closed, ``won_share`` the real ratio.
SALES = Summary(
    "sales",
    "opportunities",
    {"report_date": "created_month", "region": "region"},
    {
        "total_amount": "amount",
        "weighted_amount": "amount * probability / 100",
        "won_amount": f"CASE WHEN stage = '{WON}' THEN actual_revenue ELSE 0 END",
        "lost_amount": f"CASE WHEN stage = '{LOST}' THEN amount ELSE 0 END",
    },
    {"won": f"stage = '{WON}'", "closed": f"stage IN ('{WON}', '{LOST}')"},
    lambda: [
        F.col("n_rows").alias("total_opportunities"),
        *(_sum(name).alias(name) for name in ("total_amount", "weighted_amount", "won_amount", "lost_amount")),
        F.when(F.col("closed") > 0, F.lit(1.0)).alias("win_rate"),
        F.try_divide(F.col("won").cast("double"), F.col("closed").cast("double")).alias("won_share"),
        _mean("total_amount").alias("avg_deal_size"),
    ],
)

#: Monthly satisfaction by feedback type.
SATISFACTION = Summary(
    "satisfaction",
    "feedback",
    {"month": "make_timestamp_ntz(year(submitted_date), month(submitted_date), 1, 0, 0, 0)", "feedback_type": "feedback_type"},
    {"rating": "rating", "response_days": "response_days"},
    {"positive": "sentiment = 'Positive'"},
    lambda: [
        _mean("rating").alias("avg_rating"),
        F.col("n_rows").alias("total_feedback"),
        F.col("positive").alias("positive_count"),
        _mean("response_days").alias("avg_response_days"),
    ],
)


def daily_sales_changes(versions: DataFrame) -> DataFrame:
    """How each export day changed the sales summary: deals and amounts that joined a group less those that left it.

    ``versions`` holds accepted opportunity records with their version order.  Of an id's versions of one day only the last
    counts; it joins its group that day, and the version it replaces leaves its own.  Files without a date take no part.
    """
    order = [F.desc("_source_file"), F.desc("_record_no")]
    day = F.to_date("_export_ts")
    dated = versions.where("_export_ts IS NOT NULL").withColumn("export_day", day)
    last = dated.withColumn("_place", F.row_number().over(Window.partitionBy("opportunity_id", "export_day").orderBy(F.desc("_export_ts"), *order))).where("_place = 1")
    terms = F.struct(
        F.col("created_month").alias("report_date"),
        "region",
        *(F.coalesce(exact_amount(SALES.amounts[name]), F.lit(0)).alias(name) for name in ("total_amount", "won_amount", "lost_amount")),
    )
    previous = F.lag("terms").over(Window.partitionBy("opportunity_id").orderBy("export_day"))
    states = last.select("opportunity_id", "export_day", terms.alias("terms")).withColumn("previous", previous)
    moves = F.array(F.struct(F.lit(1).alias("sign"), "terms"), F.struct(F.lit(-1).alias("sign"), F.col("previous").alias("terms")))
    signed = states.select("export_day", F.explode(moves).alias("move")).where("move.terms IS NOT NULL").select("export_day", "move.sign", "move.terms.*")
    sums = [F.round(F.sum(_signed(F.col(name))), 2).cast("double").alias(name) for name in ("total_amount", "won_amount", "lost_amount")]
    return signed.groupBy("export_day", "report_date", "region").agg(F.sum("sign").alias("opportunities"), *sums)
