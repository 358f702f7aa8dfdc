"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.numbering import number_within
from ledgerflow.llm.sealing import seal, unseal
from ledgerflow.sources.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Documents above this share of their source's target are sampled first, and the others make up the difference.
LARGE = 0.01

#: Source tables up to this many rows are sent to all tasks; larger ones are joined by a shuffle.
FEW_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the total of ``source_size`` among ``source`` rows by weight, at most ``most`` times a source's own size.

    Sources take the weights in turn, in code point order with null last.  What a full source cannot take goes to the
    others by weight.  With the sources ordered by how soon they fill, each position gives the level at which all
    earlier ones are full; the level sought is the highest that its own source can still take.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_fill = everything.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    choices = F.array(*(F.lit(float(w)) for w in weights))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(choices, (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _copies(place: str, each: str, group: str, seed: int) -> Column:
    """Whole numbers that the running sum of ``each`` crosses at this place, from an offset drawn for the group."""
    offset = F.pmod(F.xxhash64(group, F.lit(seed)), F.lit(1024)) / 1024
    return (F.floor((F.col(place) + 1) * F.col(each) + offset) - F.floor(F.col(place) * F.col(each) + offset)).cast("int")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Add to every document how often the mix takes it (``mix_copies``), with its size and its source's size and target.

    A document's size is its number of words (null text: none).  The documents of a source have the same expected number
    of copies, target / source size.  Their running sum within the source, ordered by size, starts at one random offset,
    and a document is taken once for each whole number it crosses: never more than ``most`` times, evenly over short and
    long documents, and the same again on a rerun with the same ``seed``.  Documents of more than ``LARGE`` of the target
    go first; the expected copies of the others then aim at what is left, so that one huge document does not spoil a mix.

    Null sources form one source.  Repeated rows are separate documents.  An empty table gives an empty mix.  Earlier
    columns ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` are replaced, all others stay.
    """
    own = ["doc_id", "text", "source"]
    added = {name: F.col(name) for name in ("mix_size", "mix_source_size", "mix_target", "mix_copies")}
    return unseal(_plan(seal(docs, *own), weights, most, seed), docs.columns, added, *own)


def _plan(docs: DataFrame, weights: Sequence[float], most: int, seed: int) -> DataFrame:
    """The plan for documents that hold no working column's name."""
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.withColumn("mix_size", size).withColumns(
        {
            "mix_source": F.struct(F.col("source").cast("string").alias("name")),
            "mix_class": F.floor(F.log2(F.col("mix_size") + 1) * 4).cast("int"),
            "mix_tie": F.xxhash64("doc_id", "text"),
        }
    )
    keys = sized.select("mix_size", "mix_source", "mix_class", "mix_tie").checkpoint()
    sizes = keys.groupBy(F.col("mix_source.name").alias("source")).agg(F.sum("mix_size").alias("source_size"))
    targets = source_targets(sizes, weights, most).select(
        F.struct(F.col("source").alias("name")).alias("mix_source"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("mix_each"),
    ).checkpoint()
    by_source = F.broadcast if targets.count() <= FEW_SOURCES else lambda small: small
    is_large = F.col("mix_size") > LARGE * F.col("mix_target")
    part = F.struct("mix_source", is_large.alias("large"))

    parted = keys.join(by_source(targets), "mix_source").withColumn("mix_part", part)
    large = parted.where("mix_part.large")
    taken = (
        number_within(large, large, "mix_part", "mix_class", ["mix_size", "mix_tie"], "mix_tie")
        .withColumn("copies", _copies("place", "mix_each", "mix_part", seed))
        .groupBy("mix_source")
        .agg(F.sum(F.col("copies") * F.col("mix_size")).alias("taken"), F.sum("mix_size").alias("seen"))
    )
    left = F.try_divide(F.col("mix_target") - F.col("taken"), F.col("mix_source_size") - F.col("seen"))
    shares = targets.join(taken, "mix_source", "left").withColumn(
        "mix_rest", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(left, "mix_each")))
    ).drop("taken", "seen").checkpoint()

    placed = number_within(
        sized.join(by_source(shares), "mix_source").withColumn("mix_part", part),
        parted, "mix_part", "mix_class", ["mix_size", "mix_tie"], "mix_tie",
    )
    return (
        placed.withColumn("mix_each", F.when(F.col("mix_part.large"), F.col("mix_each")).otherwise(F.col("mix_rest")))
        .withColumn("mix_copies", _copies("place", "mix_each", "mix_part", seed))
        .drop("place", "mix_source", "mix_class", "mix_tie", "mix_part", "mix_each", "mix_rest")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, with its own columns only."""
    own = ["doc_id", "text", "source"]
    planned = _plan(seal(docs, *own), weights, most, seed).where("mix_copies > 0")
    return unseal(planned.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))), docs.columns, {}, *own)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the mix takes of every document of the corpus."""
    return plan_mix(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
