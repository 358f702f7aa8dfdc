"""Chat formatting: every dialogue seen from each speaker's side, with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turn markers of the rendered text; a marker inside a turn's own text or a speaker's name is broken up by a space.
BEGIN, END = "<|im_start|>", "<|im_end|>"

#: Long dialogues are rendered in parts of this many turns, so that no row grows without bound.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each dialogue once for every speaker, who then is the assistant while the others are named users.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text``
    and ``mask``.  ``mask`` holds the stretches (start, end exclusive, in code points) to learn from: the speaker's own turns
    with their end marker, but no header.  System turns stay system turns in every view and are no speaker's.

    Turns are ordered by number, then role and text; copies of a turn count once.  Null roles are users called
    ``unknown`` and never become the assistant; null texts are empty turns; line breaks in names become spaces.  Rows without a turn number come first.  A
    dialogue without speakers gives no row.
    """

    def unmarked(text: Column) -> Column:
        return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))

    rows = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.floor(F.coalesce("turn", F.lit(0)) / part_turns).cast("int").alias("part"),
        F.struct("turn", "role", unmarked(F.coalesce("text", F.lit(""))).alias("text")).alias("said"),
    )
    speakers = (
        rows.where("said.role IS NOT NULL AND said.role != 'system'").select("dialogue", F.col("said.role").alias("speaker")).distinct()
    )
    views = (
        rows.join(speakers, "dialogue").groupBy("dialogue", "speaker", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    )

    def render(said: Column) -> Column:
        own = F.coalesce(said["role"] == F.col("speaker"), F.lit(False))
        name = F.concat(F.lit("user name="), F.regexp_replace(unmarked(F.coalesce(said["role"], F.lit("unknown"))), r"\R", " "))
        header = F.when(own, F.lit("assistant")).when(said["role"] == "system", F.lit("system")).otherwise(name)
        return F.struct(
            F.concat(F.lit(BEGIN), header, F.lit("\n")).alias("head"),
            F.concat(said["text"], F.lit(END)).alias("body"),
            own.alias("own"),
        )

    def place(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + 1).alias("at"), F.when(piece["own"], F.array_append(seen["mask"], span)).otherwise(seen["mask"]).alias("mask")
        )

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("mask"))
    return views.withColumn("pieces", F.transform("said", render)).select(
        F.col("dialogue.conv_id").alias("conv_id"),
        "speaker",
        "part",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, place, lambda seen: seen["mask"]).alias("mask"),
    )


def dialogue_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored dialogues from every speaker's side."""
    return rotate_perspectives(spark.read.parquet(f"{source_dir}/conversations.parquet"))
