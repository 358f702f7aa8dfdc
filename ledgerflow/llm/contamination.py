"""Benchmark decontamination: a positional inverted index of the training texts, searched from the rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import new_run_dir

#: Consecutive words of a test item that make a passage; a shorter item is one passage.
WIDTH = 10

#: A passage is near if all its words stand within its own length plus this many words on each side.
REACH = 4

#: What parts words: every ASCII character but digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _folded(text: Column) -> Column:
    """The text with A-Z as a-z; pure ASCII takes the quick way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATOR), "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def item_passages(tests: DataFrame, width: int = WIDTH) -> DataFrame:
    """All ``passage`` texts of the items, as folded words with one space between: ``item_id``, ``key`` (hash) and ``size``."""
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))).alias("start")
    return (
        tests.select("item_id", _words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", start)
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(width)).alias("own"))
        .select("item_id", _folded(F.array_join("own", " ")).alias("passage"), F.size("own").alias("size"))
        .withColumn("key", F.xxhash64("passage"))
        .distinct()
    )


def index_terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The postings of the training texts: ``doc_key``, ``term`` and ``place`` of every word that is in ``vocabulary``.

    A document is known by the hash of its id and text, a word by its own hash; whoever searches confirms on the text.
    """
    placed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), F.posexplode(_words("text")).alias("place", "word"))
    return placed.select("doc_key", F.xxhash64(_folded(F.col("word"))).alias("term"), "place").join(vocabulary, "term", "left_semi")


def _candidates(postings: DataFrame, passages: DataFrame, folder: str) -> DataFrame:
    """Where passages may stand: ``doc_key`` and its ``places`` (start, size, and key of the passage).

    Each passage is looked up by its rarest word.  Its start there must agree, within ``REACH``, with the start that a
    posting of its second rarest word gives.  Passages with a word that no training text has are left out.
    """
    spark = postings.sparkSession
    postings.groupBy("term").count().write.parquet(f"{folder}/counts")
    terms = passages.select("key", "size", F.posexplode(F.split("passage", " ")).alias("offset", "word")).distinct()
    ranked = (
        terms.withColumn("term", F.xxhash64("word"))
        .join(spark.read.parquet(f"{folder}/counts"), "term")
        .groupBy("key", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("ranked"))
        .where(F.size("ranked") == F.col("size"))
    )
    first, second = F.col("ranked")[0], F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0])
    lead = [first["term"].alias("term"), first["offset"].alias("offset"), second["term"].alias("term_2"), second["offset"].alias("offset_2")]
    ranked.select("key", "size", *lead).write.parquet(f"{folder}/leads")
    leads = spark.read.parquet(f"{folder}/leads")

    cell = 4 * REACH
    expected = F.col("start") + F.col("offset_2")
    cells = F.sequence(F.floor((expected - REACH) / cell), F.floor((expected + REACH) / cell))
    starts = (
        postings.join(leads, "term")
        .select("doc_key", "key", "size", (F.col("place") - F.col("offset")).alias("start"), F.col("term_2").alias("term"), "offset_2")
        .withColumn("cell", F.explode(cells))
        .alias("a")
    )
    seconds = postings.join(leads.select(F.col("term_2").alias("term")).distinct(), "term", "left_semi")
    seconds = seconds.withColumn("cell", F.floor(F.col("place") / cell)).alias("b")
    same = (F.col("a.doc_key") == F.col("b.doc_key")) & (F.col("a.term") == F.col("b.term")) & (F.col("a.cell") == F.col("b.cell"))
    close = F.abs(F.col("a.start") + F.col("a.offset_2") - F.col("b.place")) <= REACH
    found = starts.join(seconds, same & close, "left_semi")
    return found.groupBy("doc_key").agg(F.collect_set(F.struct("start", "size", "key")).alias("places"))


def _read(words: Column, place: Column) -> Column:
    """The words at a place and, where they are not the passage that is sought there, those around it too."""
    low = F.greatest(place["start"] - REACH, F.lit(0))
    there = _folded(F.array_join(F.slice(words, F.greatest(place["start"], F.lit(0)) + 1, place["size"]), " "))
    around = _folded(F.array_join(F.slice(words, low + 1, place["start"] + place["size"] + REACH - low), " "))
    end = place["start"] + place["size"]
    return F.struct(place["start"].alias("start"), end.alias("end"), place["key"].alias("key"), there.alias("there"), around.alias("around"))


def _covered(spans: Column) -> Column:
    """The number of words inside at least one of the ``spans``."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(seen["upto"], span["start"]), F.lit(0))
        return F.struct(F.greatest(seen["upto"], span["end"]).alias("upto"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def find_test_passages(docs: DataFrame, tests: DataFrame, width: int = WIDTH) -> DataFrame:
    """Find every passage of ``width`` consecutive words that documents share with test items.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of tests.  Returns a row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside such passages), ``passages`` (start, end exclusive, passage, ``exact``; starts and
    ends count words), ``items`` and ``near_items`` (sorted ids, as text, of items with exact passages, and of those with
    all words of a passage close together, in any order, but no exact one).

    Case counts only outside A-Z.  Null and wordless texts have no words and no passages.  A repeated row is judged again
    each time; items that repeat an id are one item, and items without id mark words but are not listed.

    The postings, and places where passages may stand, are stored in the shared folder.  Texts are read twice: for the
    index, and to confirm the places.  They meet the places by a shuffle, as places grow with the documents.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    passages = stored(item_passages(tests, width), "passages")
    vocabulary = stored(passages.select(F.explode(F.split("passage", " ")).alias("word")).select(F.xxhash64("word").alias("term")).distinct(), "vocabulary")
    places = stored(_candidates(stored(index_terms(docs, vocabulary), "postings"), passages, folder), "places")

    def read(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.transform("places", lambda place: _read(words, place)).alias("places"))

    texts = stored(
        docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
        .join(places.hint("merge"), "doc_key", "left")
        .select("doc_id", "doc_key", _with(_words("text"), read).alias("found"))
        .select("doc_id", "doc_key", "found.*"),
        "texts",
    )
    sought = passages.groupBy("key", "passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    exact = F.col("there") == F.col("passage")
    complete = F.size(F.array_except(F.split("passage", " "), F.split("around", " "))) == 0
    hits = stored(
        texts.select("doc_key", F.explode("places").alias("at"))
        .select("doc_key", "at.*")
        .join(sought, "key")
        .where(exact | complete)
        .select("doc_key", F.struct("start", "end", "passage", exact.alias("exact")).alias("hit"), "items"),
        "hits",
    )
    items = hits.select("doc_key", "hit.exact", F.explode("items").alias("item")).groupBy("doc_key", "item").agg(F.max("exact").alias("exact"))
    named = items.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.sort_array(F.collect_list(F.when(~F.col("exact"), F.col("item")))).alias("near_items"),
    )
    listed = hits.groupBy("doc_key").agg(F.array_sort(F.collect_set("hit")).alias("passages")).join(named, "doc_key", "left")
    nothing = F.array().cast("array<string>")
    return (
        texts.select("doc_id", "doc_key", "n_words")
        .join(stored(listed, "listed"), "doc_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_covered(F.filter("passages", lambda p: p["exact"])), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("passages", F.array()).alias("passages"),
            F.coalesce("items", nothing).alias("items"),
            F.coalesce("near_items", nothing).alias("near_items"),
        )
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each stored document stands in the stored benchmark, and in which items."""
    found = find_test_passages(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
