"""Secret scans: known key formats, and a battery of randomness tests on everything else that could be a key."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sealing import seal, unseal
from ledgerflow.sources.workspace import shared_dir

#: Kinds of known formats in their order: pattern, the group that is measured, and its least length.
FORMATS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Shorter tokens say too little about randomness.
LEAST_TOKEN = 20

#: Unbroken strings that could hold a key in one of the encodings below.
TOKEN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}"

#: Encodings, the first that fits is taken, as pattern and number of symbols; hexadecimal ids may have dashes.
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16),
    (r"^([0-9a-f-]+|[0-9A-F-]+)$", 17),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", 32),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36),
    (r"^.*$", 64),
)

#: Percentages of the letters a to z in English, French, German and Spanish prose, averaged.
LETTERS = (8.5, 1.6, 3.2, 4.5, 14, 1.4, 1.9, 3, 6.8, 0.4, 0.6, 4.5, 2.8, 7.6, 6.1, 1.9, 0.6, 6.7, 7.4, 6.8, 4, 1.2, 1.1, 0.2, 0.8, 0.5)

#: How often neighbouring characters of ordinary names and words change between lower case, upper case, digits and signs.
PROSE_CHANGE = 0.15

#: Standard deviations by which a token may stray from what random symbols show.
STRAY = 3.3, 4.0

#: Share of reported tokens that may be ordinary text.
FALSE_SHARE = 0.01

#: Long texts are cut by blocks of this many code points.
BLOCK = 4096

#: Positions are summed up over stretches of this many matches.
STRETCH = 256

SPAN = "struct<start:int,end:int,kind:string,value:string>"

#: Evidence is counted in steps of this many powers of e.
STEP = 0.5


def _matches(text: str, pattern: str) -> Column:
    """All matches with the text before each, so that their lengths add up to positions; linear in the text."""
    return F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))


def _running(items: Column, start: int, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running number: ``step`` gives the next number and a result, where null adds none.

    Results are gathered by stretches of ``STRETCH`` items, as appending to one long array would copy it each time.
    """
    none = F.expr(f"CAST(array() AS array<{kind}>)")

    def add(seen: Column, item: Column) -> Column:
        at, result = step(seen["at"], item)
        grown = F.when(result.isNotNull(), F.array_append(seen["found"], result)).otherwise(seen["found"])
        return F.struct(at.alias("at"), grown.alias("found"))

    def add_stretch(seen: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(items, first, STRETCH), F.struct(seen["at"].alias("at"), none.alias("found")), add)
        return F.transform(
            F.array(own), lambda x: F.struct(x["at"].alias("at"), F.array_append(seen["found"], x["found"]).alias("found"))
        )[0]

    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STRETCH))
    begin = F.struct(F.lit(start).alias("at"), F.expr(f"CAST(array() AS array<array<{kind}>>)").alias("found"))
    return F.flatten(F.aggregate(firsts, begin, add_stretch, lambda seen: seen["found"]))


def _spans(kind: str, text: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans (start, end exclusive, kind, value) of the matches whose ``group`` has ``least`` characters or more."""

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        value = F.regexp_extract(piece, pattern, 0)
        end = at + F.length(piece)
        span = F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")
        )
        return end, F.when(F.length(F.regexp_extract(piece, pattern, group)) >= least, span)

    pieces = F.array(_matches(text, pattern))
    return F.transform(pieces, lambda found: _running(found, 0, step, SPAN))[0]


def _surprise() -> Column:
    """Minus the logarithm of each symbol's chance in ordinary text, given its kind, as a map."""
    chances = {c: 0.1 for c in "0123456789"} | {c: 0.2 for c in "+/_=-"}
    for letter, share in zip("abcdefghijklmnopqrstuvwxyz", LETTERS, strict=True):
        chances[letter] = chances[letter.upper()] = share / sum(LETTERS)
    return F.create_map(*(F.lit(x) for c, chance in chances.items() for x in (c, -math.log(chance))))


def _evidence(span: Column) -> Column:
    """How strongly a token speaks for random symbols and against ordinary text, as minus log p; 0 if it is no candidate.

    This is the logarithm of a likelihood ratio, less the choice of the encoding.  Random text has each of the encoding's k
    symbols with a chance of 1/k.  Ordinary text has letters as often as prose does, and seldom changes between kinds of
    characters.  Under ordinary text a ratio of r comes up with a chance of at most 1/r.  Three tests then lower the evidence by
    half the square of the standard deviations by which they stray from randomness, and cancel it beyond ``STRAY``: the serial
    correlation of neighbouring codes (counting, alphabets), the runs of codes above and below their mean (words beside
    numbers), and the chi-squared statistic of the symbols against equal shares (patterns that repeat few symbols).
    """
    value = F.rtrim(span["value"], F.lit("="))
    n = F.length(value).cast("double")
    symbols = F.lit(float(ENCODINGS[-1][1]))
    for pattern, size in reversed(ENCODINGS[:-1]):
        symbols = F.when(value.rlike(pattern), F.lit(float(size))).otherwise(symbols)
    letters = F.split(value, "")
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))

    def judge(x: Column) -> Column:
        n, k, letters, codes = x["n"], x["k"], x["letters"], x["codes"]
        squares = F.aggregate(
            F.array_distinct(letters),
            F.lit(0.0),
            lambda total, c: total + F.pow(F.size(F.filter(letters, lambda other: other == c)).cast("double"), F.lit(2.0)),
        )
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))

        mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
        spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: (a - mean) * (b - mean))
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, c: total + c) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)

        high = F.transform(codes, lambda c: (c > mean).cast("int"))
        above = F.aggregate(high, F.lit(0), lambda total, h: total + h).cast("double")
        both = 2 * above * (n - above)
        turns = F.zip_with(F.slice(high, 1, F.size(high) - 1), F.slice(high, 2, F.size(high) - 1), lambda a, b: F.abs(a - b))
        runs = F.aggregate(turns, F.lit(1), lambda total, t: total + t) - both / n - 1
        runs = runs / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))

        kinds = F.translate(
            x["value"],
            "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
            "U" * 26 + "l" * 26 + "0" * 10 + "+" * 5,
        )
        changes = F.regexp_count(kinds, F.lit("(?=Ul|U0|U\\+|lU|l0|l\\+|0U|0l|0\\+|\\+U|\\+l|\\+0)")).cast("double")
        ordinary = (
            F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.element_at(_surprise(), c))
            - changes * math.log(PROSE_CHANGE / 3)
            - (n - 1 - changes) * math.log(1 - PROSE_CHANGE)
        )
        ratio = ordinary - n * F.log(k) - math.log(len(ENCODINGS))
        strays = serial * serial + runs * runs + F.pow(F.greatest(uneven, F.lit(0.0)), F.lit(2.0))
        random = (F.abs(serial) < STRAY[0]) & (F.abs(runs) < STRAY[1]) & (uneven < STRAY[1])
        return F.when(random, F.greatest(ratio - strays / 2, F.lit(0.0))).otherwise(F.lit(0.0))

    packed = F.array(F.struct(n.alias("n"), symbols.alias("k"), letters.alias("letters"), codes.alias("codes"), value.alias("value")))
    enough = (F.length(value) >= LEAST_TOKEN) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(enough, F.transform(packed, judge)[0]).otherwise(F.lit(0.0))


def _length_class(length: Column) -> Column:
    return F.floor(2 * F.log2(length.cast("double"))).cast("int")


def _scan(docs: DataFrame) -> DataFrame:
    """Add the spans of known formats, and candidate tokens outside them with their evidence."""
    text = docs.withColumn("scanned", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rank = F.array(*(F.lit(kind) for kind in [*FORMATS, "random"]))
    spans = F.concat(*(_spans(kind, "scanned", *rule) for kind, rule in FORMATS.items()), _spans("random", "scanned", TOKEN))
    ranked = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s.alias("span")))
    ordered = F.transform(F.array_sort(ranked), lambda s: s["span"])

    def after_known(end: Column, span: Column) -> tuple[Column, Column]:
        known = span["kind"] != "random"
        return F.when(known, F.greatest(end, span["end"])).otherwise(end), F.when(known | (span["start"] >= end), span)

    def before_known(start: Column, span: Column) -> tuple[Column, Column]:
        known = span["kind"] != "random"
        return F.when(known, F.least(start, span["start"])).otherwise(start), F.when(known | (span["end"] <= start), span)

    def apart(spans: Column) -> Column:
        """Leave out tokens that overlap a known secret, by one pass in each direction."""
        forward = F.transform(F.array(spans), lambda x: F.reverse(_running(x, 0, after_known, SPAN)))
        return F.transform(forward, lambda x: F.reverse(_running(x, 2**31 - 1, before_known, SPAN)))[0]

    scanned = text.withColumn("known", apart(ordered))
    tokens = F.transform(F.filter("known", lambda s: s["kind"] == "random"), lambda t: F.struct(t.alias("span"), _evidence(t).alias("evidence")))
    return scanned.withColumns({"known": F.filter("known", lambda s: s["kind"] != "random"), "tokens": tokens}).drop("scanned")


def _least_evidence(scanned: DataFrame) -> Column:
    """The evidence that each length class asks for, as a map, so that few reported tokens are ordinary text.

    Within a length class of m tokens, the r strongest are reported for the largest r with p <= FALSE_SHARE * r / m at the
    weakest of them.  The corpus is counted by class and step of evidence; only these counts reach the driver.
    """
    levels = F.least(F.floor(F.col("t.evidence") / STEP), F.lit(200)).cast("int")
    counts = (
        scanned.select(F.explode("tokens").alias("t"))
        .groupBy(_length_class(F.length("t.span.value")).alias("length"), levels.alias("level"))
        .count()
        .orderBy("length", F.desc("level"))
        .collect()  # at most 201 levels for each half doubling of the length
    )
    least: dict[int, float] = {}
    for length in {c["length"] for c in counts}:
        own = [c for c in counts if c["length"] == length]
        total, reported = sum(c["count"] for c in own), 0
        for c in own:
            reported += c["count"]
            if c["level"] > 0 and c["level"] * STEP >= math.log(total / (FALSE_SHARE * reported)):
                least[length] = c["level"] * STEP
    pairs = [F.lit(x) for item in least.items() for x in item]
    return F.create_map(*pairs) if pairs else F.expr("CAST(map() AS map<int,double>)")


def _find(sealed: DataFrame, store: bool = False) -> DataFrame:
    """Add ``found``, all secrets, to documents that hold no working column's name."""
    scanned = _scan(sealed)
    if store:
        shared_dir(sealed.sparkSession)
        scanned = scanned.drop("text").checkpoint()
    least = _least_evidence(scanned)
    strong = F.filter(
        "tokens",
        lambda t: F.coalesce(t["evidence"] >= F.try_element_at(least, _length_class(F.length(t["span"]["value"]))), F.lit(False)),
    )
    return scanned.withColumn("found", F.concat("known", F.transform(strong, lambda t: t["span"])))


def find_secrets(docs: DataFrame, store: bool = False) -> DataFrame:
    """Add ``secrets`` to documents: an array of spans (``start``, ``end``, ``kind``, ``value``) in code points.

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access`` (access key ids), ``hex`` (long
    hexadecimal strings) and ``random`` (other strings too random for ordinary text, see ``_evidence``).  The bar for the last
    is set by length over the whole corpus; strings under ``LEAST_TOKEN`` characters are never tested for randomness.  Null
    and empty texts have none; a repeated row has the same secrets each time.  An earlier column ``secrets`` is replaced, all
    others stay.  ``store`` keeps the scan's result, without ``text``, in the shared folder instead of scanning twice.
    """
    columns = [name for name in docs.columns if not (store and name.lower() == "text")]
    return unseal(_find(seal(docs, "text"), store), columns, {"secrets": F.col("found")}, "text")


def _redacted(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span replaced: the pieces between spans are cut from blocks of the text and joined once."""
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def gap(at: Column, span: Column) -> tuple[Column, Column]:
        """Note the text in front of a span; one that begins inside an earlier span only moves its end."""
        fresh = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, fresh)

    rest = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("kind"), F.lit("").alias("value"))
    ordered = F.array(F.array_append(F.array_sort(spans), rest))
    gaps = F.transform(ordered, lambda x: _running(x, 0, gap, "struct<start:int,end:int>"))[0]
    pieces = F.transform(F.array(blocks), lambda b: F.transform(gaps, lambda g: between(b, g["start"], g["end"])))[0]
    return F.array_join(pieces, mark)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret of ``find_secrets`` in ``text`` by ``mark``; other columns and clean texts stay as they are.

    ``n_chars``, where present, follows the new text.  Null and empty texts have no secrets; repeated rows stay repeated.
    """
    found = _find(seal(docs, "text"))
    hit = F.size("found") > 0
    clean = found.withColumn("clean", F.when(hit, _redacted(F.col("text"), F.col("found"), mark)).otherwise(F.col("text")))
    results = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.when(hit, F.length("clean").cast("long")).otherwise(F.col("_others.n_chars"))
    return unseal(clean, docs.columns, results)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, all spans, and a digest of the known ones."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), store=True)
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in FORMATS}
    order = F.array(*(F.lit(kind) for kind in [*FORMATS, "random"]))
    in_order = F.transform(
        F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s.alias("span")))),
        lambda s: s["span"],
    )
    return found.select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"),
        span_list(in_order).alias("spans"),
    )
