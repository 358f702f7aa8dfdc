"""Language-model scores: a Katz backoff model over words, learned from and applied to the corpus on Spark.

Every word and every word pair of the training texts is counted.  Each text sends its word pairs, once, to the parts that
a hash deals them to.  A part counts the pairs of the training texts, and then answers all texts with sums.  Tables of
word counts and backoff weights are dealt into the same parts.  The most frequent words are also handed to every task,
which saves asking for them; this changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import column_slices, mix, span_hashes, words
from ledgerflow.sources.workspace import shared_dir

#: How many of the most frequent words every task holds; at most ``ELSEWHERE``.
COMMON = 262_143

#: There are this many parts, or more so that each part serves at most ``PART_BYTES`` of text.
PARTS = 32
PART_BYTES = 64 << 20

#: Counts up to this are discounted by Good-Turing; larger ones are reliable as they are.
RELIABLE = 5

#: Word fingerprints have their top bit set; smaller codes are places in the list of common words.
WORD_BIT = np.uint64(1 << 63)

#: Stands for the end of a text, which also serves as the word before the next text's first.
TEXT_END = np.uint64(0xE5D0FE57) | WORD_BIT

#: Counts are merged when this many wait.
WAITING = 1_500_000

# Rows that travel between tasks.  Tables sort before the questions that they answer.
_WORDS, _CONTEXTS, _ASK_PAIRS, _ASK_BEFORE, _SUMS, _FEW = range(6)
_ROW = pa.schema(
    [("part", pa.int32()), ("kind", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in "abcd")]
)
_ROW_SQL = "part int, kind int, block long, ids array<long>, a binary, b binary, c binary, d binary"

_ZSTD = pa.Codec("zstd", compression_level=1)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane, so that small ones take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(_ZSTD.decompress(packed[8:], n * width), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ROW)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)


#: In packed codes, marks a word that is not common and stands in a list of its own.
ELSEWHERE = (1 << 24) - 1


def pack_codes(codes: np.ndarray) -> bytes:
    """Compress word codes: places of common words, and the fingerprints of the others."""
    common = codes < WORD_BIT
    places = pack(np.where(common, codes, ELSEWHERE).astype(np.uint32))
    return len(places).to_bytes(8, "little") + places + pack(codes[~common])


def unpack_codes(packed: bytes) -> np.ndarray:
    """The codes that ``pack_codes`` was given."""
    cut = 8 + int.from_bytes(packed[:8], "little")
    codes = unpack(packed[8:cut], np.uint32).astype(np.uint64)
    codes[codes == ELSEWHERE] = unpack(packed[cut:], np.uint64)
    return codes


class Tally:
    """Counts by key, with fields that depend on the key; memory follows the number of distinct keys."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray, *fields: np.ndarray) -> None:
        self.held.append((keys, counts, *fields))
        self.waiting += len(keys)
        if self.waiting > max(WAITING, self.size):
            self.totals()

    def totals(self) -> tuple[np.ndarray, ...]:
        """Distinct sorted keys, their summed counts, and their fields."""
        keys, counts, *fields = (np.concatenate(x) for x in zip(*self.held, strict=True))
        order = np.argsort(keys, kind="stable")
        firsts = _firsts(keys[order])
        counts = np.add.reduceat(counts[order], firsts) if len(keys) else counts
        self.held = [(keys[order[firsts]], counts, *(x[order[firsts]] for x in fields))]
        self.size, self.waiting = len(firsts), 0
        return self.held[0]


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the places of its members, in order."""
    order = np.argsort(groups, kind="stable")
    cuts = [*_firsts(groups[order]).tolist(), len(order)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        yield int(groups[order[low]]), order[low:high]


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys + np.uint64(77)) % np.uint64(parts)).astype(np.int32)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(0x9E3779B97F4A7C15)) + after)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float = 0) -> np.ndarray:
    names, values = table
    if not len(names):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    return np.where(names[at] == keys, values[at], missing)


def _by_part(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "kind")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words with A-Z folded, an end after each text, and the row of each token."""
    starts, ends, bounds = words(data, offsets)
    rows = np.arange(len(offsets) - 1)
    codes = np.insert(span_hashes(data, starts, ends, lower=True) | WORD_BIT, bounds[1:], TEXT_END)
    return codes, np.repeat(rows, np.diff(bounds) + 1)


def good_turing(few: np.ndarray) -> np.ndarray:
    """Katz's discount factors for counts 0 to RELIABLE + 1, from the number of keys with each count from 1 on.

    Where a corpus is too small for the estimate, the count is lowered by one half instead.
    """
    factors = np.ones(RELIABLE + 2)
    last = (RELIABLE + 1) * few[RELIABLE] / few[0] if few[0] else 1.0
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * few[r] / (r * few[r - 1]) if few[r - 1] else 0.0
        factor = (turing - last) / (1 - last) if last < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Words(NamedTuple):
    """What every task knows about single words; the arrays hold the common ones."""

    parts: int
    total: int  # training tokens
    types: int  # distinct training tokens
    prints: np.ndarray  # sorted fingerprints
    places: np.ndarray  # their places, by frequency
    counts: np.ndarray  # by place
    factors: np.ndarray  # Good-Turing
    unseen: float  # probability of all words that training never saw

    def codes(self, prints: np.ndarray) -> np.ndarray:
        """Places of common words; other fingerprints stay."""
        if not len(self.prints):
            return prints
        at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        return np.where(self.prints[at] == prints, self.places[at], prints)

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability without context of words with these counts."""
        left = counts * self.factors[np.minimum(counts, RELIABLE + 1).astype(np.int64)]
        return np.where(counts > 0, left / (self.total + 0.5), self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.types + 1)))


def _tally_words(parts: int):
    """Count the words of all texts, pre-summed within each task."""

    def packed(tally: Tally) -> Iterator[pa.RecordBatch]:
        keys, counts = tally.totals()
        for part, own in _by_group(_part_of(keys, parts)):
            yield _rows([{"part": part, "kind": _WORDS, "a": pack(counts[own]), "b": pack(keys[own])}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, _, data, offsets in column_slices(batch.column("text")):
                tally.add(*np.unique(tokens(data, offsets)[0], return_counts=True))
                if tally.size > WAITING:
                    yield from packed(tally)
                    tally = Tally()
        if tally.held:
            yield from packed(tally)

    return run


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the word counts of each part."""
    part, tally = None, Tally()

    def done() -> pa.RecordBatch:
        keys, counts = tally.totals()
        return _rows([{"part": part, "kind": _WORDS, "a": pack(counts), "b": pack(keys)}])

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and tally.held:
                yield done()
                tally = Tally()
            part = row["part"]
            tally.add(unpack(row["b"], np.uint64), unpack(row["a"], np.int64))
    if tally.held:
        yield done()


def _few(counts: np.ndarray) -> list[int]:
    return np.bincount(counts[counts <= RELIABLE + 1], minlength=RELIABLE + 2).tolist()[1:]


def _count_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw in batch.column("a").to_pylist():
            n = unpack(raw, np.int64)
            yield pa.RecordBatch.from_pydict({"total": [int(n.sum())], "types": [len(n)], "few": [_few(n)]})


def _summed_few(column: str) -> list[Column]:
    return [F.coalesce(F.sum(F.col(column)[r]), F.lit(0)) for r in range(RELIABLE + 1)]


def learn_words(texts: DataFrame, parts: int, common: int) -> tuple[Words, DataFrame]:
    """Count the words of the whole ``text`` column: the table of all counts, and what every task holds."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = unpack(row["b"], np.int64), unpack(row["a"], np.int64)
                first = np.lexsort((keys, -counts))[:common]
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(counts[first])], ["word", "n"])

    table = _by_part(texts.mapInArrow(_tally_words(parts), _ROW_SQL), parts).mapInArrow(_merge_words, _ROW_SQL).checkpoint()
    counted = table.select("a").mapInArrow(_count_of_counts, "total long, types long, few array<long>")
    total, types, *few = counted.agg(F.sum("total"), F.sum("types"), *_summed_few("few")).first()
    factors = good_turing(np.array(few, np.float64))
    lost = sum((1 - factors[r]) * r * few[r - 1] for r in range(1, RELIABLE + 1))
    found = table.select("a", "b").mapInArrow(best, "word long, n long").orderBy(F.desc("n"), "word").limit(common).toArrow()
    prints, counts = found["word"].to_numpy().astype(np.int64).view(np.uint64), found["n"].to_numpy().astype(np.int64)
    order = np.argsort(prints)
    total = total or 0
    return Words(parts, total, types or 0, prints[order], order.astype(np.uint64), counts, factors, (lost + 0.5) / (total + 0.5)), table


def _asker(shared):
    """For each slice of texts: sums over its common words, and its word pairs, packed for every part.

    Pairs go where the second word's count is kept; those with a common one, of which there are many, go anywhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Words = shared.value
        block = TaskContext.get().partitionId() << 24
        end_code = known.codes(np.array([TEXT_END]))
        base, scale = known.base(known.counts), -np.log10(known.counts + 0.5)
        for batch in batches:
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(np.uint8)
            for first, end, data, offsets in column_slices(batch.column("text")):
                block += 1
                n = end - first
                prints, rows = tokens(data, offsets)
                codes = known.codes(prints)
                common = codes < WORD_BIT
                place, of = codes[common].astype(np.int64), rows[common]
                sums = [np.bincount(rows, minlength=n), np.bincount(of, minlength=n), np.bincount(of, base[place], n), np.bincount(of, scale[place], n)]
                out = [_sums(block, 0, sums) | {"part": block % known.parts, "ids": batch.column("doc_id")[first:end].to_pylist()}]
                before = np.concatenate((end_code, codes[:-1]))
                dealt_by = np.where(common, _pair_keys(before, codes), codes)
                for part, own in _by_group(_part_of(dealt_by, known.parts)):
                    sizes = np.bincount(rows[own], minlength=n).astype(np.uint32)
                    fields = {"a": pack(sizes), "b": pack_codes(before[own]), "c": pack_codes(codes[own]), "d": pack(trains[first:end])}
                    out.append({"part": part, "kind": _ASK_PAIRS, "block": block} | fields)
                yield _rows(out)

    return run


# Sums for each text: tokens, known tokens, base score, score, and how many of its pairs have each count from 1 to RELIABLE.
_KNOWN, _SCORE, _N_SUMS = 1, 3, 4 + RELIABLE


def _sums(block: int, first: int, sums: list[np.ndarray]) -> dict:
    """A row that adds to the sums from number ``first`` on."""
    return {"part": 0, "kind": _SUMS, "block": block, "a": pack(np.concatenate(sums).astype(np.float64)), "b": bytes([first, len(sums)])}


def _pair_counter(shared):
    """Count the pairs of a part, sum up what follows each word, and answer the texts.

    What depends on the discounts of pair counts, which need the counts of all parts, is left open: texts learn how many of
    their pairs have each small count, and ask about the first words of pairs that training never saw.
    """

    def contexts(known: Words, counts: np.ndarray, before: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(before, kind="stable")
        before, counts, times = before[order], counts[order], times[order]
        firsts = _firsts(before)
        small = [np.add.reduceat((n == r).astype(np.int64), firsts) for n in (counts, times) for r in range(1, RELIABLE + 1)]
        facts = np.array([*small, np.add.reduceat(np.where(times > RELIABLE, times, 0), firsts)])
        before = before[firsts]
        for part, own in _by_group(_part_of(before, known.parts)):
            yield _rows([{"part": part, "kind": _CONTEXTS, "a": pack(facts[:, own].ravel()), "b": pack_codes(before[own])}])

    def done(known: Words, table: tuple, tally: Tally, asked: list[dict]) -> Iterator[pa.RecordBatch]:
        def times_of(codes: np.ndarray) -> np.ndarray:
            common, times = codes < WORD_BIT, np.zeros(len(codes), np.int64)
            times[common] = known.counts[codes[common].astype(np.int64)]
            times[~common] = _look_up(table, codes[~common])
            return times

        pairs = np.zeros(0, np.uint64), None
        if tally.held:
            keys, counts, before, after = tally.totals()
            if len(keys):
                pairs = keys, counts
                yield _rows([{"part": 0, "kind": _FEW, "ids": _few(counts)}])
                yield from contexts(known, counts, before, times_of(after))
        further = []
        for row in asked:
            sizes = unpack(row["a"], np.uint32)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            before, after = unpack_codes(row["b"]), unpack_codes(row["c"])
            n, times, rare = _look_up(pairs, _pair_keys(before, after)).astype(np.int64), times_of(after), after >= WORD_BIT
            score = np.log10(np.where(n > 0, n, known.single(times))) - np.where(rare, np.log10(times + 0.5), 0)
            few = np.bincount(rows * (RELIABLE + 1) + np.where(n <= RELIABLE, n, 0), minlength=len(sizes) * (RELIABLE + 1))
            sums = [rare & (times > 0), np.where(rare, known.base(times), 0), score]
            yield _rows([_sums(row["block"], _KNOWN, [*(np.bincount(rows, x, len(sizes)) for x in sums), *few.reshape(len(sizes), -1).T[1:]])])
            further.append((before[n == 0], (row["block"] << 20) + rows[n == 0]))
        if further:
            codes, slots = (np.concatenate(x) for x in zip(*further, strict=True))
            for part, own in _by_group(_part_of(codes, known.parts)):
                yield _rows([{"part": part, "kind": _ASK_BEFORE, "a": pack(slots[own]), "b": pack_codes(codes[own])}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64), None
        part, table, tally, asked = None, nothing, Tally(), []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    yield from done(shared.value, table, tally, asked)
                    part, table, tally, asked = row["part"], nothing, Tally(), []
                if row["kind"] == _WORDS:
                    table = unpack(row["b"], np.uint64), unpack(row["a"], np.int64)
                elif row["kind"] == _SUMS:
                    yield _rows([row])
                else:
                    asked.append(row)
                    trains = np.repeat(unpack(row["d"], np.uint8), unpack(row["a"], np.uint32)) > 0
                    before, after = unpack_codes(row["b"])[trains], unpack_codes(row["c"])[trains]
                    tally.add(_pair_keys(before, after), np.ones(len(before), np.int64), before, after)
        yield from done(shared.value, table, tally, asked)

    return run


def _merge_contexts(known: tuple[int, np.ndarray, float], factors: np.ndarray):
    """Join up what follows each word, weigh all words that don't, and answer what texts ask about these weights."""
    total, word_factors, unseen = known
    r = np.arange(1, RELIABLE + 1)

    def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
        before, facts = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held], axis=1)
        order = np.argsort(before, kind="stable")
        firsts = _firsts(before[order])
        facts = np.add.reduceat(facts[:, order], firsts, axis=1)
        freed = (r * (1 - factors[r])) @ facts[:RELIABLE]
        covered = ((r * word_factors[r]) @ facts[RELIABLE:-1] + facts[-1]) / (total + 0.5)
        return before[order[firsts]], np.log10((freed + 0.5) / np.maximum(1 - covered, unseen))

    def answer(weights: tuple[np.ndarray, np.ndarray], row: dict) -> Iterator[dict]:
        slots = unpack(row["a"], np.int64)
        score = _look_up(weights, unpack_codes(row["b"]), np.log10(0.5))
        for block, own in _by_group(slots >> 20):
            yield _sums(block, _SCORE, [np.bincount(slots[own] & 0xFFFFF, score[own])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, weights = None, [], (np.zeros(0, np.uint64), None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, held, weights = row["part"], [], (np.zeros(0, np.uint64), None)
                if row["kind"] == _CONTEXTS:
                    held.append((unpack_codes(row["b"]), unpack(row["a"], np.int64).reshape(2 * RELIABLE + 1, -1)))
                    continue
                if held:
                    held, weights = [], merged(held)
                yield _rows(list(answer(weights, row)))

    return run


def _collect(factors: np.ndarray):
    """Add up the answers of every slice, whose own row comes first, into one row for each text."""
    discounts = np.log10(factors[1 : RELIABLE + 1])

    def done(ids: list, sums: np.ndarray) -> pa.RecordBatch:
        count, known, base, score, *few = sums
        columns = np.rint(count).astype(np.int64), np.rint(known).astype(np.int64), base, score + discounts @ np.array(few)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sums = None, [], np.zeros(0)
        for batch in batches:
            for row in batch.to_pylist():
                first, n = row["b"]
                found = unpack(row["a"], np.float64).reshape(n, -1)
                if row["block"] != block:
                    if block is not None:
                        yield done(ids, sums)
                    block, ids, sums = row["block"], row["ids"], np.zeros((_N_SUMS, found.shape[1]))
                sums[first : first + n, : found.shape[1]] += found
        if block is not None:
            yield done(ids, sums)

    return run


def score_texts(docs: DataFrame, common: int = COMMON) -> tuple[DataFrame, int]:
    """Learn from the rows of ``docs`` where ``trains`` is true, and score all of them by their whole ``text``.

    Returns the scores and the number of training tokens.  Scores are ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``
    and ``score`` (log10 probabilities): ``base_score`` takes words one by one with 0.1 added to every count; ``score`` is the
    backoff model's.  The end of a text is a token.

    After word v, which comes n times, a word seen there has the probability d / (n + 0.5), where d is the pair's
    discounted count.  The rest of the probability, (freed + 0.5) / (n + 0.5), goes to the words not seen there in
    proportion to their context-free probability.  It is divided by the sum of exactly those, so that the probabilities
    of all words add up to 1 after any word.  ``common`` changes how much is sent, not the results.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(PARTS, -(-size // PART_BYTES))
    known, table = learn_words(docs.where("trains").select("text"), parts, common)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    asked = docs.select("doc_id", "text", "trains").mapInArrow(_asker(shared), _ROW_SQL)
    counted = _by_part(table.union(asked), parts).mapInArrow(_pair_counter(shared), _ROW_SQL).checkpoint()
    kind = F.col("kind")
    factors = good_turing(np.array(counted.where(kind == _FEW).agg(*_summed_few("ids")).first(), np.float64))
    weigh = _merge_contexts((known.total, known.factors, known.unseen), factors)
    further = _by_part(counted.where(kind.isin(_CONTEXTS, _ASK_BEFORE)), parts).mapInArrow(weigh, _ROW_SQL)
    sums = counted.where(kind == _SUMS).union(further).select("block", "ids", "a", "b")
    scores = sums.repartition("block").sortWithinPartitions("block", F.col("ids").isNull()).mapInArrow(
        _collect(factors), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scores, known.total


def held_out(doc_id: Column) -> Column:
    """One document in ten is kept from training, by a checksum of its id; so is any without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(True))


def score_corpus(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Train on nine tenths of the documents and score all of them; null texts count as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), (~held_out(F.col("doc_id"))).alias("trains"))
    scores, train_tokens = score_texts(rows, common)
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document of the corpus."""
    return score_corpus(spark.read.parquet(f"{source_dir}/documents.parquet"))
