"""Test passages, shared openings of dialogues and hard negatives against plain Python searches, on made-up rows."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import contamination, hard_negatives, prefix_trie

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, passages string, places string, doc_key string"
TURNS = "conv_id long, turn long, role string, text string, said string, shard string"
VECTORS = "vec_id long, embedding array<float>, label int, id string, shard string"


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items():
    """Made-up test items: long and short ones, one of a single word, one without words, and two with the same text."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "of", "Ñandú", "R2", "rare", "stone", "x"], k=rng.choice((4, 9, 10, 14, 30)))) for _ in range(25)]
    return [*enumerate(texts), (30, texts[0]), (31, "Zweig"), (32, "--- !"), (33, None), (None, texts[3]), (34, "the the the the the the the the the the the")]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(4)
    found = []
    for k in range(80):
        own = rng.choices(["the", "of", "stone", "x", "other", "é", "ÑANDÚ"], k=rng.randrange(60))
        if k % 2:
            passage = items[k % 25][1].translate({v: k for k, v in LOWER.items()}).split()
            own[len(own) // 2 : len(own) // 2] = passage[k % 4 // 3 :]
        found.append(("; " if k % 3 else ", ").join(own))
    return [*found, "", None, "ÑANDÚ", "...", "zweig", " the" * 3000, items[5][1], items[5][1]]


def test_passages_equal_plain_search(spark, items, texts):
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    docs = spark.createDataFrame([(i, t, "own", "own", "own") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = contamination.find_test_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words, hit, found = _words(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= items_here
        assert (row.n_words, row.n_hit) == (len(words), len(hit))
        assert row["items"] == sorted(str(i) for i in found if i is not None)
        assert all(" ".join(words[p.start : p.end]) == p.passage for p in row.passages if p.exact)
    assert sum(r.n_hit > 0 for r in rows) > 20


def test_reordered_passages_are_near(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {item} end"), (2, "so one two four three five six and seven eight nine ten end"), (3, "one two three")], "doc_id long, text string")
    rows = contamination.find_test_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r["items"], r.near_items, r.n_hit) for r in rows} == {1: (["7"], [], 10), 2: ([], ["7"], 0), 3: ([], [], 0)}


def _openings(rows):
    """Every opening by brute force, from a dictionary of all prefixes."""
    said = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own = said.setdefault(conv, [])
            if turn != "none":
                own.append(((turn is not None, turn or 0), role or "", text or ""))
    said = {conv: [turn[1:] for turn in sorted(own)] for conv, own in said.items()}
    nodes, below = {}, {}
    for conv, own in said.items():
        for d in range(len(own) + 1):
            nodes.setdefault(tuple(own[:d]), set()).add(conv)
    for node in nodes:
        if node:
            below.setdefault(node[:-1], []).append(node)
    found, sums = set(), {}
    for node in sorted(nodes, key=len, reverse=True):
        parts = [sums[child] for child in below.get(node, ())]
        saved = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts))
        ends = ",".join(str(conv) for conv in sorted(nodes[node]) if len(said[conv]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(nodes[node]), len(node), parent, len(nodes[node]), len(parts), *sums[node], digest))
    return found


@pytest.mark.parametrize(("shard_turns", "piece_ids"), [(prefix_trie.SHARD_TURNS, prefix_trie.PIECE_IDS), (30, 7)])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard_turns, piece_ids):
    """Made-up dialogues: shared openings, many equal ones, a long one, null and repeated turns, and ids without turns."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", piece_ids)
    rng = random.Random(8)
    rows = [(conv, turn, rng.choice(("user", "bot")), rng.choice(("hi", "yes", "né"))) for conv in range(60) for turn in range(rng.randrange(1, 6))]
    rows += [(conv, turn, "user", text) for conv in range(100, 140) for turn, text in enumerate(("hi", "bye", "again"))]
    rows += [(200, turn, "user", f"{turn % 7}") for turn in range(400)] + [(201, turn, "user", f"{turn % 7}") for turn in range(300)]
    rows += [(300, None, None, None), (300, 1, "user", None), (301, 1, "user", "hi"), (301, 1, "user", "hi"), (None, 1, "user", "hi")]
    turns = spark.createDataFrame([(*row, "own", "own") for row in rows], TURNS).repartition(3)
    conversations = spark.createDataFrame([(1,), (400,), (401,), (None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, conversations).collect()]
    expected = _openings([*rows, (400, "none", None, None), (401, "none", None, None)])
    assert len(found) == len(expected)
    assert set(found) == expected


def test_turn_ids_stay_apart(spark, monkeypatch):
    """Turns whose hashes clash are hashed anew."""
    whole = prefix_trie.F.xxhash64
    monkeypatch.setattr(prefix_trie.F, "xxhash64", lambda seed, *rest: prefix_trie.F.pmod(whole(seed, *rest), prefix_trie.F.lit(40)) if len(rest) == 2 else whole(seed, *rest))
    turns = spark.createDataFrame([(i, 0, "user", f"t{i}") for i in range(6)], "conv_id long, turn long, role string, text string")
    assert prefix_trie.encode_turns(turns).select("turn_id").distinct().count() == 6


def _mined(rows, anchors):
    sound = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, np.array([math.floor(256 * x) for x in v], dtype=object), label) for i, v, label in sound]
    found = set()
    for i, v, label in whole:
        if i in anchors:
            ranked = sorted((-(v * w).sum(), j, other) for j, w, other in whole if j != i and len(w) == len(v))
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
                found |= {(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize(("tree_rows", "leaf_rows"), [(hard_negatives.TREE_ROWS, hard_negatives.LEAF_ROWS), (90, 4)])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, tree_rows, leaf_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] * rng.uniform(0.5, 2) + 0.2 * rng.normal(size=6)).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(30)]
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 6, 1), (503, rows[0][1], None), (504, [0.0] * 6, 0), (505, [], 1), (506, [1.0], 2), (507, [2.0], 2), (508, [1.5], 1), (None, rows[0][1], 1)]
    vectors = spark.createDataFrame([(*row, "own", "own") for row in rows], VECTORS).repartition(2)
    anchors = {i for i in range(0, 510, 10)} | {506}
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where(vectors.vec_id.isin(*anchors))).collect()
    assert {tuple(r) for r in found} == _mined(rows, anchors)
    assert len(found) > 300


def test_copies_of_anchors_are_shuffled(spark, monkeypatch, capsys):
    """Every shard gets a copy of all anchors; no single machine may have to gather them."""
    plans, search = [], hard_negatives._search
    monkeypatch.setattr(hard_negatives, "_search", lambda *given: plans.append(search(*given)) or plans[-1])
    vectors = spark.createDataFrame([(i, [float(i), 1.0], i % 2, "", "") for i in range(40)], VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, vectors).count() > 0
    assert len(plans) == 2
    for plan in plans:
        plan.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_cover_trees_skip_what_lies_outside_the_window():
    rng = np.random.default_rng(2)
    numbers = np.floor(256 * (rng.normal(size=(40, 16))[rng.integers(0, 40, 6000)] + 0.05 * rng.normal(size=(6000, 16)))).astype(np.int64)
    order, nodes = hard_negatives.build_cover_tree(numbers)
    for node in nodes:
        own = hard_negatives.on_sphere(numbers)[order[node["first"] : node["last"]]]
        assert np.sqrt(np.square(own - own[0]).sum(axis=1)).max() <= node["radius"] + 1e-6 or node["children"] == 0
    labels = np.zeros(6000, np.int64)
    tree = hard_negatives.CoverTree(16, order.astype(np.int64).tobytes(), labels.tobytes(), numbers[order].tobytes(), nodes.tobytes())
    for query in numbers[:50]:
        scores = numbers @ query
        low, high = np.sort(scores)[[-900, -800]]
        best = [i for i in np.lexsort((np.arange(6000), -scores)) if low <= scores[i] <= high][:5]
        anchor = hard_negatives.Anchor(-1, 0, query.tolist(), [(int(low), int(high))])
        tree.search([anchor], True, 5)
        assert anchor.best[0][0].tolist() == best
    assert tree.compared < 0.3 * 50 * 6000


def test_searches_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_test_passages(docs, items).collect() == []
    some = spark.createDataFrame([(1, "a b", None, None, None), (None, None, None, None, None)], DOCS)
    assert [(r.n_words, r.n_hit) for r in contamination.find_test_passages(some, items).orderBy("n_words").collect()] == [(0, 0), (2, 0)]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
    vectors = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, vectors).collect() == []
