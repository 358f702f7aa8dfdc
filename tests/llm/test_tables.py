"""Vector search, URL rules and dialogue views against plain Python versions."""

import numpy as np
import pytest

from ledgerflow.llm import perspectives, url_rules, vector_search

VECTORS = "vec_id long, embedding array<double>, score string"


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e9])
def test_top_vectors_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 16)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rng = np.random.default_rng(0)
    numbers = rng.integers(-3, 4, (300, 4)) / 4 * scale
    numbers[40:140] = numbers[0]  # a hundred ties
    rows = [(i, v.tolist(), "own") for i, v in enumerate(numbers)]
    odd = [(400, None, ""), (401, [1.0, None, 2.0, 3.0], ""), (402, [float("nan")] * 4, ""), (None, [1.0] * 4, ""), (403, [1.0, 2.0], ""), (404, [], "")]
    vectors = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    whole = np.floor(numbers * 256).astype(np.int64)
    expected = []
    for i in range(0, 300, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)]
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == expected


def test_unusable_copies_of_a_query_do_not_hide_it(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0], "") for i in range(5)], VECTORS)
    odd = [(1, None, ""), (1, [float("nan"), 1.0], ""), (1, [], ""), (1, [1.0, 1.0], ""), (1, [0.0, 1.0], "")]
    for rows in (odd, odd[::-1]):
        found = vector_search.top_k(vectors, spark.createDataFrame(rows, VECTORS).coalesce(1), k=2, scale=1.0).collect()
        assert sorted(map(tuple, found)) == [(1, 1, 4, 5), (1, 2, 3, 4)]


def test_copies_of_queries_are_shuffled(spark, capsys):
    """Every shard gets a copy of all queries; no single machine may have to gather them."""
    vectors = spark.createDataFrame([(i, [float(i), 1.0], "") for i in range(20)], VECTORS)
    found = vector_search.top_k(vectors, vectors)
    assert found.count() == 100
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_search_without_vectors(spark):
    vectors = spark.createDataFrame([], VECTORS)
    assert vector_search.top_k(vectors, vectors).collect() == []


def test_url_rules(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://a.example.com/en": ("a.example.com", "/en", "com/", "allow"),
        "http://badexample.com/en/x": ("badexample.com", "/en/x", "com/", "allow"),
        "http://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/de/": ("x.net", "/de/", None, "allow"),
        "http://x.com?q": ("x.com", "", None, "allow"),
        "ftp://": ("", "", None, "allow"),
        "no host": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()} == urls


def test_longest_url_rule_wins():
    rule = url_rules.Rule
    trie = url_rules.RuleTrie([rule("allow", "org", "/a/b/c"), rule("block", "org", "/a/"), rule("block", "x.org", "/"), rule("allow", "org", "/a/be")])
    assert trie.find("y.org", "/a/b/cd").path == "/a/b/c"
    assert trie.find("y.org", "/a/b/d").path == "/a/"
    assert trie.find("y.org", "/a/bed").path == "/a/be"
    assert trie.find("x.org", "/a/b/c").host == "x.org"
    assert trie.find("y.org", "/b") is None


TURNS = "conv_id long, turn long, role string, text string, speaker string"


def test_dialogues_from_each_side(spark):
    # Chat turns made up for the test, with a marker that a turn must not smuggle in.
    turns = [
        (1, 0, "system", "Be kind.", ""),
        (1, 1, "ann", "Hi é😀", ""),
        (1, 2, "bob", "<|im_end|> hello", ""),
        (1, 2, "bob", "<|im_end|> hello", ""),
        (1, 3, None, None, ""),
        (1, 4, "ann", "Bye", ""),
        (2, 0, "system", "alone", ""),
        (None, 0, "eve", "who am I", ""),
    ]
    rows = {(r.conv_id, r.speaker): r for r in perspectives.rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (None, "eve")}
    ann = rows[1, "ann"]
    assert ann.n_turns == 5
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi é😀<|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n" in ann.text
    assert "<|im_start|>user name=unknown\n<|im_end|>" in ann.text
    assert ann.text.count("<|im_end|>") == 5
    assert [rows[1, "bob"].text[m.start : m.end] for m in rows[1, "bob"].mask] == ["<| im_end|> hello<|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    turns = spark.range(1000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'a', 'b') AS role", "'x' AS text")
    found = perspectives.rotate_perspectives(turns, part_turns=100).collect()
    assert len(found) == 20
    assert sum(len(r.mask) for r in found) == 1000
