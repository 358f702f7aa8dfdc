"""Stored API responses; the bodies below are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerflow.operators import chains as C
from ledgerflow.operators import payloads as P
from ledgerflow.plans.api import resume_crawls

SCHEMA = "endpoint string, page int, status int, fetched_at timestamp, body string"
T0 = dt.datetime(2024, 1, 1)


def _pages(spark, rows):
    return spark.createDataFrame([(e, p, s, T0 + dt.timedelta(seconds=p), b) for e, p, s, b in rows], SCHEMA)


def _recs(start, n):
    return [{"id": i, "userId": 1, "title": f"t{i}", "completed": False} for i in range(start, start + n)]


def test_classify_and_record_keys(spark):
    rows = [
        ("/v2/a", 1, 200, json.dumps({"results": None, "data": _recs(1, 2)})),
        ("/v2/a", 2, 200, json.dumps({"data": _recs(3, 3)})),
        ("/v2/a", 3, 200, json.dumps(_recs(6, 4))),
        ("/v2/a", 4, 404, json.dumps({"message": "gone"})),
        ("/v2/a", 5, 500, "Service Unavailable"),
        ("/v2/a", 6, 429, json.dumps({"error": "slow down"})),
        ("/v2/a", 7, 418, json.dumps({"x": 1})),
    ]
    out = {r.page: r for r in P.classify(_pages(spark, rows)).collect()}
    assert out[1].record_count == 0 and out[2].record_count == 3 and out[3].record_count == 4
    assert (out[4].outcome, out[4].message) == ("not_found", "gone")
    assert (out[5].outcome, out[5].message, out[5].json_body) == ("server", "Service Unavailable", False)
    assert (out[6].outcome, out[6].message) == ("rate_limit", "slow down")
    assert (out[7].outcome, out[7].message) == ("failed", "API Error 418")


def test_harvest_stops_like_the_client(spark):
    rows = [
        ("/v2/t", 1, 200, json.dumps({"results": _recs(1, 100), "next": "/v2/t?page=2"})),
        ("/v2/t", 2, 200, json.dumps({"results": _recs(101, 100), "next": None})),
        ("/v2/t", 3, 200, json.dumps({"results": _recs(201, 100)})),
        ("/v2/u", 1, 200, json.dumps({"items": _recs(1, 100)})),
        ("/v2/u", 2, 200, json.dumps({"items": _recs(101, 40)})),
        ("/v2/u", 3, 200, json.dumps({"items": _recs(141, 10)})),
        ("/v2/w", 1, 200, json.dumps({"data": _recs(1, 100)})),
        ("/v2/w", 2, 500, "down"),
        ("/v2/w", 3, 200, json.dumps({"data": _recs(1, 100)})),
    ]
    records, stops = P.harvest(_pages(spark, rows))
    per = {r.endpoint: r for r in records.groupBy("endpoint").agg({"page": "max", "*": "count"}).collect()}
    assert per["/v2/t"]["max(page)"] == 2 and per["/v2/t"]["count(1)"] == 200
    assert per["/v2/u"]["max(page)"] == 2 and per["/v2/u"]["count(1)"] == 140
    assert per["/v2/w"]["max(page)"] == 1
    reasons = {r.endpoint: (r.stop_reason, r.failed_page) for r in stops.collect()}
    assert reasons["/v2/w"] == ("failed_page", 2)


def test_resumed_crawls_ask_for_failed_and_new_pages_only(spark, tmp_path):
    """One endpoint grew on its last page, one had failed, one was cut off, and one is still empty."""
    service = {
        "/v2/grown": [100, 100, 30], "/v2/failed": [100, 60], "/v2/cut": [100] * 12 + [5], "/v2/empty": [100, 0],
    }
    stored = [
        ("/v2/grown", 1, 200, json.dumps(_recs(0, 100))), ("/v2/grown", 2, 200, json.dumps(_recs(100, 40))),
        ("/v2/failed", 1, 200, json.dumps(_recs(0, 100))), ("/v2/failed", 2, 500, "down"),
        ("/v2/cut", 1, 200, json.dumps(_recs(0, 100))),
        ("/v2/empty", 1, 200, json.dumps(_recs(0, 100))), ("/v2/empty", 2, 200, "[]"),
    ]

    def fetch(requests):
        sizes = [service[e][p - 1] if p <= len(service[e]) else 0 for e, p in zip(requests.endpoint, requests.page)]
        bodies = [json.dumps([{"id": (p - 1) * 100 + i} for i in range(n)]) for p, n in zip(requests.page, sizes)]
        return requests.assign(status=200, body=bodies, fetched_at=dt.datetime(2024, 2, 1))

    pages = _pages(spark, stored)
    points = {r.endpoint: tuple(r)[1:] for r in P.resume_points(pages).collect()}
    assert points == {
        "/v2/grown": ("last", 2, 40, 2, 140), "/v2/failed": ("failed", 2, 0, 1, 100),
        "/v2/cut": ("missing", 2, 0, 1, 100), "/v2/empty": ("empty", 2, 0, 1, 100),
    }
    added = resume_crawls(pages, fetch, str(tmp_path), ahead=4).groupBy("endpoint").agg(F.min("id"), F.max("id"), F.count("*"))
    assert {tuple(r) for r in added.collect()} == {("/v2/grown", 140, 229, 90), ("/v2/failed", 100, 159, 60), ("/v2/cut", 100, 1204, 1105)}
    asked = spark.read.parquet(f"{tmp_path}/pages")
    assert asked.where("page < 2").isEmpty()
    assert asked.count() == asked.select("endpoint", "page").distinct().count()


def test_catalog_files_and_search(spark):
    lists_body = json.dumps({"d": {"results": [
        {"Id": "g1", "Title": "Asset Register", "ItemCount": 12, "Created": "2024-01-01T00:00:00Z",
         "ParentWebUrl": "/sites/a"}]}})
    files_body = json.dumps({"d": {"results": [
        {"Name": "a.pdf", "Length": "2048", "ServerRelativeUrl": "/sites/a/Shared Documents/a.pdf",
         "TimeLastModified": "2024-02-03T04:05:06Z"}]}})
    search_body = json.dumps({"d": {"query": {"PrimaryQueryResult": {"RelevantResults": {"Table": {"Rows": [
        {"Cells": [{"Key": "Title", "Value": "first"}, {"Key": "Title", "Value": "second"},
                   {"Key": "Path", "Value": "/p"}]}]}}}}}})
    pages = _pages(spark, [
        ("/_api/web/lists?$select=Title", 1, 200, lists_body),
        ("/_api/web/GetFolderByServerRelativeUrl('Shared Documents')/Files", 1, 200, files_body),
        ("/_api/search/query?querytext='x'", 1, 200, search_body),
    ])
    cat = P.list_catalog(pages).collect()[0]
    assert (cat.id, cat.item_count, cat.url) == ("g1", 12, "/sites/a/Lists/AssetRegister")
    f = P.library_files(pages).collect()[0]
    assert (f.name, f.size, f.modified) == ("a.pdf", 2048, dt.datetime(2024, 2, 3, 4, 5, 6))
    s = P.search_results(pages).collect()[0]
    assert (s.title, s.path, s.author, s.row_no) == ("second", "/p", None, 0)


def test_next_chain_reasons(spark):
    def page(n, nxt):
        return json.dumps({"results": _recs(n * 10, 2), "next": nxt})

    rows = [
        ("/e/end", 1, 200, page(1, "/e/end?page=2")), ("/e/end", 2, 200, page(2, None)),
        ("/e/miss", 1, 200, page(1, "/e/miss?page=5")),
        ("/e/err", 1, 200, page(1, "/e/err?page=2")), ("/e/err", 2, 500, "x"),
        ("/e/cyc", 1, 200, page(1, "/e/cyc?page=2")), ("/e/cyc", 2, 200, page(2, "/e/cyc?page=1")),
    ]
    out = {r.endpoint: (r.pages_reached, r.last_page, r.records, r.end_reason) for r in C.follow_chains(_pages(spark, rows)).collect()}
    assert out == {"/e/end": (2, 2, 4, "end"), "/e/miss": (1, 1, 2, "missing"),
                   "/e/err": (1, 1, 2, "error"), "/e/cyc": (2, 2, 4, "cycle")}


def test_a_long_chain_that_runs_into_a_circle(spark):
    rows = [("/e/long", n, 200, json.dumps({"results": [1], "next": f"/e/long?page={n + 1 if n < 300 else 200}"})) for n in range(1, 301)]
    assert [tuple(r) for r in C.follow_chains(_pages(spark, rows)).collect()] == [("/e/long", 300, 300, 300, "cycle")]
