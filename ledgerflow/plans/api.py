"""Jobs over stored REST and list-service responses (the ``api_pages`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import chains as C
from ledgerflow.operators import payloads as P
from ledgerflow.sources import rest
from ledgerflow.sources import tablestore as T
from ledgerflow.sources.landed import read_table
from ledgerflow.sources.workspace import new_run_dir, shared_dir


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_pages")


def api_response_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.classify(_pages(spark, source_dir))


_RECORDS_JSON = """CASE
  WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'results') THEN json_extract(body, '$.results')
  WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'data') THEN json_extract(body, '$.data')
  WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'items') THEN json_extract(body, '$.items')
  WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(body AS JSON) END"""

API_RESPONSE_STATUS_SQL = f"""
SELECT endpoint, page, fetched_at, status,
  CASE WHEN status IN (200, 201, 202) THEN 'success' WHEN status = 401 THEN 'auth' WHEN status = 403 THEN 'forbidden'
       WHEN status = 404 THEN 'not_found' WHEN status = 429 THEN 'rate_limit' WHEN status BETWEEN 500 AND 599 THEN 'server'
       ELSE 'failed' END AS outcome,
  CASE WHEN status NOT IN (200, 201, 202) THEN coalesce(
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error') END,
       CASE WHEN NOT json_valid(body) THEN body END, 'API Error ' || status) END AS message,
  json_valid(body) AS json_body,
  CASE WHEN status IN (200, 201, 202) THEN CAST(coalesce(CASE WHEN json_type({_RECORDS_JSON}) = 'ARRAY' THEN json_array_length({_RECORDS_JSON}) END, 0) AS INTEGER) END AS record_count
FROM (SELECT DISTINCT * FROM api_pages)
"""


def api_harvest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every REST endpoint up to where the client stops; landed once.

    The records and each endpoint's stop row (last page, reason, failed page)
    are written first and the returned table is read back from that landing.
    """
    records, stops = P.harvest(_pages(spark, source_dir))
    out = new_run_dir(spark, "api_harvest")
    records.write.parquet(f"{out}/records")
    stops.write.parquet(f"{out}/stops")
    return spark.read.parquet(f"{out}/records")


def list_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.list_items(_pages(spark, source_dir))


_LIST_ITEM_PAGES = r"""(SELECT DISTINCT endpoint, page, status, body FROM api_pages
  WHERE status = 200 AND regexp_matches(endpoint, '^/_api/web/lists/getbytitle\(''.*?''\)/items'))"""

LIST_ITEMS_SQL = rf"""
SELECT regexp_extract(endpoint, '^/_api/web/lists/getbytitle\(''(.*?)''\)/items', 1) AS list_name, page,
  CAST(u.pos - 1 AS INTEGER) AS pos, CAST(json_extract(u.r, '$.Id') AS BIGINT) AS item_id,
  json_extract_string(u.r, '$.Title') AS title, json_extract_string(u.r, '$.Status') AS status,
  json_extract_string(u.r, '$.Created') AS created, json_extract_string(u.r, '$.Modified') AS modified,
  CAST(json_extract(u.r, '$.AuthorId') AS BIGINT) AS author_id
FROM {_LIST_ITEM_PAGES} p,
  LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.d.results') AS JSON[])) AS r,
                  generate_subscripts(CAST(json_extract(p.body, '$.d.results') AS JSON[]), 1) AS pos) u
"""


def _service_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses of the list service, which are stored beside the other API responses or among them."""
    return _pages(spark, source_dir).unionByName(read_table(spark, source_dir, "site_pages"))


def list_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lists of every site, with item counts and web addresses; a page stored twice counts once."""
    return P.list_catalog(_service_pages(spark, source_dir))


LIST_CATALOG_SQL = """
SELECT DISTINCT endpoint, r->>'$.Id' AS id, r->>'$.Title' AS title, CAST(r->>'$.ItemCount' AS BIGINT) AS item_count,
  r->>'$.Created' AS created, (r->>'$.ParentWebUrl') || '/Lists/' || replace(r->>'$.Title', ' ', '') AS url
FROM (SELECT endpoint, unnest(CAST(json_extract(body, '$.d.results') AS JSON[])) AS r
  FROM (SELECT endpoint, status, body FROM api_pages UNION ALL SELECT endpoint, status, body FROM site_pages)
  WHERE status = 200 AND starts_with(endpoint, '/_api/web/lists?'))
"""


def library_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The files of every document library; a page stored twice counts once."""
    return P.library_files(_service_pages(spark, source_dir))


LIBRARY_FILES_SQL = """
SELECT DISTINCT endpoint, r->>'$.Name' AS name, CAST(r->>'$.Length' AS BIGINT) AS size, r->>'$.ServerRelativeUrl' AS url,
  CAST(replace(r->>'$.TimeLastModified', 'Z', '') AS TIMESTAMP) AS modified
FROM (SELECT endpoint, unnest(CAST(json_extract(body, '$.d.results') AS JSON[])) AS r
  FROM (SELECT endpoint, status, body FROM api_pages UNION ALL SELECT endpoint, status, body FROM site_pages)
  WHERE status = 200 AND contains(endpoint, '/Files'))
"""


def search_results_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.search_results(_pages(spark, source_dir))


def api_next_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_dir(spark)
    return C.follow_chains(_pages(spark, source_dir).dropDuplicates())


def api_fetch_pages(
    spark: SparkSession, source_dir: str, max_pages: int | None = None, filters: dict[str, str] | None = None
) -> DataFrame:
    """Fetch all pages of every REST endpoint, or the first ``max_pages``, and land the responses once.

    Offline, requests are answered from the stored responses; with a live
    service pass a fetch function to :func:`ledgerflow.sources.rest.fetch_pages`.
    """
    pages = _pages(spark, source_dir)
    endpoints = pages.filter(~F.col("endpoint").startswith("/_api/")).groupBy("endpoint").agg(
        F.max("page").alias("last_page")
    )
    requests = rest.page_requests(endpoints, max_pages, page_size=100, page_size_param="per_page", filters=filters)
    responses = rest.replay_from_archive(requests, pages)
    out = new_run_dir(spark, "api_fetch")
    responses.write.parquet(out)
    return spark.read.parquet(out)


def resume_crawls(pages: DataFrame, fetch: rest.Fetcher, out_dir: str, ahead: int = 8) -> DataFrame:
    """Fetch on from where each endpoint's stored crawl ended, and return the records that were not held yet.

    Each round asks for the next ``ahead`` pages of every endpoint that goes on, in parallel, so up to ``ahead`` - 1 pages
    beyond an end are asked for.  Responses are written under ``out_dir`` before any use, so a page is fetched once even if
    later steps are repeated.
    """
    spark = pages.sparkSession
    columns = ["endpoint", "page", "status", "fetched_at", "body"]
    start = P.resume_points(pages)
    start.write.parquet(f"{out_dir}/start")
    start = spark.read.parquet(f"{out_dir}/start")
    known, todo = pages.select(columns), start
    while True:
        wanted = todo.select("endpoint", F.col("next_page").alias("first_page"), (F.col("next_page") + ahead - 1).alias("last_page"))
        landed = spark.read.parquet(T.write_new_version(rest.fetch_pages(rest.page_requests(wanted), fetch), f"{out_dir}/pages"))
        if landed.isEmpty():
            break
        known = known.unionByName(landed.select(columns))
        # Only an endpoint that answered and still has no end goes on.
        todo = P.resume_points(known).where("reason = 'missing'").join(landed.select("endpoint").distinct(), "endpoint", "left_semi")
    records, _ = P.harvest(known)
    held = start.select("endpoint", "next_page", "known_records")
    fresh = (F.col("page") > F.col("next_page")) | ((F.col("page") == F.col("next_page")) & (F.col("item_no") >= F.col("known_records")))
    return records.join(held, "endpoint").where(fresh).select(records.columns)


def api_fetch_resume(spark: SparkSession, source_dir: str, fetch: rest.Fetcher | None = None) -> DataFrame:
    """Where the next crawl of each REST endpoint starts; with a ``fetch`` function it is also run, and new records are written."""
    pages = _pages(spark, source_dir)
    if fetch is not None:
        out = new_run_dir(spark, "api_resume")
        resume_crawls(pages, fetch, out).write.parquet(f"{out}/records")
    return P.resume_points(pages)
