"""Stored API responses: (endpoint, page, status, fetched_at, body).

Bodies are JSON text (or plain text/HTML on errors).  Everything here is a
narrow projection with Spark's JSON functions except pagination, which needs
each endpoint's pages in order (a window per endpoint over page metadata only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESS_STATUSES = [200, 201, 202]
ERROR_KINDS = {401: "auth", 403: "forbidden", 404: "not_found", 429: "rate_limit"}
RECORD_KEYS = ["results", "data", "items"]
PAGE_SIZE = 100

REST_RECORD_SCHEMA = "array<struct<id:bigint,userId:bigint,title:string,completed:boolean>>"
LIST_ITEM_SCHEMA = (
    "struct<d:struct<results:array<struct<Id:bigint,Title:string,Status:string,"
    "Created:string,Modified:string,AuthorId:bigint>>>>"
)
LIST_SCHEMA = (
    "struct<d:struct<results:array<struct<Id:string,Title:string,ItemCount:bigint,"
    "Created:string,ParentWebUrl:string>>>>"
)
FILE_SCHEMA = (
    "struct<d:struct<results:array<struct<Name:string,Length:string,ServerRelativeUrl:string,"
    "TimeLastModified:string>>>>"
)
SEARCH_SCHEMA = (
    "struct<d:struct<query:struct<PrimaryQueryResult:struct<RelevantResults:struct<Table:"
    "struct<Rows:array<struct<Cells:array<struct<Key:string,Value:string>>>>>>>>>>"
)
LIST_ITEMS_PREFIX = "/_api/web/lists/getbytitle('"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Identical stored copies count once."""
    return pages.dropDuplicates()


def is_json(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def _keys(body: Column) -> Column:
    return F.json_object_keys(body)


def records_json(body: Column) -> Column:
    """JSON text of the records array: the first key present among results, data,
    items (a present null gives none), else the body itself when it is an array."""
    keys = _keys(body)
    expr = None
    for k in RECORD_KEYS:
        present = F.coalesce(F.array_contains(keys, k), F.lit(False))
        pick = F.get_json_object(body, f"$.{k}")
        expr = F.when(present, pick) if expr is None else expr.when(present, pick)
    is_array = F.ltrim(body).startswith("[") & is_json(body)
    return expr.when(keys.isNull() & is_array, body)


def record_count(body: Column) -> Column:
    return F.coalesce(F.json_array_length(records_json(body)), F.lit(0))


def classify(pages: DataFrame) -> DataFrame:
    """Outcome, error message, JSON-ness and record count of every distinct stored response."""
    status, body = F.col("status"), F.col("body")
    outcome = F.when(status.isin(*SUCCESS_STATUSES), F.lit("success"))
    for code, kind in ERROR_KINDS.items():
        outcome = outcome.when(status == code, F.lit(kind))
    outcome = outcome.when(status.between(500, 599), F.lit("server")).otherwise(F.lit("failed"))
    parsed = is_json(body)
    message = F.coalesce(
        F.get_json_object(body, "$.message"),
        F.get_json_object(body, "$.error"),
        F.when(~parsed, body),
        F.concat(F.lit("API Error "), status.cast("string")),
    )
    return distinct_pages(pages).select(
        "endpoint", "page", "fetched_at", "status",
        outcome.alias("outcome"),
        F.when(outcome != "success", message).alias("message"),
        parsed.alias("json_body"),
        F.when(outcome == "success", record_count(body)).cast("int").alias("record_count"),
    )


def endpoint_stops(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Where and why the client stops at each endpoint: ``last_page`` kept, ``stop_reason`` and ``failed_page``.

    ``records`` counts the records of all pages kept, and ``last_records`` those of the last.

    The client asks for pages 1, 2, 3, ...  It ends before a page that failed (``failed_page``) or has no records
    (``empty_page``), after a short page or one whose next link is gone (``last_page``), or where the stored pages end
    (``not_stored``).  What is stored beyond that was never asked for.  Only page metadata is ranked, never bodies.
    """
    body = F.col("body")
    ok = F.col("status").isin(*SUCCESS_STATUSES) & is_json(body)
    nxt = F.get_json_object(body, "$.next")
    meta = pages.select(
        "endpoint", "page", ok.alias("ok"),
        F.when(ok, record_count(body)).otherwise(F.lit(0)).alias("n"),
        F.coalesce(ok & nxt.isNotNull() & (nxt != ""), F.lit(False)).alias("has_next"),
    )
    ordered = Window.partitionBy("endpoint").orderBy("page")
    had_next = F.coalesce(F.max("has_next").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    so_far = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.lag("n").over(ordered), F.lit(0))
    numbered = meta.withColumns({"had_next": had_next, "so_far": so_far, "before": before, "_rn": F.row_number().over(ordered)})
    reached = numbered.filter("page = _rn")
    reason = (
        F.when(~F.col("ok"), "failed_page")
        .when(F.col("n") == 0, "empty_page")
        .when(~F.col("has_next") & (F.col("had_next") | (F.col("n") < page_size)), "last_page")
    )
    stop = F.min(F.when(reason.isNotNull(), F.struct("page", reason.alias("reason"), "so_far", "n", "before")))
    stops = reached.groupBy("endpoint").agg(stop.alias("stop"), F.max(F.struct("page", "so_far", "n")).alias("stored"))
    dropped = F.col("stop.reason").isin("failed_page", "empty_page")
    all_stops = pages.select("endpoint").distinct().join(stops, "endpoint", "left")
    return all_stops.select(
        "endpoint",
        F.coalesce(F.col("stop.page") - dropped.cast("int"), "stored.page", F.lit(0)).alias("last_page"),
        F.coalesce("stop.reason", F.lit("not_stored")).alias("stop_reason"),
        F.when(F.col("stop.reason") == "failed_page", F.col("stop.page")).alias("failed_page"),
        F.coalesce("stop.so_far", "stored.so_far", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.when(dropped, F.col("stop.before")), "stop.n", "stored.n", F.lit(0)).cast("bigint").alias("last_records"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest response of each page of the REST endpoints."""
    rest = pages.filter(~F.col("endpoint").startswith("/_api/"))
    return distinct_pages(rest).groupBy("endpoint", "page").agg(
        F.max(F.struct("fetched_at", "body", "status")).alias("newest")
    ).select("endpoint", "page", "newest.*")


def resume_points(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Where the next crawl of each endpoint starts and why, so that no page before ``next_page`` is asked for again.

    A page that ``failed`` or was ``empty`` is asked for again, and so is the ``last`` one, as it can have grown: its first
    ``known_records`` are held.  Where the stored pages end too early, the next one is ``missing``.
    """
    reason = F.regexp_replace(F.regexp_replace("stop_reason", "not_stored", "missing"), "_page$", "")
    last = F.col("stop_reason") == "last_page"
    return endpoint_stops(latest_pages(pages), page_size).select(
        "endpoint", reason.alias("reason"), (F.col("last_page") + (~last).cast("int")).alias("next_page"),
        F.when(last, F.col("last_records")).otherwise(F.lit(0)).cast("bigint").alias("known_records"),
        F.col("last_page").alias("pages_kept"), F.col("records").alias("records_kept"),
    )


def harvest(pages: DataFrame, page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """(records of kept pages, one stop row per endpoint)."""
    one = latest_pages(pages)
    stops = endpoint_stops(one, page_size)
    kept = one.join(stops, "endpoint").filter(F.col("page") <= F.col("last_page"))
    records = kept.select(
        "endpoint", "page",
        F.posexplode(F.from_json(records_json(F.col("body")), REST_RECORD_SCHEMA)).alias("item_no", "r"),
    ).select(
        "endpoint", "page", F.col("item_no").cast("int"),
        F.col("r.id").alias("id"), F.col("r.userId").alias("user_id"),
        F.col("r.title").alias("title"), F.col("r.completed").alias("completed"),
    )
    return records, stops


def list_name_of(endpoint: Column) -> Column:
    return F.regexp_extract(endpoint, r"^/_api/web/lists/getbytitle\('(.*?)'\)/items", 1)


def list_item_pages(pages: DataFrame) -> DataFrame:
    return distinct_pages(
        pages.filter(F.col("endpoint").startswith(LIST_ITEMS_PREFIX) & (F.col("status") == 200))
        .filter(F.col("endpoint").rlike(r"^/_api/web/lists/getbytitle\('.*?'\)/items"))
        .select("endpoint", "page", "status", "body")
    )


def list_items(pages: DataFrame) -> DataFrame:
    """One typed row per list item; service metadata keys (``__*``) are not kept."""
    items = list_item_pages(pages).select(
        list_name_of(F.col("endpoint")).alias("list_name"), "page",
        F.posexplode(F.from_json("body", LIST_ITEM_SCHEMA)["d"]["results"]).alias("pos", "r"),
    )
    return items.select(
        "list_name", "page", F.col("pos").cast("int"),
        F.col("r.Id").alias("item_id"), F.col("r.Title").alias("title"),
        F.col("r.Status").alias("status"), F.col("r.Created").alias("created"),
        F.col("r.Modified").alias("modified"), F.col("r.AuthorId").alias("author_id"),
    )


def list_catalog(pages: DataFrame) -> DataFrame:
    src = pages.filter(F.col("endpoint").startswith("/_api/web/lists?") & (F.col("status") == 200))
    rows = src.select("endpoint", F.explode(F.from_json("body", LIST_SCHEMA)["d"]["results"]).alias("r"))
    return rows.select(
        "endpoint", F.col("r.Id").alias("id"), F.col("r.Title").alias("title"),
        F.col("r.ItemCount").alias("item_count"), F.col("r.Created").alias("created"),
        F.concat(F.col("r.ParentWebUrl"), F.lit("/Lists/"), F.regexp_replace(F.col("r.Title"), " ", "")).alias("url"),
    ).dropDuplicates()


def library_files(pages: DataFrame) -> DataFrame:
    src = pages.filter(F.col("endpoint").contains("/Files") & (F.col("status") == 200))
    rows = src.select("endpoint", F.explode(F.from_json("body", FILE_SCHEMA)["d"]["results"]).alias("r"))
    modified = F.to_timestamp(F.concat(F.regexp_replace(F.col("r.TimeLastModified"), "Z$", ""), F.lit("Z")))
    return rows.select(
        "endpoint", F.col("r.Name").alias("name"),
        F.col("r.Length").try_cast("double").cast("bigint").alias("size"),
        F.col("r.ServerRelativeUrl").alias("url"),
        modified.alias("modified"),
    ).dropDuplicates()


def _key_is(key: str):
    return lambda cell: cell["Key"] == key


SEARCH_KEYS = {"title": "Title", "path": "Path", "author": "Author", "rank": "Rank"}


def search_results(pages: DataFrame) -> DataFrame:
    """One row per search result, a column per key; a repeated key keeps its last value."""
    src = distinct_pages(
        pages.filter(F.col("endpoint").startswith("/_api/search/query") & (F.col("status") == 200))
        .select("endpoint", "page", "body")
    )
    table = F.from_json("body", SEARCH_SCHEMA)["d"]["query"]["PrimaryQueryResult"]["RelevantResults"]["Table"]["Rows"]
    rows = src.select("endpoint", F.posexplode(table).alias("row_no", "r"))
    cols = []
    for name, key in SEARCH_KEYS.items():
        matches = F.filter(F.col("r.Cells"), _key_is(key))
        cols.append(F.try_element_at(matches, F.lit(-1))["Value"].alias(name))
    return rows.select("endpoint", F.col("row_no").cast("int"), *cols)
