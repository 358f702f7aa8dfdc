"""Fetching pages of REST endpoints in parallel.

Requests are a table of (endpoint, page, url); ``fetch`` maps a pandas batch
of requests to responses (status, body).  Requests are spread over tasks, and
each task calls ``fetch`` for its batch; responses are landed once before
any use, because a retried task fetches again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetcher = Callable[[pd.DataFrame], pd.DataFrame]
RESPONSE_SCHEMA = "endpoint string, page int, url string, status int, body string, fetched_at timestamp"


def page_requests(
    endpoints: DataFrame,
    max_pages: int | None = None,
    page_param: str = "page",
    page_size: int | None = 100,
    page_size_param: str | None = None,
    filters: dict[str, str] | None = None,
) -> DataFrame:
    """One request row per endpoint and page, with the query string built.

    Pages run from 1, or the endpoint's own ``first_page``, to ``max_pages`` or its ``last_page``, whichever is given and smaller.
    """
    limits = [F.col("last_page")] if "last_page" in endpoints.columns else []
    limits += [F.lit(max_pages)] if max_pages is not None else []
    if not limits:
        raise ValueError("give max_pages or endpoints with a last_page")
    last = F.least(*limits) if len(limits) > 1 else limits[0]
    params = dict(filters or {})
    if page_size_param and page_size:
        params[page_size_param] = str(page_size)
    extra = ("&" + urlencode(params)) if params else ""
    sep = F.when(F.col("endpoint").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    first = F.col("first_page").cast("int") if "first_page" in endpoints.columns else F.lit(1)
    return endpoints.select(
        "endpoint", F.explode(F.sequence(first, F.greatest(last.cast("int"), first))).alias("page")
    ).withColumn(
        "url", F.concat(F.col("endpoint"), sep, F.lit(f"{page_param}="), F.col("page").cast("string"), F.lit(extra))
    )


def fetch_pages(requests: DataFrame, fetch: Fetcher, parallelism: int | None = None) -> DataFrame:
    """Call ``fetch`` on batches of requests inside tasks (Arrow batches, no per-row Python)."""
    spread = requests.repartition(parallelism) if parallelism else requests

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fetch(batch)

    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def replay_from_archive(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Answer requests from stored responses (an archive of earlier fetches), as a join."""
    latest = archive.groupBy("endpoint", "page").agg(
        F.max_by(F.struct("status", "body", "fetched_at"), "fetched_at").alias("r")
    )
    return requests.join(latest, ["endpoint", "page"], "inner").select(
        "endpoint", "page", "url", "r.status", "r.body", "r.fetched_at"
    )
