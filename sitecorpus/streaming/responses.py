"""Streaming jobs over the responses of a running crawl. ``sources`` is a static table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.urls import request_key
from sitecorpus.operators.extraction import (
    FULL_PAGE,
    build_pages,
    to_page_records,
    parse_responses,
)
from sitecorpus.operators.routing import route_to_sources
from sitecorpus.operators.versions import PAGE_KEY
from sitecorpus.sources.responses import IS_GONE_STATUS, IS_SUCCESS_STATUS
from sitecorpus.sources.snapshot import SOURCE_LABEL
from sitecorpus.streaming.jobs import StreamJob, append_to_files, merge_into_table


def page_store(responses: DataFrame, sources: DataFrame, folder: str) -> StreamJob:
    """Append a page record for every response that passes the extraction filters, partitioned by source."""
    pages = build_pages(responses, sources).selectExpr("*", f"{SOURCE_LABEL} AS source")
    return append_to_files(pages, folder, partition_by="source")


def live_pages(responses: DataFrame, sources: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest version of each page, soft-deleting the page if its latest response is 404 or 410.

    Deletes are stored as tombstones so that an older, late-arriving update cannot restore the page.
    """
    parsed = parse_responses(
        responses, sources, FULL_PAGE, only=f"{IS_SUCCESS_STATUS} OR {IS_GONE_STATUS}"
    )
    events = parsed.selectExpr("*", f"{IS_GONE_STATUS} AS deleted").filter(
        "deleted OR outcome = 'page'"
    )
    return merge_into_table(
        to_page_records(events, "fetch_id", "fetched_at", "deleted"),
        folder,
        PAGE_KEY,
        ["fetched_at DESC", "fetch_id DESC"],
        view=lambda table: table.filter("NOT deleted").drop("deleted"),
    )


def visited_requests(
    responses: DataFrame, sources: DataFrame, folder: str
) -> StreamJob:
    """Maintain the set of visited requests per source so that fetchers can skip duplicates."""
    visited = (
        route_to_sources(responses, sources)
        .groupBy("source_name", request_key("url").alias("request_key"))
        .agg(
            F.expr("min(fetch_id) AS first_fetch_id"),
            F.expr("count(*) AS fetch_count"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
    )
    return merge_into_table(
        visited, folder, ["source_name", "request_key"], ["fetch_count DESC"]
    )


def crawl_progress(responses: DataFrame, folder: str) -> StreamJob:
    """Aggregate fetches, redirects, failures and bytes per host and UTC hour. Late data is never dropped."""
    hour = "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600))"
    progress = responses.groupBy(
        F.expr("coalesce(host, '') AS host"), F.expr(f"{hour} AS hour_start")
    ).agg(
        F.expr("count(*) AS fetch_count"),
        F.expr(f"count_if({IS_SUCCESS_STATUS}) AS ok_count"),
        F.expr("count_if(status BETWEEN 300 AND 399) AS redirect_count"),
        F.expr(
            "count_if(status IS NULL OR status NOT BETWEEN 200 AND 399) AS failed_count"
        ),
        F.expr("sum(coalesce(octet_length(body), 0)) AS body_bytes"),
    )
    return merge_into_table(
        progress, folder, ["host", "hour_start"], ["fetch_count DESC"]
    )
