"""Individual build steps, for debugging where a page gets dropped."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions import text
from sitecorpus.operators import extraction, routing
from sitecorpus.operators.discovery import Crawl
from sitecorpus.operators.pages import LISTING_COLUMNS, filter_by_source
from sitecorpus.queries.inputs import (
    read_crawl_tables,
    source_names,
    write_scratch_snapshot,
)
from sitecorpus.sources import rules
from sitecorpus.sources.responses import IS_HTML, IS_SUCCESS_STATUS
from sitecorpus.sources.snapshot import Snapshot
from sitecorpus.sources.tables import read_table

_ROUTED_COLUMNS = ("source_name", "fetch_id", "url")
_LINK_COLUMNS = (
    "source_name",
    "fetch_id",
    "selector_position",
    "link_position",
    "link_url",
)


def _get_largest_source(spark: SparkSession, data_dir: str) -> str | None:
    return (
        read_table(spark, data_dir, "corpus")
        .selectExpr("mode(source_system, true)")
        .first()[0]
    )


def select_sources(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the responses in scope for a build of the named sources (default: all seeded sources)."""
    responses, sources = read_crawl_tables(spark, data_dir)
    selected = rules.select_sources(
        sources, source_names(sources, "seeded") if names is None else names
    )
    return routing.route_to_sources(responses, selected).select(*_ROUTED_COLUMNS)


def successful_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with a 2xx status."""
    return (
        read_table(spark, data_dir, "responses")
        .filter(IS_SUCCESS_STATUS)
        .select("fetch_id", "url", "status")
    )


def html_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with an HTML content type."""
    return (
        read_table(spark, data_dir, "responses")
        .filter(IS_HTML)
        .select("fetch_id", "url", "content_type")
    )


def exclude_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's responses that do not match its excluded prefixes."""
    return (
        routing.route_to_sources(*read_crawl_tables(spark, data_dir))
        .filter(f"NOT {routing.IS_EXCLUDED}")
        .select(*_ROUTED_COLUMNS)
    )


def drop_contentless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's responses that pass the other filters and have a content node."""
    parsed = extraction.parse_responses(
        *read_crawl_tables(spark, data_dir),
        extraction.ParseOptions(),
        only=IS_SUCCESS_STATUS,
    )
    return parsed.filter("outcome = 'page'").select(*_ROUTED_COLUMNS)


def link_domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose URL contains an allowed domain."""
    links = extraction.extract_links(*read_crawl_tables(spark, data_dir))
    return links.filter(routing.contains_allowed_domain("link_url")).select(
        *_LINK_COLUMNS
    )


def onsite_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose host is an allowed domain or one of its subdomains."""
    return (
        extraction.extract_links(*read_crawl_tables(spark, data_dir))
        .filter(routing.is_on_site("link_url"))
        .select(*_LINK_COLUMNS)
    )


def union_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses discovered by seeded and sitemap sources."""
    return (
        Crawl(*read_crawl_tables(spark, data_dir))
        .reached_visits()
        .select(*_ROUTED_COLUMNS, "depth")
    )


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus pages without writing a snapshot."""
    return Crawl(*read_crawl_tables(spark, data_dir), extraction.FULL_PAGE).pages()


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hash of each corpus row's Markdown."""
    pages = read_table(spark, data_dir, "corpus")
    return pages.select(
        "page_id",
        "source_url",
        text.content_hash("markdown_content").alias("content_hash"),
    )


def filter_source(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the corpus rows for one source (default: the largest)."""
    pages = read_table(spark, data_dir, "corpus")
    return filter_by_source(
        pages, _get_largest_source(spark, data_dir) if source is None else source
    ).select(*LISTING_COLUMNS)


def read_snapshot(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load the corpus snapshot as a service would, adding each source's page count from the manifest."""
    snapshot = Snapshot.open(spark, write_scratch_snapshot(spark, data_dir))
    manifest_counts = F.from_json(
        F.lit(json.dumps(snapshot.read_manifest()["sources"])), "map<string, bigint>"
    )
    return snapshot.pages(source).withColumn(
        "source_pages", F.try_element_at(manifest_counts, "source_system")
    )
