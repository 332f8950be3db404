"""Queries that read crawl rules and responses and determine which responses are in scope."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.functions.urls import page_id
from sitecorpus.operators import redirects, robots, routing, sitemaps
from sitecorpus.operators.extraction import ParseOptions, parse_responses
from sitecorpus.queries.inputs import read_crawl_tables
from sitecorpus.runtime.staging import (
    new_scratch_path,
    stage_with_totals,
    store_with_totals,
)
from sitecorpus.sources import responses, rules
from sitecorpus.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def scan_sources(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Parse valid rule files into typed records. Write rejected files and their rejection reasons to ``report``."""
    report = report or new_scratch_path(spark, "refused-rule-files")
    _, totals = store_with_totals(
        refused_rule_files(spark, data_dir), report, files="count(*)"
    )
    if totals["files"]:
        logger.warning(
            "Refused %d rule files; the reasons are in %s", totals["files"], report
        )
    return rules.extract_source_rules(
        rules.parse_rule_files(read_table(spark, data_dir, "source_configs"))
    )


def refused_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid rule file with its first validation error."""
    return rules.get_rejected_files(
        rules.parse_rule_files(read_table(spark, data_dir, "source_configs"))
    )


def scan_responses(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return each response with its size and validation error, if any. Write invalid responses to ``quarantine``."""
    quarantine = quarantine or new_scratch_path(spark, "quarantine")
    scanned = responses.scan_responses(
        spark, table_path(data_dir, "responses"), quarantine
    )
    return scanned.selectExpr(
        "fetch_id",
        "url",
        "status",
        "bigint(octet_length(body)) AS body_bytes",
        "problem",
    )


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each response to every source whose site it belongs to."""
    return routing.route_to_sources(*read_crawl_tables(spark, data_dir)).select(
        "source_name", "fetch_id", "kind", "url"
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests per source, returning the first response and fetch count for each."""
    return routing.dedupe_requests(
        routing.route_to_sources(*read_crawl_tables(spark, data_dir))
    )


def page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page ID of each fetched URL."""
    return read_table(spark, data_dir, "responses").select(
        "fetch_id", page_id("url").alias("page_id")
    )


def page_gate_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each on-site response becomes a page, or which filter rejects it."""
    return parse_responses(*read_crawl_tables(spark, data_dir), ParseOptions()).select(
        "source_name", "fetch_id", "outcome"
    )


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robots.txt allow and disallow rules that apply to the crawler on each origin."""
    return robots.robots_rules(read_table(spark, data_dir, "responses"))


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether robots.txt allows each fetched URL, along with the deciding rule."""
    crawl_log = read_table(spark, data_dir, "responses")
    return robots.with_robots_verdict(
        crawl_log.select("fetch_id", "url"), robots.robots_rules(crawl_log), "fetch_id"
    ).drop("url")


def robots_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetches decided by each robots.txt rule, to identify rules that block a source's pages."""
    return robots.count_rule_decisions(read_table(spark, data_dir, "responses"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target."""
    return redirects.resolve_redirects(read_table(spark, data_dir, "responses"))


def sitemap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of well-formed sitemaps. Log counts of malformed and empty ones (see `sitemap_health`)."""
    count_exprs = {
        state: f"count_if({sitemaps.SITEMAP_STATE_SQL} = '{state}')"
        for state in ("malformed", "empty")
    }
    parsed, totals = stage_with_totals(
        sitemaps.parse_sitemaps(read_table(spark, data_dir, "responses")), **count_exprs
    )
    if any(totals.values()):
        logger.warning(
            "%(malformed)d sitemaps are malformed and %(empty)d are empty", totals
        )
    return sitemaps.explode_sitemap_entries(parsed)


def sitemap_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched sitemap as ok, empty or malformed."""
    return sitemaps.check_sitemap_health(
        sitemaps.parse_sitemaps(read_table(spark, data_dir, "responses"), "url")
    )


def sitemap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sitemap entries that each sitemap source would request."""
    return sitemaps.filter_sitemap_entries(*read_crawl_tables(spark, data_dir))
