"""Crawl reports: coverage by source, seed and sitemap, rule usage, and missed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.text import normalize_text
from sitecorpus.functions.urls import page_id, request_key
from sitecorpus.operators.discovery import VISIT_KEY, Crawl
from sitecorpus.operators.extraction import ParseOptions, parse_responses
from sitecorpus.operators.robots import with_robots_verdict
from sitecorpus.operators.routing import EXCLUDED_PREFIX_POSITION
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage_with_totals
from sitecorpus.sources.responses import (
    IS_GONE_STATUS,
    IS_REDIRECT_STATUS,
    IS_SUCCESS_STATUS,
)

_RULE_COLUMNS = (
    "exclude_url_prefixes",
    "content_selectors",
    "updated_meta_names",
    "link_selectors",
)


def crawl_page_counts(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the reached responses and resulting pages per source, along with the page total across all sources."""
    counts = (
        Crawl(responses, sources, ParseOptions())
        .reached_visits()
        .groupBy("source_name")
        .agg(
            F.expr("count(*) AS reached_count"),
            F.expr("count_if(outcome = 'page') AS page_count"),
        )
    )
    source_counts = (
        sources.select("source_name", "kind")
        .join(counts, "source_name", "left")
        .fillna(0)
    )
    report, totals = stage_with_totals(source_counts, pages="sum(page_count)")
    return report.withColumn("total_pages", F.lit(totals["pages"]).cast("bigint"))


def compute_seed_coverage(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """For each start URL of a seeded source, count the responses it reaches and those that no other seed reaches."""
    seeded_sources = sources.filter("kind = 'seeded'")
    crawl = Crawl(responses, seeded_sources)
    seeds = seeded_sources.selectExpr(
        "source_name",
        "posexplode(array_distinct(array_compact(start_urls))) AS (walk, url)",
    )
    depths = crawl.search_from(
        crawl.requests.filter("via = 'start'").join(seeds, ["source_name", "url"])
    )
    seed_key = ["source_name", "walk"]
    coverage = depths.groupBy(seed_key).agg(
        F.expr("count(*) AS reached_count"), F.expr("max(depth) AS max_depth")
    )
    exclusive_counts = (
        depths.groupBy(VISIT_KEY)
        .agg(F.expr("min(walk) AS walk"), F.expr("count(*) AS walks"))
        .filter("walks = 1")
        .groupBy(seed_key)
        .agg(F.expr("count(*) AS exclusive_count"))
    )
    return (
        seeds.join(coverage, seed_key, "left")
        .join(exclusive_counts, seed_key, "left")
        .fillna(0, ["reached_count", "exclusive_count"])
        .selectExpr(
            "source_name",
            "url AS start_url",
            "reached_count",
            "exclusive_count",
            "max_depth",
        )
    )


def compute_sitemap_coverage(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Count each sitemap source's distinct listed URLs by outcome: ``page``, or the reason no page was produced."""
    crawl = Crawl(responses, sources.filter("kind = 'sitemap'"), ParseOptions())
    sitemap_urls = (
        crawl.issued.filter("via = 'urlset'")
        .select("source_name", "url", "verdict", "answer.*")
        .distinct()
    )
    page_flags = crawl.visits.selectExpr(*VISIT_KEY, "outcome = 'page' AS is_page")
    outcome_sql = """
        CASE WHEN verdict IN ('excluded', 'off_site', 'blocked', 'unfetched') THEN verdict
             WHEN state != 'reached' THEN 'failed' WHEN is_page THEN 'page' ELSE 'no_page' END AS outcome"""
    return (
        lookup_join(sitemap_urls, page_flags, VISIT_KEY, "left", split_by="url")
        .groupBy("source_name", F.expr(outcome_sql))
        .agg(F.expr("count(*) AS url_count"))
        .selectExpr(
            "*", "sum(url_count) OVER (PARTITION BY source_name) AS listed_count"
        )
    )


def find_orphan_pages(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return pages that have content and are allowed by robots.txt, but are unreachable by the crawl.

    ``id_in_build`` is true if a reachable page has the same ``page_id``, meaning only a variant of it is missed.
    """
    crawl = Crawl(responses, sources, ParseOptions(title=True))
    pages = crawl.visits.filter("outcome = 'page'").select(
        *VISIT_KEY, "url", "raw_title", page_id("url").alias("page_id")
    )
    built_ids = (
        pages.join(crawl.reached, VISIT_KEY)
        .selectExpr("source_name", "page_id", "true AS built")
        .distinct()
    )
    orphans = (
        with_robots_verdict(pages, crawl.robots, split_by="fetch_id")
        .filter("allowed")
        .join(crawl.reached, VISIT_KEY, "left_anti")
        .join(
            crawl.first_visits.select("source_name", "first.fetch_id"),
            VISIT_KEY,
            "left_semi",
        )
    )
    return lookup_join(
        orphans, built_ids, ["source_name", "page_id"], "left", split_by="fetch_id"
    ).select(
        *VISIT_KEY,
        "url",
        "page_id",
        normalize_text(F.coalesce("raw_title", "url")).alias("title"),
        F.expr("built IS NOT NULL AS id_in_build"),
    )


def count_rule_usage(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Count how often each excluded prefix, selector and meta name is applied, in one pass over the response bodies."""
    parsed = parse_responses(
        responses,
        sources,
        ParseOptions(updated_at=True, links="true"),
        only=IS_SUCCESS_STATUS,
    )

    def rule_hit_sql(rule_type: str, position: str, count: str = "1") -> str:
        return f"struct('{rule_type}' AS rule_type, int({position}) AS position, {count} AS hits)"

    hit_array_sql = f"""concat(
        array({rule_hit_sql("exclude_url_prefixes", EXCLUDED_PREFIX_POSITION)},
              {rule_hit_sql("content_selectors", "content_position")},
              {rule_hit_sql("updated_meta_names", "meta_position")}),
        coalesce(transform(hrefs, (values, i) -> {rule_hit_sql("link_selectors", "i + 1", "size(values)")}), array()))"""
    rule_key = ["source_name", "rule_type", "position"]
    hit_counts = (
        parsed.selectExpr("source_name", f"inline({hit_array_sql})")
        .groupBy(rule_key)
        .agg(F.expr("sum(hits) AS hit_count"))
    )
    rules = (
        sources.unpivot("source_name", list(_RULE_COLUMNS), "rule_type", "items")
        .selectExpr("source_name", "rule_type", "posexplode(items) AS (i, rule_text)")
        .filter("rule_text IS NOT NULL")
        .selectExpr("source_name", "rule_type", "i + 1 AS position", "rule_text")
    )
    return rules.join(hit_counts, rule_key, "left").fillna(0, ["hit_count"])


def check_published_urls(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each published URL as ``live``, ``moved``, ``gone``, ``failing`` or ``unchecked`` using a newer log."""
    latest_responses = (
        responses.groupBy(request_key("url").alias("request_key"))
        .agg(F.expr("max(struct(fetched_at, fetch_id, status)) AS latest"))
        .select("request_key", "latest.fetch_id", "latest.status")
    )
    urls = (
        pages.select("source_system", "source_url")
        .distinct()
        .withColumn("request_key", request_key("source_url"))
    )
    state_sql = f"""
        CASE WHEN fetch_id IS NULL THEN 'unchecked' WHEN {IS_SUCCESS_STATUS} OR status = 304 THEN 'live'
             WHEN {IS_REDIRECT_STATUS} THEN 'moved' WHEN {IS_GONE_STATUS} THEN 'gone' ELSE 'failing' END"""
    return lookup_join(
        urls, latest_responses, ["request_key"], "left", split_by="source_url"
    ).selectExpr(
        "source_system", "source_url", f"{state_sql} AS url_state", "fetch_id", "status"
    )
