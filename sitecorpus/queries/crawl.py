"""Queries for URL discovery, link analysis and crawl reports."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.operators import crawl_reports, links
from sitecorpus.operators.discovery import Crawl
from sitecorpus.plans import build
from sitecorpus.queries.inputs import get_crawl_paths, read_crawl_tables
from sitecorpus.runtime.staging import new_scratch_path
from sitecorpus.sources.tables import read_table


def _discovered(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    responses, sources = read_crawl_tables(spark, data_dir)
    visits = Crawl(responses, sources.filter(sources.kind == kind)).reached_visits()
    return visits.select("source_name", "fetch_id", "url", "depth")


def sitemap_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses reachable from each sitemap source, with their sitemap depth."""
    return _discovered(spark, data_dir, "sitemap")


def seeded_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses reachable from each seeded source, with their link depth."""
    return _discovered(spark, data_dir, "seeded")


def crawl_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that a build would produce for each source."""
    return build.count_crawl(spark, *get_crawl_paths(data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fetch list for resuming an interrupted crawl."""
    return build.write_fetch_list(
        spark, *get_crawl_paths(data_dir), new_scratch_path(spark, "fetch-list")
    )


def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seed's coverage and how much of it no other seed provides."""
    return crawl_reports.compute_seed_coverage(*read_crawl_tables(spark, data_dir))


def sitemap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crawl outcomes of the URLs listed in each source's sitemaps."""
    return crawl_reports.compute_sitemap_coverage(*read_crawl_tables(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid pages that the build misses because they are unreachable."""
    return crawl_reports.find_orphan_pages(*read_crawl_tables(spark, data_dir))


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source rule is applied."""
    return crawl_reports.count_rule_usage(*read_crawl_tables(spark, data_dir))


def published_url_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each published URL in the latest crawl."""
    pages, responses = (
        read_table(spark, data_dir, table) for table in ("corpus", "responses")
    )
    return crawl_reports.check_published_urls(pages, responses)


def link_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source's extracted links by whether they are within its crawl scope."""
    return links.classify_link_scope(*read_crawl_tables(spark, data_dir))


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each site's link graph as an edge table."""
    return build.write_link_graph(
        spark, *get_crawl_paths(data_dir), new_scratch_path(spark, "link-graph")
    )


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank within its site's link graph."""
    responses, sources = read_crawl_tables(spark, data_dir)
    return links.compute_link_pagerank(links.link_graph(responses, sources), responses)


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    responses, sources = read_crawl_tables(spark, data_dir)
    return links.find_link_components(links.link_graph(responses, sources), responses)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find navigation links that end in an error or a redirect loop."""
    return links.find_broken_links(*read_crawl_tables(spark, data_dir))
