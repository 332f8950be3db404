"""Queries for HTML extraction and text normalization."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.functions import text
from sitecorpus.operators import extraction
from sitecorpus.queries.inputs import read_crawl_tables
from sitecorpus.runtime.skew import spread
from sitecorpus.sources.tables import read_table


def extract_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page's content node, along with the selector that matched it."""
    return extraction.extract_content(*read_crawl_tables(spark, data_dir))


def extract_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page's content node to normalized Markdown."""
    return extraction.extract_markdown(*read_crawl_tables(spark, data_dir))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, falling back to its URL."""
    return extraction.extract_title(*read_crawl_tables(spark, data_dir))


def extract_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's update timestamp from its meta tags."""
    return extraction.extract_updated_at(*read_crawl_tables(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links matching each source's link selectors and resolve them to absolute URLs."""
    links = extraction.extract_links(*read_crawl_tables(spark, data_dir))
    return links.select(
        "source_name",
        "fetch_id",
        "selector_position",
        "link_position",
        "href",
        "link_url",
    )


def build_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page record for each response that passes the page filters, regardless of reachability."""
    return extraction.build_pages(*read_crawl_tables(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each draft's title to single-line text."""
    drafts = read_table(spark, data_dir, "markdown_drafts")
    return drafts.select("draft_id", text.normalize_text("raw_title").alias("title"))


def normalize_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each draft's Markdown and compute its content hash."""
    drafts = spread(read_table(spark, data_dir, "markdown_drafts"), "draft_id")
    normalized = drafts.select(
        "draft_id", text.tidy_markdown("raw_markdown").alias("markdown_content")
    )
    return normalized.withColumn("content_hash", text.content_hash("markdown_content"))


def plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each draft to the single-line plain text used for indexing."""
    normalized = normalize_markdown(spark, data_dir)
    return normalized.select(
        "draft_id", text.plain_text("markdown_content").alias("plain_text_content")
    )
