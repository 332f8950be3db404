"""Build and write a snapshot from source rules and a fetch log."""

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.operators import crawl_reports, links
from sitecorpus.operators.discovery import Crawl
from sitecorpus.operators.extraction import FULL_PAGE
from sitecorpus.operators.robots import get_user_agent
from sitecorpus.runtime.staging import scratch_scope, store
from sitecorpus.sources.plain_files import compute_listing_fingerprint
from sitecorpus.sources.responses import read_responses
from sitecorpus.sources.rules import read_sources, select_sources
from sitecorpus.sources.snapshot import Snapshot


def _read_inputs(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    names: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    return read_responses(spark, responses_path), select_sources(
        read_sources(spark, sources_path), names
    )


def compute_input_fingerprint(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    names: Sequence[str] | None = None,
) -> str:
    """Hash the input files' paths, sizes and modification times, the selected sources and the user agent."""
    listing_fingerprint = compute_listing_fingerprint(
        spark, [sources_path, responses_path]
    )
    return sha256(
        json.dumps(
            [listing_fingerprint, sorted(names or ()), get_user_agent(spark)]
        ).encode()
    ).hexdigest()


def build(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    output: str,
    names: Sequence[str] | None = None,
) -> Snapshot:
    """Build the named sources (all by default) into the ``output`` folder.

    Sources that produce pages are overwritten; all other sources are left unchanged. The manifest counts this
    build's pages. Unknown source names, kinds and selectors raise an error before the folder is modified.
    """
    fingerprint = compute_input_fingerprint(spark, sources_path, responses_path, names)
    with scratch_scope(spark):
        crawl = Crawl(
            *_read_inputs(spark, sources_path, responses_path, names), FULL_PAGE
        )
        return Snapshot.at(spark, output).replace_sources(
            crawl.pages().drop("plain_text_content"), origin=fingerprint
        )


def count_crawl(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Dry-run `build` and return the page count for each source and the total."""
    return crawl_reports.crawl_page_counts(
        *_read_inputs(spark, sources_path, responses_path, names)
    )


def write_fetch_list(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    output: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Write an interrupted crawl's frontier (its unfetched URLs) to a new folder, sorted by host within each file."""
    with scratch_scope(spark):
        frontier = Crawl(
            *_read_inputs(spark, sources_path, responses_path, names)
        ).frontier()
        return store(frontier.sortWithinPartitions("url_host", "request_key"), output)


def write_link_graph(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    output: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Write the sources' link graph to a new folder as an edge table."""
    with scratch_scope(spark):
        return store(
            links.link_graph(*_read_inputs(spark, sources_path, responses_path, names)),
            output,
        )
