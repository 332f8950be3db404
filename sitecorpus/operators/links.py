"""Link analysis: crawl scope, the link graph, broken links, PageRank and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.urls import request_key, url_host
from sitecorpus.operators.extraction import extract_links
from sitecorpus.operators.graph import connected_components, page_rank
from sitecorpus.operators.redirects import resolve_final_responses
from sitecorpus.operators.routing import (
    contains_allowed_domain,
    is_on_site,
    with_site_domains,
)
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage


def classify_link_scope(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's distinct links, marked ``followed`` if they contain an allowed domain and are on-site."""
    link_counts = (
        extract_links(responses, sources)
        .groupBy("source_name", "link_url")
        .agg(F.expr("count(*) AS link_count"))
    )
    domains = with_site_domains(sources).select(
        "source_name", "allowed_domains", "site_domains"
    )
    return (
        lookup_join(link_counts, domains, ["source_name"], "inner", split_by="link_url")
        .withColumns(
            {
                "mentions_domain": contains_allowed_domain("link_url"),
                "on_site": is_on_site("link_url"),
            }
        )
        .selectExpr(
            *link_counts.columns,
            "mentions_domain",
            "on_site",
            "mentions_domain AND on_site AS followed",
        )
    )


def _join_link_responses(
    responses: DataFrame, sources: DataFrame, final_responses: DataFrame
) -> DataFrame:
    """Join followed links to their final responses, dropping links to URLs that were not fetched.

    Returns the linking page's ``fetch_id`` and ``url`` with the target's ``request_key`` and ``answer``.
    """
    followed_links = extract_links(responses, sources).filter(
        contains_allowed_domain("link_url") & is_on_site("link_url")
    )
    links = stage(
        followed_links.select(
            "source_name",
            "fetch_id",
            "url",
            request_key("link_url").alias("request_key"),
        )
    )
    return lookup_join(
        links,
        final_responses.drop("first_fetch_id"),
        ["request_key"],
        "inner",
        split_by="fetch_id",
    )


def link_graph(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Build edges from each request's first response to the successful on-site responses its links resolve to.

    Returns ``source_name``, ``from_fetch_id``, ``to_fetch_id`` and ``link_count``.
    """
    final_responses = resolve_final_responses(responses)
    domains = with_site_domains(sources).select("source_name", "site_domains")
    links = _join_link_responses(responses, sources, final_responses)
    return (
        lookup_join(links, domains, ["source_name"], "inner", split_by="fetch_id")
        .filter("answer.state = 'reached' AND answer.fetch_id != fetch_id")
        .filter(is_on_site("answer.url"))
        .join(
            final_responses.selectExpr("first_fetch_id AS fetch_id"),
            "fetch_id",
            "left_semi",
        )
        .groupBy(
            "source_name",
            F.expr("fetch_id AS from_fetch_id"),
            F.expr("answer.fetch_id AS to_fetch_id"),
        )
        .agg(F.expr("count(*) AS link_count"))
    )


def find_broken_links(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Find followed links with an HTTP error, no response or too many redirects, and count the pages linking to each."""
    problem_sql = """
        CASE WHEN answer.state = 'redirect' THEN 'too_many_redirects'
             WHEN answer.state = 'failed' AND answer.status IS NULL THEN 'no_answer'
             WHEN answer.status >= 400 THEN 'http_error' END"""
    broken_links = (
        _join_link_responses(responses, sources, resolve_final_responses(responses))
        .selectExpr(
            "*",
            f"{problem_sql} AS problem",
            "IF(answer.status >= 400, answer.status, NULL) AS final_status",
        )
        .filter("problem IS NOT NULL")
    )
    return broken_links.groupBy(
        "source_name", "request_key", "problem", "final_status"
    ).agg(
        F.count_distinct(request_key("url")).alias("linking_pages"),
        F.expr("min(url) AS example_url"),
    )


def compute_link_pagerank(graph: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the per-source PageRank, URL, in-degree and out-degree of every page in a `link_graph`."""
    ranks = page_rank(
        graph.selectExpr("source_name", "from_fetch_id AS src", "to_fetch_id AS dst")
    )
    return (
        ranks.withColumnRenamed("node", "fetch_id")
        .join(responses.select("fetch_id", "url"), "fetch_id")
        .select("source_name", "fetch_id", "url", "in_degree", "out_degree", "pagerank")
    )


def find_link_components(graph: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the connected component of every page in a `link_graph`. Each source's largest is flagged ``is_main``."""
    sites = responses.select(
        F.col("fetch_id").alias("src"), F.xxhash64(url_host("url")).alias("src_site")
    )
    edges = graph.selectExpr(
        "source_name", "from_fetch_id AS src", "to_fetch_id AS dst"
    ).join(sites, "src")
    labels = connected_components(edges)
    components = labels.groupBy("source_name", "label").agg(
        F.expr("min(node) AS island_fetch_id"), F.expr("count(*) AS island_size")
    )
    largest_components = components.groupBy("source_name").agg(
        F.expr("min_by(label, struct(-island_size, island_fetch_id)) AS main")
    )
    component_stats = stage(
        lookup_join(
            components, largest_components, ["source_name"], "inner", split_by="label"
        )
    )
    return lookup_join(
        labels, component_stats, ["source_name", "label"], "inner", split_by="node"
    ).selectExpr(
        "source_name",
        "node AS fetch_id",
        "island_fetch_id",
        "island_size",
        "label = main AS is_main",
    )
