"""Route URLs to sources and apply each source's URL filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.text import lower_case
from sitecorpus.functions.urls import parent_domains, request_key, url_host
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.sources.responses import IS_HTML, IS_SUCCESS_STATUS
from sitecorpus.sources.rules import IS_SUPPORTED_KIND

EXCLUDED_PREFIX_POSITION = "nullif(array_position(transform(exclude_url_prefixes, prefix -> startswith(url, prefix)), true), 0)"
"""The 1-based position of the source's first excluded prefix that matches ``url``, or null if none matches."""

IS_EXCLUDED = (
    "coalesce(exists(exclude_url_prefixes, prefix -> startswith(url, prefix)), false)"
)

REJECTION_REASON_SQL = f"""
    CASE WHEN NOT {IS_SUCCESS_STATUS} THEN 'failed' WHEN {IS_EXCLUDED} THEN 'excluded' WHEN NOT {IS_HTML} THEN 'not_html' END"""
"""The reason a routed response is rejected as a page regardless of its body, or null if it is eligible."""


def with_site_domains(sources: DataFrame) -> DataFrame:
    """Add ``site_domains``: the distinct, non-empty allowed domains in lower case."""
    domains = F.transform(
        F.expr("filter(allowed_domains, domain -> domain != '')"),
        lambda domain: lower_case(domain),
    )
    return sources.withColumn("site_domains", F.array_distinct(domains))


def is_on_site(url: Column | str) -> Column:
    """Check whether a URL's host is one of the row's ``site_domains`` or a subdomain of one."""
    return F.arrays_overlap(parent_domains(url_host(url)), "site_domains")


def contains_allowed_domain(url: Column | str) -> Column:
    """Check whether a URL contains any of the row's ``allowed_domains`` as a literal substring."""
    return F.exists(
        F.expr("filter(allowed_domains, domain -> domain != '')"),
        lambda domain: F.contains(url, domain),
    )


def route_to_sources(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Join responses to sources by domain, returning one row per matching pair with the columns of both.

    This is an equi-join between a host's parent domains and a source's domains. Subdomains of another domain of the
    same source are redundant and dropped first, so the result needs no shuffle to deduplicate it.
    """
    root_domains_sql = "filter(site_domains, own -> NOT exists(site_domains, other -> endswith(own, concat('.', other))))"
    error_sql = "raise_error(concat('Source ', source_name, ' has an unsupported kind: ', kind))"
    domain_sql = (
        f"explode(IF({IS_SUPPORTED_KIND}, {root_domains_sql}, {error_sql})) AS domain"
    )
    source_domains = with_site_domains(sources).selectExpr("*", domain_sql)
    candidates = responses.withColumn(
        "domain", F.explode(parent_domains(url_host("url")))
    )
    return lookup_join(
        candidates, source_domains, ["domain"], "inner", split_by="fetch_id"
    ).drop("domain")


def dedupe_requests(routed_responses: DataFrame) -> DataFrame:
    """Deduplicate by source and request key, keeping the first response and counting the fetches."""
    return routed_responses.groupBy(
        "source_name", request_key("url").alias("request_key")
    ).agg(
        F.expr("min(fetch_id) AS fetch_id"),
        F.expr("min_by(url, fetch_id) AS url"),
        F.expr("count(*) AS fetch_count"),
    )
