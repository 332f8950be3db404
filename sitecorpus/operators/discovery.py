"""Find the logged responses that are reachable from each source through its sitemaps or links.

Response bodies are parsed once into a visits table. Every URL referenced by a visit or a start URL list is a request.
Requests are resolved in bulk with joins (site scope, robots.txt rules, first response, redirects), and the successful
ones form the edges of a graph traversal. The traversal shuffles only URLs and IDs.

Page text is never shuffled. A *lot* is the partition of visits parsed by one task. Large visits tables are bucketed by
``lot``, so they can be filtered locally by joining to one reachability bitmap per lot.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.urls import request_key, resolve_url, url_host
from sitecorpus.operators.extraction import (
    ParseOptions,
    to_page_records,
    parse_responses,
    with_link_base,
)
from sitecorpus.operators.reachability import compute_shortest_depths
from sitecorpus.operators.redirects import RESPONSE_STATE_SQL, follow_chains
from sitecorpus.operators.robots import (
    IS_ROBOTS_FILE,
    robots_rules,
    with_robots_verdict,
)
from sitecorpus.operators.routing import (
    IS_EXCLUDED,
    contains_allowed_domain,
    is_on_site,
    with_site_domains,
)
from sitecorpus.runtime.batches import SMALL_BATCH_CONF
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import (
    estimate_input_tasks,
    is_broadcastable,
    lookup_join,
    get_shuffle_partitions,
)
from sitecorpus.runtime.staging import stage, stage_in_buckets

VISIT_KEY = ["source_name", "fetch_id"]
LINKS_ONLY = ParseOptions(content=None)

_PARTITION_ROW_INDEX = f"monotonically_increasing_id() % {1 << 33}"


class Crawl:
    """A crawl of ``sources`` over the ``responses`` log. Each table is computed on first access and then reused.

    ``parse_options`` specifies what to extract from each page in addition to its links.
    """

    def __init__(
        self,
        responses: DataFrame,
        sources: DataFrame,
        parse_options: ParseOptions = LINKS_ONLY,
    ):
        self.sources = sources
        self._responses = responses
        self._reading = parse_options

    @cached_property
    def visits(self) -> DataFrame:
        """One row per source and on-site response, with its raw page fields and outgoing URLs (``targets``).

        ``via`` is the type of reference to those URLs: ``redirect``, ``link``, ``urlset`` or ``sitemapindex``.
        """
        parse_options = replace(
            self._reading, links="kind = 'seeded'", sitemaps="kind = 'sitemap'"
        )
        parsed = with_link_base(
            parse_responses(self._responses, self.sources, parse_options)
        )
        parsed = parsed.selectExpr("*", f"{RESPONSE_STATE_SQL} AS state")
        is_redirect = F.expr("state = 'redirect'")
        hrefs = F.expr(
            "IF(state = 'redirect', array(location_header), array_distinct(flatten(hrefs)))"
        )
        resolved_urls = F.transform(hrefs, lambda href: resolve_url("base", href))
        target_urls = F.filter(
            resolved_urls, lambda url: is_redirect | contains_allowed_domain(url)
        )
        derived_columns = {
            "request_key": request_key("url"),
            "site": F.xxhash64(url_host("url")),
            "targets": F.coalesce(
                target_urls, F.expr("filter(sitemap.entries.loc, loc -> loc != '')")
            ),
        }
        visits = parsed.withColumns(derived_columns).selectExpr(
            *VISIT_KEY,
            "url",
            "status",
            "state",
            *derived_columns,
            "IF(state = 'redirect', 'redirect', coalesce(sitemap.kind, 'link')) AS via",
            f"IF({IS_ROBOTS_FILE}, body, NULL) AS body",
            "outcome",
            "content",
            "raw_title",
            "meta_value",
            "spark_partition_id() AS lot",
            f"{_PARTITION_ROW_INDEX} AS lot_place",
        )
        num_buckets = min(
            estimate_input_tasks(self._responses),
            get_shuffle_partitions(visits.sparkSession),
        )
        use_bucketing = num_buckets > 1 and parse_options.content == "markdown"
        with session_settings(visits.sparkSession, SMALL_BATCH_CONF):
            return (
                stage_in_buckets(visits, "lot", num_buckets)
                if use_bucketing
                else stage(visits)
            )

    @cached_property
    def robots(self) -> DataFrame:
        return robots_rules(self.visits)

    @cached_property
    def first_visits(self) -> DataFrame:
        """The ``first`` response per source and ``request_key``: a struct of ``fetch_id``, ``state`` and ``site``."""
        first_response = F.expr("min(struct(fetch_id, state, site)) AS first")
        return self.visits.groupBy("source_name", "request_key").agg(first_response)

    @cached_property
    def requests(self) -> DataFrame:
        """Every ``url`` referenced by a start URL list (``via = 'start'``), a link or a sitemap, reachable or not.

        ``verdict`` is the state of the URL itself and ``answer.state`` is its state after redirects: ``excluded``,
        ``off_site``, ``blocked``, ``unfetched``, ``failed``, ``redirect`` or ``reached``. ``answer`` also holds the
        ``fetch_id`` and ``site`` of the final response, or the ``missing_key`` if no response was logged.
        """
        target_urls = self.visits.selectExpr(
            *VISIT_KEY, "site", "via", "explode(targets) AS url"
        )
        resolved = stage(
            self._answer(
                target_urls.unionByName(self._start_urls(), allowMissingColumns=True)
            )
        )
        redirect_chains = follow_chains(
            resolved.filter("via = 'redirect'"), ["source_name"]
        )
        final_responses = redirect_chains.selectExpr(
            "source_name", "fetch_id AS first_id", "answer AS final"
        )
        direct_requests = resolved.filter("via != 'redirect'").selectExpr(
            "*", "answer.fetch_id AS first_id"
        )
        joined = lookup_join(
            direct_requests,
            final_responses,
            ["source_name", "first_id"],
            "left",
            split_by="fetch_id, url",
        )
        outcome_exprs = "answer.state AS verdict", "coalesce(final, answer) AS answer"
        return stage(
            joined.selectExpr(*VISIT_KEY, "site", "via", "url", *outcome_exprs)
        )

    def _start_urls(self) -> DataFrame:
        urls_sql = "explode(array_distinct(array_compact(start_urls))) AS url"
        return self.sources.selectExpr("source_name", "'start' AS via", urls_sql)

    def _answer(self, urls: DataFrame) -> DataFrame:
        scopes = with_site_domains(self.sources).select(
            "source_name", "site_domains", "exclude_url_prefixes"
        )
        urls = lookup_join(
            urls, scopes, ["source_name"], "left", split_by="fetch_id, url"
        )
        urls = with_robots_verdict(urls, self.robots, split_by="fetch_id, url")
        urls = urls.withColumns(
            {"on_site": is_on_site("url"), "request_key": request_key("url")}
        )
        urls = lookup_join(
            urls,
            self.first_visits,
            ["source_name", "request_key"],
            "left",
            split_by="fetch_id",
        )
        rejection_reason_sql = f"""
            CASE WHEN via IN ('urlset', 'sitemapindex') AND {IS_EXCLUDED} THEN 'excluded'
                 WHEN NOT on_site THEN 'off_site'
                 WHEN NOT allowed THEN 'blocked'
                 WHEN first IS NULL THEN 'unfetched' END"""
        result_sql = """struct(
            coalesce(refusal, first.state) AS state, IF(refusal IS NULL, first.fetch_id, NULL) AS fetch_id,
            first.site, IF(refusal = 'unfetched', request_key, NULL) AS missing_key)"""
        classified_urls = urls.selectExpr("*", f"{rejection_reason_sql} AS refusal")
        return classified_urls.selectExpr(
            *VISIT_KEY, "site", "via", "url", f"{result_sql} AS answer"
        )

    def search_from(self, start_requests: DataFrame) -> DataFrame:
        """Return the ``depth`` of each ``fetch_id`` reachable through links or sitemap indexes, per traversal.

        ``start_requests`` contains rows of `requests` with a ``walk`` number identifying the traversal.
        """
        edges = self.requests.filter(
            "via IN ('link', 'sitemapindex') AND answer.state = 'reached'"
        ).selectExpr(
            "source_name",
            "fetch_id AS src",
            "site AS src_site",
            "answer.fetch_id AS dst",
            "answer.site AS dst_site",
        )
        start_nodes = start_requests.filter("answer.state = 'reached'").selectExpr(
            "source_name", "walk", "answer.fetch_id AS node", "answer.site"
        )
        return compute_shortest_depths(edges, start_nodes).withColumnRenamed(
            "node", "fetch_id"
        )

    @cached_property
    def expanded(self) -> DataFrame:
        """The responses whose outgoing URLs are followed (seeded pages and sitemaps), with their ``depth``."""
        return self.search_from(
            self.requests.filter("via = 'start'").selectExpr("*", "0 AS walk")
        ).drop("walk")

    @cached_property
    def issued(self) -> DataFrame:
        """The `requests` issued by the crawl, with the ``depth`` of the requested URL (0 for a start URL)."""
        target_depths = self.expanded.selectExpr(*VISIT_KEY, "depth + 1 AS depth")
        return (
            self.requests.join(target_depths, VISIT_KEY, "left")
            .withColumn("depth", F.expr("IF(via = 'start', 0, depth)"))
            .filter("depth IS NOT NULL")
        )

    @cached_property
    def reached(self) -> DataFrame:
        """The ``source_name``, ``fetch_id`` and minimum ``depth`` of every response reached as a page."""
        seeded_sources = self.sources.filter("kind = 'seeded'").select("source_name")
        linked_pages = lookup_join(
            self.expanded, seeded_sources, ["source_name"], "inner", split_by="fetch_id"
        )
        sitemap_pages = (
            self.issued.filter("via = 'urlset' AND answer.state = 'reached'")
            .groupBy("source_name", "answer.fetch_id")
            .agg(F.expr("min(depth) AS depth"))
        )
        return stage(linked_pages.unionByName(sitemap_pages))

    def reached_visits(self) -> DataFrame:
        """Return the `visits` reached as pages, with their ``depth``."""
        return self.visits.join(self.reached, VISIT_KEY)

    def pages(self) -> DataFrame:
        """Return a page record for each reached response that passes the page filters. Requires `FULL_PAGE`."""
        if self._reading.content != "markdown":
            raise ValueError("This crawl did not read the pages' Markdown")
        pages = self.visits.filter("outcome = 'page'")
        if is_broadcastable(self.reached):
            return to_page_records(
                pages.join(F.broadcast(self.reached), VISIT_KEY, "left_semi")
            )
        bitmaps = self._reached_by_lot
        bitmaps = (
            F.broadcast(bitmaps)
            if is_broadcastable(bitmaps)
            else bitmaps.hint("shuffle_hash")
        )
        is_reached = F.expr(
            "lot = of_lot AND bit_get(words[int(lot_place >> 6)], int(lot_place & 63)) = 1"
        )
        return to_page_records(pages.join(bitmaps, is_reached, "left_semi"))

    @cached_property
    def _reached_by_lot(self) -> DataFrame:
        """One bitmap per lot, stored as 64-bit ``words``. Each visit has one bit, which is set if it was reached."""
        return stage(
            self.visits.select(*VISIT_KEY, "lot", "lot_place")
            .join(self.reached, VISIT_KEY, "left")
            .groupBy("lot", F.expr("lot_place >> 6 AS word"))
            .agg(
                F.expr(
                    "bit_or(shiftleft(bigint(depth IS NOT NULL), int(lot_place & 63))) AS bits"
                )
            )
            .groupBy(F.expr("lot AS of_lot"))
            .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        )

    def frontier(self) -> DataFrame:
        """Return the crawl frontier: each source's allowed requests that have no logged response yet."""
        key_columns = ["source_name", "request_key"]
        unfetched = self.issued.filter("answer.state = 'unfetched'").select(
            "source_name", "answer.missing_key"
        )
        start_requests = self._start_urls().select(
            "source_name", request_key("url").alias("request_key"), "via"
        )
        return (
            unfetched.toDF(*key_columns)
            .distinct()
            .join(start_requests.distinct(), key_columns, "left")
            .select(
                *key_columns,
                url_host("request_key").alias("url_host"),
                F.expr("via IS NOT NULL AS is_start"),
            )
        )
