"""Extract pages and links from HTTP responses.

A single Arrow UDF pass parses each body once and returns only the requested raw fields. Routing and filtering before
it, and Markdown rendering, cleaning, URL resolution and hashing after it, are Spark expressions. Bodies are not shuffled.
"""

from dataclasses import dataclass
from json import loads
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sitecorpus.functions.markdown import render_markdown
from sitecorpus.functions.markup import Document, Selector
from sitecorpus.functions.outline import BLOCKS_TYPE, OutlineParser
from sitecorpus.functions.text import content_hash, normalize_text, plain_text, squash
from sitecorpus.functions.urls import page_id, resolve_url
from sitecorpus.operators.routing import REJECTION_REASON_SQL, route_to_sources
from sitecorpus.operators.sitemaps import MAY_BE_SITEMAP, parse_sitemap_body
from sitecorpus.runtime.batches import map_texts
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import spread
from sitecorpus.schemas import PAGE_COLUMNS
from sitecorpus.sources.responses import VALID_UTF8_BODY, IS_SUCCESS_STATUS
from sitecorpus.sources.rules import validate_sources

register_module_by_value(__name__)

_MAY_HAVE_LINKS = rf"""({IS_SUCCESS_STATUS} AND coalesce(array_size(link_selectors) > 0, false)
    AND coalesce(content_type RLIKE r'(?i)\A(text/|application/xhtml\+xml)', true))"""

_RULES_JSON_SQL = "to_json(struct(content_selectors, title_selector, updated_meta_names, link_selectors)) AS rules"

_PARSED_BODY_TYPE = pa.struct(
    {
        "content_position": pa.int32(),
        "content": pa.string(),
        "blocks": BLOCKS_TYPE,
        "raw_title": pa.string(),
        "meta_position": pa.int32(),
        "meta_value": pa.string(),
        "base_href": pa.string(),
        "hrefs": pa.list_(pa.list_(pa.string())),
    }
)


@dataclass(frozen=True)
class ParseOptions:
    """The fields to extract from each response body.

    ``content`` sets the output for the content node: ``found`` (presence only), ``text`` or ``markdown``.
    ``links`` and ``sitemaps`` are SQL predicates selecting the rows to extract links and sitemaps from.
    """

    content: Literal["found", "text", "markdown"] | None = "found"
    title: bool = False
    updated_at: bool = False
    links: str = "false"
    sitemaps: str | None = None


FULL_PAGE = ParseOptions("markdown", title=True, updated_at=True)


class _SourceParser:
    """Extracts fields from documents using one source's compiled selectors."""

    def __init__(self, rules_json: str, options: ParseOptions):
        rules = loads(rules_json)
        self._reading = options
        self._content = [text and Selector(text) for text in rules["content_selectors"]]
        self._title = Selector(rules["title_selector"])
        self._meta_names = rules.get("updated_meta_names", [])
        self._links = [
            text and Selector(text) for text in rules.get("link_selectors", [])
        ]
        self._base = Selector("base::attr(href)")

    def page(self, document: Document) -> dict:
        for position, selector in enumerate(self._content, 1):
            if selector and (nodes := document.select(selector)):
                return {"content_position": position, **self._parts(document, nodes[0])}
        return {}

    def _parts(self, document: Document, node: int) -> dict:
        fields = self._update_time(document) if self._reading.updated_at else {}
        content_format = self._reading.content
        if content_format == "text":
            fields["content"] = document.text(node)
        elif content_format != "found":
            fields["blocks"] = OutlineParser(document).blocks(node)
        if self._reading.title:
            fields["raw_title"] = next(iter(document.values(self._title)), None) or None
        return fields

    def _update_time(self, document: Document) -> dict:
        tags = map(document.attributes, reversed(document.elements("meta")))
        first_content_by_name = {
            tag["name"]: tag["content"]
            for tag in tags
            if "name" in tag and "content" in tag
        }
        for position, name in enumerate(self._meta_names, 1):
            if first_content_by_name.get(name):
                return {
                    "meta_position": position,
                    "meta_value": first_content_by_name[name],
                }
        return {}

    def links(self, document: Document) -> dict:
        return {
            "base_href": next(iter(document.values(self._base)), None),
            "hrefs": [
                document.values(selector) if selector else []
                for selector in self._links
            ],
        }


def _parse_bodies(responses_with_rules: DataFrame, options: ParseOptions) -> DataFrame:
    def parse_batch(
        bodies: pa.Array, rules: pa.Array, page_flags: pa.Array, link_flags: pa.Array
    ) -> pa.Array:
        encoded_rules = rules.dictionary_encode()
        parsers = [
            _SourceParser(rules_json, options)
            for rules_json in encoded_rules.dictionary.to_pylist()
        ]

        def parse_body(
            body: str | None, parser_index: int, include_page: bool, include_links: bool
        ) -> dict:
            document = Document(body or "")
            parser = parsers[parser_index]
            page = parser.page(document) if include_page else {}
            return page | parser.links(document) if include_links else page

        return map_texts(
            parse_body,
            _PARSED_BODY_TYPE,
            bodies,
            encoded_rules.indices,
            page_flags,
            link_flags,
        )

    flagged = responses_with_rules.selectExpr(
        "*",
        f"{REJECTION_REASON_SQL} AS gate",
        f"({options.links}) AND {_MAY_HAVE_LINKS} AS for_links",
    )
    page_predicate = "gate IS NULL" if options.content else "false"
    # Mark the UDF nondeterministic so Spark does not parse a body again to evaluate a filter on the result.
    parse_udf = F.arrow_udf(
        parse_batch, from_arrow_type(_PARSED_BODY_TYPE)
    ).asNondeterministic()
    body = F.expr(f"IF({page_predicate} OR for_links, {VALID_UTF8_BODY}, NULL)")
    parsed_columns = {
        "parts": parse_udf(body, "rules", F.expr(page_predicate), "for_links")
    }
    if options.sitemaps:
        parsed_columns["sitemap"] = parse_sitemap_body(
            f"({options.sitemaps}) AND {MAY_BE_SITEMAP}"
        )
    outcome_sql = "coalesce(gate, IF(parts.content_position IS NULL, 'no_content', 'page')) AS outcome"
    parsed = flagged.withColumns(parsed_columns).selectExpr(
        "* EXCEPT (rules, gate, for_links, parts)", outcome_sql, "parts.*"
    )
    if options.content == "markdown":
        parsed = parsed.withColumn("content", render_markdown("blocks"))
    return parsed.drop("blocks")


def parse_responses(
    responses: DataFrame, sources: DataFrame, options: ParseOptions, only: str = "true"
) -> DataFrame:
    """Parse routed responses matching the SQL predicate ``only``, adding ``outcome`` and the raw extracted fields.

    The outcome is ``page`` or the first applicable rejection reason: ``failed``, ``excluded``, ``not_html`` or
    ``no_content``.
    """
    validate_sources(sources)
    routed = route_to_sources(
        spread(responses, "fetch_id"), sources.selectExpr("*", _RULES_JSON_SQL)
    )
    return _parse_bodies(routed.where(only), options)


def _parse_pages(
    responses: DataFrame, sources: DataFrame, options: ParseOptions
) -> DataFrame:
    return parse_responses(responses, sources, options, only=IS_SUCCESS_STATUS).where(
        "outcome = 'page'"
    )


def extract_content(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each page's first matching content selector and the text of its first match."""
    return _parse_pages(responses, sources, ParseOptions("text")).select(
        "source_name",
        "fetch_id",
        F.expr("element_at(content_selectors, content_position) AS selector"),
        squash("content").alias("content_text"),
    )


def extract_markdown(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Convert each page's content node to normalized Markdown."""
    pages = _parse_pages(responses, sources, ParseOptions("markdown"))
    return pages.selectExpr(
        "source_name", "fetch_id", "url", "content AS markdown_content"
    )


def extract_title(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Extract each page's title from the title selector's first value, falling back to the URL."""
    return _parse_pages(responses, sources, ParseOptions(title=True)).select(
        "source_name",
        "fetch_id",
        normalize_text(F.coalesce("raw_title", "url")).alias("title"),
        F.expr("raw_title IS NULL AS from_url"),
    )


def extract_updated_at(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each page's update time as a string, with the name of the meta tag it came from."""
    return _parse_pages(responses, sources, ParseOptions(updated_at=True)).select(
        "source_name",
        "fetch_id",
        F.expr("element_at(updated_meta_names, meta_position) AS meta_name"),
        normalize_text("meta_value").alias("updated_at"),
    )


def with_link_base(parsed: DataFrame) -> DataFrame:
    """Add ``base``, the base URL for resolving a parsed response's links."""
    return parsed.withColumn(
        "base", F.nvl2("base_href", resolve_url("url", "base_href"), "url")
    )


def extract_links(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Explode routed responses by link, adding ``selector_position``, ``link_position``, ``href`` and ``link_url``."""
    parsed = parse_responses(
        responses,
        sources,
        ParseOptions(content=None, links="true"),
        only=_MAY_HAVE_LINKS,
    )
    indexed_links = F.expr(
        """flatten(transform(hrefs, (values, i) -> transform(values, (href, j) ->
        struct(i + 1 AS selector_position, j + 1 AS link_position, href AS href))))"""
    )
    # Resolve URLs before exploding the array so downstream filters on link_url do not recompute them.
    links = F.transform(
        indexed_links,
        lambda link: link.withField("link_url", resolve_url("base", link["href"])),
    )
    return with_link_base(parsed).select("*", F.inline(links))


def to_page_records(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project responses parsed with `FULL_PAGE` to ``passthrough_columns`` followed by the eight page columns."""
    derived_columns = {
        "page_id": page_id("url"),
        "title": normalize_text(F.coalesce("raw_title", "url")),
        "plain_text_content": plain_text("content"),
        "updated_at": normalize_text("meta_value"),
        "content_hash": content_hash("content"),
    }
    column_renames = {
        "source_name": "source_system",
        "url": "source_url",
        "content": "markdown_content",
    }
    return (
        parsed.withColumns(derived_columns)
        .withColumnsRenamed(column_renames)
        .select(*passthrough_columns, *PAGE_COLUMNS)
    )


def build_pages(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Build a page record, including ``fetch_id``, for every response that is not rejected. Supports streaming input."""
    return to_page_records(_parse_pages(responses, sources, FULL_PAGE), "fetch_id")


def build_pages_from_html(
    documents: DataFrame, source_name: str, content_selector: str, title_selector: str
) -> DataFrame:
    """Build page records from ``fetch_id``, ``url`` and ``body`` columns, using the same selectors for every host."""
    for selector in (content_selector, title_selector):
        Selector(selector)
    null_array = F.lit(None).cast("array<string>")
    rule_columns = {
        "source_name": F.lit(source_name),
        "status": F.lit(200),
        "content_type": F.lit("text/html"),
        "content_selectors": F.array(F.lit(content_selector)),
        "title_selector": F.lit(title_selector),
        **dict.fromkeys(
            ("updated_meta_names", "exclude_url_prefixes", "link_selectors"), null_array
        ),
    }
    documents_with_rules = (
        spread(documents.where("url IS NOT NULL"), "fetch_id")
        .withColumns(rule_columns)
        .selectExpr("*", _RULES_JSON_SQL)
    )
    return to_page_records(
        _parse_bodies(documents_with_rules, FULL_PAGE).where("outcome = 'page'"),
        "fetch_id",
    )
