"""Page table operations: deduplication, lookups, listings, counts and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sitecorpus.functions.text import content_hash, plain_text, tidy_markdown
from sitecorpus.functions.urls import page_id
from sitecorpus.runtime.bloom import apply_bloom_filter
from sitecorpus.runtime.ranking import (
    first_per_group,
    top_by_group_limit,
    top_per_group,
)
from sitecorpus.runtime.skew import lookup_join, spread
from sitecorpus.runtime.staging import stage, stage_with_totals

PAGE_DEDUP_ORDER = (
    "source_url",
    "source_system",
    "content_hash",
    "title",
    "updated_at",
    "markdown_content",
    "plain_text_content",
)
"""Sort order for deduplication: the first row for each page id is kept."""

PAGE_METADATA_SQL = "struct(source_url, source_system, content_hash, title, updated_at IS NULL, updated_at)"
"""Page metadata, without content, as a struct that sorts in `PAGE_DEDUP_ORDER`. The flag sorts null update times last."""

LISTING_COLUMNS = ("page_id", "title", "source_system", "source_url", "updated_at")
FETCH_COLUMNS = (
    "page_id",
    "title",
    "markdown_content",
    "source_system",
    "source_url",
    "updated_at",
    "content_hash",
)
BROWSE_LIMIT = 50

REQUEST_SCOPE_SQL = "coalesce(source_filter, '') AS scope"
PAGE_SCOPES_SQL = (
    "explode(IF(source_system = '', array(''), array('', source_system))) AS scope"
)
"""Explodes a page into its scopes: its own source, and ``''`` for requests with no source filter."""

_BROWSE_ORDER = ("source_system", "title", "page_id", "source_url", "updated_at")
_UNKNOWN_PAGE_PREFIX = "Unknown page_id: "

FETCH_ERROR_SQL = (
    f"IF(source_url IS NULL, concat('{_UNKNOWN_PAGE_PREFIX}', page_id), NULL) AS error"
)


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by page id, keeping the row used by fetch and search. Different URLs and sources can share an id."""
    return first_per_group(pages, ["page_id"], PAGE_DEDUP_ORDER)


def dedupe_plain_text_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate like `dedupe_pages`, but drop the Markdown.

    Markdown is shuffled only for the few ids that need it as a tiebreaker between different plain texts.
    """
    tie_flags = pages.groupBy("page_id", F.expr(f"xxhash64({PAGE_METADATA_SQL})")).agg(
        F.expr(
            "min(xxhash64(plain_text_content)) != max(xxhash64(plain_text_content)) AS tied"
        )
    )
    tied_ids, totals = stage_with_totals(
        tie_flags.filter("tied").select("page_id", "tied").distinct(), ids="count(*)"
    )
    sort_columns = [
        column for column in PAGE_DEDUP_ORDER if column != "markdown_content"
    ]
    if totals["ids"]:
        flagged_pages = lookup_join(
            pages, tied_ids, ["page_id"], "left", split_by="source_url, content_hash"
        )
        pages = flagged_pages.selectExpr(
            "* EXCEPT (tied)", "IF(tied, markdown_content, NULL) AS tie_breaker"
        )
        sort_columns.insert(-1, "tie_breaker")
    return first_per_group(
        pages.drop("markdown_content"), ["page_id"], sort_columns
    ).drop("tie_breaker")


def count_id_collisions(pages: DataFrame) -> DataFrame:
    """Count rows, distinct URLs and distinct content hashes per page id, with the deduplicated row's metadata."""
    metadata_columns = (
        "source_system",
        "source_url",
        "title",
        "updated_at",
        "content_hash",
    )
    id_counts = pages.groupBy("page_id").agg(
        F.expr(f"min({PAGE_METADATA_SQL}) AS kept"),
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT source_url) AS url_count"),
        F.expr("count(DISTINCT content_hash) AS hash_count"),
    )
    return id_counts.select(
        "page_id",
        *(f"kept.{name}" for name in metadata_columns),
        "row_count",
        "url_count",
        "hash_count",
    )


def filter_by_source(pages: DataFrame, source: str | None) -> DataFrame:
    """Filter pages to one source, or return all rows if ``source`` is None or empty."""
    return pages.filter(pages.source_system == source) if source else pages


def browse(
    pages: DataFrame, limit: int = BROWSE_LIMIT, source: str | None = None
) -> DataFrame:
    """List the first ``limit`` pages by source and title, numbered by ``position``. Duplicate rows are kept."""
    ranked_pages = top_per_group(
        filter_by_source(pages, source).select(*LISTING_COLUMNS),
        [],
        _BROWSE_ORDER,
        limit,
        "position",
    )
    return ranked_pages.select("position", *LISTING_COLUMNS)


def browse_by_source(pages: DataFrame, limit: int = BROWSE_LIMIT) -> DataFrame:
    """Return the `browse` listing for every source."""
    ranked_pages = top_per_group(
        pages.select(*LISTING_COLUMNS),
        ["source_system"],
        _BROWSE_ORDER[1:],
        limit,
        "position",
    )
    return ranked_pages.select(
        "source_system", "position", "page_id", "title", "source_url", "updated_at"
    )


def browse_many(pages: DataFrame, requests: DataFrame, key_column: str) -> DataFrame:
    """Return a `browse` listing per request (``key_column``, ``row_limit``, ``source_filter``), numbered by ``rank``."""
    scoped_requests = requests.selectExpr(key_column, "row_limit", REQUEST_SCOPE_SQL)
    scope_limits = scoped_requests.groupBy("scope").agg(
        F.expr("max(row_limit) AS depth")
    )
    scope_limits, totals = stage_with_totals(
        scope_limits, deepest="coalesce(max(depth), 0)"
    )
    scoped_pages = lookup_join(
        pages.selectExpr(*LISTING_COLUMNS, PAGE_SCOPES_SQL),
        scope_limits,
        ["scope"],
        "inner",
        split_by="page_id",
    )
    ranked_pages = top_by_group_limit(
        scoped_pages, ["scope"], _BROWSE_ORDER, "depth", totals["deepest"]
    )
    requested_ranks = scoped_requests.join(
        ranked_pages.groupBy("scope").count(), "scope"
    ).selectExpr(
        key_column,
        "scope",
        "explode(IF(row_limit > 0, sequence(1, int(least(row_limit, count))), NULL)) AS rank",
    )
    return lookup_join(
        requested_ranks, ranked_pages, ["scope", "rank"], "inner", split_by=key_column
    ).select(key_column, "rank", *LISTING_COLUMNS)


def _dedupe_for_fetch(pages: DataFrame) -> DataFrame:
    """Deduplicate like `dedupe_pages` on `FETCH_COLUMNS` alone. Plain text only breaks ties when all of those match."""
    return first_per_group(
        pages.select(*FETCH_COLUMNS), ["page_id"], PAGE_DEDUP_ORDER[:-1]
    )


def fetch_page(pages: DataFrame, requested_id: str) -> Row:
    """Look up a page by exact id, including its Markdown."""
    page = _dedupe_for_fetch(pages.filter(pages.page_id == requested_id)).first()
    if page is None:
        raise ValueError(_UNKNOWN_PAGE_PREFIX + requested_id)
    return page


def prefilter_pages(pages: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the deduplicated page for each ``page_id`` in ``requested_ids``, a materialized table of any size.

    The result may include a few Bloom filter false positives. All other pages are dropped before the shuffle.
    """
    return _dedupe_for_fetch(apply_bloom_filter(pages, requested_ids, "page_id"))


def with_page_columns(
    requests: DataFrame, pages: DataFrame, key_column: str
) -> DataFrame:
    """Left join `FETCH_COLUMNS` onto materialized ``requests`` by ``page_id``. The columns are null for unknown ids."""
    return lookup_join(
        requests,
        stage(prefilter_pages(pages, requests)),
        ["page_id"],
        "left",
        split_by=key_column,
    )


def fetch_many(pages: DataFrame, requests: DataFrame, key_column: str) -> DataFrame:
    """Look up the page for each request (``key_column``, ``page_id``), with a per-row ``error`` for unknown ids."""
    return with_page_columns(
        stage(requests.select(key_column, "page_id")), pages, key_column
    ).selectExpr(key_column, *FETCH_COLUMNS, FETCH_ERROR_SQL)


def page_counts(pages: DataFrame) -> DataFrame:
    """Count rows per source, plus a grand total row with a null source."""
    return pages.rollup("source_system").agg(F.expr("count(*) AS page_count"))


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Find rows whose id, Markdown, plain text or content hash differs from its recomputed value."""
    checks = {
        "bad_id": page_id("source_url") != pages.page_id,
        "untidy": tidy_markdown("markdown_content") != pages.markdown_content,
        "bad_plain_text": plain_text("markdown_content") != pages.plain_text_content,
        "bad_hash": content_hash("markdown_content") != pages.content_hash,
    }
    checked_pages = spread(pages).withColumns(checks)
    # Use inline instead of a filter, since predicate pushdown would evaluate each check twice.
    invalid_rows_sql = (
        f"inline(IF({' OR '.join(checks)}, array(struct({', '.join(checks)})), NULL))"
    )
    return checked_pages.selectExpr(
        "page_id", "source_system", "source_url", invalid_rows_sql
    )


def compute_page_freshness(pages: DataFrame, stale_before: date) -> DataFrame:
    """Count dated and stale pages per source. A page is dated if ``updated_at`` starts with a valid ``yyyy-mm-dd``."""
    date_sql = r"try_cast(regexp_extract(updated_at, r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}', 0) AS date)"
    page_dates = pages.selectExpr(
        "source_system",
        f"{date_sql} AS day",
        "coalesce(updated_at, '') = '' AS undated",
    )
    return page_dates.groupBy("source_system").agg(
        F.expr("count(*) AS page_count"),
        F.expr("count(day) AS dated_count"),
        F.expr("count_if(undated) AS undated_count"),
        F.expr("count_if(day IS NULL AND NOT undated) AS unreadable_count"),
        F.expr(f"count_if(day < DATE '{stale_before.isoformat()}') AS stale_count"),
        F.expr("min(day) AS oldest"),
        F.expr("max(day) AS newest"),
    )
