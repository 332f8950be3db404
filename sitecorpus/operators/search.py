"""Single-query and batch search, returning ranked pages with snippets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.snippets import (
    extract_snippet,
    first_match_offset,
    split_query,
)
from sitecorpus.functions.text import lower_case, squash
from sitecorpus.operators.indexing import SearchIndex
from sitecorpus.operators.pages import (
    LISTING_COLUMNS,
    REQUEST_SCOPE_SQL,
    filter_by_source,
)
from sitecorpus.operators.scoring import (
    SEARCH_LIMIT,
    get_top_hits,
    bm25_weight_sql,
    distinct_terms,
    join_postings,
    weight_query_terms,
)
from sitecorpus.runtime.bloom import apply_bloom_filter
from sitecorpus.runtime.ranking import SHALLOW_LIMIT
from sitecorpus.runtime.skew import is_broadcastable, lookup_join
from sitecorpus.runtime.staging import stage, stage_with_totals

HIT_COLUMNS = ("rank", *LISTING_COLUMNS, "score", "snippet")

# Bucket requests by limit, so one request for a million hits doesn't force others with the same text to scan them all.
_LIMIT_CLASS_SQL = "ceil(log(8, greatest(row_limit, 60))) AS limit_class"


def with_snippet_text(pages: DataFrame) -> DataFrame:
    """Replace ``plain_text_content`` with the two forms that `with_snippet` needs."""
    normalized = pages.withColumn("text", squash("plain_text_content")).drop(
        "plain_text_content"
    )
    return normalized.withColumn("lowered_text", lower_case("text"))


def with_snippet(df: DataFrame, query: Column | str) -> DataFrame:
    """Add ``hit_offset`` and ``snippet``, an excerpt around the first matching word of the raw query."""
    with_offsets = df.withColumn(
        "hit_offset", first_match_offset("lowered_text", split_query(query))
    )
    return with_offsets.withColumn(
        "snippet", extract_snippet("text", F.col("hit_offset"))
    ).drop("text", "lowered_text")


def join_pages(
    hits: DataFrame,
    index: SearchIndex,
    prepare: Callable[[DataFrame], DataFrame],
    split_by: str,
) -> DataFrame:
    """Join staged hits to their pages. ``prepare`` processes each matched page once, plus Bloom filter false positives."""
    pages = prepare(apply_bloom_filter(index.table("pages", hits), hits, "page_id"))
    if is_broadcastable(hits):
        return pages.join(F.broadcast(hits), "page_id")
    return lookup_join(hits, pages, ["page_id"], "inner", split_by=split_by)


def _prepare_snippet_pages(pages: DataFrame) -> DataFrame:
    return with_snippet_text(pages.select(*LISTING_COLUMNS, "plain_text_content"))


def enrich_hits(index: SearchIndex, hits: DataFrame, query: str) -> DataFrame:
    """Enrich one query's staged hits (``rank``, ``page_id`` and ``score``) to the full `HIT_COLUMNS`."""
    return with_snippet(
        join_pages(hits, index, _prepare_snippet_pages, split_by="rank"), F.lit(query)
    ).select(*HIT_COLUMNS)


def search(
    index: SearchIndex, query: str, limit: int = SEARCH_LIMIT, source: str | None = None
) -> DataFrame:
    """Return one query's top pages by rank. The source filter does not affect scores. A negative limit is an error."""
    terms = index.spark.sql("VALUES (1)").select(
        distinct_terms(F.lit(query), index.stemmed).alias("terms")
    )
    # Literal terms enable predicate pushdown, so the Parquet reader skips unrelated data in the files it opens.
    query_terms = terms.selectExpr("explode(terms) AS term")
    is_query_term = F.col("term").isin(terms.first().terms)
    # At most one row per query term, so this is safe to broadcast.
    weights = (
        index.table("terms", query_terms)
        .filter(is_query_term)
        .selectExpr("term", f"{index.idf} AS idf")
    )
    scores = (
        filter_by_source(index.table("postings", query_terms), source)
        .filter(is_query_term)
        .join(F.broadcast(weights), "term")
        .groupBy("page_id")
        .agg(F.expr(f"sum({bm25_weight_sql(index)}) AS score"))
    )
    top_hits, totals = stage_with_totals(
        get_top_hits(scores, [], limit), hits="count(*)"
    )
    hits = enrich_hits(index, top_hits, query)
    # The limit drops no rows. It lets Spark sort a small result in one task, without a range-partition sampling pass.
    return (
        hits.orderBy("rank").limit(totals["hits"])
        if limit <= SHALLOW_LIMIT
        else stage(hits).orderBy("rank")
    )


def search_many(
    index: SearchIndex, requests: DataFrame, key: str, described: bool = True
) -> DataFrame:
    """Search for each row of ``requests``: a unique ``key``, ``query_text``, ``row_limit`` and ``source_filter``.

    Requests with the same text and source and similar limits are deduplicated into one search using the largest limit.
    Returns ``key`` and `HIT_COLUMNS`, or only ``key``, ``rank``, ``page_id`` and ``score`` if ``described`` is false.
    """
    search_keys = ["query_text", "scope", "limit_class"]
    active_requests = requests.filter("row_limit > 0").selectExpr(
        key, "row_limit", "query_text", REQUEST_SCOPE_SQL, _LIMIT_CLASS_SQL
    )
    searches, totals = stage_with_totals(
        active_requests.groupBy(search_keys).agg(
            F.expr(f"min({key}) AS search_id"), F.expr("max(row_limit) AS depth")
        ),
        deepest="coalesce(max(depth), 0)",
    )
    query_terms, term_totals = stage_with_totals(
        weight_query_terms(index, searches, "search_id"), pairs="sum(df)"
    )
    scores = (
        join_postings(
            index.table("postings", query_terms), query_terms, term_totals["pairs"]
        )
        .groupBy("search_id", "depth", "page_id")
        .agg(F.expr(f"sum({bm25_weight_sql(index)}) AS score"))
    )
    hits = stage(
        get_top_hits(scores, ["search_id"], totals["deepest"], own_limit="depth").drop(
            "depth"
        )
    )
    if described:
        pages = join_pages(hits, index, _prepare_snippet_pages, "search_id")
        query_texts = searches.select("search_id", "query_text")
        # A non-broadcast lookup join scans its left side twice, so stage it first.
        pages = pages if is_broadcastable(query_texts) else stage(pages)
        hits = with_snippet(
            lookup_join(pages, query_texts, ["search_id"], "inner", split_by="rank"),
            "query_text",
        )
    request_mapping = lookup_join(
        active_requests, searches, search_keys, "inner", split_by=key
    ).select(key, "row_limit", "search_id")
    return (
        lookup_join(
            request_mapping,
            hits.drop("query_text"),
            ["search_id"],
            "inner",
            split_by=key,
        )
        .filter("rank <= row_limit")
        .select(key, *(HIT_COLUMNS if described else ("rank", "page_id", "score")))
    )


def to_search_requests(queries: DataFrame) -> DataFrame:
    """Convert saved queries to search requests: ``k`` becomes ``row_limit``, defaulting to 10 when null."""
    return queries.selectExpr(
        "query_id",
        "query_text",
        f"coalesce(k, {SEARCH_LIMIT}) AS row_limit",
        "source_filter",
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests that `search_many` skips, with the ``reason``."""
    return requests.filter("row_limit < 0").selectExpr(
        "*", "'negative limit' AS reason"
    )


def compute_rank_drift(
    old_index: SearchIndex, new_index: SearchIndex, requests: DataFrame, key: str
) -> DataFrame:
    """Classify each hit's rank change between two indexes as ``entered``, ``left``, ``up``, ``down`` or ``same``."""
    old_hits, new_hits = (
        search_many(index, requests, key, described=False).toDF(
            key, f"rank_{suffix}", "page_id", f"score_{suffix}"
        )
        for index, suffix in ((old_index, "before"), (new_index, "after"))
    )
    movement_sql = """
        CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
             WHEN rank_after < rank_before THEN 'up' WHEN rank_after > rank_before THEN 'down' ELSE 'same' END"""
    return old_hits.join(new_hits, [key, "page_id"], "full").selectExpr(
        key,
        "page_id",
        "rank_before",
        "rank_after",
        "score_before",
        "score_after",
        f"{movement_sql} AS movement",
    )
