"""Parse, serve and analyze the requests in the search service's call log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.json_values import json_type_sql, parse_json_strict
from sitecorpus.operators.indexing import SearchIndex
from sitecorpus.operators.pages import (
    BROWSE_LIMIT,
    REQUEST_SCOPE_SQL,
    PAGE_SCOPES_SQL,
    browse_many,
)
from sitecorpus.operators.scoring import SEARCH_LIMIT, distinct_terms
from sitecorpus.operators.search import search_many
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage

VALID_SEARCH = "tool = 'search_docs' AND problem IS NULL"
VALID_FETCH = "tool = 'fetch_doc' AND problem IS NULL"

_ARGUMENTS_SCHEMA = (
    "struct<query variant, page_id variant, `limit` variant, source variant>"
)
_ACCEPTS_LIMIT = "tool IN ('search_docs', 'browse_docs')"
_VALIDATION_ERROR_SQL = f"""
    CASE WHEN tool NOT IN ('search_docs', 'fetch_doc', 'browse_docs', 'kb_info', 'health') THEN 'unknown_tool'
         WHEN given IS NULL THEN 'bad_json'
         WHEN tool = 'search_docs' AND {json_type_sql("given.query")} != 'STRING'
           OR tool = 'fetch_doc' AND {json_type_sql("given.page_id")} != 'STRING'
           OR {_ACCEPTS_LIMIT} AND array_contains(names, 'source')
              AND {json_type_sql("given.source")} NOT IN ('STRING', 'VOID')
           OR {_ACCEPTS_LIMIT} AND array_contains(names, 'limit')
              AND ({json_type_sql("given.limit")} != 'BIGINT' OR coalesce(try_cast(given.limit AS int), -1) < 0)
         THEN 'bad_arguments' END"""


def parse_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate and validate calls, returning typed arguments for valid calls and a ``problem`` for invalid ones.

    Also supports streaming DataFrames, in which case Spark keeps previously seen call IDs in state.
    """
    deduplicated = calls.dropDuplicates(["call_id"]).fillna({"arguments": "{}"})
    validated = deduplicated.withColumns(
        {
            "given": parse_json_strict("arguments", _ARGUMENTS_SCHEMA),
            "names": F.json_object_keys("arguments"),
        }
    ).selectExpr("*", f"{_VALIDATION_ERROR_SQL} AS problem")
    default_limit_sql = f"IF(tool = 'search_docs', {SEARCH_LIMIT}, {BROWSE_LIMIT})"
    typed_args_sql = f"""struct(
        problem,
        IF({VALID_SEARCH}, string(given.query), NULL) AS query_text,
        IF({VALID_FETCH}, string(given.page_id), NULL) AS page_id,
        IF({_ACCEPTS_LIMIT} AND problem IS NULL, coalesce(int(given.limit), {default_limit_sql}), NULL) AS row_limit,
        IF({_ACCEPTS_LIMIT} AND problem IS NULL, nullif(string(given.source), ''), NULL) AS source_filter)"""
    # inline() blocks predicate pushdown on these columns; otherwise each filter would reparse the JSON several times.
    return validated.selectExpr(
        "call_id", "called_at", "session_id", "tool", f"inline(array({typed_args_sql}))"
    )


def serve_calls(
    calls: DataFrame, pages: DataFrame, index: SearchIndex, total_pages: int
) -> DataFrame:
    """Return the ``outcome`` of each parsed call, plus ordered ``result_ids`` and ``page_count`` for successful calls.

    Identical requests are evaluated only once. ``total_pages`` is the page count reported by ``kb_info`` calls.
    """
    request_columns = ["tool", "query_text", "page_id", "row_limit", "source_filter"]
    calls = stage(
        calls.selectExpr(
            "*", f"to_json(struct({', '.join(request_columns)})) AS request"
        )
    )
    calls_by_request = calls.filter("problem IS NULL").groupBy(
        "request", *request_columns
    )
    requests = stage(calls_by_request.agg(F.expr("min(call_id) AS request_id")))

    search_results = search_many(
        index, requests.filter("tool = 'search_docs'"), "request_id", described=False
    )
    browse_results = browse_many(
        pages, requests.filter("tool = 'browse_docs'"), "request_id"
    )
    fetch_results = (
        requests.filter("tool = 'fetch_doc'")
        .join(index.pages, "page_id", "left_semi")
        .withColumn("rank", F.lit(1))
    )
    results = reduce(
        DataFrame.union,
        (
            df.select("request_id", "rank", "page_id")
            for df in (search_results, browse_results, fetch_results)
        ),
    )
    # The size of each collected list is bounded by its request's row limit.
    ranked_ids = F.expr(
        "sort_array(collect_list(struct(rank, page_id))).page_id AS ids"
    )
    responses = (
        results.groupBy("request_id")
        .agg(ranked_ids)
        .join(requests, "request_id")
        .select("request", "ids")
    )

    outcome_sql = "coalesce(problem, IF(tool = 'fetch_doc' AND ids IS NULL, 'unknown_page', 'ok'))"
    return lookup_join(
        calls, responses, ["request"], "left", split_by="call_id"
    ).selectExpr(
        "call_id",
        "tool",
        f"{outcome_sql} AS outcome",
        "IF(outcome = 'ok', coalesce(ids, array()), NULL) AS result_ids",
        f"IF(outcome = 'ok' AND tool = 'kb_info', {total_pages}L, array_size(result_ids)) AS page_count",
    )


def find_zero_hit_searches(calls: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the parsed search queries that match no pages, with the ``reason`` and usage metrics for each."""
    query_key = ["query_text", "scope"]
    usage = stage(
        calls.filter(VALID_SEARCH)
        .groupBy("query_text", F.expr(REQUEST_SCOPE_SQL))
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr("count(DISTINCT session_id) AS session_count"),
            F.expr("max(called_at) AS last_called_at"),
        )
    )
    query_terms = usage.withColumn(
        "term", F.explode_outer(distinct_terms("query_text"))
    )
    # Look up each term both in the whole corpus and in the source that the query filters on.
    scoped_terms = query_terms.selectExpr(
        "* EXCEPT (scope)", "scope AS own_scope", "explode(array('', scope)) AS scope"
    )
    indexed_terms = (
        postings.select("term", "source_system")
        .distinct()
        .selectExpr("term", PAGE_SCOPES_SQL, "true AS held")
        .distinct()
    )
    reason_sql = """
        CASE WHEN count(term) = 0 THEN 'no_terms' WHEN count(held) = 0 THEN 'unknown_terms' ELSE 'filtered_out' END"""
    metric_columns = [column for column in usage.columns if column not in query_key]
    return (
        lookup_join(
            scoped_terms,
            indexed_terms,
            ["term", "scope"],
            "left",
            split_by="query_text",
        )
        .groupBy("query_text", "own_scope", *metric_columns)
        .agg(
            F.expr(f"{reason_sql} AS reason"),
            F.expr("count_if(held AND scope = own_scope) AS matching_terms"),
        )
        .filter("matching_terms = 0")
        .selectExpr(
            "query_text", "own_scope AS source_filter", "reason", *metric_columns
        )
    )


def attribute_fetches(calls: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Attribute each fetch to the latest preceding search in its session, if it falls within the attribution window.

    Returns ``search_call_id`` and ``page_id``. To avoid skew from busy clients, sessions are split into time buckets
    of the window's length. The matching search is then either in the fetch's bucket or is the last search of the
    previous bucket, which is carried forward.
    """
    window_micros = window_seconds * 1_000_000
    events = calls.filter(
        f"session_id IS NOT NULL AND ({VALID_SEARCH} OR {VALID_FETCH})"
    ).selectExpr(
        "session_id",
        "page_id",
        "struct(unix_micros(called_at) AS micros, call_id) AS moment",
        f"(moment.micros - pmod(moment.micros, {window_micros}L)) DIV {window_micros}L AS slot",
    )
    previous_bucket_searches = (
        events.filter("page_id IS NULL")
        .groupBy("session_id", F.expr("slot + 1 AS slot"))
        .agg(F.expr("max(moment) AS moment"))
    )
    last_search_sql = "max(IF(page_id IS NULL, moment, NULL)) OVER (PARTITION BY session_id, slot ORDER BY moment)"
    return (
        events.unionByName(previous_bucket_searches, allowMissingColumns=True)
        .selectExpr("*", f"{last_search_sql} AS search")
        .filter(
            f"page_id IS NOT NULL AND moment.micros - search.micros <= {window_micros}L"
        )
        .selectExpr("search.call_id AS search_call_id", "page_id")
    )


def compute_search_conversions(calls: DataFrame, index: SearchIndex) -> DataFrame:
    """Return the hit count, attributed fetch count and best fetched rank for each parsed search."""
    calls = stage(calls)
    searches = calls.filter(VALID_SEARCH)
    hits = search_many(index, searches, "call_id", described=False).drop("score")
    fetches = attribute_fetches(calls).withColumnRenamed("search_call_id", "call_id")
    conversions = (
        hits.unionByName(fetches, allowMissingColumns=True)
        .groupBy("call_id", "page_id")
        .agg(F.expr("min(rank) AS rank"), F.expr("count_if(rank IS NULL) AS fetches"))
        .groupBy("call_id")
        .agg(
            F.expr("count(rank) AS hit_count"),
            F.expr("sum(fetches) AS fetch_count"),
            F.expr("min(IF(fetches > 0, rank, NULL)) AS best_fetched_rank"),
        )
    )
    report = searches.select("call_id", "query_text").join(
        conversions, "call_id", "left"
    )
    return report.fillna(0, ["hit_count", "fetch_count"])
