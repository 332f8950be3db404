"""Search, fetch and browse queries, plus usage and quality reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators import calls, evaluation, pages, scoring, search
from sitecorpus.operators.indexing import index_pages, index_texts
from sitecorpus.operators.versions import apply_latest_builds
from sitecorpus.plans.knowledge_base import KnowledgeBase, search_html
from sitecorpus.queries.index import postings
from sitecorpus.queries.inputs import (
    build_corpus_index,
    read_published_and_nightly,
    read_queries_and_labels,
    write_scratch_index,
    write_scratch_snapshot,
)
from sitecorpus.runtime.staging import new_scratch_path, store_with_totals
from sitecorpus.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def _read_parsed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.parse_calls(read_table(spark, data_dir, "tool_calls"))


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.to_search_requests(read_table(spark, data_dir, "search_queries"))


def search_docs(
    spark: SparkSession, data_dir: str, query: str = "Brålvarna och tvensk"
) -> DataFrame:
    """Return the top 10 corpus pages for a query, with scores and snippets."""
    return search.search(write_scratch_index(spark, data_dir), query)


def search_raw_pages(
    spark: SparkSession, data_dir: str, query: str = "that tion"
) -> DataFrame:
    """Return the top 10 hits for a query over a table of raw HTML pages."""
    return search_html(spark, table_path(data_dir, "pages"), query).drop(
        "source_system", "updated_at"
    )


def search_batch(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Return the hits for each saved query. Queries with a negative limit are rejected and written to ``report``."""
    requests = _read_search_requests(spark, data_dir)
    report = report or new_scratch_path(spark, "rejected-queries")
    _, totals = store_with_totals(
        search.find_invalid_requests(requests), report, queries="count(*)"
    )
    if totals["queries"]:
        logger.warning(
            "Rejected %d queries; the reasons are in %s", totals["queries"], report
        )
    return search.search_many(build_corpus_index(spark, data_dir), requests, "query_id")


def query_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits and full pages for each saved query, using a persisted snapshot and index."""
    folders = write_scratch_snapshot(spark, data_dir), new_scratch_path(spark, "index")
    KnowledgeBase.load(spark, *folders)
    return KnowledgeBase.open(spark, *folders).search_and_fetch(
        _read_search_requests(spark, data_dir), "query_id"
    )


def search_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark passage, without stemming."""
    index = index_texts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    passages = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "text", "query_text"
    )
    hits = scoring.get_top_hits(
        scoring.compute_bm25_scores(index, passages, "item_id"), ["item_id"]
    )
    return hits.selectExpr(
        "item_id", "rank", "page_id AS doc_id", "matched_terms", "score"
    )


def match_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages matching any query term and those matching all terms, per saved query and source."""
    return scoring.count_matches(
        postings(spark, data_dir),
        read_table(spark, data_dir, "search_queries"),
        "query_id",
    )


def bm25_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BM25 score of every matching page for each saved query."""
    return scoring.compute_bm25_scores(
        build_corpus_index(spark, data_dir),
        read_table(spark, data_dir, "search_queries"),
        "query_id",
    )


def approx_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits for each saved query, pruning with precomputed bounds to avoid scoring every match."""
    queries = read_table(spark, data_dir, "search_queries")
    hits = scoring.pruned_search(
        write_scratch_index(spark, data_dir), queries, "query_id"
    )
    return hits.select("query_id", "rank", "page_id", "score")


def snippets(
    spark: SparkSession, data_dir: str, query: str = "BRÅLV c++ från"
) -> DataFrame:
    """Extract a snippet from each page for the given query."""
    pages_with_text = search.with_snippet_text(
        pages.dedupe_pages(read_table(spark, data_dir, "corpus"))
    )
    return search.with_snippet(pages_with_text, F.lit(query)).select(
        "page_id", "hit_offset", "snippet"
    )


def search_rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how publishing the latest builds would change the rankings for the saved queries."""
    corpus, builds = read_published_and_nightly(spark, data_dir)
    index_before = index_pages(corpus)
    index_after = index_pages(apply_latest_builds(corpus, builds))
    return search.compute_rank_drift(
        index_before, index_after, _read_search_requests(spark, data_dir), "query_id"
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG, reciprocal rank and recall for each labelled query."""
    return evaluation.evaluate_search(
        build_corpus_index(spark, data_dir), *read_queries_and_labels(spark, data_dir)
    )


def tune_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ranking quality for each BM25 parameter combination and identify the best one."""
    return evaluation.tune_bm25(
        build_corpus_index(spark, data_dir), *read_queries_and_labels(spark, data_dir)
    )


def browse_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 corpus pages, ordered by source and title."""
    return pages.browse(read_table(spark, data_dir, "corpus"))


def browse_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 pages of each source, ordered by title."""
    return pages.browse_by_source(read_table(spark, data_dir, "corpus"))


def fetch_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page, or an error, for each valid fetch call."""
    fetches = _read_parsed_calls(spark, data_dir).filter(calls.VALID_FETCH)
    return pages.fetch_many(read_table(spark, data_dir, "corpus"), fetches, "call_id")


def fetch_stored_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `fetch_docs`, but use a persisted snapshot and index to read only the files containing requested pages."""
    fetches = _read_parsed_calls(spark, data_dir).filter(calls.VALID_FETCH)
    return KnowledgeBase.load(
        spark, write_scratch_snapshot(spark, data_dir)
    ).fetch_many(fetches, "call_id")


def parse_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate logged calls, parsing their arguments into typed columns."""
    return _read_parsed_calls(spark, data_dir).drop("called_at", "session_id")


def serve_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every logged call from a single loaded snapshot."""
    knowledge_base = KnowledgeBase.load(spark, write_scratch_snapshot(spark, data_dir))
    return knowledge_base.serve(read_table(spark, data_dir, "tool_calls"))


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged searches with no hits and the reason for each."""
    return calls.find_zero_hit_searches(
        _read_parsed_calls(spark, data_dir), postings(spark, data_dir)
    )


def search_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search-to-fetch conversions for each logged search."""
    return calls.compute_search_conversions(
        _read_parsed_calls(spark, data_dir), build_corpus_index(spark, data_dir)
    )
