"""Rerank the top BM25 hits with a model trained on graded relevance judgments.

BM25 treats a page as a single bag of words. The reranker also considers whether query terms appear in the title, in
prose or only in links, which distinguishes a page about the topic from a listing page that links to it.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.analysis import terms
from sitecorpus.learning.linear import LinearModel
from sitecorpus.operators.indexing import SearchIndex
from sitecorpus.operators.scoring import (
    SEARCH_LIMIT,
    get_top_hits,
    bm25_weight_sql,
    distinct_terms,
    match_postings,
)
from sitecorpus.operators.search import enrich_hits, join_pages
from sitecorpus.runtime.ranking import top_per_group
from sitecorpus.runtime.staging import stage, stage_with_totals

MAX_CANDIDATES = 50
RIDGE_STRENGTHS = (0.2, 0.02, 0.002)

_FEATURES = {
    "relative_score": "bm25_score / best_score",
    "rank_discount": "1 / log2(bm25_rank + 1)",
    "term_coverage": "matched_terms / size(asked)",
    "title_coverage": "size(array_intersect(asked, title_terms)) / size(asked)",
    "in_prose": "int(occurrences > linked)",
    "log_occurrences": "log1p(occurrences)",
    "log_prose_occurrences": "log1p(occurrences - linked)",
    "log_length": "log1p(doc_len)",
    "link_share": "size(link_terms) / doc_len",
}
_LINKS = r"array_join(regexp_extract_all(plain_text_content, r'\[[^\[\]]*+\]\([^()]*+\)', 0), ' ')"


def retrieve_candidates(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return the top `MAX_CANDIDATES` hits per query with ``bm25_rank``, ``bm25_score`` and the feature columns."""
    scores = (
        match_postings(index, queries, "query_id")
        .groupBy("query_id", "page_id")
        .agg(
            F.expr(f"sum({bm25_weight_sql(index)}) AS score"),
            F.expr("count(*) AS matched_terms"),
            F.expr("sum(tf) AS occurrences"),
        )
    )
    hits = stage(
        get_top_hits(scores, ["query_id"], MAX_CANDIDATES)
        .selectExpr("*", "max(score) OVER (PARTITION BY query_id) AS best_score")
        .withColumnsRenamed({"rank": "bm25_rank", "score": "bm25_score"})
        .join(
            queries.select("query_id", distinct_terms("query_text").alias("asked")),
            "query_id",
        )
    )
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    return (
        join_pages(hits, index, _extract_page_fields, split_by="query_id")
        .selectExpr(
            "*",
            "size(filter(link_terms, term -> array_contains(asked, term))) AS linked",
        )
        .selectExpr("query_id", "page_id", "bm25_rank", "bm25_score", *feature_exprs)
    )


def _extract_page_fields(pages: DataFrame) -> DataFrame:
    term_cols = {"title_terms": terms("title"), "link_terms": terms(F.expr(_LINKS))}
    return pages.withColumns(term_cols).select("page_id", "doc_len", *term_cols)


def train_reranker(training_candidates: DataFrame, judgments: DataFrame) -> LinearModel:
    """Fit a ridge regression to the relevance grades, tuning regularization on a held-out third of the queries.

    Falls back to the BM25 score if there are fewer than two distinct labels.
    """
    labeled = training_candidates.join(
        judgments, ["query_id", "page_id"], "left"
    ).selectExpr(
        *_FEATURES,
        "pmod(xxhash64(query_id), 3) = 0 AS validating",
        "double(coalesce(grade, 0)) AS label",
        # Downweight queries with no relevant candidate: they were probably never judged, so their zeros are unreliable.
        "IF(count(grade) OVER (PARTITION BY query_id) > 0, 1D, 0.01D) AS weight",
    )
    examples, totals = stage_with_totals(
        labeled,
        varied="min(label) < max(label)",
        divisible="bool_or(validating) AND min(IF(validating, NULL, label)) < max(IF(validating, NULL, label))",
    )
    if not totals["varied"]:
        return LinearModel({"bm25_score": 1.0})

    def fit(train_df: DataFrame, reg_param: float) -> LinearModel:
        ridge = LinearRegression(
            solver="normal", weightCol="weight", regParam=reg_param
        )
        return LinearModel.fit(ridge, train_df, _FEATURES)

    def validation_error(reg_param: float) -> float:
        score_sql = fit(examples.filter("NOT validating"), reg_param).score
        return (
            examples.filter("validating")
            .selectExpr(f"round(sum(weight * pow({score_sql} - label, 2)), 6)")
            .first()[0]
        )

    return fit(
        examples,
        (
            min(RIDGE_STRENGTHS, key=validation_error)
            if totals["divisible"]
            else RIDGE_STRENGTHS[0]
        ),
    )


def rerank(candidates: DataFrame, model: LinearModel) -> DataFrame:
    """Rank the output of `retrieve_candidates` by ``model_score`` within each query, adding ``new_rank``."""
    scored = candidates.selectExpr(
        "query_id",
        "page_id",
        "bm25_rank",
        "bm25_score",
        f"{model.score} AS model_score",
    )
    return top_per_group(
        scored,
        ["query_id"],
        ["model_score DESC", "bm25_rank"],
        MAX_CANDIDATES,
        "new_rank",
    )


def reranked_search(
    index: SearchIndex, model: LinearModel, query: str, limit: int = SEARCH_LIMIT
) -> DataFrame:
    """Rerank a query's top `MAX_CANDIDATES` hits and return the best ``limit`` in rank order, with snippets."""
    if not 0 <= limit <= MAX_CANDIDATES:
        raise ValueError(f"A reranked search gives 0 to {MAX_CANDIDATES} hits: {limit}")
    queries = index.spark.range(1).select(
        F.col("id").alias("query_id"), F.lit(query).alias("query_text")
    )
    top_hits = rerank(retrieve_candidates(index, queries), model).filter(
        f"new_rank <= {limit}"
    )
    hits = stage(
        top_hits.selectExpr("new_rank AS rank", "page_id", "model_score AS score")
    )
    return enrich_hits(index, hits, query).orderBy("rank").limit(limit)
