"""Evaluate rankings against relevance judgments and tune the BM25 parameters ``k1`` and ``b``."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.indexing import SearchIndex
from sitecorpus.operators.scoring import (
    TIE_MARGIN,
    get_top_hits,
    compute_bm25_scores,
    bm25_weight_sql,
    match_postings,
    compute_score_bounds,
)
from sitecorpus.runtime.ranking import top_per_group
from sitecorpus.runtime.skew import is_broadcastable
from sitecorpus.runtime.staging import stage, stage_with_totals

RANK_CUTOFF = 10
K1_GRID = (0.6, 1.2, 2.0)
B_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)

_DCG_SQL = "sum(grade / log2(rank + 1))"


def get_relevant_pages(labels: DataFrame, index: SearchIndex) -> DataFrame:
    """Return the highest ``grade`` for each query and indexed page, keeping only positive grades."""
    grades = (
        labels.filter("grade > 0")
        .groupBy("query_id", "page_id")
        .agg(F.expr("max(grade) AS grade"))
    )
    return grades.join(index.pages, "page_id", "left_semi")


def with_holdout_flag(queries: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``held_out`` column that is true if any of the query's labels is held out from training."""
    holdout_queries = (
        labels.filter("held_out").select("query_id", "held_out").distinct()
    )
    return queries.join(holdout_queries, "query_id", "left").fillna({"held_out": False})


def compute_ranking_metrics(
    hits: DataFrame, relevant_pages: DataFrame, variant_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``ndcg``, ``reciprocal_rank`` and ``recall`` over the top 10 ``hits`` of each query with a relevant page.

    ``variant_columns`` distinguish multiple rankings of the same query. They are null for queries with no hits.
    """
    relevant_counts = relevant_pages.groupBy("query_id").agg(
        F.expr("count(*) AS relevant_count")
    )
    ideal_ranking = top_per_group(
        relevant_pages.select("query_id", "grade"),
        ["query_id"],
        ["grade DESC"],
        RANK_CUTOFF,
    )
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(
        F.expr(f"{_DCG_SQL} AS ideal_gain")
    )
    hit_stats = (
        hits.filter(f"rank <= {RANK_CUTOFF}")
        .join(relevant_pages, ["query_id", "page_id"], "left")
        .groupBy("query_id", *variant_columns)
        .agg(
            F.expr(f"{_DCG_SQL} AS gain"),
            F.expr("min(IF(grade > 0, rank, NULL)) AS first_rank"),
            F.expr("count(grade) AS found"),
        )
    )
    return (
        relevant_counts.join(ideal_dcg, "query_id")
        .join(hit_stats, "query_id", "left")
        .selectExpr(
            "query_id",
            *variant_columns,
            "relevant_count",
            "least(coalesce(gain / ideal_gain, 0), 1) AS ndcg",
            "coalesce(1 / first_rank, 0) AS reciprocal_rank",
            "coalesce(found / relevant_count, 0) AS recall",
        )
    )


def _get_labelled_queries(
    index: SearchIndex, queries: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the queries that have at least one relevant page, along with those pages."""
    relevant_pages = stage(
        get_relevant_pages(labels, index).join(queries, "query_id", "left_semi")
    )
    return (
        queries.join(
            relevant_pages.select("query_id").distinct(), "query_id", "left_semi"
        ),
        relevant_pages,
    )


def evaluate_search(
    index: SearchIndex, queries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Evaluate BM25 with its default parameters using `compute_ranking_metrics`."""
    labelled_queries, relevant_pages = _get_labelled_queries(index, queries, labels)
    return compute_ranking_metrics(
        get_top_hits(
            compute_bm25_scores(index, labelled_queries, "query_id"),
            ["query_id"],
            RANK_CUTOFF,
        ),
        relevant_pages,
    )


def tune_bm25(
    index: SearchIndex,
    queries: DataFrame,
    labels: DataFrame,
    k1_grid: Sequence[float] = K1_GRID,
    b_grid: Sequence[float] = B_GRID,
) -> DataFrame:
    """Run a grid search over ``k1`` and ``b``, reporting mean NDCG on the training and held-out queries.

    The ``chosen`` setting is selected on training NDCG only. All settings are scored together, which produces many
    rankings, so pages that cannot reach the top results are pruned before sorting.
    """
    param_grid = list(product(k1_grid, b_grid))
    labelled_queries, relevant_pages = _get_labelled_queries(index, queries, labels)
    scores_sql = ", ".join(
        f"sum({bm25_weight_sql(index, k1, b)})" for k1, b in param_grid
    )
    scores = (
        match_postings(index, labelled_queries, "query_id")
        .groupBy("query_id", "page_id")
        .agg(F.expr(f"array({scores_sql}) AS scores"))
        .selectExpr("query_id", "page_id", "posexplode(scores) AS (setting, score)")
    )
    ranking_key = ["query_id", "setting"]
    lower_bounds = stage(
        compute_score_bounds(scores, ranking_key, RANK_CUTOFF).select(
            *ranking_key, "floor"
        )
    )
    if is_broadcastable(lower_bounds):
        scores = scores.join(F.broadcast(lower_bounds), ranking_key).filter(
            f"score >= floor - {TIE_MARGIN}"
        )
    metrics = compute_ranking_metrics(
        get_top_hits(scores, ranking_key, RANK_CUTOFF), relevant_pages, ["setting"]
    )
    ndcg_by_query = (
        metrics.groupBy("query_id")
        .pivot("setting", list(range(len(param_grid))))
        .sum("ndcg")
        .fillna(0.0)
    )
    settings_sql = ", ".join(
        f"""struct({i + 1} AS setting_no, {k1}D AS k1, {b}D AS b,
            avg(IF(held_out, NULL, `{i}`)) AS train_ndcg, avg(IF(held_out, `{i}`, NULL)) AS held_out_ndcg)"""
        for i, (k1, b) in enumerate(param_grid)
    )
    mean_ndcg = (
        with_holdout_flag(ndcg_by_query, labels)
        .selectExpr(f"array({settings_sql}) AS settings")
        .selectExpr("inline(settings)")
    )
    report, totals = stage_with_totals(
        mean_ndcg, best="min_by(setting_no, struct(-round(train_ndcg, 6), setting_no))"
    )
    return report.selectExpr("*", f"setting_no = {totals['best']} AS chosen")
