"""BM25 scoring (Robertson and Zaragoza, 2009) for a table of queries with a unique ``key`` column and ``query_text``."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions import analysis
from sitecorpus.operators.indexing import K1, B, SearchIndex, tf_saturation_sql
from sitecorpus.operators.pages import PAGE_SCOPES_SQL
from sitecorpus.runtime.bloom import apply_bloom_filter
from sitecorpus.runtime.ranking import SHALLOW_LIMIT, top_by_group_limit, top_per_group
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    get_shuffle_partitions,
    compute_task_count,
)
from sitecorpus.runtime.staging import stage, stage_with_totals

logger = logging.getLogger(__name__)

SEARCH_LIMIT = 10

TIE_MARGIN = "2E-6"
"""Scores that differ by at least this margin cannot tie in `get_top_hits`."""

_PAIRS_PER_TASK = 2_000_000
_BOUND_BUCKETS = 128

_NON_ESSENTIAL_SHARE = 0.3
"""Share of a query's ``floor`` that non-essential terms may sum to. Higher skips more postings but prunes fewer pages."""

_HELD_POSTINGS = 1_000_000
"""Maximum number of non-essential term postings that one task may hold in a hash table."""

_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
"""Allows two tables co-partitioned by page to be joined on page and term without another shuffle."""


def bm25_weight_sql(index: SearchIndex, k1: float = K1, b: float = B) -> str:
    """Return the SQL expression for one posting's contribution to a page's score."""
    return f"idf * {tf_saturation_sql(index.avg_len, k1, b)}"


def distinct_terms(query: Column | str, stemmed: bool = True) -> Column:
    return F.array_distinct(analysis.terms(query, stemmed))


def explode_query_terms(queries: DataFrame, stemmed: bool = True) -> DataFrame:
    """Explode each query into one row per distinct ``term``, dropping ``query_text`` and adding ``term_count``."""
    return (
        queries.withColumn("terms", distinct_terms("query_text", stemmed))
        .selectExpr(
            "* EXCEPT (query_text, terms)",
            "size(terms) AS term_count",
            "explode_outer(terms) AS term",
        )
        .filter("term IS NOT NULL")
    )


def weight_query_terms(
    index: SearchIndex, queries: DataFrame, key: str, table_name: str = "terms"
) -> DataFrame:
    """Return the query terms found in the index, with their ``df``, ``idf`` and any bounds from ``table_name``."""
    query_terms = explode_query_terms(queries, index.stemmed).drop("term_count")
    weights = apply_bloom_filter(
        index.table(table_name, query_terms), query_terms, "term"
    ).selectExpr("* EXCEPT (total_tf)", f"{index.idf} AS idf")
    if is_broadcastable(query_terms):
        return weights.join(F.broadcast(query_terms), "term")
    return lookup_join(query_terms, weights, ["term"], "inner", split_by=key)


def join_postings(
    postings: DataFrame, asked: DataFrame, pair_count: int | None = None
) -> DataFrame:
    """Join ``asked``, a staged table of query terms, to the matching postings.

    Postings are skewed towards a few common terms, so they are partitioned by page instead of by term. The query terms
    are broadcast, which lets each task score its pages locally. Only if the query terms are too large to broadcast are
    both sides shuffled, with the skewed terms split. A ``scope`` in ``asked`` restricts a query to one source.

    The join output can be far larger than the postings. ``pair_count``, its size if known, sets the number of tasks.
    """
    postings = apply_bloom_filter(postings, asked, "term")
    if is_broadcastable(asked):
        spark = postings.sparkSession
        num_partitions = (
            get_shuffle_partitions(spark)
            if pair_count is None
            else compute_task_count(spark, pair_count, _PAIRS_PER_TASK)
        )
        postings = postings.repartition(num_partitions, "page_id")
    if "scope" in asked.columns:
        return lookup_join(
            postings.selectExpr("*", PAGE_SCOPES_SQL),
            asked,
            ["term", "scope"],
            "inner",
            split_by="page_id",
        )
    return lookup_join(postings, asked, ["term"], "inner", split_by="page_id")


def match_postings(index: SearchIndex, queries: DataFrame, key: str) -> DataFrame:
    """Return one row per query, term and matching page, with the columns that `bm25_weight_sql` needs."""
    query_terms, totals = stage_with_totals(
        weight_query_terms(index, queries.select(key, "query_text"), key),
        pairs="sum(df)",
    )
    return join_postings(
        index.table("postings", query_terms), query_terms, totals["pairs"]
    )


def compute_bm25_scores(index: SearchIndex, queries: DataFrame, key: str) -> DataFrame:
    """Compute ``matched_terms`` and ``score`` for each query and every page that contains any of its terms."""
    return (
        match_postings(index, queries, key)
        .groupBy(key, "page_id")
        .agg(
            F.expr("int(count(*)) AS matched_terms"),
            F.expr(f"sum({bm25_weight_sql(index)}) AS score"),
        )
    )


def count_matches(postings: DataFrame, queries: DataFrame, key: str) -> DataFrame:
    """Count the pages that match any query term and those that match all of them, per query and source."""
    return (
        join_postings(
            postings, stage(explode_query_terms(queries.select(key, "query_text")))
        )
        .groupBy(key, "term_count", "source_system", "page_id")
        .agg(F.expr("count(*) AS matched_terms"))
        .groupBy(key, "source_system")
        .agg(
            F.expr("count(*) AS any_term_pages"),
            F.expr("count_if(matched_terms = term_count) AS all_terms_pages"),
        )
    )


def get_top_hits(
    scores: DataFrame,
    keys: Sequence[str],
    limit: int = SEARCH_LIMIT,
    own_limit: str | None = None,
) -> DataFrame:
    """Return each group's top ``limit`` pages with their ``rank``. ``own_limit`` names an optional per-group cap column.

    Floating-point sums depend on summation order, so pages are sorted by score rounded to six decimals, then by ID.
    """
    rounded_scores = scores.selectExpr("*", "floor(score * 1E6 + 0.5D) AS millionths")
    order_by = ("millionths DESC", "page_id")
    if own_limit:
        return top_by_group_limit(
            rounded_scores, keys, order_by, own_limit, limit
        ).drop("millionths")
    return top_per_group(rounded_scores, keys, order_by, limit).drop("millionths")


def compute_score_bounds(
    scores: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Compute each group's page count (``pages``), maximum score (``ceiling``) and top-k lower bound (``floor``).

    The lower bound is a score that at least ``limit`` pages reach, or 0. It is derived from the maximum scores of a
    fixed number of hash buckets, which avoids sorting the pages.
    """
    buckets = scores.groupBy(
        *keys, F.expr(f"pmod(xxhash64(page_id), {max(_BOUND_BUCKETS, 4 * limit)})")
    )
    return (
        buckets.agg(F.expr("count(*) AS pages"), F.expr("max(score) AS best"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr("sort_array(collect_list(best), false) AS best"),
        )
        .selectExpr(
            *keys,
            "pages",
            "best[0] AS ceiling",
            f"coalesce(get(best, {limit - 1}), 0) AS floor",
        )
    )


def pruned_search(
    index: SearchIndex,
    queries: DataFrame,
    key: str,
    limit: int = SEARCH_LIMIT,
    fidelity: float = 1.0,
) -> DataFrame:
    """Return each query's top pages, skipping most postings with MaxScore pruning (Turtle and Flood, 1995).

    The bounds come from the index. A term's ``limit``-th peak is a lower bound on the score of the query's last hit.
    The most frequent terms, whose upper bounds sum to a small share of that threshold, are *non-essential* (``weak``).
    Pages are scored on the essential terms first, and non-essential terms are looked up only for pages that could still
    reach the top hits. If the non-essential postings fit in task memory, this happens in the same pass. Longer posting
    lists are scanned in a second pass without being shuffled.

    With ``fidelity`` 1 the result is exact. Below 1 the second pass fully scores fewer pages, and each query's scores
    still sum to at least that share of the best possible sum. Returned scores are always exact. Returns the columns of
    `compute_bm25_scores` and ``rank``.

    Passage-length queries have no term dominant enough to give a useful threshold; use `compute_bm25_scores` for those.
    """
    if not 0 < fidelity <= 1:
        raise ValueError(f"The fidelity must be above 0 and at most 1: {fidelity}")
    query_terms, totals = stage_with_totals(
        _classify_essential_terms(
            weight_query_terms(index, queries.select(key, "query_text"), key, "bounds"),
            key,
            limit,
        ),
        pairs="coalesce(sum(IF(weak, 0, df)), 0)",
        all_pairs="coalesce(sum(df), 0)",
    )
    logger.info(
        "Joining at most %(pairs)s of %(all_pairs)s pairs of a query and a posting",
        totals,
    )
    non_essential_posting_count = min(
        totals["all_pairs"] - totals["pairs"], index.total_len
    )
    if is_broadcastable(
        query_terms
    ) and non_essential_posting_count < _HELD_POSTINGS * compute_task_count(
        index.spark, totals["pairs"], _PAIRS_PER_TASK
    ):
        hits = _score_in_one_pass(index, query_terms, key, totals["pairs"], limit)
    else:
        hits = _score_in_two_passes(
            index, query_terms, key, totals["pairs"], limit, fidelity
        )
    return hits.select(key, "rank", "page_id", "matched_terms", "score")


def _score_in_one_pass(
    index: SearchIndex, asked: DataFrame, key: str, pair_count: int, limit: int
) -> DataFrame:
    """Score pages by co-partitioning non-essential postings with the partial scores. ``asked`` must be broadcastable."""
    postings = index.table("postings", asked)
    non_essential_terms = asked.filter("weak").select(key, "term", "idf")
    non_essential_postings = apply_bloom_filter(
        postings, non_essential_terms, "term"
    ).repartition(
        compute_task_count(index.spark, pair_count, _PAIRS_PER_TASK), "page_id"
    )
    scores = (
        _score_essential_terms(
            index, postings, asked.filter("NOT weak"), key, pair_count
        )
        .join(F.broadcast(non_essential_terms), key, "left")
        .join(non_essential_postings.hint("shuffle_hash"), ["page_id", "term"], "left")
        .groupBy(key, "floor", "page_id")
        .agg(
            F.expr("int(max(matched_terms) + count(tf)) AS matched_terms"),
            F.expr(f"max(score) + coalesce(sum({bm25_weight_sql(index)}), 0) AS score"),
        )
        .filter("score >= floor")
    )
    with session_settings(index.spark, _COPARTITIONED_JOIN_CONF):
        return stage(get_top_hits(scores, [key], limit))


def _score_in_two_passes(
    index: SearchIndex,
    asked: DataFrame,
    key: str,
    pair_count: int,
    limit: int,
    fidelity: float,
) -> DataFrame:
    """Look up non-essential postings for candidate pages only. Queries with too many candidates are scored in full."""
    essential_terms = asked.filter("NOT weak")
    partial_scores = _score_essential_terms(
        index, _prune_postings(index, essential_terms), essential_terms, key, pair_count
    )
    candidates = _select_candidates(partial_scores, key, limit, fidelity)
    # Each page gets one row per non-essential term, plus a null-term row that carries its partial score.
    remaining_terms = asked.selectExpr(
        key, "IF(weak, term, NULL) AS term", "IF(weak, idf, NULL) AS idf"
    ).distinct()
    lookups = candidates.join(broadcast_if_small(remaining_terms), key)
    lookups, totals = stage_with_totals(lookups, unsettled="count_if(NOT settled)")
    match_dfs = [
        _lookup_postings(
            index,
            lookups.filter("settled AND term IS NOT NULL").select(
                key, "page_id", "term", "idf"
            ),
        )
    ]
    if totals["unsettled"]:
        fallback_terms = stage(
            asked.join(lookups.filter("NOT settled"), key, "left_semi").select(
                key, "term", "idf"
            )
        )
        match_dfs.append(
            join_postings(index.table("postings", fallback_terms), fallback_terms)
        )
    scores = lookups.filter("settled AND term IS NULL").select(
        key, "page_id", "matched_terms", "score"
    )
    for match_df in match_dfs:
        scores = scores.union(
            match_df.selectExpr(key, "page_id", "1L", bm25_weight_sql(index))
        )
    aggregations = F.expr("int(sum(matched_terms)) AS matched_terms"), F.expr(
        "sum(score) AS score"
    )
    return get_top_hits(scores.groupBy(key, "page_id").agg(*aggregations), [key], limit)


def _classify_essential_terms(terms: DataFrame, key: str, limit: int) -> DataFrame:
    """Flag non-essential terms as ``weak`` and add the pruning bounds.

    ``floor`` is the query's score threshold, ``slack`` is the sum of its non-essential terms' upper bounds, and
    ``needed`` is the minimum weight a posting must have for its page to reach the threshold.
    """
    query_window = f"PARTITION BY {key}"
    threshold_sql = f"max(idf * zeroifnull(get(peaks, {limit - 1}))) OVER ({query_window}) - {TIE_MARGIN}"
    return (
        terms.selectExpr(
            key,
            "term",
            "df",
            "idf",
            "idf * ceiling AS ceiling",
            f"{threshold_sql} AS floor",
        )
        .selectExpr(
            "*",
            f"floor - sum(ceiling) OVER ({query_window}) + ceiling AS needed",
            f"sum(ceiling) OVER ({query_window} ORDER BY df DESC, term) < {_NON_ESSENTIAL_SHARE}D * floor AS weak",
        )
        .selectExpr("*", f"sum(IF(weak, ceiling, 0)) OVER ({query_window}) AS slack")
    )


def _prune_postings(index: SearchIndex, strong: DataFrame) -> DataFrame:
    """Return the postings of the essential terms in ``strong`` that meet at least one query's minimum weight."""
    min_weights = strong.groupBy("term").agg(F.expr("min(needed / idf) AS least"))
    postings = lookup_join(
        index.table("postings", strong),
        min_weights,
        ["term"],
        "inner",
        split_by="page_id",
    )
    return postings.filter(f"{tf_saturation_sql(index.avg_len)} >= least")


def _score_essential_terms(
    index: SearchIndex,
    postings: DataFrame,
    strong: DataFrame,
    key: str,
    pair_count: int,
) -> DataFrame:
    """Compute partial scores from the essential terms, keeping pages that can still reach the query's threshold."""
    return (
        join_postings(postings, strong, pair_count)
        .filter(f"{bm25_weight_sql(index)} >= needed")
        .groupBy(key, "floor", "slack", "page_id")
        .agg(
            F.expr("count(*) AS matched_terms"),
            F.expr(f"sum({bm25_weight_sql(index)}) AS score"),
        )
        .filter("score + slack >= floor")
    )


def _lookup_postings(index: SearchIndex, lookups: DataFrame) -> DataFrame:
    """Join a staged table of ``page_id`` and ``term`` to the matching postings."""
    postings = index.table("postings", lookups)
    join_keys = ["page_id", "term"]
    return (
        postings.join(F.broadcast(lookups), join_keys)
        if is_broadcastable(lookups)
        else apply_bloom_filter(postings, lookups, *join_keys).join(lookups, join_keys)
    )


def _select_candidates(
    scores: DataFrame, key: str, limit: int, fidelity: float
) -> DataFrame:
    """Select pages that could reach the top ``limit`` once fully scored. ``settled`` marks complete candidate lists."""
    max_candidates = max(SHALLOW_LIMIT, limit + 1)
    query_window = f"PARTITION BY {key}"
    return (
        get_top_hits(scores, [key], max_candidates)
        .selectExpr(
            "*",
            f"max(IF(rank = {limit}, score, NULL)) OVER ({query_window}) - {TIE_MARGIN} AS last_hit",
        )
        .filter(
            f"rank <= {limit} OR slack > 0 AND {fidelity}D * (score + slack) + {TIE_MARGIN} >= last_hit"
        )
        .selectExpr(
            key,
            "page_id",
            "matched_terms",
            "score",
            f"max(rank) OVER ({query_window}) < {max_candidates} AS settled",
        )
    )
