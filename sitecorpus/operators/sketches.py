"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.analysis import terms
from sitecorpus.functions.urls import page_id, request_key
from sitecorpus.operators.indexing import prepare_pages_for_indexing, build_page_text

# A theta sketch keeps the 2^13 smallest hashes: at most 64 kB, exact up to that cardinality, about 1% error above it.
# Unlike a HyperLogLog estimate, its result does not depend on row order or partitioning.
_SKETCH_BITS = 13


def estimate_distinct_urls(responses: DataFrame) -> DataFrame:
    """Count fetches and estimate the number of distinct request keys and page ids per host."""

    def estimate_distinct(column):
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(column), _SKETCH_BITS)
        )

    return (
        responses.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS fetch_count"),
            estimate_distinct(request_key("url")).alias("request_estimate"),
            estimate_distinct(page_id("url")).alias("page_id_estimate"),
        )
    )


def _explode_terms(pages: DataFrame) -> DataFrame:
    """Return one row per token of the pages to be indexed. A page with no tokens yields one row with a null term."""
    return prepare_pages_for_indexing(pages).select(
        "source_system", F.explode_outer(terms(build_page_text())).alias("term")
    )


def build_vocabulary_sketches(pages: DataFrame) -> DataFrame:
    """Compute each source's exact ``token_count`` and a theta ``sketch`` of its terms."""
    return (
        _explode_terms(pages)
        .groupBy("source_system")
        .agg(
            F.expr("count(term) AS token_count"),
            F.theta_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct terms per source and overall, using only the output of `build_vocabulary_sketches`."""
    corpus_estimate = sketches.selectExpr(
        "theta_sketch_estimate(theta_union_agg(sketch))"
    ).scalar()
    return sketches.select(
        "source_system",
        "token_count",
        F.theta_sketch_estimate("sketch").alias("term_estimate"),
        corpus_estimate.alias("corpus_term_estimate"),
    )


def estimate_length_quantiles(
    pages: DataFrame, percentiles: Sequence[int] = (5, 50, 90, 99)
) -> DataFrame:
    """Estimate Markdown length percentiles per source, with a rank error of at most about 0.1%."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary = pages.groupBy("source_system").agg(
        F.expr("count(*) AS page_count"),
        F.expr(
            f"percentile_approx(bigint(length(markdown_content)), array({quantiles_sql}), 1000) AS sizes"
        ),
    )
    pairs = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), sizes)) AS (percentile, size_estimate)"
    return summary.selectExpr("*", pairs).select(
        "source_system", "percentile", "page_count", "size_estimate"
    )


def find_frequent_terms(pages: DataFrame, min_frequency: float = 0.002) -> DataFrame:
    """Return every term with a relative frequency of at least ``min_frequency``, and none below half of that.

    The frequent-items sketch has a count error of at most 3.5 per ``max_items_tracked`` tokens. It is sized to keep
    the frequency error below a quarter of ``min_frequency``.
    """
    top_k = ceil(2 / min_frequency)
    max_items_tracked = ceil(20 / min_frequency)
    term_rows = _explode_terms(pages).filter("term IS NOT NULL")
    return (
        term_rows.selectExpr(
            f"approx_top_k(term, {top_k}, {max_items_tracked}) AS leaders",
            "count(*) AS token_total",
        )
        .selectExpr("inline(leaders) AS (term, count_estimate)", "token_total")
        .filter(f"count_estimate >= {0.75 * min_frequency}D * token_total")
    )
