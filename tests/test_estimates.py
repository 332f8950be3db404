"""Tests that compare approximate query results with exact values."""

from collections import Counter

import pytest

from sitecorpus.operators import scoring, sketches
from sitecorpus.queries import index, service
from sitecorpus.queries.inputs import build_corpus_index
from tests.brute_force import strings
from tests.brute_force.corpus import Corpus, grouped
from tests.support import assert_same_rows, run_and_check_schema, collect_rows


@pytest.fixture(params=["awkward", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_distinct_urls(spark, tables):
    expected = {
        host: (
            len(rows),
            *(
                approx_count(len({key(row.url) for row in rows}))
                for key in (strings.request_key, strings.page_id)
            ),
        )
        for host, rows in grouped(tables["responses"], "host").items()
        if host is not None
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(
            run_and_check_schema(index.approx_distinct_urls, spark, tables.folder)
        )
    } == expected


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    fetch_log = spark.range(200_000).selectExpr(
        "'a.example' AS host",
        "concat('https://a.example/', id % 50000, '?', id) AS url",
    )
    ((_, _, *estimates),) = collect_rows(
        sketches.estimate_distinct_urls(fetch_log.coalesce(1))
    )
    assert estimates == [approx_count(200_000), approx_count(50_000)]
    assert collect_rows(
        sketches.estimate_distinct_urls(fetch_log.union(fetch_log).repartition(5))
    ) == [("a.example", 400_000, *estimates)]


def test_vocabulary(spark, tables):
    corpus = tables.solved_by(Corpus)
    total_terms = approx_count(len(corpus.index.holders))
    expected = {
        name: (tokens, approx_count(terms), total_terms)
        for name, _, num_loaded, tokens, terms, _ in corpus.load_knowledge_base()
        if num_loaded
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(
            run_and_check_schema(index.approx_vocabulary, spark, tables.folder)
        )
    } == expected


def test_length_quantiles(spark, tables):
    pages_by_source = grouped(tables["corpus"], "source_system")
    rows = collect_rows(
        run_and_check_schema(index.approx_length_quantiles, spark, tables.folder)
    )
    assert sorted(row[:3] for row in rows) == [
        (name, p, len(pages_by_source[name]))
        for name in sorted(pages_by_source)
        for p in (5, 50, 90, 99)
    ]
    for name, percentile, count, estimate in rows:
        ranked_sizes = enumerate(
            sorted(len(page.markdown_content) for page in pages_by_source[name]), 1
        )
        assert estimate in [
            size
            for rank, size in ranked_sizes
            if abs(rank - count * percentile / 100) <= 0.01 * count + 1
        ]


def test_frequent_terms(spark, large_sample):
    counts = Counter(
        {
            term: total
            for term, _, total, _ in large_sample.solved_by(Corpus).term_stats()
        }
    )
    rows = collect_rows(
        run_and_check_schema(index.approx_frequent_terms, spark, large_sample.folder)
    )
    num_tokens = counts.total()
    assert {term for term, count in counts.items() if count >= 0.002 * num_tokens} <= {
        row[0] for row in rows
    }
    for term, estimate, total in rows:
        assert (
            total == num_tokens
            and counts[term] >= 0.001 * num_tokens
            and abs(estimate - counts[term]) <= 0.0005 * num_tokens
        )


def exact_hits(tables):
    reference_index = tables.solved_by(Corpus).index
    return [
        (query.query_id, *hit)
        for query in tables["search_queries"]
        for hit in reference_index.hits(query.query_text)
    ]


def test_pruning_at_full_fidelity_matches_exact_search(spark, tables):
    assert_same_rows(
        run_and_check_schema(service.approx_search, spark, tables.folder),
        exact_hits(tables),
    )


def test_pruning_returns_no_hits_without_pages_or_queries(spark, awkward, empty):
    assert service.approx_search(spark, empty.folder).collect() == []
    queries = awkward.frame(spark, "search_queries")
    assert (
        scoring.pruned_search(
            build_corpus_index(spark, empty.folder), queries, "query_id"
        ).collect()
        == []
    )


def test_pruning_skips_postings_and_stays_exact_without_broadcasts(
    spark, sample, caplog, nothing_is_small
):
    with caplog.at_level("INFO", scoring.__name__):
        hits = service.approx_search(spark, sample.folder)
    (counts,) = (
        record.args for record in caplog.records if record.name == scoring.__name__
    )
    assert counts["pairs"] < 0.7 * counts["all_pairs"]
    assert_same_rows(hits, exact_hits(sample))


def test_passage_ranking_matches_brute_force(spark, sample):
    assert_same_rows(
        service.search_passages(spark, sample.folder),
        sample.solved_by(Corpus).search_passages(),
    )


def test_pruned_to_exact_score_ratio_is_at_least_fidelity(spark, sample, monkeypatch):
    monkeypatch.setattr(scoring, "_HELD_POSTINGS", 0)
    queries = sample.frame(spark, "search_queries")
    exact_totals = Counter()
    pruned_totals = Counter()
    hits = collect_rows(
        scoring.pruned_search(
            build_corpus_index(spark, sample.folder), queries, "query_id", fidelity=0.8
        )
    )
    for totals, rows in ((exact_totals, exact_hits(sample)), (pruned_totals, hits)):
        for query_id, *_, score in rows:
            totals[query_id] += score
    assert len(hits) == len(exact_hits(sample)) and all(
        pruned_totals[query_id] >= 0.8 * exact_totals[query_id]
        for query_id in exact_totals
    )
