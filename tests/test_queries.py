"""Compare every query that has a single correct result with its brute-force reference implementation."""

import pytest

from sitecorpus.queries import (
    crawl,
    extraction,
    index,
    scope,
    service,
    snapshots,
    steps,
    streams,
)
from tests.brute_force.corpus import Corpus
from tests.brute_force.crawl import Crawler
from tests.support import assert_same_rows, run_and_check_schema

CASES = [
    pytest.param(query, model, id=name)
    for module in (scope, extraction, crawl, snapshots, index, service, streams, steps)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
    for model in (Crawler, Corpus)
    if hasattr(model, name)
]

MAIN_PATHS = {
    "crawl_page_counts",
    "update_index",
    "search_docs",
    "search_batch",
    "search_passages",
}
"""Queries that together cover the large-table code paths for crawling, indexing and search."""


@pytest.mark.parametrize(("query", "model"), CASES)
def test_matches_reference_on_edge_cases(spark, awkward, query, model):
    expected = list(getattr(awkward.solved_by(model), query.__name__)())
    assert expected
    assert_same_rows(run_and_check_schema(query, spark, awkward.folder), expected)


@pytest.mark.slow
@pytest.mark.parametrize(("query", "model"), CASES)
def test_matches_reference_on_sample_tables(spark, sample, query, model):
    assert_same_rows(
        run_and_check_schema(query, spark, sample.folder),
        getattr(sample.solved_by(model), query.__name__)(),
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [
        pytest.param(
            *case.values,
            id=case.id,
            marks=() if case.id in MAIN_PATHS else pytest.mark.slow
        )
        for case in CASES
    ],
)
def test_matches_reference_on_large_table_code_paths(
    spark, awkward, nothing_is_small, query, model
):
    assert_same_rows(
        run_and_check_schema(query, spark, awkward.folder),
        getattr(awkward.solved_by(model), query.__name__)(),
    )


@pytest.mark.slow
@pytest.mark.parametrize(("query", "model"), CASES)
def test_matches_reference_on_empty_tables(spark, empty, query, model):
    assert_same_rows(
        run_and_check_schema(query, spark, empty.folder),
        getattr(empty.solved_by(model), query.__name__)(),
    )
