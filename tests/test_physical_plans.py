"""Tests for physical plan properties that must hold regardless of data size."""

import re

import pytest

from sitecorpus.operators.scoring import (
    get_top_hits,
    compute_bm25_scores,
    pruned_search,
)
from sitecorpus.queries import extraction, index, scope, service, snapshots, steps
from sitecorpus.queries.inputs import build_corpus_index
from sitecorpus.runtime import skew
from sitecorpus.runtime.staging import store_with_totals
from tests.support import assert_same_rows, collect_rows, collect_shuffle_metrics


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_large_fetch_log_is_parsed_once_without_shuffle(
    spark, sample, plan, monkeypatch
):
    monkeypatch.setitem(skew.spread.__kwdefaults__, "task_bytes", 0)
    plan_text = plan(extraction.build_pages(spark, sample.folder))
    assert plan_text.count("read_batch(") == 1
    assert not re.search(r"(?<!Broadcast)Exchange", plan_text)


def test_large_build_shuffles_markdown_only_once_on_write(
    spark, awkward, monkeypatch, request
):
    expected = collect_rows(steps.build_corpus(spark, awkward.folder))
    shuffle_metrics = []
    request.getfixturevalue("nothing_is_small")

    def store_spy(df, *args, **totals):
        shuffle_metrics.extend(collect_shuffle_metrics(df))
        return store_with_totals(df, *args, **totals)

    monkeypatch.setattr("sitecorpus.sources.snapshot.store_with_totals", store_spy)
    assert_same_rows(snapshots.build_snapshot(spark, awkward.folder), expected)
    (page_columns, page_count), (vector_columns, _) = shuffle_metrics
    assert {"markdown_content", "shard"} < set(
        page_columns
    ) and "plain_text_content" not in page_columns
    assert (
        page_count == len(expected)
        and vector_columns == ["of_lot", "words"]
        and spark.catalog.listTables() == []
    )


def test_routing_prunes_body_column(spark, sample, plan):
    assert "ReadSchema: struct<fetch_id:bigint,url:string>" in plan(
        scope.dedupe_requests(spark, sample.folder)
    )


def test_postings_deduplicate_then_tokenize_once_without_python_udfs(
    spark, sample, plan
):
    plan_text = plan(index.postings(spark, sample.folder))
    assert plan_text.count("regexp_extract_all(") == 1 and "Python" not in plan_text
    assert re.search(
        r"Exchange hashpartitioning\(page_id.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_indexing_does_not_shuffle_markdown(spark, awkward, capsys):
    index.postings(spark, awkward.folder).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "markdown_content" in columns for columns in exchange_inputs
    )


def test_top_hits_apply_partial_limit_before_shuffle(spark, sample, plan):
    corpus_index = build_corpus_index(spark, sample.folder)
    scores = compute_bm25_scores(
        corpus_index, sample.frame(spark, "search_queries"), "query_id"
    )
    plan_text = plan(get_top_hits(scores, ["query_id"]))
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)#\w+, \d", plan_text) == [
        "query_id",
        "page_id",
    ]
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert re.search(
        r"Exchange hashpartitioning\(query_id.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_single_pass_pruning_shuffles_postings_and_hits_but_not_partial_scores(
    spark, sample, plan, monkeypatch
):
    corpus_index = build_corpus_index(spark, sample.folder)
    plans = []

    def capture_plan(df):
        plans.append(plan(df))
        return df

    monkeypatch.setattr("sitecorpus.operators.scoring.stage", capture_plan)
    pruned_search(corpus_index, sample.frame(spark, "search_queries"), "query_id")
    (plan_text,) = plans
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)#\w+, \d", plan_text) == [
        "query_id",
        "page_id",
        "page_id",
    ]
    assert plan_text.count("Exchange hashpartitioning") == 3


def test_browsing_avoids_global_sort(spark, sample, plan):
    plan_text = plan(service.browse_docs(spark, sample.folder))
    assert (
        "TakeOrderedAndProject" in plan_text
        and "Exchange" not in plan_text
        and "markdown_content" not in plan_text
    )


def test_validation_checks_each_row_once(spark, sample, plan):
    plan_text = plan(snapshots.validate_snapshot(spark, sample.folder))
    assert plan_text.count("sha2(") == plan_text.count("ArrowEvalPython") == 1
