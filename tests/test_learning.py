"""Tests for model accuracy on held-out data."""

from statistics import mean

from sitecorpus.learning import selectors
from sitecorpus.learning.linear import LinearModel
from sitecorpus.learning.reranker import reranked_search
from sitecorpus.queries import models
from sitecorpus.queries.inputs import read_crawl_tables, write_scratch_index
from tests.awkward import TABLES
from tests.brute_force.corpus import Corpus, grouped, ndcg
from tests.brute_force.crawl import Crawler, classify_response, parse_tree
from tests.support import (
    assert_same_rows,
    built,
    run_and_check_schema,
    page,
    collect_rows,
    write_tables,
)


def test_reranker_beats_bm25_on_held_out_queries_and_can_be_reloaded(
    spark, sample, tmp_path
):
    corpus = sample.solved_by(Corpus)
    hits = run_and_check_schema(
        models.learn_reranker, spark, sample.folder, tmp_path
    ).collect()
    held_out = [
        query for query in sample["search_queries"] if query.query_id in corpus.held_out
    ]
    candidates = [
        (query.query_id, *hit)
        for query in held_out
        for hit in corpus.index.hits(query.query_text, 50)
    ]
    assert_same_rows(
        [(hit.query_id, hit.bm25_rank, hit.page_id, hit.bm25_score) for hit in hits],
        candidates,
    )

    def compute_mean_ndcg(rank_col):
        rankings = grouped(
            sorted(hits, key=lambda hit: hit[rank_col]), "query_id"
        ).items()
        return mean(
            ndcg([hit.page_id for hit in rows], corpus.grades[q])
            for q, rows in rankings
            if q in corpus.grades
        )

    assert compute_mean_ndcg("new_rank") > compute_mean_ndcg("bm25_rank") + 0.05

    query_id = min(
        hit.query_id for hit in hits if hit.new_rank == 1 and hit.bm25_rank > 1
    )
    query_text = next(
        query.query_text for query in held_out if query.query_id == query_id
    )
    reranked_hits = reranked_search(
        write_scratch_index(spark, sample.folder),
        LinearModel.load(spark, tmp_path),
        query_text,
        5,
    ).collect()
    expected = sorted(
        (hit.new_rank, hit.page_id) for hit in hits if hit.query_id == query_id
    )
    assert [(hit.rank, hit.page_id) for hit in reranked_hits] == expected[:5]


def test_held_out_labels_do_not_leak_into_reranker(spark, awkward, tmp_path):
    labels = [
        (q, page_id, 2 - grade if q == 2 else grade, held_out)
        for q, page_id, grade, held_out in TABLES["relevance_labels"]
    ]
    relabeled_tables = write_tables(tmp_path, **TABLES | {"relevance_labels": labels})
    assert_same_rows(
        models.learn_reranker(spark, relabeled_tables.folder),
        collect_rows(models.learn_reranker(spark, awkward.folder)),
    )


def test_reranker_falls_back_to_bm25_without_training_labels(spark, tmp_path):
    tables = write_tables(
        tmp_path, **TABLES | {"relevance_labels": [(2, "site.example__hus", 2, True)]}
    )
    hits = models.learn_reranker(spark, tables.folder).collect()
    assert hits and all(
        (hit.model_score, hit.new_rank) == (hit.bm25_score, hit.bm25_rank)
        for hit in hits
    )


def test_page_change_predictions_beat_base_rate(spark, large_sample):
    training_labels, test_labels = [], {}
    for name, states in large_sample.solved_by(Corpus).states():
        transitions = [
            {key: new[key] != old[key] for key in old.keys() & new}
            for (_, old), (_, new) in zip(states, states[1:])
        ]
        training_labels += [
            changed
            for transition in transitions[:-1]
            for changed in transition.values()
        ]
        test_labels |= {
            (name, key): changed
            for transition in transitions[-1:]
            for key, changed in transition.items()
        }
    predictions = collect_rows(models.predict_page_changes(spark, large_sample.folder))
    base_rate = mean(training_labels)
    assert {row[:2]: row[3] for row in predictions} == test_labels and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert mean((row[2] - row[3]) ** 2 for row in predictions) < 0.8 * mean(
        (base_rate - row[3]) ** 2 for row in predictions
    )


def test_change_probability_defaults_to_half_without_build_history(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        corpus=[page("x"), page("y")],
        nightly_pages=built(1, 1, page("x", "new"), page("z")),
    )
    assert collect_rows(
        run_and_check_schema(models.predict_page_changes, spark, tables.folder)
    ) == [("a", "site.example__x", 0.5, True)]


def test_selector_model_generalizes_to_held_out_sources(spark, sample):
    candidates = selectors.extract_containers(*read_crawl_tables(spark, sample.folder))
    held_out_filter = "source_name >= 'p'"
    model = selectors.train_selector_model(candidates.filter(f"NOT {held_out_filter}"))
    proposals = selectors.propose_selectors(candidates.filter(held_out_filter), model)
    labeled_proposals = proposals.join(
        candidates.filter("is_content"), ["source_name", "fetch_id"]
    )
    page_count, accuracy = labeled_proposals.selectExpr(
        "count(*)", "avg(int(proposed_selector = selector))"
    ).first()
    assert page_count > 200 and accuracy > 0.95


def test_unmatched_pages_get_valid_selector_or_null_for_empty_body(spark, sample):
    pairs = sample.solved_by(Crawler).pairs
    unmatched = {
        (s.source_name, r.fetch_id): r.body
        for s, r in pairs
        if classify_response(s, r) == "no_content"
    }
    proposals = run_and_check_schema(
        models.learn_content_selectors, spark, sample.folder
    ).collect()
    assert sorted(row[:2] for row in proposals) == sorted(unmatched)
    for row in proposals:
        body = unmatched[row[:2]]
        assert (
            parse_tree(body).select(row.proposed_selector)
            if body
            else row[3:] == (None, None)
        )
