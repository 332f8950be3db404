"""Tests for incremental index updates: written rows, bucket pruning on lookup and term score bounds."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from sitecorpus.operators import scoring
from sitecorpus.operators.indexing import index_pages, tf_saturation_sql
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.runtime.staging import stage
from sitecorpus.sources import index_store, segments
from sitecorpus.sources.commits import Commit
from sitecorpus.sources.snapshot import write_snapshot
from tests.support import (
    assert_same_rows,
    corpus,
    data_file_mtimes,
    frame,
    page,
    collect_rows,
    corrupt_files,
)

WORDS = ["".join(letters) for letters in product("bcdfgh", repeat=3)]


def random_pages(seed, names, longest=30):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 41)]
    texts = (
        " ".join(rng.choices(WORDS[:40], weights, k=rng.randint(1, longest)))
        for _ in names
    )
    return {name: page(f"p{name}", text) for name, text in zip(names, texts)}


def test_lookups_after_updates_read_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 1)
    monkeypatch.setattr("sitecorpus.sources.snapshot.SHARD_PAGES", 10)
    dataset_dir = tmp_path / "dataset"
    index_dir = tmp_path / "index"
    for sources, template in (
        ("bcdfgh", "och {} hgh"),
        ("bcdh", "och {}"),
        ("fg", "{} att"),
    ):
        pages = (
            page(word, template.format(word), word[0])
            for word in WORDS
            if word[0] in sources
        )
        write_snapshot(corpus(spark, *pages), dataset_dir)
        KnowledgeBase.update(spark, dataset_dir, index_dir)

    term_bucket, page_bucket = spark.sql(
        "SELECT pmod(hash('hgh'), 8), pmod(hash('site.example__hgh'), 8)"
    ).first()
    required_files = {
        path
        for path in data_file_mtimes(dataset_dir)
        if "och hgh" in pq.ParquetFile(path).read()[4].to_pylist()
    }
    for path in data_file_mtimes(index_dir):
        if (
            path.parent.name
            == f"bucket={page_bucket if path.parents[1].name == 'pages' else term_bucket}"
        ):
            required_files.add(path)
    assert len(required_files) <= 12 and len(data_file_mtimes(tmp_path)) > 120
    corrupt_files(data_file_mtimes(tmp_path).keys() - required_files)

    kb = KnowledgeBase.open(spark, dataset_dir, index_dir)
    (hit,) = kb.search("HGH").collect()
    assert (
        len(kb.index.segments) == 3
        and kb.fetch(hit.page_id).markdown_content == "och hgh"
    )
    requests = spark.createDataFrame(
        [(1, hit.page_id)], "call_id bigint, page_id string"
    )
    assert kb.fetch_many(requests, "call_id").first().markdown_content == "och hgh"


def test_updating_one_page_writes_only_its_terms(spark, tmp_path):
    unchanged_pages = [page(word, f"och {word}") for word in WORDS]
    index_store.write_index(
        corpus(spark, *unchanged_pages, page("x", "och bil bil")), tmp_path
    )
    index = index_store.update_index(
        corpus(spark, *unchanged_pages, page("x", "och och skog")), tmp_path
    )

    def read_latest_segment(table, *columns):
        stored = pq.read_table(
            tmp_path / "data" / index.segments[-1]["part"] / table,
            columns=list(columns),
        )
        return sorted(tuple(row.values()) for row in stored.to_pylist())

    assert read_latest_segment("terms", "term", "df", "total_tf") == [
        ("bil", -1, -2),
        ("och", 0, 1),
        ("skog", 1, 1),
    ]
    assert read_latest_segment("deletions", "term") == [("bil",), ("och",)]
    assert read_latest_segment("postings", "term") == [("och",), ("skog",)]
    assert_same_rows(index.terms.filter("term IN ('bil', 'och')"), [("och", 217, 218)])


@pytest.mark.parametrize("large", [False, True])
def test_lookups_and_bounds_stay_valid_after_segment_merge_and_compaction(
    spark, tmp_path, monkeypatch, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(index_store, "MAX_SEGMENTS", 2)
    pages = random_pages(0, range(900))
    index_store.write_index(corpus(spark, *pages.values()), tmp_path)
    pages |= random_pages(1, range(840, 920), longest=300)
    index_store.update_index(corpus(spark, *pages.values()), tmp_path)
    pages = {
        name: row
        for name, row in (pages | random_pages(2, range(820, 860), longest=3)).items()
        if name % 15
    }
    merged_index = index_store.update_index(corpus(spark, *pages.values()), tmp_path)
    assert [segment["number"] for segment in merged_index.segments] == [1, 4]

    rebuilt_index = index_pages(corpus(spark, *pages.values()))
    terms = stage(rebuilt_index.terms)
    scores = rebuilt_index.postings.selectExpr(
        "term", f"{tf_saturation_sql(rebuilt_index.avg_len)} AS score"
    )
    scores_by_term = dict(
        collect_rows(scores.groupBy("term").agg({"score": "collect_list"}))
    )
    for index in (merged_index, index_store.compact_index(spark, tmp_path)):
        assert_same_rows(
            index.table("postings", terms), collect_rows(rebuilt_index.postings)
        )
        assert_same_rows(index.table("terms", terms), collect_rows(terms))
        bounds = index.table("bounds").collect()
        assert any(len(term.peaks) >= 10 for term in bounds)
        for term in bounds:
            exact_scores = sorted(scores_by_term[term.term], reverse=True)
            assert exact_scores[0] - 1e-9 <= term.ceiling and len(term.peaks) <= len(
                exact_scores
            )
            assert all(
                lower_bound <= score + 1e-9
                for lower_bound, score in zip(term.peaks, exact_scores)
            )


def test_reading_bounds_does_not_scan_postings(spark, tmp_path):
    index = index_store.write_index(
        corpus(spark, page("x", "bil bil"), page("y", "bil hus")), tmp_path
    )
    corrupt_files(
        path for path in data_file_mtimes(tmp_path) if path.parents[1].name != "terms"
    )
    assert_same_rows(
        index.table("bounds").select("term", "df", "ceiling"),
        [("bil", 2, 1.375), ("hus", 1, 1.0)],
    )


def test_pruned_search_on_updated_index_matches_exhaustive_search(
    spark, tmp_path, monkeypatch
):
    pages = random_pages(3, range(1500))
    index_store.write_index(corpus(spark, *pages.values()), tmp_path)
    pages |= random_pages(4, range(1490, 1530), longest=90)
    index = index_store.update_index(corpus(spark, *pages.values()), tmp_path)
    texts = [
        row["markdown_content"]
        for row in random_pages(5, range(80), longest=5).values()
    ]
    queries = frame(
        spark,
        "search_queries",
        [(query_id, text, None, None) for query_id, text in enumerate(texts)],
    )
    pruned_hits = scoring.pruned_search(index, queries, "query_id")
    exact_hits = scoring.get_top_hits(
        scoring.compute_bm25_scores(index, queries, "query_id"), ["query_id"]
    )
    expected = collect_rows(exact_hits.select(pruned_hits.columns))
    assert_same_rows(pruned_hits, expected)
    monkeypatch.setattr(scoring, "_HELD_POSTINGS", 0)
    for depth in (11, 999):
        monkeypatch.setattr(scoring, "SHALLOW_LIMIT", depth)
        assert_same_rows(scoring.pruned_search(index, queries, "query_id"), expected)


def test_deleted_page_id_falls_back_to_duplicate_in_unchanged_source(spark, tmp_path):
    dataset_dir = tmp_path / "dataset"
    index_dir = tmp_path / "index"
    write_snapshot(
        corpus(
            spark, page("x", "bil", "a"), page("x", "hus", "b"), page("y", "skog", "c")
        ),
        dataset_dir,
    )
    KnowledgeBase.load(spark, dataset_dir, index_dir)
    write_snapshot(corpus(spark, page("z", "ny", "a")), dataset_dir)
    index = KnowledgeBase.update(spark, dataset_dir, index_dir).index
    assert_same_rows(
        index.postings.select("term", "source_system"),
        [("hus", "b"), ("skog", "c"), ("ny", "a")],
    )
    assert [segment["rows"] for segment in index.segments] == [2, 2]


def test_incompatible_index_format_fails_on_open_and_is_rebuilt_on_update(
    spark, tmp_path
):
    Commit.read(spark, tmp_path).advance({"n_docs": 0, "total_len": 0, "segments": []})
    with pytest.raises(ValueError, match="another format"):
        index_store.open_index(spark, tmp_path)
    assert index_store.update_index(corpus(spark, page("x")), tmp_path).n_docs == 1
