"""Tests for shuffle and write volume during publishing and indexing."""

import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from sitecorpus.operators.indexing import index_pages
from sitecorpus.plans.export import export
from sitecorpus.plans.publish import publish
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.staging import store_with_totals
from sitecorpus.sources import segments, snapshot
from sitecorpus.sources.index_store import write_index
from tests.support import (
    assert_same_rows,
    corpus,
    data_file_mtimes,
    page,
    plan_nodes,
    collect_rows,
)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns and bytes written for each shuffle in a snapshot or index write."""
    shuffle_metrics = []

    def store_spy(df, /, *args, **totals):
        for node in plan_nodes(df, run=True):
            if node.nodeName() == "Exchange":
                shuffle_metrics.append(
                    (
                        set(node.schema().fieldNames()),
                        node.longMetric("shuffleBytesWritten").value(),
                    )
                )
        return store_with_totals(df, *args, **totals)

    for module in (snapshot, segments):
        monkeypatch.setattr(module, "store_with_totals", store_spy)
    return shuffle_metrics


@pytest.fixture
def pages(spark):
    rng = random.Random(0)
    words = [a + b + c for a in "bcdfghjk" for b in "bcdfghjk" for c in "bfghjk"]
    names = [sha256(bytes([i])).hexdigest() for i in range(200)]
    return corpus(
        spark,
        *(
            page(name, " ".join(rng.sample(words, 60)), "ab"[name < "8"])
            for name in names
        ),
    )


def test_publish_preserves_build_shards_without_shuffle(
    spark, pages, shuffled, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot, "SHARD_PAGES", 30)
    snapshot.write_snapshot(pages, tmp_path / "build")
    shuffled.clear()
    published = publish(spark, tmp_path / "build", tmp_path / "dataset")
    first_page = pages.first()
    assert (
        shuffled == []
        and len(data_file_mtimes(tmp_path / "dataset"))
        == len(data_file_mtimes(tmp_path / "build"))
        > 2
    )
    assert_same_rows(published.pages(), collect_rows(pages))
    assert published.pages_with_id(first_page.page_id).collect() == [first_page]


def test_publish_repartitions_plain_files_into_shards(spark, pages, shuffled, tmp_path):
    snapshot.write_snapshot(pages, tmp_path / "build")
    export(spark, str(tmp_path / "build"), str(tmp_path / "plain"))
    shuffled.clear()
    assert_same_rows(
        publish(spark, tmp_path / "plain", tmp_path / "dataset").pages(),
        collect_rows(pages),
    )
    assert len(shuffled) == 1


def test_indexing_shuffles_page_text_once(pages, shuffled, tmp_path):
    write_index(pages, tmp_path)
    assert sum("plain_text_content" in columns for columns, _ in shuffled) == 1


def test_higher_bucket_count_adds_little_postings_shuffle_overhead(
    spark, pages, shuffled, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 1)
    stored_pages = snapshot.write_snapshot(pages, tmp_path / "dataset").pages()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_index(stored_pages, tmp_path / "few")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        index = write_index(stored_pages, tmp_path / "many")
    few_buckets_bytes, many_buckets_bytes = (
        size for columns, size in shuffled if "tf" in columns
    )
    assert (
        index.segments[0]["buckets"] == 24
        and many_buckets_bytes < 1.3 * few_buckets_bytes
    )
    assert_same_rows(index.postings, collect_rows(index_pages(pages).postings))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_file_mtimes(tmp_path)
    } == {"ZSTD"}
