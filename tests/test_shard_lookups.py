"""Tests for shard pruning in snapshot page lookups."""

import pytest

from sitecorpus.runtime import files
from sitecorpus.sources.snapshot import Snapshot, write_snapshot
from tests.support import corpus, page


@pytest.fixture
def snapshot(spark, tmp_path, monkeypatch):
    """Write a snapshot where source ``a`` repeats one page ID, so only one of its shards has a data file."""
    monkeypatch.setattr("sitecorpus.sources.snapshot.SHARD_PAGES", 10)
    return write_snapshot(
        corpus(spark, *[page("same")] * 40, *(page(i, "text", "b") for i in range(40))),
        tmp_path,
    )


def test_lookup_skips_empty_shards_without_existence_checks(
    spark, snapshot, monkeypatch
):
    assert [
        len(snapshot.commit.record["sources"][source]["empty"]) for source in "ab"
    ] == [3, 0]
    monkeypatch.setattr(
        files, "exists", lambda spark, path: pytest.fail(f"{path} was probed")
    )
    requested_df = corpus(
        spark,
        page("same"),
        *(page(i, "text", source) for i in range(40) for source in "abc"),
    )
    assert snapshot.pages_holding(requested_df).count() == 80
    single_shard_df = snapshot.pages_holding(corpus(spark, page(7, "text", "b")))
    assert (
        len(single_shard_df.inputFiles()) == 1
        and single_shard_df.filter("page_id = 'site.example__7'").count() == 1
    )


def test_lookup_reads_by_source_when_commit_lacks_empty_shard_metadata(snapshot):
    record = snapshot.commit.record
    for source_entry in record["sources"].values():
        del source_entry["empty"]
    assert (
        Snapshot(snapshot.commit.advance(record))
        .pages_with_id("site.example__same")
        .count()
        == 40
    )
