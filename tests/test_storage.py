"""Tests for crash recovery and file preservation in snapshots, stored indexes and keyed tables."""

import json
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitecorpus.operators.indexing import index_pages
from sitecorpus.plans.export import export
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.plans.publish import (
    open_latest_pages_table,
    publish,
    publish_latest_builds,
)
from sitecorpus.runtime import files
from sitecorpus.sources import index_store, segments
from sitecorpus.sources.commits import Commit, count_parts_to_keep
from sitecorpus.sources.keyed_table import KeyedTable
from sitecorpus.sources.manifests import read_manifest
from sitecorpus.sources.snapshot import Snapshot, union_snapshots, write_snapshot
from tests.support import (
    Stopped,
    assert_same_rows,
    built,
    corpus,
    data_file_mtimes,
    frame,
    page,
    collect_rows,
    corrupt_files,
    simulate_crash_at,
)


def texts(snapshot):
    return sorted(
        collect_rows(snapshot.pages().select("source_system", "markdown_content"))
    )


def manifest(folder):
    return json.loads((folder / "build.json").read_text(encoding="utf-8"))


@pytest.fixture
def plain_folder(tmp_path):
    """Write one Parquet file per source and a manifest, matching the output of a single-machine builder."""
    folder = tmp_path / "plain"
    folder.mkdir()
    pq.write_table(
        pa.Table.from_pylist([page("x", "untyped", "a")]), folder / "a_pages.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist([page("y", "typed", "b", updated_at="2024")]),
        folder / "b_pages.parquet",
    )
    (folder / "build.json").write_text('{"page_count": 2}')
    return folder


def test_each_data_file_has_one_source_and_all_columns(spark, tmp_path):
    pages = [page("x", source_system=source) for source in ("ö", "a", "A", "a", "")]
    snapshot = write_snapshot(corpus(spark, *pages), tmp_path)
    tables = [pq.ParquetFile(path).read() for path in data_file_mtimes(tmp_path)]
    assert all(
        table.column_names == list(pages[0])
        and len(table["source_system"].unique()) == 1
        for table in tables
    )
    build_manifest = manifest(tmp_path)
    assert list(build_manifest["sources"].items()) == [
        ("", 1),
        ("A", 1),
        ("a", 2),
        ("ö", 1),
    ]
    assert build_manifest["page_count"] == 5 and build_manifest[
        "generated_at"
    ].endswith("+00:00")
    assert len(snapshot.pages("a").inputFiles()) == 1


def test_replacing_source_does_not_affect_existing_files_or_open_readers(
    spark, tmp_path
):
    old_snapshot = write_snapshot(
        corpus(spark, page("x", "old", "a"), page("y", "old", "b")), tmp_path
    )
    mtimes_before = data_file_mtimes(tmp_path)
    write_snapshot(corpus(spark, page("z", "new", "a")), tmp_path)
    assert texts(Snapshot.open(spark, tmp_path)) == [("a", "new"), ("b", "old")]
    assert texts(old_snapshot) == [("a", "old"), ("b", "old")]
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()
    assert manifest(tmp_path)["sources"] == {"a": 1}


@pytest.mark.parametrize(
    "step", ["sources.commits.Commit.advance", "sources.snapshot.write_manifest"]
)
def test_interrupted_publish_stays_consistent_and_completes_on_retry(
    spark, tmp_path, step
):
    dataset_dir = tmp_path / "dataset"
    build_dir = tmp_path / "build"
    write_snapshot(
        corpus(spark, page("x", "old", "a"), page("y", "old", "b")), dataset_dir
    )
    write_snapshot(
        corpus(spark, page("x", "new", "a"), page("z", "new", "c")),
        build_dir,
        "tonight",
    )
    with simulate_crash_at(step), pytest.raises(Stopped):
        publish(spark, build_dir, dataset_dir)
    snapshot_after_crash = Snapshot.open(spark, dataset_dir)
    page_counts = (
        snapshot_after_crash.info()["page_count"],
        read_manifest(spark, dataset_dir).first().page_count,
    )
    assert page_counts == (snapshot_after_crash.pages().count(),) * 2
    assert texts(publish(spark, build_dir, dataset_dir)) == [
        ("a", "new"),
        ("b", "old"),
        ("c", "new"),
    ]
    assert manifest(dataset_dir) == {
        "generated_at": "tonight",
        "page_count": 3,
        "sources": {"a": 1, "b": 1, "c": 1},
    }
    assert publish(spark, build_dir, dataset_dir).commit.version == 2


def test_missing_and_incomplete_inputs_are_rejected(spark, tmp_path):
    with simulate_crash_at("sources.snapshot.write_manifest"), pytest.raises(Stopped):
        write_snapshot(corpus(spark, page("x")), tmp_path / "incomplete")
    for job, input_name in (
        (publish, "incomplete"),
        (publish, "absent"),
        (publish_latest_builds, "absent"),
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, tmp_path / input_name, tmp_path / "dataset")
    with pytest.raises(FileNotFoundError):
        union_snapshots(spark, {"one": tmp_path / "absent"})
    assert not (tmp_path / "dataset").exists()


def test_reads_plain_parquet_files_with_null_typed_column(spark, plain_folder):
    pages_df = union_snapshots(spark, {"one": plain_folder}).select(
        "snapshot_name", "source_system", "updated_at"
    )
    assert_same_rows(pages_df, [("one", "a", None), ("one", "b", "2024")])
    expected_info = {
        "dataset_path": str(plain_folder),
        "generated_at": None,
        "page_count": 2,
        "sources": {},
    }
    assert Snapshot.open(spark, plain_folder).info() == expected_info


def test_publish_over_plain_parquet_files(spark, tmp_path, plain_folder):
    write_snapshot(
        corpus(spark, page("x", "new", "b"), page("z", "new", "b")), tmp_path / "build"
    )
    published = publish(spark, tmp_path / "build", plain_folder)
    assert texts(published) == [("a", "untyped"), ("b", "new"), ("b", "new")]
    assert texts(published.previous()) == [("a", "untyped"), ("b", "typed")]
    assert manifest(plain_folder)["sources"] == {"a": 1, "b": 2}


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Snapshot.at(spark, tmp_path)
    second_writer = Snapshot.at(spark, tmp_path)
    first_writer.replace_sources(corpus(spark, page("x", "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace_sources(corpus(spark, page("x", "second")))
    assert texts(Snapshot.open(spark, tmp_path)) == [("a", "first")]
    assert len(Commit.read(spark, tmp_path).unused_parts()) == 1


def test_versions_are_restored_and_discarded(spark, tmp_path):
    write_snapshot(
        corpus(
            spark,
            page("x", "first", "a"),
            page("y", "first", "b"),
            page("z", "first", "c"),
        ),
        tmp_path,
    )
    for text, source in (("good", "a"), ("bad", "b"), ("worse", "b")):
        write_snapshot(corpus(spark, page("x", text, source)), tmp_path)
    restored = Snapshot.open(spark, tmp_path).restore(1)
    assert (
        restored.version == 4
        and restored.read_manifest()
        == Snapshot.open(spark, tmp_path, 1).read_manifest()
    )
    assert restored.discard_versions(keep=2) == []

    retained_snapshots = Snapshot.open(spark, tmp_path).kept_versions()
    assert {
        version: [text for _, text in texts(snapshot)]
        for version, snapshot in retained_snapshots.items()
    } == {
        3: ["good", "worse", "first"],
        4: ["good", "first", "first"],
    }
    assert (
        len(data_file_mtimes(tmp_path)) == 4
        and retained_snapshots[4].previous().version == 3
    )
    for version in (1, 9):
        with pytest.raises(ValueError, match="unknown or discarded"):
            retained_snapshots[4].restore(version)
    assert write_snapshot(corpus(spark, page("x")), tmp_path).version == 5


def test_files_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    dataset_dir = tmp_path / "dataset"
    export_dir = tmp_path / "export"
    write_snapshot(corpus(spark, page("x", "old")), dataset_dir)
    export(spark, dataset_dir, export_dir)
    monkeypatch.setattr(files, "_made_here", set())
    export(spark, dataset_dir, export_dir)
    new_snapshot = write_snapshot(corpus(spark, page("x", "new")), dataset_dir)
    mtimes_before = data_file_mtimes(tmp_path)
    assert len(new_snapshot.discard_versions(keep=1)) == 1
    assert data_file_mtimes(tmp_path) == mtimes_before
    export(spark, dataset_dir, export_dir)
    assert data_file_mtimes(tmp_path).keys() == mtimes_before.keys()
    assert pq.read_table(export_dir / "a_pages.parquet").to_pylist() == [
        page("x", "new")
    ]


def test_export_contains_only_current_pages_and_recovers_from_crash(spark, tmp_path):
    dataset_dir = tmp_path / "dataset"
    export_dir = tmp_path / "export"
    sources = ["", "_b", "../c d", "é" * 300]
    with pytest.raises(FileNotFoundError):
        export(spark, dataset_dir, export_dir)
    assert not export_dir.exists()
    write_snapshot(
        corpus(spark, *(page("x", "old", source) for source in ("a", *sources))),
        dataset_dir,
    )
    export(spark, dataset_dir, export_dir)
    write_snapshot(
        corpus(spark, page("x", "new", "a"), page("x", "new", "a")),
        dataset_dir,
        "tonight",
    )
    with simulate_crash_at("runtime.files.put_in_place"), pytest.raises(Stopped):
        export(spark, dataset_dir, export_dir)
    export(spark, dataset_dir, export_dir)
    actual = [
        row
        for path in export_dir.glob("*_pages.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    expected = [page("x", "new", "a")] * 2 + [
        page("x", "old", source) for source in sources
    ]
    assert (
        sorted(actual, key=str) == sorted(expected, key=str)
        and len(data_file_mtimes(export_dir)) == 5
    )
    source_counts = dict.fromkeys(sources, 1) | {"a": 2}
    assert manifest(export_dir) == {
        "generated_at": "tonight",
        "page_count": 6,
        "sources": source_counts,
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["dataset", "export"]


def test_search_and_fetch_read_only_files_containing_their_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 1)
    monkeypatch.setattr("sitecorpus.sources.snapshot.SHARD_PAGES", 10)
    words = ["".join(letters) for letters in product("bcdfgh", repeat=3)]
    write_snapshot(
        corpus(spark, *(page(word, f"och {word}", word[0]) for word in words)),
        tmp_path / "dataset",
    )
    KnowledgeBase.load(spark, tmp_path / "dataset", tmp_path / "index")
    data_files = data_file_mtimes(tmp_path)
    unrelated_files = [
        path
        for path in data_files
        if "hgh" not in str(pq.ParquetFile(path).read()[0].to_pylist())
    ]
    assert len(data_files) > 40 and len(data_files) - len(unrelated_files) == 4
    corrupt_files(unrelated_files)
    knowledge_base = KnowledgeBase.open(spark, tmp_path / "dataset", tmp_path / "index")
    (hit,) = knowledge_base.search("HGH").collect()
    assert knowledge_base.fetch(hit.page_id).markdown_content == "och hgh"


def test_markdown_breaks_ties_between_duplicates_differing_only_in_text(spark):
    duplicate_pages = [
        page("x", markdown, content_hash="h", plain_text_content=plain_text)
        for markdown, plain_text in ("az", "by")
    ]
    assert_same_rows(index_pages(corpus(spark, *duplicate_pages)).terms, [("z", 1, 1)])


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_store, "MAX_SEGMENTS", 2)
    unchanged_pages = [page(f"steady{i}", "hus") for i in range(12)]
    revisions = [
        [page("x", "bil"), page("y", "skog")],
        [page("x", "bil", title="ny"), page("z", "")],
        [page("x", "bil", "b", title="ny"), page("z", "")],
        [page("y", "skog igen")],
    ]
    for pages in [*(unchanged_pages + revision for revision in revisions), []]:
        updated = index_store.update_index(corpus(spark, *pages), tmp_path)
        rebuilt = index_pages(corpus(spark, *pages))
        assert (updated.n_docs, updated.total_len) == (
            rebuilt.n_docs,
            rebuilt.total_len,
        )
        assert_same_rows(updated.postings, collect_rows(rebuilt.postings))
        assert_same_rows(updated.terms, collect_rows(rebuilt.terms))


def test_index_update_writes_only_changes_and_recovers_from_crash(spark, tmp_path):
    index_store.write_index(corpus(spark, page("x", "bil"), page("y", "hus")), tmp_path)
    updated_df = corpus(spark, page("x", "bil"), page("y", "skog"))
    with simulate_crash_at("sources.commits.Commit.advance"), pytest.raises(Stopped):
        index_store.update_index(updated_df, tmp_path)
    assert_same_rows(
        index_store.open_index(spark, tmp_path).terms, [("bil", 1, 1), ("hus", 1, 1)]
    )
    for _ in range(2):
        assert_same_rows(
            index_store.update_index(updated_df, tmp_path).terms,
            [("bil", 1, 1), ("skog", 1, 1)],
        )
    assert [
        segment["rows"] for segment in Commit.read(spark, tmp_path).record["segments"]
    ] == [2, 1]


def test_merging_builds_is_order_independent_and_idempotent(spark, tmp_path):
    table = open_latest_pages_table(spark, tmp_path)
    newer_build = built(1, 2, page("x", "newer"))
    older_build = built(2, 1, page("x", "older", updated_at="2024"), page("y", "kept"))
    for rows in (newer_build, older_build, older_build):
        table.merge(frame(spark, "nightly_pages", rows))
    table.merge(corpus(spark, page("x", "published")))
    assert_same_rows(
        table.read().select("markdown_content", "updated_at"),
        [("newer", None), ("kept", None)],
    )


def test_keyed_table_compacts_parts(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, "id bigint, version int", ["id"], ["version DESC"], max_parts=2
    )
    for version, num_rows in enumerate((100, 3, 2, 1)):
        table.merge(spark.range(num_rows).selectExpr("id", f"{version} AS version"))
    assert [part["rows"] for part in Commit.read(spark, tmp_path).record["parts"]] == [
        100,
        3,
    ]
    assert_same_rows(table.read(), [(i, max(3 - i, 0)) for i in range(100)])


@pytest.mark.parametrize(
    ("sizes", "kept"), [([1000, 100, 1, 1], 2), ([1000, 3, 1, 1], 1), ([1, 1, 1], 0)]
)
def test_compaction_skips_parts_much_larger_than_newer_parts(sizes, kept):
    assert count_parts_to_keep([{"rows": size} for size in sizes]) == kept
