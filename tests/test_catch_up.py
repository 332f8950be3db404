"""Tests for pending builds and in-place exports across runs that share only on-disk state."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitecorpus.plans.export import export
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.plans.publish import publish_pending_builds
from sitecorpus.plans.refresh import catch_up
from sitecorpus.runtime import files
from sitecorpus.sources.snapshot import Snapshot, write_snapshot
from tests.support import (
    Stopped,
    at,
    built,
    corpus,
    data_file_mtimes,
    page,
    collect_rows,
    simulate_crash_at,
    write_rows,
)

BUILDS = [
    *built(7, 1, page("x", "mandag", "a"), page("y", "mandag", "b")),
    *built(3, 2, page("x", "tisdag", "a")),
]


@pytest.fixture
def new_process(monkeypatch):
    """Return a callable that simulates a new process by resetting the set of created paths."""
    return lambda: monkeypatch.setattr(files, "_made_here", set())


@pytest.fixture
def places(spark, tmp_path):
    """Seed the builds and dataset, then return the builds, dataset, export and index paths."""
    write_rows(tmp_path / "builds.parquet", "nightly_pages", BUILDS)
    write_snapshot(
        corpus(spark, page("x", "sondag", "a"), page("z", "sondag", "c")),
        tmp_path / "dataset",
    )
    return [
        str(tmp_path / name)
        for name in ("builds.parquet", "dataset", "export", "index")
    ]


def read_exported_pages(folder):
    rows = [
        row
        for path in Path(folder).glob("*_pages.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(rows) == json.loads(Path(folder, "build.json").read_text())["page_count"]
    return sorted((row["source_system"], row["markdown_content"]) for row in rows)


def all_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_new_process_resumes_from_persisted_state(spark, tmp_path, places):
    catch_up(spark, *places, until=at(1440))
    assert read_exported_pages(places[2]) == [
        ("a", "mandag"),
        ("b", "mandag"),
        ("c", "sondag"),
    ]
    unrelated_files = [
        tmp_path / "export" / name
        for name in ("README.md", "other.parquet", "a_pages.parquet/_notes.txt")
    ]
    for path in unrelated_files:
        path.write_text("mine")
    mtimes_before = all_file_mtimes(tmp_path / "export")

    options = [
        item
        for pair in zip(("--builds", "--dataset", "--export", "--index"), places)
        for item in pair
    ]
    command = [sys.executable, "-m", "sitecorpus", "catch-up", *options]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert read_exported_pages(places[2]) == [
        ("a", "tisdag"),
        ("b", "mandag"),
        ("c", "sondag"),
    ]
    mtimes_after = all_file_mtimes(tmp_path / "export")
    assert mtimes_before.keys() == mtimes_after.keys()
    assert all(
        mtimes_before[path] == mtimes_after[path]
        for path in (
            *unrelated_files,
            *data_file_mtimes(tmp_path / "export/b_pages.parquet"),
        )
    )
    hits = KnowledgeBase.open(spark, places[1], places[3]).search("mandag tisdag")
    assert collect_rows(hits.select("source_system", "snippet")) == [
        ("a", "tisdag"),
        ("b", "mandag"),
    ]


def test_builds_are_applied_exactly_once_despite_crash_at_each_stage(
    spark, tmp_path, places, new_process
):
    catch_up(spark, *places, until=at(0))
    for crash_point in (
        "sources.snapshot.write_manifest",
        "plans.export._put_in_place",
        "sources.segments.term_bounds",
    ):
        new_process()
        with simulate_crash_at(crash_point), pytest.raises(Stopped):
            catch_up(spark, *places)
    knowledge_base = catch_up(spark, *places)
    assert (
        knowledge_base.snapshot.version == 2
        and knowledge_base.fetch("site.example__x").markdown_content == "tisdag"
    )
    assert read_exported_pages(places[2]) == [
        ("a", "tisdag"),
        ("b", "mandag"),
        ("c", "sondag"),
    ]
    mtimes_before_rerun = all_file_mtimes(tmp_path)
    catch_up(spark, *places)
    assert all_file_mtimes(tmp_path) == mtimes_before_rerun


def test_late_data_does_not_overwrite_newer_pages_and_restore_is_preserved(
    spark, places
):
    builds_path, dataset_dir = places[:2]
    publish_pending_builds(spark, builds_path, dataset_dir)
    late_rows = built(9, 0, page("x", "sen", "a"), page("z", "sen", "c")) + built(
        7, 1, page("w", "sen", "b")
    )
    write_rows(builds_path, "nightly_pages", BUILDS + late_rows)
    published = publish_pending_builds(spark, builds_path, dataset_dir)
    texts = sorted(
        collect_rows(published.pages().select("source_system", "markdown_content"))
    )
    assert texts == [("a", "tisdag"), ("b", "mandag"), ("b", "sen"), ("c", "sen")]
    assert publish_pending_builds(
        spark, builds_path, published.restore(0).commit.folder
    ).page_counts() == {"a": 1, "c": 1}


def test_shrinking_source_is_redistributed_across_existing_files(
    spark, tmp_path, monkeypatch, new_process
):
    monkeypatch.setattr("sitecorpus.sources.snapshot.SHARD_PAGES", 10)
    dataset_dir = tmp_path / "dataset"
    folder = tmp_path / "export"
    file_sets = set()
    for size in (60, 9, 1):
        new_process()
        write_snapshot(
            corpus(spark, *(page(number, f"of {size}") for number in range(size))),
            dataset_dir,
        )
        export(spark, dataset_dir, folder)
        assert read_exported_pages(folder) == [("a", f"of {size}")] * size
        file_sets.add(frozenset(data_file_mtimes(folder)))
    assert len(file_sets) == 1 and len(file_sets.pop()) > 1


def test_export_requiring_deletion_raises_and_leaves_files_unchanged(
    spark, tmp_path, new_process
):
    dataset_dir = tmp_path / "dataset"
    folder = tmp_path / "export"
    unmanaged_dir = tmp_path / "theirs"
    write_snapshot(corpus(spark, page("x", "text", "a")), dataset_dir)
    write_snapshot(corpus(spark, page("y", "text", "b")), dataset_dir)
    export(spark, dataset_dir, folder)
    Snapshot.open(spark, dataset_dir).restore(0)
    unmanaged_dir.mkdir()
    (unmanaged_dir / "a_pages.parquet").write_text("mine")
    new_process()
    mtimes_before = all_file_mtimes(tmp_path)
    for target, name in (
        (folder, "b_pages.parquet"),
        (unmanaged_dir, "a_pages.parquet"),
    ):
        with pytest.raises(FileExistsError, match=name):
            export(spark, dataset_dir, target)
    assert all_file_mtimes(tmp_path) == mtimes_before
