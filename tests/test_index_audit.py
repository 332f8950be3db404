"""Tests for auditing an updated index and for the compaction threshold."""

import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitecorpus.cli import main
from sitecorpus.queries import index as queries
from sitecorpus.sources import index_store
from sitecorpus.sources.index_audit import (
    audit_index,
    find_invalid_terms,
    find_invalid_totals,
)
from sitecorpus.sources.snapshot import write_snapshot
from tests.support import assert_same_rows, run_and_check_schema, corpus, page

INITIAL_PAGES = [
    page("x", "bb cc"),
    page("y", "bb dd"),
    page("z", "bb gg"),
    page("blank", ""),
]
UPDATED_PAGES = [
    page("x", "bb ff ff"),
    page("z", "bb gg"),
    page("z", "bb gg"),
    page("blank", ""),
]


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("index")
    index_store.write_index(corpus(spark, *INITIAL_PAGES), index_dir)
    index_store.update_index(corpus(spark, *UPDATED_PAGES), index_dir)
    return index_dir


@pytest.fixture
def folder(updated, tmp_path):
    """Copy the updated index without its checksum files, so the file system does not detect corruption."""
    return shutil.copytree(
        updated, tmp_path / "index", ignore=shutil.ignore_patterns("*.crc")
    )


def test_valid_index_passes_audit(spark, folder, nothing_is_small):
    assert (
        audit_index(
            index_store.open_index(spark, folder), corpus(spark, *UPDATED_PAGES)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("table", "term", "damage", "fault"),
    [
        ("deletions", "dd", {"bits": 0}, "wrong postings"),
        ("postings", "gg", {"page_id": "site.example__x"}, "wrong postings"),
        ("terms", "cc", {"df": 1}, "wrong statistics"),
        ("terms", "ff", {"peaks": [0.01]}, "low ceiling"),
    ],
)
def test_audit_identifies_corrupted_term(spark, folder, table, term, damage, fault):
    # Inject synthetic corruption into the term's rows.
    for path in folder.glob(f"data/*/{table}/*/*.parquet"):
        original = pq.ParquetFile(path).read()
        rows = [
            row | damage if row["term"] == term else row for row in original.to_pylist()
        ]
        pq.write_table(pa.Table.from_pylist(rows, original.schema), path)
    assert_same_rows(
        find_invalid_terms(index_store.open_index(spark, folder)), [(fault, term)]
    )


def test_audit_detects_incorrect_commit_totals(spark, folder):
    commit = index_store.open_index(spark, folder).commit
    commit.advance(commit.record | {"n_docs": 4})
    assert_same_rows(
        find_invalid_totals(index_store.open_index(spark, folder)),
        [("wrong total", "n_docs")],
    )


def test_audit_command_reports_pages_that_differ_from_dataset(
    spark, folder, tmp_path, capsys
):
    dataset_dir = tmp_path / "dataset"
    output_dir = tmp_path / "faults"
    write_snapshot(
        corpus(spark, page("x", "bb ff ff", updated_at=""), *INITIAL_PAGES[1:3]),
        dataset_dir,
    )
    assert (
        main(
            [
                "audit",
                f"--dataset={dataset_dir}",
                f"--index={folder}",
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    faults = {"missing page": "y", "outdated page": "x", "withdrawn page": "blank"}
    stdout_lines = capsys.readouterr().out.splitlines()
    assert list(map(json.loads, stdout_lines)) == [
        {"fault": fault, "count": 1} for fault in faults
    ]
    assert_same_rows(
        spark.read.parquet(str(output_dir)),
        [(fault, f"site.example__{name}") for fault, name in faults.items()],
    )


def test_compaction_runs_only_once_deleted_postings_reach_threshold(spark, folder):
    index = index_store.compact_index(spark, folder, min_dead_share=0.6)
    assert len(index.segments) == 2
    assert_same_rows(
        index_store.dead_postings(index), [("bb", 4, 2), ("cc", 1, 1), ("dd", 1, 1)]
    )
    index = index_store.compact_index(spark, folder, min_dead_share=0.5)
    assert len(index.segments) == 1 and index_store.deleted_postings_ratio(index) == 0
    with pytest.raises(ValueError, match="from 0 to 1"):
        index_store.compact_index(spark, folder, min_dead_share=20)


@pytest.mark.slow
@pytest.mark.parametrize("query", [queries.audit_index, queries.dead_postings])
def test_empty_tables(spark, empty, query):
    assert run_and_check_schema(query, spark, empty.folder).collect() == []
