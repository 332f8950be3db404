"""Tests for reading Parquet files written by external tools."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitecorpus.sources import plain_files
from sitecorpus.sources.snapshot import Snapshot, union_snapshots
from tests.support import assert_same_rows, page, plan_nodes


def write_file_per_page(folder, pages):
    """Write one Parquet file per page. A null `updated_at` is inferred as the null type."""
    folder.mkdir()
    for name, row in pages.items():
        pq.write_table(pa.Table.from_pylist([row]), folder / f"{name}_pages.parquet")


def test_many_files_are_read_with_one_scan_per_schema(spark, tmp_path):
    pages = {i: page(i, updated_at=[None, "", "2024"][i % 3]) for i in range(1000)}
    write_file_per_page(tmp_path / "loose", pages)
    loaded_df = union_snapshots(spark, {"loose": tmp_path / "loose"})
    assert (
        sum(
            node.nodeName().startswith("Scan parquet") for node in plan_nodes(loaded_df)
        )
        == 2
    )
    assert_same_rows(loaded_df, [("loose", *row.values()) for row in pages.values()])


@pytest.mark.parametrize("reachable", [True, False])
def test_reads_special_filenames_and_reordered_columns_with_or_without_footer_access(
    spark, tmp_path, monkeypatch, reachable
):
    if not reachable:
        monkeypatch.setattr(plain_files, "_stored_columns", lambda uri: None)
    pages = {
        "a [1]": page("a"),
        "å %20{b}": page("b"),
        "c*": page("c", updated_at="2024"),
        "cc": page("d"),
    }
    write_file_per_page(
        tmp_path / "a [b]", pages | {"cc": dict(reversed(pages["cc"].items()))}
    )
    loaded_df = Snapshot.open(spark, tmp_path / "a [b]").pages()
    assert (
        sum(
            node.nodeName().startswith("Scan parquet") for node in plan_nodes(loaded_df)
        )
        == 3
    )
    assert_same_rows(loaded_df, [row.values() for row in pages.values()])


def test_footer_reader_resolves_filesystem_from_uri(tmp_path):
    write_file_per_page(tmp_path / "å b", {"a": {"title": "text"}})
    uri = (
        (tmp_path / "å b" / "a_pages.parquet")
        .as_uri()
        .replace("file://", "file:")
        .replace("%C3%A5", "å")
    )
    assert plain_files._stored_columns(uri) == "title BYTE_ARRAY String"
    assert plain_files._stored_columns("other://host/a_pages.parquet") is None


def test_missing_column_error_includes_filename(spark, tmp_path):
    write_file_per_page(
        tmp_path / "loose", {"good": page("x"), "bad": {"page_id": "y", "title": ""}}
    )
    with pytest.raises(
        ValueError,
        match="bad_pages.parquet lacks the columns source_system, source_url",
    ):
        Snapshot.open(spark, tmp_path / "loose").pages()
