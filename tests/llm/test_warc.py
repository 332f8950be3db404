import gzip
import hashlib
import random
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sitecorpus.llm import capture_index, queries, warc
from sitecorpus.llm.inputs import read
from sitecorpus.runtime.session import session_settings
from tests.llm.support import by_id, random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@given(st.lists(st.lists(st.integers(-5, 5)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(capture_index.merge_runs([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, nothing_is_small):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 600)
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (5, "https://a.example/", large_html),
        (0, "https://b.example/x y\r\nWARC-Type: z", large_html),
        (9, None, large_html),
        (-1, "https://a.example/1", small_html),
        (2, "https://a.example/2", small_html),
        (3, "https://a.example/3", None),
        (4, "https://a.example/4", ""),
        (6, "https://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
        (1 << 60, "https://a.example/7", random_text(1, 800_000)),
    ]
    pages = spark.createDataFrame(
        [*rows, rows[0], (5, None, None), (None, "https://c.example/", large_html)],
        PAGES_SCHEMA,
    )
    archive_dir = tmp_path / "a crawl"
    manifest = warc.write_archives(
        with_conflicting_columns(pages, "digest", "payload", "time"), str(archive_dir)
    ).collect()
    assert sum(archive.records for archive in manifest) == len(rows)

    captures = by_id(warc.read_captures(spark, str(archive_dir)))
    assert {
        key: row.refers_to
        for key, row in captures.items()
        if row.record_type == "revisit"
    } == {5: 0, 9: 0}
    assert (captures[9].url, captures[0].url) == (
        "about:blank",
        "https://b.example/x%20y%0D%0AWARC-Type:%20z",
    )
    for page_id, _, html in rows:
        capture = captures[page_id]
        payload = (html or "").encode()
        assert (capture.payload_bytes, capture.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        record = gzip.decompress(
            (archive_dir / capture.archive).read_bytes()[capture.offset :][
                : capture.length
            ]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}\r\n".encode()
        )
        assert (payload in record) == (capture.record_type == "response")
    restored = by_id(warc.read_pages(spark, str(archive_dir)))
    assert {key: row.html for key, row in restored.items()} == {
        key: html or "" for key, _, html in rows
    }


def test_ignores_unlisted_archives_and_rejects_corrupt_archives(spark, tmp_path):
    manifest = warc.write_archives(
        spark.createDataFrame([(1, "https://a.example/", "text")], PAGES_SCHEMA),
        str(tmp_path),
    )
    archive = tmp_path / manifest.first().archive
    # The copy simulates an orphan file from a failed task. The original is then deliberately truncated.
    (tmp_path / "left-over.warc.gz").write_bytes(archive.read_bytes())
    assert warc.read_captures(spark, str(tmp_path)).count() == 1
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_captures(spark, str(tmp_path)).collect()


def test_url_keys(spark):
    expected = {
        "HTTPS://me@WWW.Agency.example:443/About?b=2&a=1#top": "example,agency)/About?a=1&b=2",
        "http://news.agency.example": "example,agency,news)/",
        "agency.example/a:1?": "example,agency)/a:1",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected
    )


def test_capture_index_is_sorted_across_runs_and_shards(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(capture_index, "SHARD_CAPTURES", 100)
    rng = random.Random(0)
    start = datetime(1969, 12, 25, tzinfo=UTC)
    urls = (
        ["https://a.example/hot"] * 20
        + [f"https://a.example/hot{i}" for i in range(30)]
        + [None]
    )
    timestamps = [None, *(start + timedelta(days=days) for days in range(20))]
    rows = [
        (page_id, rng.choice(urls), rng.choice(timestamps))
        for page_id in range(-400, 500)
    ]
    captures = spark.createDataFrame(
        [*rows, rows[0]], "page_id bigint, url string, captured_at timestamp"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Stockholm"}):
        index = capture_index.build_capture_index(
            with_conflicting_columns(captures, "key", "shard", "position").repartition(
                7
            )
        )
    index = index.orderBy("position").collect()
    assert [row.position for row in index] == list(range(len(rows) + 1))
    assert index == sorted(
        index,
        key=lambda row: (row.url_key, row.captured_at or datetime.min, row.page_id),
    )
    keys = [row.url_key for row in index]
    assert [row.capture_no for row in index] == [
        i - keys.index(key) + 1 for i, key in enumerate(keys)
    ]


def test_empty_input(spark, tmp_path):
    assert (
        warc.write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert (
        capture_index.build_capture_index(
            warc.read_captures(spark, str(tmp_path))
        ).collect()
        == []
    )


def test_archived_pages_on_sample_data(spark, large_sample):
    pages = read(spark, large_sample.folder, "pages").selectExpr(
        "page_id", "octet_length(html)", "sha2(html, 256)"
    )
    first_id_by_digest, expected = {}, {}
    for page_id, size, digest in sorted(pages.collect()):
        first_id = (
            first_id_by_digest.setdefault(digest, page_id) if size >= 100 else page_id
        )
        expected[page_id] = (
            page_id,
            size,
            digest,
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
    assert {
        key: row[:5]
        for key, row in by_id(
            queries.archived_pages(spark, large_sample.folder)
        ).items()
    } == expected
