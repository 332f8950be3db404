"""Tests for jobs that build page records. Markdown output is checked against content invariants."""

import re
from types import SimpleNamespace

import pytest

from sitecorpus.queries import extraction, scope, service, snapshots, steps, streams
from tests.brute_force import strings
from tests.brute_force.corpus import Index, digest
from tests.brute_force.crawl import Crawler
from tests.support import assert_same_rows, run_and_check_schema, page, collect_rows


@pytest.fixture(scope="module")
def pages(spark, sample):
    rows = collect_rows(
        run_and_check_schema(extraction.build_pages, spark, sample.folder)
    )
    return {(row[2], row[0]): row for row in rows}


def extract_letters(text):
    return re.sub(r"[\W\d_]", "", text)


def test_page_records_match_reference_implementation(sample, pages):
    crawler = sample.solved_by(Crawler)
    expected_texts = {
        (name, fetch_id): text for name, fetch_id, _, text in crawler.extract_content()
    }
    assert pages.keys() == expected_texts.keys()
    for source, response in crawler.pages:
        key = source.source_name, response.fetch_id
        _, *metadata, markdown, plain_text, updated_at, content_hash = pages[key]
        assert (*metadata, updated_at) == crawler.record(source, response)
        assert (markdown, plain_text, content_hash) == (
            strings.tidy(markdown),
            strings.plain_text(markdown),
            digest(markdown),
        )
        assert extract_letters(
            re.sub(r"!\[.*?\]\(.*?\)|\]\(.*?\)", "", markdown)
        ) == extract_letters(expected_texts[key])


def test_extract_markdown_matches_page_records(spark, sample, pages):
    expected = [(*key, row[3], row[5]) for key, row in pages.items()]
    assert_same_rows(
        run_and_check_schema(extraction.extract_markdown, spark, sample.folder),
        expected,
    )


def test_single_line_break_does_not_produce_blank_line(sample, pages):
    bodies = {response.fetch_id: response.body for response in sample["responses"]}
    break_count = 0
    for (_, fetch_id), row in pages.items():
        for before, after in re.findall(
            r"([a-z .]{8})<br ?/?>\s*\n\s*([A-Za-z ]{8})", bodies[fetch_id]
        ):
            assert f"{before}\n\n{after}" not in row[5]
            break_count += f"{before}\n{after}" in row[5]
    assert break_count


@pytest.mark.parametrize("query", [snapshots.build_snapshot, steps.build_corpus])
def test_build_contains_only_reachable_pages(spark, sample, pages, query):
    reachable = sample.solved_by(Crawler).built
    assert_same_rows(
        run_and_check_schema(query, spark, sample.folder),
        [pages[s.source_name, r.fetch_id][1:] for s, r in reachable],
    )


def test_streaming_build_matches_batch_build(spark, sample, pages):
    assert_same_rows(
        run_and_check_schema(streams.stream_build_pages, spark, sample.folder),
        pages.values(),
    )


def test_raw_page_search_deduplicates_by_page_id(spark, awkward):
    expected_page = SimpleNamespace(
        **page("p", "tion", page_id="x__p", title="https://x/p")
    )
    ((_, _, score),) = Index.of([expected_page]).hits("that tion")
    expected = [(1, "x__p", "https://x/p", "https://x/p", score, "tion")]
    assert_same_rows(
        run_and_check_schema(service.search_raw_pages, spark, awkward.folder), expected
    )


def test_sitemap_health_distinguishes_malformed_from_empty(spark, awkward):
    states = {
        row.url.rpartition("/")[2]: row.state
        for row in scope.sitemap_health(spark, awkward.folder).collect()
    }
    assert [states[name] for name in ("cut.xml", "empty.xml", "two.xml")] == [
        "malformed",
        "empty",
        "ok",
    ]
    assert "p" not in states
