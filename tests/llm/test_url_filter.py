"""All URLs and rules in these tests are synthetic."""

import random
import re
from importlib.resources import files

import duckdb
import pytest

from sitecorpus.llm import queries
from sitecorpus.llm.url_filter import (
    find_candidate_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from sitecorpus.runtime.staging import stage
from tests.llm.support import by_id, with_conflicting_columns
from tests.support import assert_same_rows, write_tables

PAGES_SCHEMA = "page_id bigint, url string"
SITES_SCHEMA = "host string, path string, verdict string"
PATTERNS_SCHEMA = "pattern string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "https://net",
    "https://net/",
    "https://net?x/",
    "https://planet/",
    "HTTP://WWW.Example.NET/en/a",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
    "http://example.net:80/en/",
    "http://a.org/fr/#x",
    "http://a.org?/fr/",
    "http://a.com/x.org/fr/",
    "x://.net/\n",
    "http://a.com/?u=http://example.com/de/",
    "http://Å.example.com/de/?q",
    "http://casino.org/fr/",
    "http://my-casino.com/",
    "http://occasino.com/casino",
    "http://example.com/de/" + "long/" * 50_000,
]


def is_alnum(text: str) -> bool:
    return text.isascii() and text.isalnum()


def matches(pattern: str, address: str) -> bool:
    """Return whether the pattern matches the address by tracking every reachable match position."""
    anchor = re.match(r"\|{0,2}", pattern)[0]
    host = re.match("[^/?]*", address)[0]
    label_starts = {0} | {i + 1 for i, char in enumerate(host) if char == "."}
    positions, body = {"||": label_starts, "|": {0}, "": set(range(len(address) + 1))}[
        anchor
    ], pattern[len(anchor) :]
    for symbol in body.removesuffix("|"):
        if symbol == "*":
            positions = set(
                range(min(positions, default=len(address) + 1), len(address) + 1)
            )
        elif symbol == "^":
            positions = {
                i
                for i in positions
                if not (i and is_alnum(address[i - 1]) and is_alnum(address[i : i + 1]))
            }
        else:
            positions = {
                i + 1 for i in positions if address[i : i + 1].lower() == symbol.lower()
            }
    return len(address) in positions if body.endswith("|") else bool(positions)


def test_rule_index_finds_all_matches_for_random_patterns(spark, nothing_is_small):
    rng = random.Random(0)
    tokens = ["ab", "B", "abc", "c1", "é", ".", ".", "/", "/", "?", "-", "(", "\\", "|"]

    def random_string(choices, max_tokens):
        return "".join(rng.choices(choices, k=rng.randint(0, max_tokens)))

    patterns = {
        random_string(["|"], 2)
        + random_string([*tokens, "*", "*", "^", "^"], 5)
        + random_string(["|"], 1)
        for _ in range(600)
    } - {""}
    addresses = {random_string(tokens, 9) for _ in range(400)}
    rules = build_pattern_rules(
        spark.createDataFrame(
            [(pattern, "block") for pattern in patterns], PATTERNS_SCHEMA
        )
    )
    candidates = find_candidate_rules(
        stage(spark.createDataFrame(list(zip(addresses)), "address string")), rules
    )
    expected = [
        (address, pattern)
        for address in addresses
        for pattern in patterns
        if matches(pattern, address)
    ]
    assert len(expected) > 5000
    assert_same_rows(
        candidates.filter("regexp_like(address, expression)").select("address", "rule"),
        expected,
    )


def test_large_rule_set_yields_few_candidates_per_url(spark):
    sites = spark.range(20_000).selectExpr(
        "concat('www.site', id, '.com') host", "'/en/' path", "'block' verdict"
    )
    addresses = stage(
        spark.range(0, 40_000, 20).selectExpr(
            "concat('www.site', id, '.com/en/page') AS address"
        )
    )
    assert find_candidate_rules(addresses, build_site_rules(sites)).count() == 1000


def test_rule_precedence_and_edge_case_rows(spark, nothing_is_small):
    sites = [
        ("A.com", None, "allow"),
        ("a.com", "/x", "allow"),
        ("a.com", "/x", "block"),
        ("a.com", "/x/*", "allow"),
    ]
    sites += [
        sites[0],
        (None, "/", "block"),
        ("", "", "block"),
        ("a.com", "/x?long", "allow"),
    ]
    patterns = [
        ("*.exe|", "block"),
        ("^free^", "allow"),
        ("^cash^", "allow"),
        (None, "block"),
        ("", "block"),
    ]
    sites = spark.createDataFrame(sites, SITES_SCHEMA)
    patterns = spark.createDataFrame(patterns, PATTERNS_SCHEMA)
    rules = build_site_rules(sites).union(build_pattern_rules(patterns))
    expected = {
        "http://a.com": ("a.com", "allow"),
        "http://a.company/": (None, "block"),
        "http://w.a.com/xy?long": ("a.com/x", "block"),
        "http://a.com/x?long": ("a.com/x", "block"),
        "http://a.com/x/*": ("a.com/x/*", "allow"),
        "http://a.com/setup.exe": ("a.com", "allow"),
        "http://b.com/SETUP.EXE#top": ("*.exe|", "block"),
        "http://b.com/free-cash": ("^cash^", "allow"),
        None: (None, "block"),
    }
    pages = spark.createDataFrame([(None, url) for url in expected] * 2, PAGES_SCHEMA)
    classified = classify_urls(
        with_conflicting_columns(pages, "address", "winner", "token", "verdict"),
        rules,
        "block",
    ).collect()
    assert (
        len(classified) == 2 * len(expected)
        and {row.url: (row.rule, row.verdict) for row in classified} == expected
    )
    assert {(row.address, row.winner, row.token) for row in classified} == {
        ("mine",) * 3
    }


def test_empty_tables_and_unknown_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], PAGES_SCHEMA)
    rules = build_site_rules(
        spark.createDataFrame([("com", "/", "block")], SITES_SCHEMA)
    )
    assert classify_urls(pages.limit(0), rules).collect() == []
    assert by_id(classify_urls(pages, rules.limit(0)))[1].verdict == "allow"
    with pytest.raises(ValueError, match="Unknown verdict: null"):
        classify_urls(
            pages,
            build_pattern_rules(spark.createDataFrame([("a", None)], PATTERNS_SCHEMA)),
        )


def test_url_verdicts_matches_reference_sql(spark, sample, tmp_path):
    urls = EDGE_CASE_URLS + [page.url for page in sample["pages"]]
    tables = write_tables(
        tmp_path, pages=[(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    with duckdb.connect() as conn:
        conn.read_parquet(tables.path("pages")).create_view("pages")
        expected = conn.sql(
            files("sitecorpus.llm").joinpath("url_verdicts.sql").read_text()
        )
        result = queries.url_verdicts(spark, tables.folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
