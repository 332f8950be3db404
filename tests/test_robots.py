"""Tests for origins with large robots.txt rule sets. The robots.txt files are synthetic test data."""

import random

import pytest

from sitecorpus.operators.robots import group_rules_by_origin, match_rules_by_prefix
from sitecorpus.queries import scope
from sitecorpus.runtime.staging import stage
from tests.brute_force.crawl import Crawler
from tests.support import assert_same_rows, make_fetch_log, response, write_tables

PATH_CHARS = "aaab/.?😀$"


@pytest.mark.parametrize("large", [False, True])
def test_prefix_index_matches_brute_force_rule_evaluation(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(large)

    def make_random_path(chars, min_length):
        return "/" + "".join(rng.choices(chars, k=rng.randint(min_length, 7)))

    def make_robots_response(host, rule_count):
        lines = [
            f"{rng.choice(['Allow', 'Disallow'])}: {make_random_path(PATH_CHARS * 6 + '*', 2)}"
            for _ in range(rule_count)
        ]
        robots_txt = "\n".join(
            [
                "User-agent: *",
                *lines,
                "Disallow: *.b$",
                "Disallow: /robots",
                "Allow: /$",
            ]
        )
        return response(f"https://{host}/robots.txt", robots_txt)

    rule_counts = {"few.example": 20, "many.example": 1500, "more.example": 40}
    pages = (
        response(f"https://{host}{make_random_path(PATH_CHARS, 0)}")
        for host in (*rule_counts, "none.example")
        for _ in range(600)
    )
    fetch_log = make_fetch_log(
        *(make_robots_response(*entry) for entry in rule_counts.items()),
        *pages,
        response("no origin"),
    )
    tables = write_tables(tmp_path, sources=[], responses=fetch_log)
    expected = tables.solved_by(Crawler).robots_filter()
    assert len({pattern for *_, pattern in expected}) > 100
    assert_same_rows(scope.robots_filter(spark, tables.folder), expected)


def test_url_joins_only_rules_with_matching_prefix(spark):
    rules = spark.range(10_000).selectExpr(
        "'o' AS origin", "id % 2 = 0 AS is_allow", "concat('/p/', id) AS pattern"
    )
    targets = spark.range(5000, 6000).selectExpr(
        "id", "'o' AS origin", "concat('/p/', id, '/page.html') AS target"
    )
    matched_df = match_rules_by_prefix(
        targets, stage(group_rules_by_origin(rules)), "id"
    )
    assert matched_df.selectExpr(
        "count(DISTINCT target)", "sum(size(rules))"
    ).first() == (1000, 4000)
