"""Tests for the CLI and Python entry points."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitecorpus.cli import main
from sitecorpus.operators.extraction import build_pages
from sitecorpus.operators.robots import robots_rules, with_robots_verdict
from sitecorpus.operators.routing import route_to_sources
from sitecorpus.plans.build import build
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.plans.refresh import refresh
from sitecorpus.queries import scope, service, snapshots
from sitecorpus.sources.responses import read_responses
from sitecorpus.sources.rules import read_sources
from sitecorpus.sources.snapshot import write_snapshot
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_fetch_log,
    frame,
    html,
    page,
    response,
    source,
    simulate_crash_at,
    write_tables,
)

FETCH_LOG = make_fetch_log(
    response(
        "https://a.example/",
        html("<h1>Bilar</h1><p>Om bilen.</p>", ["https://a.example/hus"]),
    ),
    response("https://a.example/hus", html("<h1>Hus</h1>")),
    response("https://b.example/", html("bil")),
)


@pytest.fixture
def site(tmp_path):
    calls = [
        (1, at(0), 1, "search_docs", '{"query": "bil"}'),
        (2, at(0), 1, "fetch_doc", "{"),
    ]
    return write_tables(
        tmp_path,
        sources=[source("a"), source("b")],
        responses=FETCH_LOG,
        tool_calls=calls,
    )


def write_rule_file(path, *sources):
    path.write_text(
        json.dumps(
            [{"name": rules["source_name"], **rules} for rules in sources], indent=2
        )
    )
    return str(path)


def test_cli_end_to_end(spark, site, tmp_path, capsys):
    def run_cli(*args, status=0):
        assert main(list(map(str, args))) == status
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    rules_path = write_rule_file(
        tmp_path / "rules.json", source("a"), source("a", "shadowed"), source("b")
    )
    dataset_args = ("--dataset", tmp_path / "dataset")
    index_args = ("--index", tmp_path / "index")
    run_cli(
        "build",
        "--sources",
        rules_path,
        "--responses",
        site.path("responses"),
        "--output",
        tmp_path / "b",
        "--source",
        "a",
    )
    assert run_cli("publish", "--build", tmp_path / "b", *dataset_args) == run_cli(
        "info", *dataset_args
    )
    assert [
        (row["source_system"], row["indexed_pages"])
        for row in run_cli("load", *dataset_args, *index_args)
    ] == [("a", 2)]
    (hit,) = run_cli("search", *index_args, "BIL")
    assert hit["snippet"] == "Bilar Om bilen."
    assert (
        run_cli("fetch", *dataset_args, hit["page_id"])[0]["markdown_content"]
        == "# Bilar\n\nOm bilen."
    )
    assert [
        row["title"] for row in run_cli("browse", *dataset_args, "--source", "a")
    ] == ["Bilar", "Hus"]
    outcomes = run_cli(
        "answer",
        *dataset_args,
        *index_args,
        "--calls",
        site.path("tool_calls"),
        "--output",
        tmp_path / "answers",
    )
    assert outcomes == [
        {"outcome": "bad_json", "count": 1},
        {"outcome": "ok", "count": 1},
    ]
    pq.write_table(
        pa.table({"request_id": [1, 2], "page_id": [hit["page_id"], "absent"]}),
        tmp_path / "ids.parquet",
    )
    fetched = run_cli(
        "fetch-many",
        *dataset_args,
        *index_args,
        "--ids",
        tmp_path / "ids.parquet",
        "--output",
        tmp_path / "fetched",
    )
    assert fetched == [{"requests": 2, "unknown": 1}] and run_cli(
        "compact", *index_args
    ) == [{"indexed_pages": 2}]
    assert run_cli("export", *dataset_args, "--output", tmp_path / "plain")[0][
        "sources"
    ] == {"a": 2}
    assert run_cli("restore", *dataset_args, "--version", 0) == run_cli(
        "info", *dataset_args
    )
    assert run_cli("discard", *dataset_args, "--keep", 1) == []
    assert [row["version"] for row in run_cli("versions", *dataset_args)] == [1]
    assert (
        run_cli("unused", tmp_path / "dataset")
        == run_cli("fetch", *dataset_args, "absent", status=1)
        == []
    )


@pytest.mark.parametrize(
    ("rules", "names", "message"),
    [
        (source("a"), ["a", "A"], "Unknown source: A"),
        (source("a", "feed"), None, "unsupported kind: feed"),
        (
            source("a", content_selectors=["main > p"]),
            None,
            "unsupported selector: main > p",
        ),
        (source("a", title_selector="h1"), None, "unsupported selector: h1"),
    ],
)
def test_invalid_rules_fail_before_writing_output(
    spark, tmp_path, rules, names, message
):
    tables = write_tables(tmp_path, sources=[rules], responses=FETCH_LOG)
    with pytest.raises(ValueError, match=message):
        build(
            spark,
            tables.path("sources"),
            tables.path("responses"),
            tmp_path / "build",
            names,
        )
    assert not (tmp_path / "build").exists()


def test_routing_fails_on_unsupported_kind(spark):
    with pytest.raises(PySparkException, match="unsupported kind: feed"):
        route_to_sources(
            frame(spark, "responses", FETCH_LOG),
            frame(spark, "sources", [source("z", "feed")]),
        ).count()


def test_invalid_rule_file_is_rejected_with_reason(spark, tmp_path):
    with pytest.raises(
        ValueError, match="record 2: start_urls must be a list of strings"
    ):
        read_sources(
            spark,
            write_rule_file(
                tmp_path / "rules.json", source("a"), source("b", start_urls="x")
            ),
        )


def test_fetch_log_with_missing_columns_is_rejected(spark, tmp_path):
    pq.write_table(pa.table({"fetch_id": [1], "url": ["u"]}), tmp_path / "log.parquet")
    with pytest.raises(ValueError, match="lacks the columns fetched_at, host"):
        read_responses(spark, str(tmp_path / "log.parquet"))


def test_user_agent_is_configurable(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sitecorpus.agent", "Sitebot-Images")
    rules = scope.robots_rules(session, awkward.folder).filter(
        "origin = 'https://map.example'"
    )
    assert_same_rows(rules, [("https://map.example", False, "/")])


def test_build_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    fetch_log = frame(spark, "responses", FETCH_LOG[-1:]).withColumn(
        "body", F.expr("replace(body, 'bil', string(x'62FF6C'))")
    )
    pages = build_pages(fetch_log, frame(spark, "sources", [source("b")]))
    assert_same_rows(
        pages.select("markdown_content"), [("b\N{REPLACEMENT CHARACTER}l",)]
    )


def test_robots_matching_handles_pathological_wildcards(spark):
    # The adversarial robots.txt is synthetic test data.
    robots_txt = (
        f"User-agent: *\nDisallow: /{'*' * 50_000}hus\nDisallow: /{'*s' * 50_000}"
    )
    fetch_log = frame(
        spark,
        "responses",
        [
            *FETCH_LOG,
            *make_fetch_log(
                response("https://a.example/robots.txt", robots_txt, fetch_id=4)
            ),
        ],
    )
    verdicts = with_robots_verdict(fetch_log, robots_rules(fetch_log), "fetch_id")
    assert_same_rows(
        verdicts.filter("NOT allowed").select("url"), [("https://a.example/hus",)]
    )


def test_invalid_input_is_quarantined_with_reasons(spark, awkward, tmp_path):
    invalid_responses = scope.scan_responses(
        spark, awkward.folder, str(tmp_path / "quarantine")
    ).filter("problem IS NOT NULL")
    quarantined = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert_same_rows(
        invalid_responses.select("fetch_id", "problem"),
        [(row["fetch_id"], row["problem"]) for row in quarantined],
    )

    accepted_ids = {
        row.config_id
        for row in scope.scan_sources(
            spark, awkward.folder, str(tmp_path / "rules")
        ).collect()
    }
    rejected_ids = set(pq.read_table(tmp_path / "rules")["config_id"].to_pylist())
    assert accepted_ids ^ rejected_ids == {
        row.config_id for row in awkward["source_configs"] if row.config_text != "[]"
    }

    service.search_batch(spark, awkward.folder, str(tmp_path / "queries"))
    assert pq.read_table(tmp_path / "queries")["query_id"].to_pylist() == [7]


def test_refresh_recovers_from_crash_at_each_stage_and_is_idempotent(
    spark, site, tmp_path
):
    write_snapshot(
        frame(
            spark,
            "corpus",
            [page("old", source_system="a"), page("kept", source_system="c")],
        ),
        tmp_path / "d",
    )
    args = (
        spark,
        site.path("sources"),
        site.path("responses"),
        tmp_path / "b",
        tmp_path / "d",
        tmp_path / "i",
    )
    for step in (
        "plans.refresh.publish",
        "sources.snapshot.write_manifest",
        "sources.segments.term_bounds",
    ):
        with simulate_crash_at(step), pytest.raises(Stopped):
            refresh(*args)
    expected = [
        ("a", True, 1, 2, 2, 1, 2),
        ("b", True, 0, 1, 1, 0, 1),
        ("c", False, 1, 1, 0, 0, 1),
    ]
    for _ in range(2):
        assert_same_rows(refresh(*args), expected)


def test_build_directory_is_reusable_across_refreshes(spark, site, tmp_path):
    output_dirs = tmp_path / "b", tmp_path / "d", tmp_path / "i"
    refresh(spark, site.path("sources"), site.path("responses"), *output_dirs)
    write_tables(
        tmp_path,
        responses=make_fetch_log(response("https://a.example/", html("tisdag"))),
    )
    report = refresh(spark, site.path("sources"), site.path("responses"), *output_dirs)
    assert_same_rows(report, [("a", True, 2, 1, 0, 1, 1), ("b", False, 1, 1, 0, 0, 1)])
    kb = KnowledgeBase.open(spark, *output_dirs[1:])
    (hit,) = kb.search("tisdag hus").collect()
    assert kb.fetch(hit.page_id).markdown_content == "tisdag"


def test_rule_file_validation_reports_each_error_type(spark, tmp_path):
    valid_record = {"name": "a", **source("a")}
    cases = [
        (None, "not a JSON array of objects"),
        ("[{", "not a JSON array of objects"),
        (json.dumps(valid_record), "not a JSON array of objects"),
        (json.dumps([valid_record, None]), "record 2: not an object"),
        (json.dumps([valid_record]), None),
    ]
    for name in ("name", "kind", "title_selector"):
        cases.append(
            (
                json.dumps([valid_record | {name: 1}]),
                f"record 1: {name} must be a string",
            )
        )
    list_fields = "allowed_domains start_urls content_selectors updated_meta_names exclude_url_prefixes link_selectors"
    for name in list_fields.split():
        cases.append(
            (
                json.dumps([valid_record | {name: [1]}, None]),
                f"record 1: {name} must be a list of strings",
            )
        )
    tables = write_tables(
        tmp_path,
        source_configs=[(config_id, text) for config_id, (text, _) in enumerate(cases)],
    )
    expected = [
        (config_id, error) for config_id, (_, error) in enumerate(cases) if error
    ]
    assert_same_rows(scope.refused_rule_files(spark, tables.folder), expected)


def test_duplicate_manifest_key_uses_last_value(spark, tmp_path):
    non_objects = ["5", "null", "[]", '"{}"', "true"]
    manifests = [f'{{"sources":{{"a":1}},"sources":{value}}}' for value in non_objects]
    manifests += [
        f'{{"sources":{value},"sources":{{"b":1,"b":2}},"page_count":2}}'
        for value in [*non_objects, '{"a":"x"}']
    ]
    tables = write_tables(
        tmp_path,
        build_manifests=[
            (build_id, "path", text) for build_id, text in enumerate(manifests)
        ],
    )
    actual = snapshots.corpus_info(spark, tables.folder).orderBy("build_id").collect()
    assert [row[4:] for row in actual] == [(None, None, None)] * 5 + [
        (2, ["b"], [2])
    ] * 6
    assert [row.readable for row in actual] == [False] * 5 + [True] * 6


@pytest.fixture(scope="module")
def knowledge_base(spark, tmp_path_factory):
    pages = [
        page("d1", "bil bilar hus", "site", title="Bil"),
        page("d2", "hus och skog", "site", title="Hus"),
        page("d3", "bil", "community", title="Skog"),
        page("d4", "", "community", title="2024"),
    ]
    base_dir = tmp_path_factory.mktemp("knowledge")
    write_snapshot(frame(spark, "corpus", pages), base_dir / "snapshot")
    return KnowledgeBase.load(spark, base_dir / "snapshot", base_dir / "index")


@pytest.mark.parametrize(
    ("arguments", "hits"),
    [
        (("bil hus bil",), [("d1", 0.660859), ("d2", 0.354153), ("d3", 0.327854)]),
        (("bilar", 5000, ""), [("d1", 0.419156), ("d3", 0.327854)]),
        (("bil", 1, "community"), [("d3", 0.327854)]),
        (("bil", 0), []),
        (("2024",), []),
    ],
)
def test_search_scores_match_hand_computed_values(knowledge_base, arguments, hits):
    assert [
        (hit.page_id[-2:], round(hit.score, 6))
        for hit in knowledge_base.search(*arguments).collect()
    ] == hits


def test_knowledge_base_rejects_invalid_arguments(spark, knowledge_base, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        knowledge_base.search("bil", -1)
    with pytest.raises(ValueError, match="negative"):
        knowledge_base.browse(-1)
    with pytest.raises(ValueError, match="Unknown page_id: d9"):
        knowledge_base.fetch("d9")
    with pytest.raises(FileNotFoundError):
        KnowledgeBase.load(spark, tmp_path)
