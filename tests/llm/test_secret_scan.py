import hashlib
import re
from dataclasses import replace

from sitecorpus.llm import queries
from sitecorpus.llm.inputs import read
from sitecorpus.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule, find_secrets
from tests.llm.support import DOCUMENTS_SCHEMA, by_id, with_conflicting_columns
from tests.support import write_tables

# All credentials in this file are fake test values.
HEX_DIGITS = "0123456789abcdef"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FILES_SCHEMA = "path string, revision int, text string"


def brute_force(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_edge_case_rows(spark, tmp_path, nothing_is_small):
    texts = [
        None,
        "",
        HEX_DIGITS,
        HEX_DIGITS,
        HEX_DIGITS[1:],
        f"😀é {HEX_DIGITS}{HEX_DIGITS} 😀 {AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:17]} AKIA{AWS_ACCESS_KEY}",
        f"""API_KEY" : '{HEX_DIGITS}' Token=short token: password: {"x" * 12}\nsecret={"y" * 11}""",
        f"ſecret={'z' * 20} passwd=passwd={'z' * 5}",
        f"{HEX_DIGITS} " * 20_000 + "q" * 1_000_000 + AWS_ACCESS_KEY,
    ]
    rows = [*enumerate(texts), (2, HEX_DIGITS), (None, AWS_ACCESS_KEY)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "blob",
        "found",
        "secrets",
        "pending",
    )
    result = find_secrets(docs, BlobLedger(spark, str(tmp_path), BASE_RULES)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.secrets, row.blob, row.found) == (
            brute_force(row.text),
            "mine",
            "mine",
        )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    text = f"😀 Token = '{HEX_DIGITS}' password=elevenchars {AWS_ACCESS_KEY}"
    (row,) = queries.secret_spans(
        spark, write_tables(tmp_path, documents=[(1, text)]).folder
    ).collect()
    spans = "assign:2:27,hex:11:27,access:50:70"
    assert row == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_enabling_whole_match_triggers_rescan(spark, tmp_path):
    versions = spark.createDataFrame([(f"token={HEX_DIGITS}",)], "text string")
    assignment_rule = BASE_RULES[0]
    for rule, start in (
        (replace(assignment_rule, whole_match=False), 6),
        (assignment_rule, 0),
    ):
        (row,) = find_secrets(
            versions, BlobLedger(spark, str(tmp_path), [rule])
        ).collect()
        assert row.secrets == [("assign", start, 22)]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    history = [
        ("a.env", 1, HEX_DIGITS),
        ("copy/a.env", 1, HEX_DIGITS),
        ("a.env", 2, "cleaned"),
    ]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.scan(spark.createDataFrame(history, FILES_SCHEMA)) == 2 * 3

    versions = spark.createDataFrame(
        [*history, ("a.env", 3, HEX_DIGITS), ("b.env", 3, AWS_ACCESS_KEY)], FILES_SCHEMA
    )
    assert ledger.scan(versions) == 1 * 3
    assert ledger.scan(versions) == 0

    updated_ledger = BlobLedger(
        spark, str(tmp_path), [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{10}")]
    )
    assert updated_ledger.scan(versions) == 3 * 1
    assert {
        (row.path, row.revision): row.secrets
        for row in updated_ledger.report(versions).collect()
    } == {
        ("a.env", 1): [("hex", 0, 10)],
        ("copy/a.env", 1): [("hex", 0, 10)],
        ("a.env", 2): [],
        ("a.env", 3): [("hex", 0, 10)],
        ("b.env", 3): [("access", 0, 20)],
    }


def test_detects_well_known_credential_formats(spark, tmp_path):
    text = f"-----BEGIN RSA PRIVATE KEY----- ghp_{'X' * 36} eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9} ftp://me:pw@a.example"
    row = find_secrets(
        spark.createDataFrame([(text,)], "text string"),
        BlobLedger(spark, str(tmp_path)),
    ).first()
    assert [secret.kind for secret in row.secrets] == [
        "private_key",
        "service_token",
        "web_token",
        "url_password",
    ]


def test_empty_input(spark, tmp_path):
    assert (
        find_secrets(
            spark.createDataFrame([], FILES_SCHEMA), BlobLedger(spark, str(tmp_path))
        ).collect()
        == []
    )


def test_secret_spans_query_on_sample_data(spark, sample):
    result = by_id(queries.secret_spans(spark, sample.folder))
    for doc in read(spark, sample.folder, "documents").collect():
        spans = brute_force(doc.text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert result[doc.doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(result[doc.doc_id].spans.split(","))
    assert any(row.spans for row in result.values())
