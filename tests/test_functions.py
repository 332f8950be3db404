"""Tests for column expressions, using hand-written examples and generated strings."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitecorpus.functions import analysis, snippets, text, urls
from tests.brute_force import strings

hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def apply(spark, expression, *columns):
    names = [f"c{i}" for i in range(len(columns))]
    df = spark.createDataFrame(
        list(zip(*columns)), ", ".join(f"{name} string" for name in names)
    )
    return [row[0] for row in df.select(expression(*names)).collect()]


def all_strings(tokens, max_tokens):
    return [
        "".join(parts)
        for length in range(max_tokens + 1)
        for parts in product(tokens, repeat=length)
    ]


def assert_cases(spark, expression, cases):
    assert dict(zip(cases, apply(spark, expression, list(cases)))) == cases


def test_page_ids(spark):
    cases = {
        "https://a.example/x/y/": "a.example__x__y",
        "http://a.example/x/y?p=2#top": "a.example__x__y",
        "https://a.example": "a.example__",
        "https://a.example///": "a.example__",
        "https://u@A.example:8443/X//y": "u@A.example:8443__X____y",
        "https://a.example/r%C3%A5d b;v=1": "a.example__r%C3%A5d b;v=1",
    }
    assert_cases(spark, urls.page_id, cases)


@pytest.mark.parametrize(
    ("expression", "plain"),
    [
        (urls.page_id, strings.page_id),
        (urls.request_key, strings.request_key),
        (urls.url_host, strings.host),
    ],
)
def test_url_keys_match_reference_on_all_short_strings(spark, expression, plain):
    values = all_strings(["h:", "//", "/", "Å", "b", "@", "?", "&", "#"], 5)
    assert apply(spark, expression, values) == list(map(plain, values))


def test_resolve_url_on_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    assert_cases(
        spark, lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), href), cases
    )


def test_resolve_url_matches_reference_on_all_short_targets(spark):
    bases = [
        "http://a",
        "http://a?q/r#f",
        "http://a/b//c/../d",
        "a.example/b/c",
        "//a/b/",
    ]
    pairs = list(product(bases, all_strings(["/", ".", "..", "g", "?", "h:"], 4)))
    assert apply(spark, urls.resolve_url, *zip(*pairs)) == [
        strings.resolve_url(*pair) for pair in pairs
    ]


def test_whitespace_definition_matches_python(spark):
    values = [f"{char}a{char}b{char}\n{char}c" for char in map(chr, range(0x3100))]
    assert apply(spark, text.squash, values) == list(map(strings.squash, values))
    assert apply(spark, text.tidy_markdown, values) == list(map(strings.tidy, values))


def test_entities_are_decoded_once(spark):
    cases = {
        " a&nbsp;\n b ": "a b",
        "&amp;lt;": "&lt;",
        "&#128;&#1;&copy": "€©",
        "&#" + "0" * 5000 + "65;": "A",
        None: None,
    }
    assert_cases(
        spark,
        text.normalize_text,
        cases | {"&#" + "9" * 5000: "\N{REPLACEMENT CHARACTER}"},
    )


def test_plain_text_drops_hashes_before_decoding(spark):
    assert_cases(
        spark,
        text.plain_text,
        {"# T\n\n**C#** [x](/p#q)": "T **C ** [x](/p q)", "&#229; &aring;": "& 229; å"},
    )


@hypothesis_settings
@given(st.lists(st.text(" \t\r\n\x1c\x1f\x85\xa0ab"), min_size=50))
def test_tidy_markdown_is_idempotent(spark, values):
    applied_twice = apply(
        spark, lambda value: text.tidy_markdown(text.tidy_markdown(value)), values
    )
    assert applied_twice == list(map(strings.tidy, values))


def test_tokenizer_matches_reference_across_unicode_ranges(spark):
    values = [
        f"a{chr(code_point)}B"
        for code_point in (
            *range(0x800),
            *range(0x1E00, 0x3000),
            *range(0xFB00, 0xFB07),
        )
    ]
    assert apply(spark, analysis.tokens, values) == list(map(strings.tokens, values))


def test_stems(spark):
    cases = {
        "myndigheterna": "mynd",
        "bils": "bil",
        "friskt": "frisk",
        "kraftfullt": "kraftfull",
        "hus": "hus",
        "ar": "ar",
    }
    assert_cases(spark, analysis.stem, cases)


def test_single_regex_stemmer_matches_three_step_reference(spark):
    roots = ["", "a", "b", "ab", "ba", "aa", "bal", "aab", "abc", "bbba", "balu"]
    derivations = [
        "",
        "l",
        "ig",
        "lig",
        "el",
        "els",
        "full",
        "fullt",
        "dd",
        "g",
        "k",
        "nn",
        "t",
    ]
    parts = product(
        roots,
        derivations,
        ["", "d", "t", "ig", "het"],
        ["", "s", "x", *strings.SUFFIXES],
    )
    words = sorted({*map("".join, parts), *all_strings("aelsgit", 5)} - {""})
    assert apply(spark, analysis.terms, [" ".join(words)]) == [
        list(map(strings.stem, words))
    ]


def test_snippets(spark):
    emojis = "\N{GRINNING FACE}" * 200
    cases = {
        ("a" * 300 + "KEY" + "b" * 300, "key"): "..."
        + "a" * 110
        + "KEY"
        + "b" * 107
        + "...",
        ("KEY" + "b" * 217, "zzz key"): "KEY" + "b" * 217,
        ("a" * 219 + " b", " "): "a" * 219 + " ",
        (emojis + "c++", "C++"): "..." + emojis[:110] + "c++",
        ("İ" * 200 + "x", "X"): "..." + "İ" * 110 + "x",
        ("", "k"): "",
    }

    def build_snippet(page, query):
        return snippets.extract_snippet(
            page,
            snippets.first_match_offset(
                text.lower_case(page), snippets.split_query(query)
            ),
        )

    assert apply(spark, build_snippet, *zip(*cases)) == list(cases.values())
