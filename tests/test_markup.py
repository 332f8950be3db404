"""Tests for HTML parsing and Markdown rendering. The malformed markup is synthetic test data."""

import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecorpus.functions.markdown import render_markdown
from sitecorpus.functions.markup import Document, Selector
from sitecorpus.functions.outline import BLOCKS_TYPE, OutlineParser
from tests.brute_force.strings import tidy
from tests.brute_force.tree import Tree

TAGS = "div p b a ul ol li table tr td pre code h1 span blockquote".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<br>",
    "<!-- <p> -->",
    "<p class='k'>",
    " ",
    "x",
    "y",
]
tag_soup_strategy = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

CASES = [
    ("", ""),
    ("<h1>T</h1><p><b>x<br><p>a*b_c</p>", "# T\n\n**x**\n\na\\*b\\_c"),
    ("<h3> a\n b<br>c </h3>d<hr/>e", "### a b c\n\nd\n\n---\n\ne"),
    ("a<strong> b </strong>c<i> </i>d<del>e</del><em></em>", "a **b** c d~~e~~"),
    ("<p>a<br>b \t c</p>\n\n<div><div> d </div></div>", "a\nb c\n\nd"),
    ("<code>a_<b>b</b></code> <code>`</code>", "`a_b` `` ` ``"),
    (
        "<pre>\n<code># a  \n\n\n    b_ = 2 * 3 &lt; 7\n</code></pre>",
        "```\n# a\n\n    b_ = 2 * 3 < 7\n```",
    ),
    (
        "<blockquote><p>a</p><p>b</p><blockquote>c</blockquote></blockquote>",
        "> a\n>\n> b\n>\n> > c",
    ),
    (
        '<a href="/b?x=1&copy=2&amp;y"> b </a><a name=n>c</a> <a href="/a_b">/a_b</a>',
        "[b](/b?x=1&copy=2&y) c </a_b>",
    ),
    (
        '<a href="/big"><img src=/i.png alt="&aring;" title=t></a>',
        '[![å](/i.png "t")](/big)',
    ),
    (
        "<ul><li>a\n<ul><li>b<ul><li>c<ul><li>d</ul></ul></ul><li>e</ul>",
        "* a\n  + b\n    - c\n      * d\n* e",
    ),
    ('<ol start="9"><li>a<li><p>b<p>c</ol>d', "9. a\n10. b\n\n    c\n\nd"),
    (
        "<table><tr><th><th>b<tr><td>c<br>d<td><p>e</p></table>",
        "|  | b |\n| --- | --- |\n| c d | e |",
    ),
    (
        "<table>\n<thead><tr><th>a</th></tr></thead> <tbody><tr><td>b</td></tr></tbody></table>",
        "| a |\n| --- |\n| b |",
    ),
    (
        "a<script>'</article>'</script><style>p>b{}</style><!-- <p> --><x-y>b</x-y> &amp;amp;",
        "ab &amp;",
    ),
    ("<span><b>a</span>b</i>c", "**a**bc"),
    ("<b>a<h2>b</h2>c <div></div> d", "**a**\n\n## b\n\nc\n\nd"),
    ("<p>a<br>\nb</p>", "a\nb"),
    ("<p>a\n<br> <br>\nb</p>", "a\n\nb"),
    ("<p><b>a<br>\nb</b></p>", "**a\nb**"),
    ("<b>a<br><br>b<b>c</b></b>", "**a**\n\n**bc**"),
    ("<del><p>old price</p><p>old date</p></del>", "~~old price~~\n\n~~old date~~"),
    ("<i><h2>a</h2><ul><li>b <b>c</b></ul></i>d", "## *a*\n\n* *b **c***\n\nd"),
    ('<p><a href="/x"><div>card</div></a></p>', "[card](/x)"),
    (
        "<table><tr><td>a|b<td><code>|</code></table>",
        "| a\\|b | `\\|` |\n| --- | --- |",
    ),
    (
        "<table><caption>c</caption><tr><td><table><tr><td>a<td>b</table></table>d",
        "c\n\n| a b |\n| --- |\n\nd",
    ),
    ("<pre>a\n```\nb</pre>", "````\na\n```\nb\n````"),
    (
        "<blockquote><ul><li><pre>a\n b</pre><li>c<br>d</ul></blockquote>",
        "> * ```\n>   a\n>    b\n>   ```\n> * c\n>   d",
    ),
    ("<ul>lead<li>a</li></ul>", "lead\n* a"),
    ("<table>lead<tr><td>a</td></tr></table>", "lead\n| a |\n| --- |"),
    ('<ol start="-1"><li>a<li>b<li><li>c</ol>', "-1. a\n0. b\n2. c"),
    (f'<ol start="{"9" * 40}"><li>a<li>b</ol>', f"{'9' * 40}. a\n1{'0' * 40}. b"),
    (
        "<ul><li>A<ul><li>a<li>b</li></li><li>c</li></ul></li></ul>",
        "* A\n  + a\n  + b\n  + c",
    ),
    (
        "<a href=/a title='say \"x\"'>a</a> <a href=/b title=''>/b</a>",
        '[a](/a "say \\"x\\"") </b>',
    ),
    (
        "<a href=/a_b title=t>/a_b</a> <a href=c><b>c</b></a>",
        '[/a\\_b](/a_b "t") [**c**](c)',
    ),
    (
        "<a href=x>x<b>y</b></a><a href=x><b>y</b>x</a><b><a href=x>x</a></b>",
        "[x**y**](x)[**y**x](x)**<x>**",
    ),
    (
        "<h2><img alt=a src=i> b</h2><table><td><a href=x><img alt=c src=i></a>",
        "## a b\n\n| [c](x) |\n| --- |",
    ),
    ("<h2><img src=i></h2><img src=i>", "![](i)"),
    ("<i>a</i><em>b</em> <i>c</i> <code>d</code><kbd>e</kbd>", "*ab* *c* `de`"),
    (
        "<table><tr><th colspan=2>a<th>b<tr><td>c<td>d<td>e",
        "| a |  | b |\n| --- | --- | --- |\n| c | d | e |",
    ),
    (
        "<table><tr><th>a<tr><td>b<td><pre>c_\n d</pre></table>",
        "| a |  |\n| --- | --- |\n| b | `c_ d` |",
    ),
]


def outline(inner):
    return OutlineParser(Document(f"<article>{inner}</article>after")).blocks(0)


def render_as_markdown(spark, fragments):
    blocks_df = spark.createDataFrame(
        pa.table({"blocks": pa.array(list(map(outline, fragments)), BLOCKS_TYPE)})
    )
    return [text for (text,) in blocks_df.select(render_markdown("blocks")).collect()]


@pytest.fixture(scope="module")
def results(spark):
    fragments = [inner for inner, _ in CASES]
    return dict(zip(fragments, render_as_markdown(spark, fragments)))


@pytest.mark.parametrize(("inner", "expected"), CASES)
def test_renders_expected_markdown(results, inner, expected):
    assert results[inner] == expected


def test_random_markup_renders_normalized_markdown_and_preserves_text(spark):
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices([*HTML_FRAGMENTS, *"xy" * 4], k=i % 60))
        for i in range(3000)
    ]
    for inner, text in zip(
        fragments, render_as_markdown(spark, fragments), strict=True
    ):
        assert text == tidy(text) and re.findall("[xy]", text) == re.findall(
            "[xy]", inner
        ), inner


@hypothesis_settings
@given(
    tag_soup_strategy, st.sampled_from(["p", "div p.k", "li li", "div b a", ".k span"])
)
def test_selector_results_match_reference_tree(body, selector):
    document, tree = Document(body), Tree(body)
    assert list(map(document.text, document.select(Selector(selector)))) == list(
        map(tree.text, tree.select(selector))
    )
    assert document.values(Selector(f"{selector}::text")) == tree.values(
        f"{selector}::text"
    )


@pytest.mark.parametrize(
    "selector",
    [
        "",
        "a > b",
        "a, b",
        "#id",
        "a:first-child",
        "a[href]",
        "a[b^=c]",
        "a::html",
        "a.",
    ],
)
def test_unsupported_selectors_are_rejected(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        Selector(selector)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<span>",
        "</p>",
        "<a ",
        '<a b=">" ',
        '<a b="',
        "<!--",
        "<script>",
        "<",
        "&",
        "<li>",
        " ",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    document = Document("<article>" + piece * 50_000 + "x")
    document.values(Selector("div div::text"))
    OutlineParser(document).blocks(0)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "piece",
    ["<ul><li>x", "<ol><li><p>x", "<blockquote>x", "<b><i><a href=y>x", "<table><td>x"],
)
def test_deep_nesting_preserves_text_within_time_and_size_limits(spark, piece):
    start_time = time.process_time()
    (text,) = render_as_markdown(spark, [piece * 2000])
    assert text.count("x") == 2000 and len(text) < 4 * len(piece * 2000)
    assert time.process_time() - start_time < 1
