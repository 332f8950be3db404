"""Small edge-case test tables. All sites, texts and malformed documents are synthetic."""

import json

from tests.support import (
    at,
    built,
    make_fetch_log,
    html,
    page,
    redirect,
    response,
    sitemap,
    source,
)

A = "https://a.example"
B = "https://b.a.example"
MAP = "https://map.example"

SOURCES = [
    source(
        "a",
        allowed_domains=["a.example", "B.A.example", None, "", "a.example"],
        start_urls=[
            f"{A}/",
            None,
            f"{A}/",
            f"{A}/#top",
            f"{A}/alone",
            f"{A}/new?b=1&a=2",
            "https://elsewhere.example/",
        ],
        content_selectors=[
            None,
            "main DIV.post.wide",
            "article",
            "article",
            '[role="main"]',
        ],
        updated_meta_names=[None, "last-modified", "revised", "revised"],
        exclude_url_prefixes=[None, f"{A}/skip", f"{A}/skip/deeper", f"{A}/a.b"],
        link_selectors=["nav a::attr(href)", None, "a.more::attr(HREF)"],
    ),
    source(
        "b",
        allowed_domains=["b.a.example"],
        start_urls=[f"{B}/"],
        title_selector='meta[name="t"]::attr(content)',
    ),
    source(
        "map",
        "sitemap",
        start_urls=[f"{MAP}/old.xml"],
        exclude_url_prefixes=[f"{MAP}/skip"],
        link_selectors=None,
    ),
    source("007", "sitemap", link_selectors=[]),
    source("nowhere", allowed_domains=[], start_urls=[], content_selectors=[]),
]

ROBOTS_TXT = (
    "Disallow: /before-any-group\nUser-agent: *\nDisallow: /\r\n"
    "user-agent : other\nCrawl-delay: 1\n\tUSER-AGENT:SiteBot # us\r"
    "Disallow: /private\nAllow: /private/open\nDisallow: /*.pdf$\nDisallow: /*?z=\nDisallow: /tie\nAllow: /tie\n"
    "Disallow: /a+(b)$c\\E*d\nDisallow: /x*x*x*x*x*y\nDisallow: *end$\nDisallow:\n"
    "User-agent: other\nDisallow: /theirs\n"
    "User-agent: sitebot\nDisallow: /second # group\nno colon here\nDisallow: /robots"
)
HOME_LINKS = [
    "/skip/hub",
    "bare",
    "./plain",
    "/gone",
    "/silent",
    "/private/x",
    "/private/open",
    "/tie",
    "/f.pdf",
    "/f.pdf?v=1",
    "/q?z=1&amp;a=2",
    "/q?a=2&amp;z=1&amp;",
    "/hop/0",
    "/hop/1",
    "/loop",
    "/away",
    "/to-private",
    "/to-nowhere",
    "",
    "#x",
    "?",
    " /padded ",
    "mailto:x@a.example",
    "https://A.EXAMPLE/upper",
    "https://evil.example/?u=a.example",
    "//b.a.example/",
    "/unfetched#part",
    "/empty-location",
    "../../../up/./x/..",
    "/bare",
    "/lost/0",
]
META_TAGS = '<meta name="last-modified"><meta name="last-modified" content=""><meta name="last-modified" content="later">'

RESPONSES = make_fetch_log(
    response(f"{A}/robots.txt?x=1", "User-agent: *\nDisallow: /"),
    response("HTTPS://A.example/robots.txt#x", ROBOTS_TXT, content_type="text/plain"),
    response(f"{A}/robots.txt", "User-agent: *\nDisallow: /"),
    response(f"{B}/robots.txt", "User-agent: *\nDisallow: /", 503),
    response(f"{B}/robots.txt", "User-agent: *\nDisallow: /"),
    response(
        f"{MAP}/robots.txt",
        "User-agent: sitebot-images\nDisallow: /\nUser-agent: *\nDisallow: /private",
    ),
    response(
        "http://map.example/robots.txt",
        "User-agent: *\nDisallow: /\nUser-agent: sitebot",
    ),
    response(
        f"{A}/",
        html(
            "<h1>A &amp;amp; <em>B</em></h1>",
            HOME_LINKS,
            META_TAGS + '<meta name=revised content=" 1 \n2">',
        ),
    ),
    response(f"{A}/skip/hub", html(links=["/behind-skip"])),
    response(
        f"{A}/behind-skip",
        html(
            "<h1> <span>x</span></h1>",
            ["x", "../y"],
            '<base href="/deep/er/"><base href=/no>',
        ),
    ),
    response(
        f"{A}/deep/er/x",
        "<main><p><div class='wide\npost'>one<!-- two --><script>'</div>'</script> three",
    ),
    response(
        f"{A}/bare",
        '<nav><a href=/behind-bare>x</a></nav><a class="more" href="/gone">more</a>',
    ),
    response(
        f"{A}/behind-bare",
        '<h1><b>x</b>A</i>B<!-- -->C</h1><p title="a > b" ROLE="main">x < y</p>',
    ),
    response(f"{A}/plain", html(links=["/behind-plain"]), content_type="TEXT/plain"),
    response(
        f"{A}/behind-plain",
        html(
            "",
            head='<meta name="last-modified" content=" "><meta name=revised content=2>',
        ),
    ),
    response(f"{A}/gone", html(links=["/orphan"]), 404),
    response(f"{A}/gone", html("back"), fetched_at=at(0)),
    response(f"{A}/orphan", html(links=["/orphan/", "/orphan"])),
    response(f"{A}/orphan/", html(links=["/orphan"])),
    response(f"{A}/alone", html()),
    response(f"{A}/alone?variant", html()),
    response(f"{A}/alone#again", None, 410, fetched_at=at(10_000)),
    response(f"{A}/silent", None, None, content_type=None, host=None),
    *(
        response(f"{A}{path}", html(path))
        for path in ("/private/x", "/private/open", "/tie", "/f.pdf", "/f.pdf?v=1")
    ),
    *(
        response(f"{A}{path}", "")
        for path in (
            "/a+(b)$c\\Ezzd",
            "/" + "x" * 40,
            "/the/end",
            "/second",
            "/theirs",
            "",
        )
    ),
    response(f"{A}/q?z=1&a=2", html()),
    response(f"{A}/padded", None, 204),
    response("https://A.EXAMPLE/upper", html()),
    response(f"{A}/up/", html(), content_type="Text/HTML"),
    *(redirect(f"{A}/hop/{hop}", str(hop + 1), 302) for hop in range(21)),
    response(f"{A}/hop/21", html("far")),
    *(redirect(f"{A}/lost/{hop}", f" /lost/{hop + 1}#f ", 307) for hop in range(21)),
    redirect(f"{A}/loop", "#self"),
    redirect(f"{A}/away", "https://elsewhere.example/back"),
    redirect("https://elsewhere.example/back", f"{A}/returned", 308),
    response(f"{A}/returned", html()),
    redirect(f"{A}/to-private", "/private/x", 303),
    redirect(f"{A}/to-nowhere", "/new?a=2&b=1"),
    redirect(f"{A}/empty-location", ""),
    response(
        f"{B}/", html(links=[f"{A}/", "/next"], head='<meta name="t" content="">')
    ),
    response(f"{B}/next", html(head='<meta name="t" content="T &amp;lt;">'), 203),
    response("https://user:made-up@b.a.example:8443/X//y z/", html()),
    response("https://a.example@evil.example/", html()),
    response("https://nota.example/", html(), 600),
    response("a.example/no-scheme", html()),
    response("https:///no-host", html(), 99),
    response("", None),
    redirect(f"{MAP}/old.xml", "index.xml"),
    response(
        f"{MAP}/index.xml",
        sitemap(
            *(f"{MAP}/{n}.xml" for n in ("index", "inner", "one", "skip")),
            root="sitemapindex",
        ),
    ),
    response(
        f"{MAP}/inner.xml",
        sitemap(
            *(f"{MAP}/{n}.xml" for n in ("index", "two", "cut", "none")),
            root="sitemapindex",
        ),
    ),
    response(
        f"{MAP}/one.xml",
        sitemap(
            *(
                f"{MAP}/{n}"
                for n in ("p", "p", "skip/p", "moved", "private", "none", "three.xml")
            )
        ),
    ),
    response(
        f"{MAP}/two.xml",
        '<?xml version="1.0" encoding="ISO-8859-1"?><s:urlset xmlns:s="urn:s" xmlns:i="urn:i"><!-- c -->'
        f"<s:url><i:image><i:loc>{MAP}/image</i:loc></i:image></s:url><other><s:loc/><lastmod> </lastmod></other>"
        f"<s:url><s:loc>\n<![CDATA[{MAP}/p]]> </s:loc><s:loc>second</s:loc><s:lastmod>å</s:lastmod></s:url>"
        f"<s:url><loc>{MAP}/r?b=1&amp;a=2</loc></s:url><url><loc>{A}/</loc></url>"
        f"<url><loc>{MAP}/dead</loc></url></s:urlset>",
    ),
    response(f"{MAP}/three.xml", sitemap(f"{MAP}/unlisted")),
    response(f"{MAP}/skip.xml", sitemap(f"{MAP}/unlisted")),
    response(f"{MAP}/cut.xml", sitemap(f"{MAP}/unlisted")[:-3]),
    response(f"{MAP}/empty.xml", "<urlset/>"),
    response(f"{MAP}/p", html("about <urlset>", ["/unlisted"])),
    response(f"{MAP}/r?a=2&b=1", html()),
    response(f"{MAP}/unlisted", html()),
    redirect(f"{MAP}/moved", "/skip/p"),
    redirect(f"{MAP}/dead", "/not-there"),
    response(f"{MAP}/skip/p", html()),
)

LONG_TEXT = "\N{GRINNING FACE}" * 150 + " İ ΟΔΟΣ C++ " + "brålvar och " * 40

CORPUS = [
    page("bil", "bil bilar hus och", title="Bil", updated_at="2024-02-29T10:00"),
    page("bil", "bil bilar hus och", title="Bil", updated_at="2024-02-29T10:00"),
    page("bil", "bil bilar hus och", title="Bil"),
    page("bil?page=2", "skog", "b", updated_at="2023-02-29"),
    page("hus", "hus och skog", title="Ärende", updated_at=""),
    page("copy", "hus och skog", title="Ärende", updated_at="0000-01-01"),
    page("shared", "tvensk", "a", title="a", updated_at="0001-01-01"),
    page("shared", "tvensk skog", "b", title="Z", updated_at="2024-03-01"),
    page("digits", "", "007", title="2024", updated_at="2024-3-1"),
    page("long", LONG_TEXT, "A", updated_at="9999-12-31"),
    page(
        "accents",
        "BRA\N{COMBINING RING ABOVE}LV Straße C# &amp;amp;\N{NO-BREAK SPACE}från",
        "",
        updated_at="1582-10-10",
    ),
    page("bil/", "lost to another source", "x/y=z%20 *"),
    page(
        "damaged",
        "a  \r\nb",
        "map",
        page_id="wrong",
        plain_text_content="och",
        content_hash="0",
    ),
    *(page(f"n{i}", "och " * (i % 3 + 1), "many", title=str(i % 7)) for i in range(60)),
]

NIGHTLY_PAGES = [
    *built(
        9,
        1,
        page("bil", "ny bil"),
        page("hus", "hus och skog"),
        page("fresh", "tvensk"),
    ),
    *built(
        3,
        3,
        page("bil", "bil bilar hus och", title="Nytt"),
        page("hus", "hus och skog", title="Ärende"),
    ),
    *built(2, 3, page("hus?v", "annat"), page("tied", "bil")),
    *built(
        5, 2, page("bil", "ny bil"), page("bil", "ny bil"), page("first", "hus", "new")
    ),
    *built(6, 4, page("first", "hus", "new"), page("second", "", "new")),
]

MANIFEST_TEXTS = {
    1: None,
    2: '{"sources": {"a": 7, "ö": 0, "Z": 1, "a": 2}, "page_count": "x", "page_count": 9223372036854775807}',
    3: '{"generated_at": null, "sources": {"a": "x", "a": 1}, "other": {"k": 1, "k": 2}}',
    4: '{"page_count": 9223372036854775808}',
    5: " {}\n",
    6: '{"sources": null}',
    7: '{"sources": {"a": 1.0}}',
    8: '{"page_count": null}',
    10: '{"generated_at": 5}',
    11: "{} trailing",
    12: "[{}]",
    13: '{"sources": []}',
    14: '{"sources": {"a": null}}',
    15: "",
    16: '{"generated_at": "", "sources": {"": -1}}',
    17: '{"sources": ""}',
}

BASE_RULE = {
    "name": "a",
    "kind": "other",
    "title_selector": "",
    "allowed_domains": [],
    "start_urls": ["u"],
    "content_selectors": [],
}
RULE_FILES = [
    *(
        None,
        "",
        "[]",
        "null",
        "[null]",
        "[[]]",
        json.dumps(BASE_RULE),
        json.dumps([BASE_RULE]) + "]",
        str([BASE_RULE]),
    ),
    *(
        json.dumps([BASE_RULE, second_rule])
        for second_rule in (
            BASE_RULE,
            {**BASE_RULE, "name": "A", "kind": "seeded", "x": {}},
            3,
            "",
            {},
            [BASE_RULE],
        )
    ),
    *(
        json.dumps([{**BASE_RULE, "link_selectors": value}])
        for value in (None, ["a", None], [1], "a", '["a"]', [["a"]], {}, ["å"])
    ),
    *(json.dumps([{**BASE_RULE, "name": value}]) for value in (None, 7, True, ["a"])),
    '[{"name": 7, ' + json.dumps(BASE_RULE)[1:] + "]",
    json.dumps([{**BASE_RULE, "x": float("nan")}]),
]

QUERIES = [
    (1, "bil", None, None),
    (2, "BILAR bil  hus", 2, ""),
    (3, "och skog", 2000, None),
    (4, "och skog", 5, "a"),
    (5, "2024", 5, None),
    (6, "", 5, None),
    (7, "och", -1, None),
    (8, "och", 0, None),
    (9, "tvensk qzx", 2147483647, "b"),
    (10, "οδοσ c++ Brålv's \\E .*", 3, "A"),
    (11, "qzx", 3, None),
    (12, "bil", 1, None),
]

LABELS = [
    (1, "site.example__bil", 1, False),
    (1, "site.example__bil", 2, False),
    (1, "site.example__digits", 1, False),
    (2, "site.example__hus", 2, False),
    (2, "no such page", 2, True),
    (3, "site.example__hus", -1, False),
    (11, "site.example__hus", 1, False),
    (99, "site.example__hus", 2, False),
    *((7, f"site.example__n{i}", i % 3, False) for i in range(30)),
]

EDGE_CASE_ARGUMENTS = [
    *(
        None,
        "",
        "null",
        "[]",
        "{",
        "{} {}",
        '{},"x"]',
        "{'query': 'bil'}",
        '{"query": 7, "page_id": null}',
    ),
    '{"query": 7, "query": "hus", "page_id": " site.example__hus", "x": {"k": 1, "k": 2}}',
    *(
        f'{{"query": "och", "limit": {n}}}'
        for n in ("0", "-1", "2.0", "1e1", '"3"', "null", "true", 2**31 - 1, 2**31, 3)
    ),
    *(
        f'{{"query": "skog", "source": {name}}}'
        for name in ("null", '""', '"b"', '"a"', "7", '{"k": 1, "k": 2}')
    ),
    *('{"query": "2024"}', '{"query": "qzx"}', '{"QUERY": "bil"}'),
]
SESSION_CALLS = [
    (9, "search_docs", '{"query": "hus"}'),
    (9, "fetch_doc", '{"page_id": "site.example__hus"}'),
    (12, "search_docs", "{}"),
    (19, "fetch_doc", '{"page_id": "site.example__copy"}'),
    (19.001, "fetch_doc", '{"page_id": "site.example__bil"}'),
    (49.001, "fetch_doc", '{"page_id": "site.example__bil"}'),
    (49.001, "search_docs", '{"query": "bil"}'),
    (50, "fetch_doc", '{"page_id": ""}'),
    (80.001, "Search_Docs", "{}"),
    (140, "browse_docs", None),
    (110, "health", None),
]
TOOLS = ("search_docs", "fetch_doc", "browse_docs", "kb_info")
CALLS = [
    (call_id, *call)
    for call_id, call in enumerate(
        [
            (at(1), None, tool, arguments)
            for tool in TOOLS
            for arguments in EDGE_CASE_ARGUMENTS
        ]
        + [
            (at(minute), 1, tool, arguments)
            for minute, tool, arguments in SESSION_CALLS
        ]
    )
]

TEXTS = [
    None,
    "",
    " \n ",
    "\n\n# T  \n\n\n\n  b \t\r\nc\x1c\x1f\x85d",
    "&#128;&#1;&copy &amp;lt;&nbsp;&nosuch; &#229;",
]

TABLES = {
    "sources": SOURCES,
    "responses": RESPONSES,
    "corpus": CORPUS,
    "nightly_pages": NIGHTLY_PAGES,
    "build_manifests": [
        (build_id, f"builds/{build_id}", text)
        for build_id, text in MANIFEST_TEXTS.items()
    ],
    "source_configs": list(enumerate(RULE_FILES)),
    "markdown_drafts": [(draft_id, text, text) for draft_id, text in enumerate(TEXTS)],
    "search_queries": QUERIES,
    "relevance_labels": LABELS,
    "tool_calls": CALLS[-5:-1] + CALLS + CALLS[:40],
    "documents": [(10, "a b"), (9, "a b"), (1, None), (2, "Á á c")],
    "benchmark": [(1, "A, a and b"), (2, None), (3, "none")],
    "pages": [
        (3, "https://x/p", html("that")),
        (2, "https://x/p", html("tion")),
        (1, None, html("that")),
        (4, "u", None),
    ],
}
