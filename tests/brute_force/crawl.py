"""Sequential reference crawler over the fetch log. Methods are named after the queries they implement."""

import re
from collections import Counter, defaultdict, deque
from functools import cache, cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.strings import (
    host,
    normalize_text,
    origin,
    page_id,
    request_key,
    resolve_url,
    split_url,
    squash,
)
from tests.brute_force.tree import Tree

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
parse_tree = cache(Tree)


def is_success(response):
    return response.status is not None and 200 <= response.status <= 299


def is_redirect(response):
    return response.status in REDIRECT_STATUSES and bool(response.location_header)


def on_site(source, url):
    domains = [domain.lower() for domain in source.allowed_domains if domain]
    return any(
        host(url) == domain or host(url).endswith("." + domain) for domain in domains
    )


def mentions(source, url):
    return any(domain in url for domain in source.allowed_domains if domain)


def enumerate_non_null(items):
    return [
        (position, item)
        for position, item in enumerate(items or (), 1)
        if item is not None
    ]


def find_exclusion_position(source, url):
    return next(
        (
            position
            for position, prefix in enumerate_non_null(source.exclude_url_prefixes)
            if url.startswith(prefix)
        ),
        None,
    )


def content(source, response):
    for position, selector in enumerate_non_null(source.content_selectors):
        for node in parse_tree(response.body or "").select(selector):
            return position, selector, node
    return None


def classify_response(source, response):
    if not is_success(response):
        return "failed"
    if find_exclusion_position(source, response.url):
        return "excluded"
    if "text/html" not in (response.content_type or ""):
        return "not_html"
    return "page" if content(source, response) else "no_content"


def title(source, response):
    value = "".join(parse_tree(response.body).values(source.title_selector)[:1])
    return normalize_text(value or response.url), not value


def extract_update_time(source, response):
    metas = [
        node.attributes
        for node in parse_tree(response.body).select("meta")
        if "content" in node.attributes
    ]
    for position, name in enumerate_non_null(source.updated_meta_names):
        if value := next(
            (meta["content"] for meta in metas if meta.get("name") == name), None
        ):
            return position, name, normalize_text(value)
    return None, None, None


def links(source, response):
    content_type = (
        "text/" if response.content_type is None else response.content_type.lower()
    )
    if not (
        is_success(response)
        and response.body
        and content_type.startswith(("text/", "application/xhtml+xml"))
    ):
        return []
    tree = parse_tree(response.body)
    base_url = next(
        (resolve_url(response.url, href) for href in tree.values("base::attr(href)")),
        response.url,
    )
    return [
        (selector_position, link_position, href, resolve_url(base_url, href))
        for selector_position, selector in enumerate_non_null(source.link_selectors)
        for link_position, href in enumerate_non_null(tree.values(selector))
    ]


def get_followed_links(source, response):
    return [
        url
        for *_, url in links(source, response)
        if mentions(source, url) and on_site(source, url)
    ]


def parse_sitemap(response):
    """Return the root element name and a ``(loc, lastmod)`` tuple for each entry."""

    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def get_child_text(entry, name):
        for child in get_child_elements(entry):
            if child.localName == name:
                return "".join(
                    part.data
                    for part in child.childNodes
                    if isinstance(part, minidom.Text)
                ).strip()
        return None

    try:
        root = minidom.parseString(
            response.body if is_success(response) and response.body else ""
        ).documentElement
    except ExpatError:
        return None, []
    if root.localName not in ("urlset", "sitemapindex"):
        return None, []
    return root.localName, [
        (get_child_text(entry, "loc"), get_child_text(entry, "lastmod"))
        for entry in get_child_elements(root)
    ]


def parse_robots(body):
    groups, after_agent = [], False
    for line in re.split("[\r\n]", body):
        name, colon, value = (
            part.strip() for part in line.partition("#")[0].partition(":")
        )
        name = name.lower()
        if colon and name == "user-agent":
            if not after_agent:
                groups.append(([], []))
            groups[-1][0].append(value.lower())
            after_agent = True
        elif colon and name in ("allow", "disallow"):
            after_agent = False
            if groups and value:
                groups[-1][1].append((name == "allow", value))
    agent = "sitebot" if any("sitebot" in agents for agents, _ in groups) else "*"
    return {rule for agents, rules in groups if agent in agents for rule in rules}


class Crawler:
    def __init__(self, tables):
        self.tables = tables
        self.sources = tables["sources"]
        self.responses = sorted(
            tables["responses"], key=lambda response: response.fetch_id
        )
        self.by_id = {response.fetch_id: response for response in self.responses}
        self.first = {
            request_key(response.url): response for response in reversed(self.responses)
        }
        self.pairs = [
            (s, r) for r in self.responses for s in self.sources if on_site(s, r.url)
        ]

    @cached_property
    def pages(self):
        return [
            (source, response)
            for source, response in self.pairs
            if classify_response(source, response) == "page"
        ]

    @cached_property
    def robots(self):
        files = {
            origin(r.url): r
            for r in reversed(self.responses)
            if split_url(r.url)[2:] == ("/robots.txt", None)
        }
        return {
            site: parse_robots(file.body)
            for site, file in files.items()
            if site and is_success(file) and file.body
        }

    def verdict(self, url):
        _, _, path, query = split_url(url)
        target = (path or "/") + ("" if query is None else f"?{query}")
        matching_rules = []
        for allows, pattern in (
            self.robots.get(origin(url), ()) if path != "/robots.txt" else ()
        ):
            regex = ".*".join(map(re.escape, pattern.removesuffix("$").split("*")))
            if (re.fullmatch if pattern.endswith("$") else re.match)(
                regex, target, re.DOTALL
            ):
                matching_rules.append((allows, pattern))
        return min(
            matching_rules,
            key=lambda rule: (-len(rule[1]), not rule[0], rule[1]),
            default=(True, None),
        )

    def refusal(self, source, url):
        if not on_site(source, url):
            return "off_site"
        if not self.verdict(url)[0]:
            return "blocked"
        return None if request_key(url) in self.first else "unfetched"

    def request(self, source, url, unfetched_keys):
        """Follow redirects and return the successful response, or None. Record keys with no response in ``unfetched_keys``."""
        for _ in range(21):
            if skip_reason := self.refusal(source, url):
                unfetched_keys.update(
                    [request_key(url)] if skip_reason == "unfetched" else []
                )
                return None
            response = self.first[request_key(url)]
            if not is_redirect(response):
                return response if is_success(response) else None
            url = resolve_url(response.url, response.location_header)
        return None

    def chain(self, response):
        for hops in range(1, 21):
            key = request_key(resolve_url(response.url, response.location_header))
            if key not in self.first:
                return "unfetched", hops, key, None
            response = self.first[key]
            if not is_redirect(response):
                return "resolved", hops, response.url, response.fetch_id
        return "too_many", None, None, None

    def landing(self, url):
        response = self.first.get(request_key(url))
        if response is None or not is_redirect(response):
            return "resolved" if response else "unfetched", response
        outcome, _, _, final_fetch_id = self.chain(response)
        return outcome, self.by_id.get(final_fetch_id)

    def walk(self, source, start_urls=None):
        """Crawl breadth-first and return page depths by fetch ID, unfetched request keys, and URLs listed in urlsets."""
        queue = deque(
            (url, 0, source.kind)
            for url in start_urls or source.start_urls
            if url is not None
        )
        visited = set()
        depths = {}
        unfetched_keys = set()
        listed_urls = set()
        while queue:
            url, depth, role = queue.popleft()
            response = self.request(source, url, unfetched_keys)
            if response is None or (response.fetch_id, role) in visited:
                continue
            visited.add((response.fetch_id, role))
            if role == "sitemap":
                kind, entries = parse_sitemap(response)
                locations = [loc for loc, _ in entries if loc]
                listed_urls.update(locations if kind == "urlset" else ())
                role = "page" if kind == "urlset" else "sitemap"
                queue.extend(
                    (loc, depth + 1, role)
                    for loc in locations
                    if not find_exclusion_position(source, loc)
                )
            else:
                depths[response.fetch_id] = depth
                queue.extend(
                    (link, depth + 1, role)
                    for link in (
                        get_followed_links(source, response) if role != "page" else ()
                    )
                )
        return depths, unfetched_keys, listed_urls

    @cached_property
    def walks(self):
        return {source.source_name: self.walk(source) for source in self.sources}

    @cached_property
    def built(self):
        return [
            (s, r) for s, r in self.pages if r.fetch_id in self.walks[s.source_name][0]
        ]

    def record(self, source, response):
        """Return the page's ID, source name, URL, title and update time."""
        url = response.url
        return (
            page_id(url),
            source.source_name,
            url,
            title(source, response)[0],
            extract_update_time(source, response)[2],
        )

    def scan_responses(self):
        def get_validation_error(r):
            if not re.match("(?i)https?://[^/?#]", r.url):
                return "bad_url"
            if r.status is None or not 100 <= r.status <= 599:
                return "no_status"
            if r.status in REDIRECT_STATUSES and not r.location_header:
                return "no_location"
            return (
                "no_body"
                if is_success(r)
                and "text/html" in (r.content_type or "")
                and not r.body
                else None
            )

        sizes = {
            r.fetch_id: len(r.body.encode())
            for r in self.responses
            if r.body is not None
        }
        return [
            (
                r.fetch_id,
                r.url,
                r.status,
                sizes.get(r.fetch_id),
                get_validation_error(r),
            )
            for r in self.responses
        ]

    def route_responses(self):
        return [(s.source_name, r.fetch_id, s.kind, r.url) for s, r in self.pairs]

    def _fetches(self):
        groups = defaultdict(list)
        for source, response in self.pairs:
            groups[source.source_name, request_key(response.url)].append(response)
        return groups.items()

    def dedupe_requests(self):
        return [
            (*key, group[0].fetch_id, group[0].url, len(group))
            for key, group in self._fetches()
        ]

    def stream_dedupe_requests(self):
        return [
            (*key, group[0].fetch_id, len(group), max(r.fetched_at for r in group))
            for key, group in self._fetches()
        ]

    def page_ids(self):
        return [(r.fetch_id, page_id(r.url)) for r in self.responses]

    def page_gate_reasons(self):
        return [
            (s.source_name, r.fetch_id, classify_response(s, r)) for s, r in self.pairs
        ]

    def robots_rules(self):
        return [(site, *rule) for site, rules in self.robots.items() for rule in rules]

    def robots_filter(self):
        return [(r.fetch_id, *self.verdict(r.url)) for r in self.responses]

    def robots_rule_effects(self):
        decisions = [(origin(r.url), *self.verdict(r.url)) for r in self.responses]
        return [(*rule, decisions.count(rule)) for rule in self.robots_rules()]

    def resolve_redirects(self):
        return [(r.fetch_id, *self.chain(r)) for r in self.responses if is_redirect(r)]

    def sitemap_entries(self):
        parsed = [(r.fetch_id, *parse_sitemap(r)) for r in self.responses]
        return [
            (fetch_id, n, kind, *entry)
            for fetch_id, kind, entries in parsed
            for n, entry in enumerate_non_null(entries)
        ]

    def sitemap_filter(self):
        return [
            (s.source_name, r.fetch_id, position, kind, loc)
            for s, r, (kind, entries) in (
                (s, r, parse_sitemap(r)) for s, r in self.pairs if s.kind == "sitemap"
            )
            for position, (loc, _) in enumerate_non_null(entries)
            if loc and not find_exclusion_position(s, loc)
        ]

    def _discovered(self, kind):
        names = [source.source_name for source in self.sources if source.kind == kind]
        return [
            (name, i, self.by_id[i].url, depth)
            for name in names
            for i, depth in self.walks[name][0].items()
        ]

    def sitemap_discovery(self):
        return self._discovered("sitemap")

    def seeded_discovery(self):
        return self._discovered("seeded")

    def crawl_page_counts(self):
        page_counts = Counter(source.source_name for source, _ in self.built)
        source_kinds = [(source.source_name, source.kind) for source in self.sources]
        return [
            (name, kind, len(self.walks[name][0]), page_counts[name], len(self.built))
            for name, kind in source_kinds
        ]

    def crawl_frontier(self):
        return [
            (
                s.source_name,
                key,
                host(key),
                key
                in [request_key(url) for _, url in enumerate_non_null(s.start_urls)],
            )
            for s in self.sources
            for key in self.walks[s.source_name][1]
        ]

    def seed_coverage(self):
        for source in (source for source in self.sources if source.kind == "seeded"):
            depths_by_seed = {
                url: self.walk(source, [url])[0]
                for _, url in enumerate_non_null(source.start_urls)
            }
            seed_counts = Counter(
                fetch_id for depths in depths_by_seed.values() for fetch_id in depths
            )
            for url, depths in depths_by_seed.items():
                exclusive_count = sum(seed_counts[fetch_id] == 1 for fetch_id in depths)
                yield source.source_name, url, len(depths), exclusive_count, max(
                    depths.values(), default=None
                )

    def sitemap_coverage(self):
        def classify_url(source, url):
            if skip_reason := (
                "excluded"
                if find_exclusion_position(source, url)
                else self.refusal(source, url)
            ):
                return skip_reason
            response = self.request(source, url, set())
            return (
                "failed"
                if response is None
                else (
                    "page"
                    if classify_response(source, response) == "page"
                    else "no_page"
                )
            )

        for source in self.sources:
            listed_urls = self.walks[source.source_name][2]
            for outcome, count in Counter(
                classify_url(source, url) for url in listed_urls
            ).items():
                yield source.source_name, outcome, count, len(listed_urls)

    def orphan_pages(self):
        built_ids = {(s.source_name, page_id(r.url)) for s, r in self.built}
        for s, r in self.pages:
            is_first = self.first[request_key(r.url)] is r
            if (
                is_first
                and self.verdict(r.url)[0]
                and r.fetch_id not in self.walks[s.source_name][0]
            ):
                key = s.source_name, page_id(r.url)
                yield s.source_name, r.fetch_id, r.url, key[1], title(s, r)[
                    0
                ], key in built_ids

    def rule_usage(self):
        hits = Counter()
        for s, r in self.pairs:
            hits.update(
                (s.source_name, "link_selectors", link[0]) for link in links(s, r)
            )
            hits[
                s.source_name, "exclude_url_prefixes", find_exclusion_position(s, r.url)
            ] += is_success(r)
        for s, r in self.pages:
            hits[s.source_name, "content_selectors", content(s, r)[0]] += 1
            hits[s.source_name, "updated_meta_names", extract_update_time(s, r)[0]] += 1
        return [
            (
                s.source_name,
                rule_type,
                position,
                rule,
                hits[s.source_name, rule_type, position],
            )
            for s in self.sources
            for rule_type in (
                "exclude_url_prefixes",
                "content_selectors",
                "updated_meta_names",
                "link_selectors",
            )
            for position, rule in enumerate_non_null(getattr(s, rule_type))
        ]

    def published_url_status(self):
        latest = {
            request_key(r.url): r
            for r in sorted(self.responses, key=lambda r: r.fetched_at)
        }
        states = {
            304: "live",
            404: "gone",
            410: "gone",
            **dict.fromkeys(REDIRECT_STATUSES, "moved"),
        }
        for name, url in {
            (page.source_system, page.source_url) for page in self.tables["corpus"]
        }:
            if r := latest.get(request_key(url)):
                yield name, url, (
                    "live" if is_success(r) else states.get(r.status, "failing")
                ), r.fetch_id, r.status
            else:
                yield name, url, "unchecked", None, None

    def link_scope(self):
        counts = Counter(
            (s.source_name, url, mentions(s, url), on_site(s, url))
            for s, r in self.pairs
            for *_, url in links(s, r)
        )
        return [
            (name, url, count, *checks, all(checks))
            for (name, url, *checks), count in counts.items()
        ]

    def link_graph(self):
        edges = Counter()
        for s, r in self.pairs:
            for url in (
                get_followed_links(s, r) if self.first[request_key(r.url)] is r else ()
            ):
                target = self.landing(url)[1]
                if (
                    target
                    and target is not r
                    and is_success(target)
                    and on_site(s, target.url)
                ):
                    edges[s.source_name, r.fetch_id, target.fetch_id] += 1
        return [(*edge, count) for edge, count in edges.items()]

    def _graphs(self):
        graphs = defaultdict(list)
        for name, src, dst, _ in self.link_graph():
            graphs[name].append((src, dst))
        return graphs.items()

    def link_pagerank(self):
        for name, edges in self._graphs():
            yield from (
                (name, node, self.by_id[node].url, *metrics)
                for node, metrics in page_rank(edges).items()
            )

    def link_islands(self):
        for name, edges in self._graphs():
            link_components = components(edges)
            largest = min(link_components, key=lambda comp: (-len(comp), min(comp)))
            yield from (
                (name, node, min(comp), len(comp), comp is largest)
                for comp in link_components
                for node in comp
            )

    def broken_links(self):
        referrers = defaultdict(set)
        for s, r in self.pairs:
            for url in get_followed_links(s, r):
                referrers[s.source_name, request_key(url)].add(r.url)
        for (name, key), urls in referrers.items():
            outcome, target = self.landing(key)
            referrer_summary = len(set(map(request_key, urls))), min(urls)
            if outcome == "too_many":
                yield name, key, "too_many_redirects", None, *referrer_summary
            elif target and (target.status is None or target.status >= 400):
                yield name, key, (
                    "http_error" if target.status else "no_answer"
                ), target.status, *referrer_summary

    def extract_content(self):
        matches = [(s, r, *content(s, r)) for s, r in self.pages]
        return [
            (s.source_name, r.fetch_id, selector, squash(parse_tree(r.body).text(node)))
            for s, r, _, selector, node in matches
        ]

    def extract_title(self):
        return [(s.source_name, r.fetch_id, *title(s, r)) for s, r in self.pages]

    def extract_updated_at(self):
        return [
            (s.source_name, r.fetch_id, *extract_update_time(s, r)[1:])
            for s, r in self.pages
        ]

    def extract_links(self):
        return [
            (s.source_name, r.fetch_id, *link)
            for s, r in self.pairs
            for link in links(s, r)
        ]

    def build_selected_sources(self):
        new_rows = [
            (*self.record(s, r), True) for s, r in self.built if s.kind == "seeded"
        ]
        rebuilt_sources = {row[1] for row in new_rows}
        retained_pages = [
            page
            for page in self.tables["corpus"]
            if page.source_system not in rebuilt_sources
        ]
        return new_rows + [
            (p.page_id, p.source_system, p.source_url, p.title, p.updated_at, False)
            for p in retained_pages
        ]

    def nightly_refresh(self):
        before = [
            (page.source_url, page.source_system, page.page_id)
            for page in self.tables["corpus"]
        ]
        new_rows = [(r.url, s.source_name, page_id(r.url)) for s, r in self.built]
        rebuilt_sources = {name for _, name, _ in new_rows}
        after = new_rows + [row for row in before if row[1] not in rebuilt_sources]
        indexed_counts = Counter(
            {key: name for _, name, key in sorted(after, reverse=True)}.values()
        )
        for source in {name for _, name, _ in after}:
            old_ids, new_ids = (
                [key for _, name, key in rows if name == source]
                for rows in (before, after)
            )
            change_counts = len(set(new_ids) - set(old_ids)), len(
                set(old_ids) - set(new_ids)
            )
            yield source, source in rebuilt_sources, len(old_ids), len(
                new_ids
            ), *change_counts, indexed_counts[source]

    def select_sources(self):
        return [
            (s.source_name, r.fetch_id, r.url)
            for s, r in self.pairs
            if s.kind == "seeded"
        ]

    def successful_only(self):
        return [(r.fetch_id, r.url, r.status) for r in self.responses if is_success(r)]

    def html_only(self):
        return [
            (r.fetch_id, r.url, r.content_type)
            for r in self.responses
            if "text/html" in (r.content_type or "")
        ]

    def exclude_prefixes(self):
        return [
            (s.source_name, r.fetch_id, r.url)
            for s, r in self.pairs
            if not find_exclusion_position(s, r.url)
        ]

    def drop_contentless(self):
        return [(s.source_name, r.fetch_id, r.url) for s, r in self.pages]

    def _links_that_pass(self, predicate):
        all_links = ((s, r, link) for s, r in self.pairs for link in links(s, r))
        return [
            (s.source_name, r.fetch_id, *positions, url)
            for s, r, (*positions, _, url) in all_links
            if predicate(s, url)
        ]

    def link_domain_filter(self):
        return self._links_that_pass(mentions)

    def onsite_filter(self):
        return self._links_that_pass(on_site)

    def union_discovered(self):
        return self.sitemap_discovery() + self.seeded_discovery()

    def stream_live_pages(self):
        events = self.pages + [(s, r) for s, r in self.pairs if r.status in (404, 410)]
        events.sort(key=lambda pair: (pair[1].fetched_at, pair[1].fetch_id))
        latest = {(s.source_name, page_id(r.url)): (s, r) for s, r in events}
        return [
            (*key, r.fetch_id, r.fetched_at, *self.record(s, r)[2:])
            for key, (s, r) in latest.items()
            if is_success(r)
        ]

    def stream_crawl_progress(self):
        hourly_groups = defaultdict(list)
        for r in self.responses:
            hourly_groups[
                r.host or "", r.fetched_at.replace(minute=0, second=0, microsecond=0)
            ].append(r)
        for key, rows in hourly_groups.items():
            ok, redirects = (
                sum((r.status or 0) // 100 == status_class for r in rows)
                for status_class in (2, 3)
            )
            yield *key, len(rows), ok, redirects, len(rows) - ok - redirects, sum(
                len((r.body or "").encode()) for r in rows
            )


def page_rank(edges):
    """Return the in-degree, out-degree and PageRank of each node."""
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = {*out_degree, *in_degree}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return {node: (in_degree[node], out_degree[node], ranks[node]) for node in nodes}


def compute_bfs_depths(edges, start_nodes):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    depths = dict.fromkeys(start_nodes, 0)
    queue = deque(start_nodes)
    while queue:
        node = queue.popleft()
        for dst in adjacency[node]:
            if dst not in depths:
                depths[dst] = depths[node] + 1
                queue.append(dst)
    return depths


def components(edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    connected_components = []
    unvisited = {node for edge in edges for node in edge}
    while unvisited:
        connected_components.append(
            set(compute_bfs_depths(undirected_edges, [min(unvisited)]))
        )
        unvisited -= connected_components[-1]
    return connected_components
