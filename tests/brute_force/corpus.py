"""Reference implementations for pages, builds, searches and tool calls. Methods are named after their queries."""

import json
import re
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime, timedelta
from functools import cached_property
from hashlib import sha256
from itertools import groupby, product
from math import log2, log10
from statistics import mean

from tests.brute_force import strings

PAGE_COLUMNS = "page_id source_system source_url title markdown_content plain_text_content updated_at content_hash"
PAGE_SORT_COLUMNS = "source_url source_system content_hash title updated_at markdown_content plain_text_content"
LISTING_COLUMNS = "page_id title source_system source_url updated_at"
Call = namedtuple(
    "Call",
    "call_id tool problem query_text page_id row_limit source_filter called_at session_id",
)


def select_fields(row, columns):
    return tuple(getattr(row, column, None) for column in columns.split())


def sort_rows(rows, columns):
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value or "") for value in select_fields(row, columns)
        ],
    )


def grouped(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            select_fields(row, columns) if " " in columns else getattr(row, columns)
        ].append(row)
    return groups


def unique(pages):
    return {
        page_id: sort_rows(rows, PAGE_SORT_COLUMNS)[0]
        for page_id, rows in grouped(pages, "page_id").items()
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


def load_json(text):
    """Parse a JSON string, returning the sentinel ``...`` if it is malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return ...


def is_integer(value, least=-(2**63), bound=2**63):
    return type(value) is int and least <= value < bound


def parse_call(call):
    args = {} if call.arguments is None else load_json(call.arguments)
    required_arg = {"search_docs": "query", "fetch_doc": "page_id"}.get(call.tool)
    default_limit = {"search_docs": 10, "browse_docs": 50}.get(call.tool)
    error, parsed_args = None, [None] * 4
    if call.tool not in (
        "search_docs",
        "fetch_doc",
        "browse_docs",
        "kb_info",
        "health",
    ):
        error = "unknown_tool"
    elif not isinstance(args, dict):
        error = "bad_json"
    elif required_arg and not isinstance(args.get(required_arg), str):
        error = "bad_arguments"
    elif default_limit and not (
        is_integer(args.get("limit", 0), 0, 2**31)
        and isinstance(args.get("source"), str | None)
    ):
        error = "bad_arguments"
    else:
        parsed_args = [
            args[name] if name == required_arg else None
            for name in ("query", "page_id")
        ]
        parsed_args += (
            [args.get("limit", default_limit), args.get("source") or None]
            if default_limit
            else [None, None]
        )
    return Call(
        call.call_id, call.tool, error, *parsed_args, call.called_at, call.session_id
    )


def ndcg(ranked_ids, grades):
    def dcg(values):
        return sum(value / log2(rank + 1) for rank, value in enumerate(values[:10], 1))

    return dcg([grades.get(page_id, 0) for page_id in ranked_ids]) / dcg(
        sorted(grades.values(), reverse=True)
    )


class Index:
    def __init__(self, texts, analyzer=strings.terms, pages=None):
        self.analyse, self.pages = analyzer, pages
        self.counts = {key: Counter(analyzer(text)) for key, text in texts.items()}
        self.lengths = {key: counts.total() for key, counts in self.counts.items()}
        self.n_docs, self.avg_len = len(texts), float(
            mean(self.lengths.values() or [0])
        )
        self.holders = defaultdict(dict)
        for key, counts in self.counts.items():
            for term, tf in counts.items():
                self.holders[term][key] = tf

    @classmethod
    def of(cls, pages):
        deduped = unique(pages)
        return cls(
            {
                key: f"{page.title} {page.plain_text_content}"
                for key, page in deduped.items()
            },
            pages=deduped,
        )

    def idf(self, term):
        doc_freq = len(self.holders[term])
        return log10(1 + (self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5))

    def weights(self, query, k1=1.2, b=0.75):
        term_scores = defaultdict(list)
        for term in set(self.analyse(query)):
            for key, tf in self.holders.get(term, {}).items():
                length_norm = 1 - b + b * self.lengths[key] / self.avg_len
                term_scores[key].append(
                    self.idf(term) * tf * (k1 + 1) / (tf + k1 * length_norm)
                )
        return term_scores

    def hits(self, query, limit=10, source=None, **bm25_params):
        """Return ``(rank, key, score)`` for the top pages by BM25 score."""
        scores = {
            key: sum(term_scores)
            for key, term_scores in self.weights(query, **bm25_params).items()
        }
        keys = [
            key
            for key in scores
            if not source or self.pages[key].source_system == source
        ]
        keys.sort(key=lambda key: (-round(scores[key], 6), key))
        return [
            (rank, key, scores[key])
            for rank, key in enumerate(
                keys[: 10 if limit is None else max(limit, 0)], 1
            )
        ]

    def described_hits(self, query, limit=10, source=None):
        return [
            (
                rank,
                *select_fields(self.pages[key], LISTING_COLUMNS),
                score,
                strings.snippet(self.pages[key].plain_text_content, query)[1],
            )
            for rank, key, score in self.hits(query, limit, source)
        ]


class Corpus:
    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def index(self):
        return Index.of(self.tables["corpus"])

    @cached_property
    def calls(self):
        return [
            parse_call(duplicates[0])
            for duplicates in grouped(self.tables["tool_calls"], "call_id").values()
        ]

    def valid(self, tool):
        return [call for call in self.calls if call.tool == tool and not call.problem]

    @cached_property
    def latest(self):
        builds = grouped(self.tables["nightly_pages"], "source_system")
        latest_ids = {
            name: max(select_fields(row, "built_at build_id") for row in rows)[1]
            for name, rows in builds.items()
        }
        return {
            name: [row for row in rows if row.build_id == latest_ids[name]]
            for name, rows in builds.items()
        }

    @cached_property
    def published(self):
        unchanged_pages = [
            page
            for page in self.tables["corpus"]
            if page.source_system not in self.latest
        ]
        return unchanged_pages + [row for rows in self.latest.values() for row in rows]

    @cached_property
    def known(self):
        rows = sort_rows(self.tables["nightly_pages"], PAGE_SORT_COLUMNS)
        rows.sort(key=lambda row: select_fields(row, "built_at build_id"), reverse=True)
        rows += sort_rows(self.tables["corpus"], PAGE_SORT_COLUMNS)
        return [
            versions[0] for versions in grouped(rows, "source_system page_id").values()
        ]

    @cached_property
    def grades(self):
        grades = defaultdict(dict)
        query_ids = {query.query_id for query in self.tables["search_queries"]}
        for label in sorted(
            self.tables["relevance_labels"], key=lambda label: label.grade
        ):
            if (
                label.grade > 0
                and label.query_id in query_ids
                and label.page_id in self.index.pages
            ):
                grades[label.query_id][label.page_id] = label.grade
        return dict(grades)

    @cached_property
    def held_out(self):
        return {
            label.query_id
            for label in self.tables["relevance_labels"]
            if label.held_out
        }

    def states(self):
        """Yield each source with its snapshots in chronological order, as ``(built_at, {page_id: content_hash})``."""
        corpus, builds = (
            grouped(self.tables[name], "source_system")
            for name in ("corpus", "nightly_pages")
        )
        for name in {*corpus, *builds}:
            snapshots = [
                (None, corpus[name]),
                *sorted(grouped(builds[name], "built_at").items()),
            ]
            yield name, [
                (ts, {key: row.content_hash for key, row in unique(rows).items()})
                for ts, rows in snapshots
            ]

    def listing(self, limit=50, source=None):
        pages = [
            page
            for page in self.tables["corpus"]
            if source in (None, page.source_system)
        ]
        return sort_rows(pages, "source_system title page_id source_url updated_at")[
            :limit
        ]

    def scan_sources(self):
        str_fields = ("name", "kind", "title_selector")
        required = ("allowed_domains", "start_urls", "content_selectors")
        optional = ("updated_meta_names", "exclude_url_prefixes", "link_selectors")

        def is_valid(record):
            if not isinstance(record, dict) or not all(
                isinstance(record.get(name), str) for name in str_fields
            ):
                return False
            lists = [record.get(name) for name in required] + [
                record.get(name, []) for name in optional
            ]
            return all(
                isinstance(items, list) and all(isinstance(item, str) for item in items)
                for items in lists
            )

        for config in self.tables["source_configs"]:
            records = load_json(config.config_text)
            if isinstance(records, list) and all(map(is_valid, records)):
                for i, record in enumerate(records):
                    values = [
                        record.get(name, [])
                        for name in (
                            "name",
                            "kind",
                            *required,
                            "title_selector",
                            *optional,
                        )
                    ]
                    shadowed = any(
                        earlier["name"] == record["name"] for earlier in records[:i]
                    )
                    yield config.config_id, i + 1, *values, record["kind"] in (
                        "sitemap",
                        "seeded",
                    ), shadowed

    def normalize_text(self):
        return [
            (draft.draft_id, strings.normalize_text(draft.raw_title))
            for draft in self.tables["markdown_drafts"]
        ]

    def normalize_markdown(self):
        for draft in self.tables["markdown_drafts"]:
            normalized = (
                None if draft.raw_markdown is None else strings.tidy(draft.raw_markdown)
            )
            yield draft.draft_id, normalized, (
                None if normalized is None else digest(normalized)
            )

    def plain_text(self):
        return [
            (draft_id, text and strings.plain_text(text))
            for draft_id, text, _ in self.normalize_markdown()
        ]

    def write_by_source(self):
        return [select_fields(page, PAGE_COLUMNS) for page in self.tables["corpus"]]

    def union_snapshots(self):
        names = {"published": "corpus", "nightly": "nightly_pages"}
        return [
            (name, *select_fields(page, PAGE_COLUMNS))
            for name, table in names.items()
            for page in self.tables[table]
        ]

    def page_counts(self):
        counts = Counter(page.source_system for page in self.tables["corpus"])
        return [*sorted(counts.items()), *([(None, counts.total())] if counts else [])]

    def read_snapshot(self):
        counts = dict(self.page_counts())
        return [
            (*select_fields(page, PAGE_COLUMNS), counts[page.source_system])
            for page in self.tables["corpus"]
        ]

    def filter_source(self):
        largest, _ = max(
            self.page_counts()[:-1],
            key=lambda source_count: source_count[1],
            default=(None, 0),
        )
        return [
            select_fields(page, LISTING_COLUMNS)
            for page in self.tables["corpus"]
            if page.source_system == largest
        ]

    def content_hash(self):
        return [
            (page.page_id, page.source_url, digest(page.markdown_content))
            for page in self.tables["corpus"]
        ]

    def write_manifest(self):
        counts = self.page_counts()[:-1]
        total = len(self.tables["corpus"])
        return [
            (name, i, count, total, "2025-03-01T02:00:00+00:00")
            for i, (name, count) in enumerate(counts, 1)
        ]

    def publish_builds(self):
        return [
            select_fields(page, f"{PAGE_COLUMNS} build_id") for page in self.published
        ]

    def export_dataset(self):
        counts = Counter(page.source_system for page in self.published)
        return [
            (
                *select_fields(page, PAGE_COLUMNS),
                counts[page.source_system],
                counts.total(),
            )
            for page in self.published
        ]

    def versions(self, as_of=datetime.max):
        """Return the initial corpus and the dataset version after each build, up to and including ``as_of``."""
        builds = grouped(self.tables["nightly_pages"], "build_id")
        versions = [self.tables["corpus"]]
        for built_at, build_id in sorted(
            (max(row.built_at for row in rows), key) for key, rows in builds.items()
        ):
            if built_at.replace(tzinfo=None) <= as_of:
                replaced = {row.source_system for row in builds[build_id]}
                versions.append(
                    [row for row in versions[-1] if row.source_system not in replaced]
                    + builds[build_id]
                )
        return versions

    def restore_dataset(self):
        versions = self.versions()
        retained = enumerate(
            [versions[-1], self.versions(datetime(2025, 3, 10))[-1]], len(versions) - 1
        )
        return [
            (version, *select_fields(row, f"{PAGE_COLUMNS} build_id"))
            for version, rows in retained
            for row in rows
        ]

    def fetched_hits(self, index):
        columns = "page_id title markdown_content source_system source_url updated_at content_hash"
        return [
            (query.query_id, rank, score, *select_fields(index.pages[key], columns))
            for query in self.tables["search_queries"]
            for rank, key, score in index.hits(
                query.query_text, query.k, query.source_filter
            )
        ]

    def query_knowledge_base(self):
        return self.fetched_hits(self.index)

    def nightly_catch_up(self):
        for run_no, as_of in enumerate(
            [datetime(2025, 3, 6), datetime(2025, 3, 11), datetime.max], 1
        ):
            pages = self.versions(as_of)[-1]
            yield from (
                (run_no, *hit, len(pages)) for hit in self.fetched_hits(Index.of(pages))
            )

    def import_plain_files(self):
        return [select_fields(page, PAGE_COLUMNS) for page in self.tables["corpus"]]

    def upsert_pages(self):
        return [
            select_fields(page, f"{PAGE_COLUMNS} build_id built_at")
            for page in self.known
        ]

    def corpus_info(self):
        for build in self.tables["build_manifests"]:
            manifest = load_json(build.manifest_text)
            summary = (False, None, None, None, None)
            if isinstance(manifest, dict):
                generated_at, total, counts = (
                    manifest.get("generated_at"),
                    manifest.get("page_count", 0),
                    manifest.get("sources", {}),
                )
                if isinstance(generated_at, str | None) and isinstance(counts, dict):
                    if all(map(is_integer, [total, *counts.values()])):
                        summary = (
                            True,
                            generated_at,
                            total,
                            sorted(counts),
                            [counts[name] for name in sorted(counts)],
                        )
            yield build.build_id, build.dataset_path, *summary

    def manifest_audit(self):
        manifests = {
            row[0]: dict(zip(*row[5:])) for row in self.corpus_info() if row[2]
        }
        row_counts = Counter(
            select_fields(row, "build_id source_system")
            for row in self.tables["nightly_pages"]
        )
        for build, name in {
            *row_counts,
            *(
                (build, name)
                for build, sources in manifests.items()
                for name in sources
            ),
        }:
            expected = manifests.get(build, {}).get(name)
            actual = row_counts[build, name]
            statuses = {
                "no_manifest": build not in manifests,
                "unlisted": expected is None,
                "ok": expected == actual,
            }
            statuses |= {"no_pages": actual == 0, "mismatch": True}
            yield build, name, expected, actual, next(filter(statuses.get, statuses))

    def unique_pages(self):
        for key, rows in grouped(self.tables["corpus"], "page_id").items():
            values = select_fields(
                sort_rows(rows, PAGE_SORT_COLUMNS)[0],
                "source_system source_url title updated_at content_hash",
            )
            yield key, *values, len(rows), len(grouped(rows, "source_url")), len(
                grouped(rows, "content_hash")
            )

    def validate_snapshot(self):
        for page in self.tables["corpus"]:
            text = page.markdown_content
            derived = (
                strings.page_id(page.source_url),
                strings.tidy(text),
                strings.plain_text(text),
                digest(text),
            )
            stored = select_fields(
                page, "page_id markdown_content plain_text_content content_hash"
            )
            if derived != stored:
                yield *select_fields(page, "page_id source_system source_url"), *(
                    a != b for a, b in zip(derived, stored)
                )

    def page_freshness(self):
        def parse_date(text):
            try:
                return (
                    date.fromisoformat(text[:10])
                    if re.match(r"\d{4}-\d\d-\d\d", text or "")
                    else None
                )
            except ValueError:
                return None

        for name, rows in grouped(self.tables["corpus"], "source_system").items():
            dates = [
                parse_date(row.updated_at) for row in rows if parse_date(row.updated_at)
            ]
            undated = sum(not row.updated_at for row in rows)
            stale = sum(d < date(2024, 3, 1) for d in dates)
            date_range = min(dates, default=None), max(dates, default=None)
            yield name, len(rows), len(dates), undated, len(rows) - len(
                dates
            ) - undated, stale, *date_range

    def snapshot_diff(self):
        corpus = grouped(self.tables["corpus"], "source_system")
        metadata_columns = "title source_url updated_at"
        for name, rows in self.latest.items():
            old, new = unique(corpus[name]), unique(rows)
            for key in {*old, *new}:
                hashes = [
                    snapshot[key].content_hash if key in snapshot else None
                    for snapshot in (old, new)
                ]
                if hashes[0] != hashes[1]:
                    yield name, key, (
                        "added"
                        if key not in old
                        else "removed" if key not in new else "content"
                    ), *hashes
                elif select_fields(old[key], metadata_columns) != select_fields(
                    new[key], metadata_columns
                ):
                    yield name, key, "metadata", *hashes

    def page_history(self):
        for name, snapshots in self.states():
            for key in {key for _, hashes in snapshots for key in hashes}:
                runs = [
                    (value, list(run))
                    for value, run in groupby(
                        snapshots, lambda snapshot: snapshot[1].get(key)
                    )
                ]
                version = 0
                for (content_hash, run), (next_hash, next_run) in zip(
                    runs, [*runs[1:], (None, None)]
                ):
                    if content_hash is not None:
                        version += 1
                        end = next_run and (
                            next_run[0][0],
                            "removed" if next_hash is None else "changed",
                        )
                        yield name, key, version, content_hash, run[0][0], *(
                            end or (None, None)
                        ), len(run)

    def tokenize(self):
        return [
            (key, strings.tokens(f"{p.title} {p.plain_text_content}"))
            for key, p in self.index.pages.items()
        ]

    def stem_terms(self):
        counts = Counter(token for _, tokens in self.tokenize() for token in tokens)
        return [(token, strings.stem(token), count) for token, count in counts.items()]

    def postings(self):
        index = self.index
        entries = (
            (term, key, tf)
            for key, counts in index.counts.items()
            for term, tf in counts.items()
        )
        return [
            (term, key, index.pages[key].source_system, tf, index.lengths[key])
            for term, key, tf in entries
        ]

    def term_stats(self):
        return [
            (term, len(tfs), sum(tfs.values()), self.index.idf(term))
            for term, tfs in self.index.holders.items()
        ]

    def length_stats(self):
        return [
            (key, length, self.index.n_docs, self.index.avg_len)
            for key, length in self.index.lengths.items()
        ]

    def load_knowledge_base(self):
        for name, rows in grouped(self.tables["corpus"], "source_system").items():
            counts = [
                self.index.counts[key]
                for key, page in self.index.pages.items()
                if page.source_system == name
            ]
            yield name, len(rows), len(counts), sum(map(Counter.total, counts)), len(
                set().union(*counts)
            ), sum(map(len, counts))

    def update_index(self):
        index = Index.of(self.published)
        entries = (
            (term, key, tf, len(tfs))
            for term, tfs in index.holders.items()
            for key, tf in tfs.items()
        )
        return [
            (term, key, tf, index.lengths[key], df, index.n_docs, index.avg_len)
            for term, key, tf, df in entries
        ]

    def term_changes(self):
        before = self.index.holders
        after = Index.of(self.published).holders
        for term in before.keys() | after.keys():
            old = before.get(term, {})
            new = after.get(term, {})
            if any(
                deltas := (len(new) - len(old), sum(new.values()) - sum(old.values()))
            ):
                yield term, *deltas

    def stream_index_updates(self):
        index = Index.of(self.known)
        return [
            (term, len(tfs), sum(tfs.values()), index.n_docs)
            for term, tfs in index.holders.items()
        ]

    def stream_new_versions(self):
        old, new = (
            grouped(self.tables[t], "source_system page_id content_hash")
            for t in ("corpus", "nightly_pages")
        )
        existing_keys = {version[:2] for version in old}
        return [
            (*version, version[:2] not in existing_keys)
            for version in new
            if version not in old
        ]

    def search_docs(self):
        return self.index.described_hits("Brålvarna och tvensk")

    def search_batch(self):
        queries = self.tables["search_queries"]
        return [
            (q.query_id, *hit)
            for q in queries
            for hit in self.index.described_hits(q.query_text, q.k, q.source_filter)
        ]

    def search_passages(self):
        index = Index(
            {row.doc_id: row.text for row in self.tables["documents"]}, strings.tokens
        )
        for item in self.tables["benchmark"]:
            weights = index.weights(item.text)
            yield from (
                (item.item_id, rank, key, len(weights[key]), score)
                for rank, key, score in index.hits(item.text)
            )

    def bm25_scores(self):
        for query in self.tables["search_queries"]:
            weights = self.index.weights(query.query_text)
            yield from (
                (query.query_id, key, len(scores), sum(scores))
                for key, scores in weights.items()
            )

    def match_docs(self):
        for query in self.tables["search_queries"]:
            term_count, by_source = len(
                set(strings.terms(query.query_text))
            ), defaultdict(list)
            for key, term_scores in self.index.weights(query.query_text).items():
                by_source[self.index.pages[key].source_system].append(
                    len(term_scores) == term_count
                )
            yield from (
                (query.query_id, name, len(matches), sum(matches))
                for name, matches in by_source.items()
            )

    def snippets(self):
        return [
            (key, *strings.snippet(p.plain_text_content, "BRÅLV c++ från"))
            for key, p in self.index.pages.items()
        ]

    def search_rank_drift(self):
        indexes = self.index, Index.of(self.published)
        for q in self.tables["search_queries"]:
            old, new = (
                {
                    key: (n, s)
                    for n, key, s in i.hits(q.query_text, q.k, q.source_filter)
                }
                for i in indexes
            )
            for key in {*old, *new}:
                (old_rank, old_score), (new_rank, new_score) = (
                    hits.get(key, (None, None)) for hits in (old, new)
                )
                change = (
                    old_rank
                    and new_rank
                    and (
                        "up"
                        if new_rank < old_rank
                        else "down" if new_rank > old_rank else "same"
                    )
                )
                yield q.query_id, key, old_rank, new_rank, old_score, new_score, change or (
                    "left" if old_rank else "entered"
                )

    def _labelled_hits(self, **bm25_params):
        for query in self.tables["search_queries"]:
            if query.query_id in self.grades:
                hits = [
                    key
                    for _, key, _ in self.index.hits(query.query_text, **bm25_params)
                ]
                yield query.query_id, hits, self.grades[query.query_id]

    def search_quality(self):
        for query_id, hits, grades in self._labelled_hits():
            ranks = [rank for rank, key in enumerate(hits, 1) if key in grades]
            yield query_id, len(grades), ndcg(hits, grades), (
                1 / ranks[0] if ranks else 0.0
            ), len(ranks) / len(grades)

    def tune_bm25(self):
        rows = []
        for trial_no, (k1, b) in enumerate(
            product((0.6, 1.2, 2.0), (0.0, 0.25, 0.5, 0.75, 1.0)), 1
        ):
            scores_by_split = [], []
            for query_id, hits, grades in self._labelled_hits(k1=k1, b=b):
                scores_by_split[query_id in self.held_out].append(ndcg(hits, grades))
            rows.append(
                (
                    trial_no,
                    k1,
                    b,
                    *(mean(scores) if scores else None for scores in scores_by_split),
                )
            )
        best = max(rows, key=lambda row: round(row[3] or 0, 6))
        return [(*row, row is best) for row in rows]

    def browse_docs(self):
        return [
            (position, *select_fields(page, LISTING_COLUMNS))
            for position, page in enumerate(self.listing(), 1)
        ]

    def browse_by_source(self):
        return [
            (
                name,
                position,
                *select_fields(page, "page_id title source_url updated_at"),
            )
            for name in grouped(self.tables["corpus"], "source_system")
            for position, page in enumerate(self.listing(source=name), 1)
        ]

    def parse_tool_calls(self):
        return [call[:7] for call in self.calls]

    def fetch_docs(self):
        for call in self.valid("fetch_doc"):
            page = self.index.pages.get(call.page_id)
            values = select_fields(
                page,
                "title markdown_content source_system source_url updated_at content_hash",
            )
            yield call.call_id, call.page_id, *values, (
                None if page else f"Unknown page_id: {call.page_id}"
            )

    fetch_stored_docs = fetch_docs

    def _call_hits(self, call):
        return [
            key
            for _, key, _ in self.index.hits(
                call.query_text, call.row_limit, call.source_filter
            )
        ]

    def serve_tool_calls(self):
        for call in self.calls:
            if (
                call.problem
                or call.tool == "fetch_doc"
                and call.page_id not in self.index.pages
            ):
                yield call.call_id, call.tool, call.problem or "unknown_page", None, None
                continue
            ids = [call.page_id] if call.tool == "fetch_doc" else []
            if call.tool == "search_docs":
                ids = self._call_hits(call)
            elif call.tool == "browse_docs":
                ids = [
                    page.page_id
                    for page in self.listing(call.row_limit, call.source_filter)
                ]
            yield call.call_id, call.tool, "ok", ids, len(
                self.tables["corpus"] if call.tool == "kb_info" else ids
            )

    def stream_search_calls(self):
        for call in self.valid("search_docs"):
            hits = self.index.described_hits(
                call.query_text, call.row_limit, call.source_filter
            )
            yield from ((call.call_id, *hit[:2], *hit[-2:]) for hit in hits)

    def zero_hit_searches(self):
        for (text, source), calls in grouped(
            self.valid("search_docs"), "query_text source_filter"
        ).items():
            if not self.index.hits(text, source=source):
                reason = (
                    "filtered_out"
                    if self.index.hits(text)
                    else "unknown_terms" if strings.terms(text) else "no_terms"
                )
                sessions = {call.session_id for call in calls} - {None}
                yield text, source or "", reason, len(calls), len(sessions), max(
                    call.called_at for call in calls
                )

    def _sessions(self):
        calls = sorted(self.calls, key=lambda call: (call.called_at, call.call_id))
        return [
            (session, rows)
            for session, rows in grouped(calls, "session_id").items()
            if session is not None
        ]

    def search_to_fetch(self):
        fetches_by_search = defaultdict(list)
        for _, calls in self._sessions():
            search = None
            for call in (call for call in calls if not call.problem):
                search = call if call.tool == "search_docs" else search
                if (
                    call.tool == "fetch_doc"
                    and search
                    and call.called_at - search.called_at <= timedelta(minutes=10)
                ):
                    fetches_by_search[search.call_id].append(call.page_id)
        for call in self.valid("search_docs"):
            hits, fetched_ids = self._call_hits(call), fetches_by_search[call.call_id]
            best_rank = next(
                (rank for rank, key in enumerate(hits, 1) if key in fetched_ids), None
            )
            yield call.call_id, call.query_text, len(hits), len(fetched_ids), best_rank

    def stream_call_sessions(self):
        for session, calls in self._sessions():
            session_windows = []
            for call in calls:
                if not session_windows or call.called_at - session_windows[-1][
                    -1
                ].called_at > timedelta(minutes=30):
                    session_windows.append([])
                session_windows[-1].append(call)
            for window in session_windows:
                counts = (
                    sum(call.tool == tool for call in window)
                    for tool in ("search_docs", "fetch_doc", "browse_docs")
                )
                yield session, window[0].called_at, window[-1].called_at, len(
                    window
                ), *counts
