"""Command-line interface. Results are written to standard output as JSON Lines."""

import argparse
import json
import logging
import sys
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitecorpus.learning.linear import LinearModel
from sitecorpus.learning.reranker import reranked_search
from sitecorpus.operators.pages import BROWSE_LIMIT, browse, fetch_page
from sitecorpus.operators.scoring import SEARCH_LIMIT
from sitecorpus.operators.search import search, to_search_requests
from sitecorpus.plans import build
from sitecorpus.plans.export import export
from sitecorpus.plans.knowledge_base import KnowledgeBase, search_html
from sitecorpus.plans.publish import publish
from sitecorpus.plans.refresh import catch_up, refresh
from sitecorpus.runtime.session import get_session
from sitecorpus.runtime.staging import store, store_with_totals
from sitecorpus.sources.commits import Commit
from sitecorpus.sources.index_audit import audit_index
from sitecorpus.sources.index_store import compact_index, open_index
from sitecorpus.sources.snapshot import Snapshot
from sitecorpus.sources.tables import read_validated


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "sources": (
        "--sources",
        {"required": True, "help": "the source rules: a .json file or a Parquet table"},
    ),
    "responses": (
        "--responses",
        {"required": True, "help": "the fetch log, as Parquet"},
    ),
    "names": (
        "--source",
        {
            "action": "append",
            "dest": "names",
            "help": "only this source; may be repeated",
        },
    ),
    "output": ("--output", {"required": True, "help": "the folder to write to"}),
    "build": ("--build", {"required": True, "help": "the folder of one build"}),
    "builds": (
        "--builds",
        {
            "required": True,
            "help": "pages with their build_id and built_at, as Parquet",
        },
    ),
    "until": (
        "--until",
        {
            "type": _parse_timestamp,
            "help": "leave later builds pending; ISO 8601, by default in UTC",
        },
    ),
    "export": (
        "--export",
        {"required": True, "help": "the folder of the plain export"},
    ),
    "ids": (
        "--ids",
        {
            "required": True,
            "help": "the wanted pages (request_id, page_id), as Parquet",
        },
    ),
    "dataset": (
        "--dataset",
        {"required": True, "help": "the folder of the published dataset"},
    ),
    "index": ("--index", {"required": True, "help": "the folder of the search index"}),
    "calls": ("--calls", {"required": True, "help": "the call log, as Parquet"}),
    "pages": (
        "--pages",
        {"required": True, "help": "raw pages (page_id, url, html), as Parquet"},
    ),
    "queries": (
        "--queries",
        {"required": True, "help": "standing queries, as Parquet"},
    ),
    "model": ("--model", {"required": True, "help": "the folder of a stored reranker"}),
    "version": (
        "--version",
        {"required": True, "type": int, "help": "the number of a version"},
    ),
    "keep": (
        "--keep",
        {"required": True, "type": int, "help": "how many of the newest versions stay"},
    ),
    "dead": (
        "--min-dead-share",
        {
            "type": float,
            "default": 0.0,
            "help": "only if this share of postings is dead",
        },
    ),
    "source": ("--source", {"help": "only pages of this source"}),
    "hits": (
        "--limit",
        {
            "type": int,
            "default": SEARCH_LIMIT,
            "help": "the number of hits (%(default)s)",
        },
    ),
    "rows": (
        "--limit",
        {
            "type": int,
            "default": BROWSE_LIMIT,
            "help": "the number of pages (%(default)s)",
        },
    ),
    "query": ("query", {"help": "the words to search for"}),
    "page_id": ("page_id", {"help": "the page's exact id"}),
    "folder": ("folder", {"help": "a dataset, an index or a stream's table"}),
}


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the pages that each source would give, without writing a snapshot."""
    return build.count_crawl(spark, args.sources, args.responses, args.names).orderBy(
        "source_name"
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Build a snapshot from a fetch log."""
    return [
        build.build(spark, args.sources, args.responses, args.output, args.names).info()
    ]


def _frontier(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Write the URLs that a stopped crawl has yet to fetch."""
    pending_urls = build.write_fetch_list(
        spark, args.sources, args.responses, args.output, args.names
    )
    return [{"pending_urls": pending_urls.count()}]


def _publish(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Publish a build over the dataset."""
    return [publish(spark, args.build, args.dataset).info()]


def _export(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Write the current dataset as plain Parquet by source, with its build.json."""
    return [export(spark, args.dataset, args.output)]


def _versions(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """List the versions of the dataset that can be restored."""
    versions = Snapshot.open(spark, args.dataset).kept_versions().items()
    return [
        {
            "version": version,
            "published_at": str(snapshot.published_at),
            **snapshot.read_manifest(),
        }
        for version, snapshot in versions
    ]


def _restore(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Make an earlier version of the dataset the current one."""
    return [Snapshot.open(spark, args.dataset).restore(args.version).info()]


def _discard(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Discard old versions of the dataset, and list the folders that may now be removed."""
    return [
        {"path": path}
        for path in Snapshot.open(spark, args.dataset).discard_versions(args.keep)
    ]


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index the dataset."""
    return (
        KnowledgeBase.load(spark, args.dataset, args.index)
        .summary()
        .orderBy("source_system")
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, publish and index in one run that can be restarted."""
    return refresh(
        spark, args.sources, args.responses, args.build, args.dataset, args.index
    ).orderBy("source_system")


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Publish all pending builds, and bring the export and the index up to date."""
    return [
        catch_up(
            spark, args.builds, args.dataset, args.export, args.index, args.until
        ).info()
    ]


def _compact(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Rewrite an updated index as one segment."""
    return [
        {"indexed_pages": compact_index(spark, args.index, args.min_dead_share).n_docs}
    ]


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a stored index against itself and the dataset, write its faults and count them by kind."""
    violations = audit_index(
        open_index(spark, args.index), Snapshot.open(spark, args.dataset).pages()
    )
    return store(violations, args.output).groupBy("fault").count().orderBy("fault")


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search a stored index."""
    return search(open_index(spark, args.index), args.query, args.limit, args.source)


def _rerank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search a stored index and order the hits by a stored model."""
    return reranked_search(
        open_index(spark, args.index),
        LinearModel.load(spark, args.model),
        args.query,
        args.limit,
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Answer a table of queries and write their hits with the whole pages."""
    requests = to_search_requests(read_validated(spark, args.queries, "search_queries"))
    hits = KnowledgeBase.open(spark, args.dataset, args.index).search_and_fetch(
        requests, "query_id"
    )
    return [{"hits": store(hits, args.output).count()}]


def _search_html(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract, index and search a table of raw pages."""
    return search_html(spark, args.pages, args.query, args.limit)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Show one page with its Markdown."""
    return [
        fetch_page(
            Snapshot.open(spark, args.dataset).pages_with_id(args.page_id), args.page_id
        ).asDict()
    ]


def _fetch_many(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Write the pages for a table of ids, however long."""
    pages = KnowledgeBase.open(spark, args.dataset, args.index).fetch_many(
        spark.read.parquet(args.ids), "request_id"
    )
    return [
        store_with_totals(
            pages, args.output, requests="count(*)", unknown="count(error)"
        )[1]
    ]


def _browse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the first pages by source and title."""
    return browse(
        Snapshot.open(spark, args.dataset).pages(args.source), args.limit
    ).orderBy("position")


def _info(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """Show the dataset's build time and page counts."""
    return [Snapshot.open(spark, args.dataset).info()]


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a whole log of calls, write the answers and count their outcomes."""
    responses = KnowledgeBase.open(spark, args.dataset, args.index).serve(
        read_validated(spark, args.calls, "tool_calls")
    )
    return store(responses, args.output).groupBy("outcome").count().orderBy("outcome")


def _unused(spark: SparkSession, args: argparse.Namespace) -> list[Mapping]:
    """List the data folders that no kept version uses."""
    return [{"path": path} for path in Commit.read(spark, args.folder).unused_parts()]


_COMMANDS = {
    "crawl": (_crawl, ("sources", "responses", "names")),
    "build": (_build, ("sources", "responses", "output", "names")),
    "frontier": (_frontier, ("sources", "responses", "output", "names")),
    "publish": (_publish, ("build", "dataset")),
    "export": (_export, ("dataset", "output")),
    "versions": (_versions, ("dataset",)),
    "restore": (_restore, ("dataset", "version")),
    "discard": (_discard, ("dataset", "keep")),
    "load": (_load, ("dataset", "index")),
    "refresh": (_refresh, ("sources", "responses", "build", "dataset", "index")),
    "catch-up": (_catch_up, ("builds", "dataset", "export", "index", "until")),
    "compact": (_compact, ("index", "dead")),
    "audit": (_audit, ("dataset", "index", "output")),
    "search": (_search, ("index", "query", "hits", "source")),
    "rerank": (_rerank, ("index", "model", "query", "hits")),
    "lookup": (_lookup, ("dataset", "index", "queries", "output")),
    "search-html": (_search_html, ("pages", "query", "hits")),
    "fetch": (_fetch, ("dataset", "page_id")),
    "fetch-many": (_fetch_many, ("dataset", "index", "ids", "output")),
    "browse": (_browse, ("dataset", "rows", "source")),
    "info": (_info, ("dataset",)),
    "answer": (_answer, ("dataset", "index", "calls", "output")),
    "unused": (_unused, ("folder",)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitecorpus",
        description="Build, publish and search a corpus of web pages.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, settings in map(_OPTIONS.get, options):
            subparser.add_argument(flag, **settings)
    return parser


def _iter_records(result: DataFrame | list[Mapping]) -> Iterable[Mapping]:
    return (
        (row.asDict() for row in result.toLocalIterator())
        if isinstance(result, DataFrame)
        else result
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sitecorpus").setLevel(logging.INFO)
    try:
        for record in _iter_records(args.run(get_session(), args)):
            print(json.dumps(record, ensure_ascii=False))
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as exc:
        print(f"sitecorpus: {exc}", file=sys.stderr)
        return 1
    return 0
