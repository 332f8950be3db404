"""Search, fetch, browse and info operations over a snapshot and its index."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.calls import parse_calls, serve_calls
from sitecorpus.operators.extraction import build_pages_from_html
from sitecorpus.operators.indexing import SearchIndex, index_unique_pages
from sitecorpus.operators.pages import (
    BROWSE_LIMIT,
    FETCH_COLUMNS,
    FETCH_ERROR_SQL,
    browse,
    fetch_page,
    with_page_columns,
)
from sitecorpus.operators.scoring import SEARCH_LIMIT
from sitecorpus.operators.search import search, search_many
from sitecorpus.runtime.bloom import semi_join, apply_bloom_filter
from sitecorpus.runtime.ranking import first_per_group
from sitecorpus.runtime.staging import new_scratch_path, scratch_scope, stage
from sitecorpus.schemas import TABLE_SCHEMAS
from sitecorpus.sources.index_store import (
    has_index,
    open_index,
    update_index,
    write_index,
)
from sitecorpus.sources.snapshot import Snapshot


@dataclass(frozen=True)
class KnowledgeBase:
    snapshot: Snapshot
    index: SearchIndex

    @classmethod
    def load(
        cls, spark: SparkSession, snapshot_folder: str, index_folder: str | None = None
    ) -> "KnowledgeBase":
        """Build a full index of a snapshot in ``index_folder``, defaulting to an application-scoped scratch folder.

        Fails if the pages or the manifest are missing.
        """
        snapshot = Snapshot.open(spark, snapshot_folder)
        snapshot.read_manifest()
        index_folder = index_folder or new_scratch_path(spark, "index")
        return cls(
            snapshot,
            write_index(snapshot.pages(), index_folder, snapshot.source_marks()),
        )

    @classmethod
    def update(
        cls, spark: SparkSession, snapshot_folder: str, index_folder: str
    ) -> "KnowledgeBase":
        """Incrementally update a snapshot's stored index, or create it if it does not exist.

        The index records a fingerprint per source. Only page ids from sources replaced since the last update are
        compared, and of those only new and changed pages are analysed.
        """
        if not has_index(spark, index_folder):
            return cls.load(spark, snapshot_folder, index_folder)
        snapshot = Snapshot.open(spark, snapshot_folder)
        index = open_index(spark, index_folder)
        fingerprints = snapshot.source_marks()
        if index.origin == fingerprints:
            return cls(snapshot, index)
        unchanged = [
            source
            for source, stored in (index.origin or {}).items()
            if fingerprints.get(source) == stored
        ]
        if not unchanged:
            return cls(
                snapshot,
                update_index(snapshot.pages(), index_folder, origin=fingerprints),
            )
        with scratch_scope(spark):
            old_ids = index.pages.filter(
                ~F.col("source_system").isin(unchanged)
            ).select("page_id")
            affected_ids = stage(
                snapshot.pages_of(fingerprints.keys() - unchanged)
                .select("page_id")
                .union(old_ids)
                .distinct()
            )
            # A page id may now resolve to an unchanged source. Read text only from files containing an affected id.
            candidates = snapshot.pages_holding(
                apply_bloom_filter(snapshot.pages(), affected_ids, "page_id")
            )
            return cls(
                snapshot,
                update_index(
                    semi_join(candidates, affected_ids, "page_id"),
                    index_folder,
                    affected_ids,
                    fingerprints,
                ),
            )

    @classmethod
    def open(
        cls, spark: SparkSession, snapshot_folder: str, index_folder: str
    ) -> "KnowledgeBase":
        """Open a snapshot and the index that `load` wrote for it."""
        return cls(
            Snapshot.open(spark, snapshot_folder), open_index(spark, index_folder)
        )

    def info(self) -> dict[str, Any]:
        return self.snapshot.info()

    def search(
        self, query: str, limit: int = SEARCH_LIMIT, source: str | None = None
    ) -> DataFrame:
        return search(self.index, query, limit, source)

    def browse(self, limit: int = BROWSE_LIMIT, source: str | None = None) -> DataFrame:
        return browse(self.snapshot.pages(source), limit).orderBy("position")

    def fetch(self, page_id: str) -> Row:
        """Fetch one page with its Markdown. The index identifies its source, so only one snapshot file is read."""
        request = self.index.spark.sql("VALUES (1)").select(
            F.lit(page_id).alias("page_id")
        )
        indexed = self.index.table("pages", request).filter(F.col("page_id") == page_id)
        return fetch_page(self.snapshot.pages_holding(indexed), page_id)

    def fetch_many(self, requests: DataFrame, key: str) -> DataFrame:
        """Return the page or an ``error`` for each ``key`` and ``page_id`` row, reading only files with a match."""
        requests = stage(requests.select(key, "page_id"))
        return self._with_pages(requests, key).selectExpr(
            key, *FETCH_COLUMNS, FETCH_ERROR_SQL
        )

    def search_and_fetch(self, requests: DataFrame, key: str) -> DataFrame:
        """Return the `search_many` hits with their full pages, reading only files that contain a hit."""
        hits = stage(search_many(self.index, requests, key, described=False))
        return self._with_pages(hits, key).select(key, "rank", "score", *FETCH_COLUMNS)

    def _with_pages(self, requests: DataFrame, key: str) -> DataFrame:
        indexed = apply_bloom_filter(
            self.index.table("pages", requests), requests, "page_id"
        )
        return with_page_columns(requests, self.snapshot.pages_holding(indexed), key)

    def serve(self, calls: DataFrame) -> DataFrame:
        """Serve each call in a raw call log. An invalid call fails without affecting the others."""
        return serve_calls(
            parse_calls(calls),
            self.snapshot.pages(),
            self.index,
            self.info()["page_count"],
        )

    def summary(self) -> DataFrame:
        """Count the loaded rows and the indexed pages, tokens, terms and postings per source."""
        row_counts = (
            self.snapshot.pages()
            .groupBy("source_system")
            .agg(F.expr("count(*) AS loaded_rows"))
        )
        page_stats = self.index.pages.groupBy("source_system").agg(
            F.expr("count(*) AS indexed_pages"), F.expr("sum(doc_len) AS token_count")
        )
        term_stats = self.index.postings.groupBy("source_system").agg(
            F.expr("count(DISTINCT term) AS term_count"),
            F.expr("count(*) AS posting_count"),
        )
        return (
            row_counts.join(page_stats, "source_system", "left")
            .join(term_stats, "source_system", "left")
            .fillna(0)
        )


def search_html(
    spark: SparkSession,
    pages_path: str,
    query: str,
    limit: int = SEARCH_LIMIT,
    content_selector: str = "article",
    title_selector: str = "h1::text",
) -> DataFrame:
    """Search a Parquet table of raw pages (numeric ``page_id``, ``url`` and ``html``) using one set of selectors."""
    raw = (
        spark.read.schema(TABLE_SCHEMAS["pages"])
        .parquet(pages_path)
        .toDF("fetch_id", "url", "body")
    )
    pages = build_pages_from_html(raw, "pages", content_selector, title_selector)
    return search(
        index_unique_pages(
            first_per_group(pages, ["page_id"], ["source_url", "fetch_id"])
        ),
        query,
        limit,
    )
