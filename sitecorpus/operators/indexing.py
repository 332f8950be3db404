"""Build the inverted index: postings, document lengths and ranking statistics."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions import analysis
from sitecorpus.operators.pages import LISTING_COLUMNS, dedupe_plain_text_pages
from sitecorpus.runtime.skew import lookup_join, spread
from sitecorpus.runtime.staging import stage_with_totals

INDEXED_COLUMNS = (*LISTING_COLUMNS, "plain_text_content")

K1, B = 1.2, 0.75

NUM_PEAK_SCORES = 16
"""Maximum number of high scores stored per term as score bounds."""

_ANALYSIS_BYTES = 1 << 20


@dataclass(frozen=True)
class SearchIndex(ABC):
    """Base class for the index tables and corpus statistics that serve search queries."""

    spark: SparkSession
    n_docs: int
    total_len: int
    stemmed: bool

    @abstractmethod
    def table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Return `pages`, `postings`, `terms` or ``bounds`` (`term_bounds` plus the score upper bound ``ceiling``).

        If ``keys``, a DataFrame of page ids or terms, is given, rows with other keys may be pruned.
        """

    @cached_property
    def pages(self) -> DataFrame:
        """One row per ``page_id``, with its ``doc_len``."""
        return self.table("pages")

    @cached_property
    def postings(self) -> DataFrame:
        """The postings table: ``term``, ``page_id``, ``source_system``, ``tf`` and ``doc_len``."""
        return self.table("postings")

    @cached_property
    def terms(self) -> DataFrame:
        """Per-term statistics: ``term``, ``df`` and ``total_tf``."""
        return self.table("terms")

    @property
    def avg_len(self) -> float:
        return self.total_len / self.n_docs if self.n_docs else 0.0

    @property
    def idf(self) -> str:
        """SQL expression for a term's inverse document frequency, computed from the ``df`` column."""
        return f"log10(1 + ({self.n_docs}L - df + 0.5D) / (df + 0.5D))"

    def with_statistics(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{self.n_docs}L AS n_docs", f"{self.avg_len}D AS avg_len"
        )

    def flattened(self) -> DataFrame:
        """Denormalize the index to one row per posting, with term and corpus statistics."""
        postings_with_stats = lookup_join(
            self.postings, self.terms, ["term"], "inner", split_by="page_id"
        )
        return self.with_statistics(
            postings_with_stats.select("term", "page_id", "tf", "doc_len", "df")
        )


@dataclass(frozen=True)
class ForwardIndex(SearchIndex):
    """An index that inverts analysed pages on every use. Cheap to build, so it suits jobs that do a single full scan."""

    analysed: DataFrame

    def table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        if name == "pages":
            return self.analysed
        if name == "bounds":
            return term_bounds(self.postings, self.avg_len).selectExpr(
                "*", "peaks[0] AS ceiling"
            )
        return (
            postings(self.analysed) if name == "postings" else term_stats(self.postings)
        )


def build_page_text() -> Column:
    """Concatenate a page's title and plain text for indexing as one bag of words."""
    return F.expr("concat_ws(' ', title, plain_text_content)")


def prepare_pages_for_indexing(pages: DataFrame) -> DataFrame:
    """Deduplicate by page id, select the indexed columns and repartition.

    Spark would otherwise coalesce a small shuffle into too few tasks for text analysis.
    """
    return spread(
        dedupe_plain_text_pages(pages).select(*INDEXED_COLUMNS),
        "page_id",
        task_bytes=_ANALYSIS_BYTES,
    )


def analyse(pages: DataFrame, stemmed: bool = True) -> DataFrame:
    """Add ``doc_len`` and ``term_counts``. Terms are sorted and counted within each row to avoid a shuffle."""
    run_bounds_sql = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1))"
    )
    term_counts_sql = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> struct(terms[stop - 1] term, stop - bounds[i] tf))"
    return (
        pages.withColumn(
            "terms", F.sort_array(analysis.terms(build_page_text(), stemmed))
        )
        .selectExpr("*", f"{run_bounds_sql} AS bounds")
        .selectExpr(
            *pages.columns,
            "bigint(size(terms)) AS doc_len",
            f"{term_counts_sql} AS term_counts",
        )
    )


def postings(analysed_pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode analysed pages into one posting per (term, page) pair."""
    # With a plain inline, Spark would add a non-empty filter on the array that reruns the entire text analysis.
    exploded = analysed_pages.selectExpr(
        "page_id",
        "source_system",
        "doc_len",
        *passthrough_columns,
        "inline_outer(term_counts)",
    )
    return exploded.filter("term IS NOT NULL").selectExpr(
        "term",
        "page_id",
        "source_system",
        "bigint(tf) AS tf",
        "doc_len",
        *passthrough_columns,
    )


def term_stats(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(
        F.expr("count(*) AS df"), F.expr("sum(tf) AS total_tf")
    )


def tf_saturation_sql(avg_len: float, k1: float = K1, b: float = B) -> str:
    """Return the SQL expression for a posting's BM25 score before ``idf`` weighting."""
    return f"tf * {k1 + 1}D / (tf + {k1}D * (1 - {b}D + {b}D * doc_len / {avg_len or 1.0}D))"


def term_bounds(postings: DataFrame, avg_len: float) -> DataFrame:
    """Compute `term_stats` plus ``peaks``: high `tf_saturation_sql` scores, descending from the term's maximum.

    Pages are hashed into `NUM_PEAK_SCORES` buckets and each bucket's maximum is kept, which avoids sorting postings.
    """
    bucket_maxima_sql = ", ".join(
        f"max(IF(lane = {bucket}, score, 0))" for bucket in range(NUM_PEAK_SCORES)
    )
    return (
        postings.selectExpr(
            "*",
            f"{tf_saturation_sql(avg_len)} AS score",
            f"pmod(xxhash64(page_id), {NUM_PEAK_SCORES}) AS lane",
        )
        .groupBy("term")
        .agg(
            F.expr("count(*) AS df"),
            F.expr("sum(tf) AS total_tf"),
            F.expr(f"array({bucket_maxima_sql}) AS peaks"),
        )
        .withColumn("peaks", F.expr("sort_array(array_remove(peaks, 0D), false)"))
    )


def vocabulary(pages: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the deduplicated pages, with its stem (``term``) and ``occurrences``."""
    tokens = prepare_pages_for_indexing(pages).select(
        F.explode(analysis.tokens(build_page_text())).alias("token")
    )
    token_counts = tokens.groupBy("token").agg(F.expr("count(*) AS occurrences"))
    return token_counts.select(
        "token", analysis.stem("token").alias("term"), "occurrences"
    )


def compute_page_lengths(pages: DataFrame) -> DataFrame:
    """Return each deduplicated page's ``doc_len`` in tokens, with the corpus statistics ``n_docs`` and ``avg_len``."""
    doc_len = F.size(analysis.tokens(build_page_text())).cast("bigint").alias("doc_len")
    lengths, totals = stage_with_totals(
        prepare_pages_for_indexing(pages).select("page_id", doc_len),
        n_docs="count(*)",
        avg_len="coalesce(avg(doc_len), 0)",
    )
    return lengths.selectExpr(
        "*", f"{totals['n_docs']}L AS n_docs", f"{totals['avg_len']}D AS avg_len"
    )


def index_pages(pages: DataFrame) -> SearchIndex:
    """Index pages for the current Spark application. Use `sitecorpus.sources.index_store` for a persistent index."""
    return _build_forward_index(prepare_pages_for_indexing(pages), stemmed=True)


def index_unique_pages(pages: DataFrame) -> SearchIndex:
    """Index pages that are already unique by page id. Like `index_pages`, but scans the input only once."""
    return _build_forward_index(
        spread(pages.select(*INDEXED_COLUMNS), "page_id", task_bytes=_ANALYSIS_BYTES),
        stemmed=True,
    )


def index_texts(
    texts: DataFrame, key_column: str, text_sql: str, stemmed: bool = False
) -> SearchIndex:
    """Index arbitrary texts for ranking. ``key_column`` serves as the page id; it must be unique and can be any type."""
    pages = spread(texts, key_column).selectExpr(
        f"{key_column} AS page_id",
        "'' AS source_system",
        "'' AS title",
        f"{text_sql} AS plain_text_content",
    )
    return _build_forward_index(pages, stemmed, dropped=("title", "plain_text_content"))


def _build_forward_index(
    pages: DataFrame, stemmed: bool, dropped: tuple[str, ...] = ()
) -> SearchIndex:
    analysed_pages, totals = stage_with_totals(
        analyse(pages, stemmed).drop(*dropped),
        n_docs="count(*)",
        total_len="coalesce(sum(doc_len), 0)",
    )
    return ForwardIndex(
        pages.sparkSession, stemmed=stemmed, analysed=analysed_pages, **totals
    )
