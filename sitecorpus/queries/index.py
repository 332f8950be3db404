"""Queries for building, inspecting and estimating the size of the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions.analysis import tokens
from sitecorpus.operators import indexing, sketches
from sitecorpus.operators.versions import apply_latest_builds
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.queries.inputs import build_corpus_index, write_scratch_snapshot
from sitecorpus.runtime.staging import new_scratch_path, store
from sitecorpus.sources import index_audit, index_store
from sitecorpus.sources.tables import read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search tokens of each page."""
    pages = indexing.prepare_pages_for_indexing(read_table(spark, data_dir, "corpus"))
    return pages.select("page_id", tokens(indexing.build_page_text()).alias("tokens"))


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary with each token's stem."""
    return indexing.vocabulary(read_table(spark, data_dir, "corpus"))


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequencies of each page."""
    return indexing.postings(
        indexing.analyse(
            indexing.prepare_pages_for_indexing(read_table(spark, data_dir, "corpus"))
        )
    )


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF."""
    index = build_corpus_index(spark, data_dir)
    return index.terms.withColumn("idf", F.expr(index.idf))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's length in tokens, along with the page count and mean length."""
    return indexing.compute_page_lengths(read_table(spark, data_dir, "corpus"))


def load_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and index the stored corpus, and return summary statistics per source."""
    return KnowledgeBase.load(
        spark, write_scratch_snapshot(spark, data_dir), new_scratch_path(spark, "index")
    ).summary()


def _build_updated_index(spark: SparkSession, data_dir: str) -> index_store.StoredIndex:
    corpus = read_table(spark, data_dir, "corpus")
    folder = new_scratch_path(spark, "index")
    index_store.write_index(corpus, folder)
    return index_store.update_index(
        apply_latest_builds(corpus, read_table(spark, data_dir, "nightly_pages")),
        folder,
    )


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored corpus index after incrementally updating it with the latest builds."""
    return _build_updated_index(spark, data_dir).flattened()


def term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's stored deltas in page and occurrence counts per term after publishing the latest builds."""
    return index_store.get_latest_term_changes(_build_updated_index(spark, data_dir))


def dead_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with postings superseded by the latest builds, which searches still read until compaction."""
    return index_store.dead_postings(_build_updated_index(spark, data_dir))


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the updated index against the original corpus, as if the latest builds had been rolled back."""
    return index_audit.audit_index(
        _build_updated_index(spark, data_dir), read_table(spark, data_dir, "corpus")
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per source and overall from stored sketches."""
    term_sketches = sketches.build_vocabulary_sketches(
        read_table(spark, data_dir, "corpus")
    )
    return sketches.estimate_vocabulary_sizes(
        store(term_sketches, new_scratch_path(spark, "vocabulary-sketches"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in the index using approximate counts."""
    return sketches.find_frequent_terms(read_table(spark, data_dir, "corpus"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page length quantiles for each source."""
    return sketches.estimate_length_quantiles(read_table(spark, data_dir, "corpus"))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct request keys and page ids per host."""
    return sketches.estimate_distinct_urls(read_table(spark, data_dir, "responses"))
