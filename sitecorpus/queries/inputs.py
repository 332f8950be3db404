"""Input helpers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.operators.indexing import SearchIndex, index_pages
from sitecorpus.runtime.staging import new_scratch_path
from sitecorpus.sources.index_store import write_index
from sitecorpus.sources.snapshot import write_snapshot
from sitecorpus.sources.tables import read_table, table_path


def read_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the responses and sources tables."""
    return read_table(spark, data_dir, "responses"), read_table(
        spark, data_dir, "sources"
    )


def get_crawl_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the sources and responses tables."""
    return table_path(data_dir, "sources"), table_path(data_dir, "responses")


def read_published_and_nightly(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "corpus"), read_table(
        spark, data_dir, "nightly_pages"
    )


def read_queries_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_queries"), read_table(
        spark, data_dir, "relevance_labels"
    )


def source_names(sources: DataFrame, kind: str) -> list[str]:
    return [
        row.source_name
        for row in sources.filter(sources.kind == kind).select("source_name").collect()
    ]


def build_corpus_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    return index_pages(read_table(spark, data_dir, "corpus"))


def write_scratch_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Write the corpus's inverted index to a new scratch folder, for jobs that do repeated lookups."""
    return write_index(
        read_table(spark, data_dir, "corpus"), new_scratch_path(spark, "index")
    )


def write_scratch_snapshot(
    spark: SparkSession, data_dir: str, table: str = "corpus"
) -> str:
    """Write a table's pages as a snapshot in a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "snapshot")
    write_snapshot(read_table(spark, data_dir, table), folder)
    return folder
