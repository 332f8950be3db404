"""Build a training mix from raw documents: filter, deduplicate lines and documents, decontaminate and resample.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.decontamination import decontaminate, split_answers
from sitecorpus.llm.inputs import deduplicate_by_key, read, exclude_documents
from sitecorpus.llm.jaccard_join import cluster_similar_documents
from sitecorpus.llm.line_dedup import dedupe_lines, with_lines_restored
from sitecorpus.llm.mixing import resample
from sitecorpus.llm.quality import filter_by_quality
from sitecorpus.llm.queries import (
    QUALITY_THRESHOLD,
    compute_language_rates,
    fit_quality_model,
)
from sitecorpus.runtime.staging import scratch_scope, stage_with_totals

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects. Null text is scored as empty; without labels, all rows are kept."""
    docs = docs.select(*COLUMNS)
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by line removal are dropped; those that were already null or empty are kept.
    Rows with a null ID are dropped, and for duplicate IDs the row whose text sorts first is kept.
    """
    deduped = dedupe_lines(docs.select(*COLUMNS)).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return deduped.withColumn(
        "n_chars", F.expr("IF(n_removed > 0, length(text), n_chars)")
    ).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Line deduplication reduces a near-duplicate to its edited lines, which no longer match the original. The
    similarity join therefore runs twice: first with lines restored from the ``documents`` table, then on the
    current text of the remaining documents.

    Null and blank texts are kept. Rows with a null ID are dropped, and for duplicate IDs the row whose text sorts
    first is kept.
    """

    def find_near_duplicates(df: DataFrame) -> DataFrame:
        return cluster_similar_documents(df).filter("doc_id != component_id")

    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id", "text")
    with scratch_scope(spark) as materialize:
        restored_docs = with_lines_restored(docs, read(spark, sf_dir, "documents"))
        restored_docs, totals = stage_with_totals(
            restored_docs, restored="count_if(restored)"
        )
        docs = materialize(exclude_documents(docs, find_near_duplicates(restored_docs)))
    return (
        exclude_documents(docs, find_near_duplicates(docs))
        if totals["restored"]
        else docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Rows without an ID or text are kept."""
    return decontaminate(
        docs.select(*COLUMNS), split_answers(read(spark, sf_dir, "benchmark"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the target weights, returning one row per sampled copy, numbered by ``copy_no``.

    Documents without an ID or words are never sampled. For duplicate IDs, the row whose text sorts first is used.
    """
    docs = docs.select(*COLUMNS)
    return resample(docs, compute_language_rates(docs, sf_dir))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet and then freeing its scratch tables.

    Every stage reads text without truncation, drops columns not in `COLUMNS`, and returns no rows for empty input.
    """
    docs = read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with scratch_scope(spark) as materialize:
            docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
