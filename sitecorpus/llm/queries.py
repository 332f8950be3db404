"""Queries that run each operator on its full input table. Each query takes ``(spark, data_dir)``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.capture_index import build_capture_index
from sitecorpus.llm.decontamination import find_leaks, split_answers
from sitecorpus.llm.embedding_dedup import find_near_duplicates
from sitecorpus.llm.inputs import read
from sitecorpus.llm.jaccard_join import cluster_similar_documents
from sitecorpus.llm.line_dedup import dedupe_lines
from sitecorpus.llm.mixing import compute_mixing_rates
from sitecorpus.llm.quality import FactorisationMachine, score_quality, train_quality
from sitecorpus.llm.repeats import remove_repeats
from sitecorpus.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from sitecorpus.llm.toxicity import score_toxicity, train_toxicity
from sitecorpus.llm.training import in_fold
from sitecorpus.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from sitecorpus.llm.warc import read_captures, write_archives
from sitecorpus.runtime.skew import broadcast_if_small
from sitecorpus.runtime.staging import new_scratch_path

TOXICITY_THRESHOLD = 0.7
TOXICITY_HELD_OUT = {"folds": 3, "fold": 1}

QUALITY_THRESHOLD = 0.3
QUALITY_HELD_OUT = {"folds": 5, "fold": 0}
QUALITY_METADATA = ("floor(log2(n_chars))",)

# Explicit allow and block rules by host and path prefix.
SITE_RULES = [
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
]
# Hostname keywords that indicate pornography, gambling, drug sales, piracy, spam or advertising.
BLOCKED_HOST_KEYWORDS = "adult porn xxx escort casino poker bets betting pills viagra warez spam ads adserver".split()


def fit_quality_model(docs: DataFrame, data_dir: str) -> FactorisationMachine:
    """Train a quality classifier on ``docs``, excluding labels in the held-out fold."""
    labels = read(docs.sparkSession, data_dir, "labels").filter(
        ~in_fold(**QUALITY_HELD_OUT)
    )
    return train_quality(
        docs, labels.selectExpr("doc_id", "quality AS label"), QUALITY_METADATA
    )


def compute_language_rates(docs: DataFrame, data_dir: str) -> DataFrame:
    """Compute mixing rates that upsample low-resource languages, learning the languages from labelled documents."""
    labelled_ids = broadcast_if_small(
        read(docs.sparkSession, data_dir, "labels").select("doc_id")
    )
    labelled_docs = docs.join(labelled_ids, "doc_id", "left_semi").selectExpr(
        "text", "lang AS domain"
    )
    return compute_mixing_rates(docs, labelled_docs)


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior and its sampling rate for a balanced corpus of the same size."""
    return compute_language_rates(read(spark, data_dir, "documents"), data_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and apply the global (``predicted``) and per-language (``flagged``) thresholds."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(**TOXICITY_HELD_OUT)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = score_toxicity(
        docs, train_toxicity(docs, labels), labels, TOXICITY_THRESHOLD
    )
    return scored.select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD),
        "lang",
        "threshold",
        "flagged",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each capture with its position in the merged index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_captures(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-overlap item."""
    docs = read(spark, data_dir, "documents")
    top_leak_expr = "max(struct(question_overlap + answer_overlap, score, item_id, question_overlap, answer_overlap))"
    leaks = (
        find_leaks(docs, split_answers(read(spark, data_dir, "benchmark")))
        .groupBy("doc_id")
        .agg(F.expr("count(*) AS items"), F.expr(f"{top_leak_expr} AS leak"))
    )
    return docs.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "leak.item_id",
        "leak.score",
        "leak.question_overlap",
        "leak.answer_overlap",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        docs, BlobLedger(spark, new_scratch_path(spark, "ledger"))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return cluster_similar_documents(read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicates(read(spark, data_dir, "embeddings"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduped = dedupe_lines(read(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = read(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        *_prediction_columns(in_fold(**QUALITY_HELD_OUT), QUALITY_THRESHOLD)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to a blocked-host ``pattern``."""
    patterns = [
        {"pattern": f"^{keyword}^", "verdict": "block"}
        for keyword in BLOCKED_HOST_KEYWORDS
    ]
    sites, patterns = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (SITE_RULES, patterns)
    )
    rules = build_site_rules(sites, priority=1).union(
        build_pattern_rules(patterns, priority=0, host_only=True)
    )
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(priority = 1, rule, NULL) AS rule",
        "verdict",
        "IF(priority = 0, rule, NULL) AS pattern",
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
