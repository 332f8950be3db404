"""Fuzzy line deduplication using MinHash.

Exact duplicates are merged first. Each distinct line gets a signature over all its character shingles, and lines that
share an LSH bucket are compared by exact Jaccard similarity. The first line of each connected component is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.inputs import deduplicate_by_key, unique_column_name
from sitecorpus.llm.line_hashing import LineSimilarity
from sitecorpus.llm.similar_sets import SimilarSets
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import broadcast_if_small, lookup_join
from sitecorpus.runtime.staging import scratch_scope, stage

_WHITESPACE_CHARS = " \t\r\v\f"

_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}
"""Signatures are nearly unique, so Parquet would build a dictionary per column and then fall back to plain encoding."""


def dedupe_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first of each connected component by ``doc_id`` and line number.

    Texts are split on line feeds. ``text`` is rewritten, ``n_lines`` and ``n_removed`` are added or replaced, and other
    columns pass through. Blank lines are always kept. A null text stays null and has no lines, an empty text has one
    blank line, and a text with every line removed becomes empty. Lines are shingled without truncation. Rows with a
    null ``doc_id`` are dropped, and duplicate ids keep the text that sorts first. Empty input gives empty output.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    kept_col, lines_col, remaining_col = (
        unique_column_name(docs, name) for name in ("kept", "lines", "remaining")
    )
    kept_line_numbers = _find_first_lines(
        docs.select("doc_id", "text"), similarity
    ).toDF("doc_id", kept_col)
    return (
        docs.join(kept_line_numbers, "doc_id", "left")
        .withColumn(lines_col, F.split("text", "\n"))
        .withColumn(
            remaining_col,
            _select_remaining_lines(F.col(lines_col), F.coalesce(kept_col, F.array())),
        )
        .withColumns(
            {
                "text": F.array_join(remaining_col, "\n"),
                "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("bigint"),
                "n_removed": F.coalesce(
                    F.array_size(lines_col) - F.array_size(remaining_col), F.lit(0)
                ).cast("bigint"),
            }
        )
        .drop(kept_col, lines_col, remaining_col)
    )


def with_lines_restored(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Restore removed lines from ``originals``, returning ``doc_id``, ``text`` and a ``restored`` flag.

    The original with the same id is used only if it is longer and contains every remaining line. All other texts,
    including null and empty ones, are unchanged. Duplicate ids in ``originals`` keep the text that sorts first.
    """
    originals = deduplicate_by_key(
        originals.select("doc_id", "text"), "doc_id", "text"
    ).toDF("doc_id", "original")
    is_restorable = """octet_length(text) BETWEEN 1 AND octet_length(original) - 1
        AND array_size(array_except(split(text, '\\n'), split(original, '\\n'))) = 0"""
    return (
        docs.select("doc_id", "text")
        .join(originals, "doc_id", "left")
        .withColumn("restored", F.expr(f"coalesce({is_restorable}, false)"))
        .selectExpr("doc_id", "IF(restored, original, text) AS text", "restored")
    )


def _select_remaining_lines(lines: Column, kept_indices: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    return F.transform(
        F.sort_array(F.concat(kept_indices, blank_indices)), lambda index: lines[index]
    )


def _find_first_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per ``doc_id``, the numbers of the lines that come first in their connected component."""
    with scratch_scope(docs.sparkSession) as keep_result:
        signatures = similarity.with_buckets(_distinct_lines(docs, similarity)).drop(
            "digest", "checksum"
        )
        with session_settings(docs.sparkSession, _NO_DICTIONARY_ENCODING):
            signatures = stage(
                signatures.withColumn("node", F.monotonically_increasing_id())
            )
        line_buckets = signatures.unpivot(
            ["node", "doc_id", "line_no", "copies"], None, "band", "bucket"
        ).drop("band")
        shared_buckets = stage(
            line_buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        candidates = stage(
            lookup_join(
                line_buckets, shared_buckets, ["bucket"], "inner", split_by="node"
            )
        )

        positions = stage(candidates.select("node", "doc_id", "line_no").distinct())
        candidates_by_doc = positions.groupBy("doc_id").agg(
            F.expr("collect_list(struct(node, line_no)) AS wanted")
        )
        nodes = (
            docs.join(broadcast_if_small(candidates_by_doc), "doc_id")
            .select(F.split("text", "\n").alias("lines"), "wanted")
            .selectExpr(
                "inline(transform(wanted, line -> struct(line.node, lines[line.line_no] AS value)))"
            )
        )
        similar_sets = SimilarSets(
            stage(nodes), similarity.percent, similarity.with_shingle_sets
        )
        duplicates = broadcast_if_small(
            stage(_find_duplicate_lines(similar_sets.components(candidates), positions))
        )
        # A document's lines are spread across tasks, so map-side aggregation would only build single-element lists.
        first_lines = signatures.join(duplicates, "node", "left_anti").repartition(
            "doc_id"
        )
        return keep_result(
            first_lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))
        )


def _find_duplicate_lines(components: DataFrame, positions: DataFrame) -> DataFrame:
    """Return every ``node`` that is not the first line of its connected component."""
    positioned = components.join(broadcast_if_small(positions), "node")
    first_nodes = positioned.groupBy("component").agg(
        F.expr("min_by(node, struct(doc_id, line_no)) AS node")
    )
    return components.select("node").join(first_nodes, "node", "left_anti")


def _distinct_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the first occurrence and number of ``copies`` of each non-blank line, keyed by its xxHash64 and CRC32."""
    first_occurrence = F.min(F.struct("doc_id", "line_no", "value")).alias("first")
    return (
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(~_is_blank(F.col("line")))
        .withColumn("value", similarity.shuffled_form(F.col("line")))
        .groupBy(F.xxhash64("line").alias("digest"), F.crc32("line").alias("checksum"))
        .agg(first_occurrence, F.expr("count(*) AS copies"))
        .select("digest", "checksum", "copies", "first.*")
    )


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE_CHARS)) == ""
