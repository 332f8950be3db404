"""Storage for index segments. Each segment is immutable and holds the changes from one load or update.

::

    data/<part>/pages/bucket=<n>/        by page id: added, replaced or deleted pages
    data/<part>/postings/bucket=<n>/     by term: postings for those pages
    data/<part>/deletions/bucket=<n>/    by term: deletion vectors for postings in earlier segments
    data/<part>/terms/bucket=<n>/        by term: signed deltas of term statistics, and bounds on the new scores

Tables are hash-bucketed by key, and each file is sorted by that key. A frequent term's bucket spans several files.
``page_no`` identifies a page within its segment and is its bit position in a deletion vector. A search can therefore
get everything it needs for a term from that term's buckets.
"""

from collections.abc import Collection, Sequence
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.indexing import INDEXED_COLUMNS, postings, term_bounds
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import get_shuffle_partitions, compute_task_count
from sitecorpus.runtime.staging import TEXT_COMPRESSION_CONF, store_with_totals
from sitecorpus.sources.commits import Commit, generate_part_name

BUCKET_BYTES = 8 << 20
"""Target bytes of stored input per bucket. The bucket count is capped at the number of shuffle partitions."""

BUNDLE_BUCKETS = 8
"""Maximum number of term buckets shuffled together as one bundle. A task writes one file per bucket."""

_BUCKET_KEYS = {
    "pages": "page_id",
    "postings": "term",
    "deletions": "term",
    "terms": "term",
}
_PAGE_LOCATION_SCHEMA = "segment int, page_no bigint"
_SCHEMAS = {
    "pages": ", ".join(f"{column} string" for column in INDEXED_COLUMNS)
    + f", fingerprint string, doc_len bigint, term_counts array<struct<term string, tf int>>, {_PAGE_LOCATION_SCHEMA}",
    "postings": f"term string, page_id string, source_system string, tf bigint, doc_len bigint, {_PAGE_LOCATION_SCHEMA}",
    "deletions": "term string, segment int, word bigint, bits bigint, total_tf bigint",
    "terms": "term string, df bigint, total_tf bigint, peaks array<double>, deleted bigint, avg_len double",
}

Segment = dict[str, Any]
"""A commit entry: ``part``, ``number``, ``rows``, ``buckets`` and ``filled`` (non-empty bucket bitmask per table)."""


def create_segment(spark: SparkSession, stored_bytes: int) -> Segment:
    num_buckets = min(
        compute_task_count(spark, stored_bytes, BUCKET_BYTES),
        get_shuffle_partitions(spark),
    )
    return {"part": generate_part_name(), "buckets": num_buckets, "filled": {}}


def repartition_by_page(rows: DataFrame, segment: Segment) -> DataFrame:
    """Repartition to one task per bucket. In `write_segment`, rows deduplicated by page id already have this layout."""
    return rows.repartition(segment["buckets"], "page_id")


def build_deletion_vectors(pages: DataFrame) -> DataFrame:
    """Build deletion vectors for all postings of the given stored pages: 64 ``bits`` per term, segment and ``word``."""
    return (
        postings(pages, "segment", "page_no")
        .groupBy("term", "segment", F.expr("page_no >> 6 AS word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(page_no & 63))) AS bits"),
            F.expr("sum(tf) AS total_tf"),
        )
    )


def write_segment(
    commit: Commit,
    segment: Segment,
    analysed: DataFrame,
    deletions: DataFrame | None = None,
    avg_len: float = 0.0,
) -> dict[str, int]:
    """Write the next segment after ``commit``, update ``segment`` in place, and return its page and token counts.

    ``analysed`` must be partitioned as in `repartition_by_page`. Score bounds are computed at ``avg_len``, which
    defaults to the segment's average document length.
    """
    segment["number"] = commit.version + 1
    bucketed_pages = _sort_within_partitions(
        _with_bucket(analysed, "pages", segment), "pages"
    ).withColumns(
        {
            "segment": F.lit(segment["number"]),
            "page_no": F.monotonically_increasing_id(),
        }
    )
    metric_exprs = {
        "rows": "count(*)",
        "n_docs": "count(fingerprint)",
        "total_len": "coalesce(sum(doc_len), 0)",
    }
    # With one shuffle partition per bucket, the shuffle that deduplicates by page id also buckets the rows.
    with session_settings(
        commit.spark, {"spark.sql.shuffle.partitions": str(segment["buckets"])}
    ):
        totals = _write(commit, segment, "pages", bucketed_pages, **metric_exprs)
    segment["rows"] = totals.pop("rows")

    def write_by_term(table: str, rows: DataFrame) -> DataFrame:
        _write(
            commit,
            segment,
            table,
            _sort_within_partitions(
                _with_bucket(
                    _rebalance_by_bundle(rows, table, segment), table, segment
                ),
                table,
            ),
        )
        return read_segments(commit, table, [segment])

    new_postings = write_by_term(
        "postings",
        postings(read_segments(commit, "pages", [segment]), "segment", "page_no"),
    )
    avg_len = avg_len or totals["total_len"] / max(totals["n_docs"], 1) or 1.0
    terms = term_bounds(new_postings, avg_len).withColumn(
        "deleted", F.lit(0).cast("bigint")
    )
    if deletions is not None:
        terms = _subtract_deletions(terms, write_by_term("deletions", deletions))
    terms = terms.withColumn("avg_len", F.lit(avg_len)).repartition(
        segment["buckets"], "term"
    )
    _write(
        commit,
        segment,
        "terms",
        _sort_within_partitions(_with_bucket(terms, "terms", segment), "terms"),
    )
    return totals


def segment_paths(
    commit: Commit,
    table: str,
    segments: Sequence[Segment],
    keys: DataFrame | None = None,
) -> list[str]:
    """Return a table's directories in ``segments``, pruned to the buckets of ``keys`` if given.

    Paths come from commit metadata, with no directory listings or existence checks.
    """
    masks = [
        (segment, mask)
        for segment in segments
        if (mask := int(segment["filled"].get(table, "0"), 16))
    ]
    if keys is None or not masks:
        return [_segment_table_path(commit, table, segment) for segment, _ in masks]
    key_buckets = _get_buckets_for_keys(
        keys,
        _BUCKET_KEYS[table],
        frozenset(segment["buckets"] for segment in commit.record["segments"]),
    )
    return [
        f"{_segment_table_path(commit, table, segment)}/bucket={bucket}"
        for segment, mask in masks
        for bucket in key_buckets[segment["buckets"]]
        if mask >> bucket & 1
    ]


def read_segments(
    commit: Commit,
    table: str,
    segments: Sequence[Segment],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read all rows under `segment_paths`, including superseded ones."""
    reader = commit.spark.read.schema(_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*segment_paths(commit, table, segments, keys))


@lru_cache(maxsize=8)
def _get_buckets_for_keys(
    keys: DataFrame, column: str, counts: Collection[int]
) -> dict[int, list[int]]:
    """Map each bucket count to the buckets the keys hash to. Cached because a search needs this for several tables."""
    bucket_ids = keys.selectExpr(
        *(f"collect_set(pmod(hash({column}), {count}))" for count in counts)
    ).first()
    return dict(zip(counts, bucket_ids))


def _subtract_deletions(terms: DataFrame, deletions: DataFrame) -> DataFrame:
    deleted_counts = deletions.groupBy("term").agg(
        F.expr("sum(bit_count(bits)) AS pages"), F.expr("sum(total_tf) AS tokens")
    )
    return terms.join(deleted_counts, "term", "full").selectExpr(
        "term",
        "zeroifnull(df) - zeroifnull(pages) AS df",
        "zeroifnull(total_tf) - zeroifnull(tokens) AS total_tf",
        "peaks",
        "zeroifnull(pages) AS deleted",
    )


def _with_bucket(rows: DataFrame, table: str, segment: Segment) -> DataFrame:
    return rows.selectExpr(
        "*", f"pmod(hash({_BUCKET_KEYS[table]}), {segment['buckets']}) AS bucket"
    )


def _rebalance_by_bundle(rows: DataFrame, table: str, segment: Segment) -> DataFrame:
    """Shuffle rows by bundle of buckets. Rebalancing splits a bundle skewed by a frequent term across tasks.

    Most of a posting is page metadata. Postings for the same page and bundle are adjacent in the shuffle, so the
    repeated values compress very well. Shuffling by bucket would send the full metadata with nearly every posting.
    """
    num_bundles = max(
        -(-segment["buckets"] // BUNDLE_BUCKETS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    bundled = _with_bucket(rows, table, segment).selectExpr(
        "* EXCEPT (bucket)", f"bucket % {num_bundles} AS bundle"
    )
    return bundled.hint("rebalance", "bundle").drop("bundle")


def _sort_within_partitions(rows: DataFrame, table: str) -> DataFrame:
    return rows.sortWithinPartitions("bucket", _BUCKET_KEYS[table])


def _segment_table_path(commit: Commit, table: str, segment: Segment) -> str:
    return f"{commit.path(segment['part'])}/{table}"


def _write(
    commit: Commit,
    segment: Segment,
    table: str,
    rows: DataFrame,
    /,
    **metric_exprs: str,
) -> dict[str, Any]:
    path = _segment_table_path(commit, table, segment)
    with session_settings(commit.spark, TEXT_COMPRESSION_CONF):
        _, totals = store_with_totals(
            rows, path, "bucket", filled="collect_set(bucket)", **metric_exprs
        )
    segment["filled"][
        table
    ] = f"{sum(1 << bucket for bucket in totals.pop('filled')):x}"
    return totals
