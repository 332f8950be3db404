"""An inverted index stored as Parquet tables. A search reads only the buckets that contain its terms and hits.

Each commit records the current `sitecorpus.sources.segments`, the page count and the total length. An update writes one
segment, whose size scales with the change rather than the index, and segments are merged on read:

- A page's row in a later segment supersedes its earlier rows. A row without a ``fingerprint`` is a tombstone.
- A posting is deleted if its bit is set in a later segment's deletion vector for its term.
- A term's statistics are the sum of its signed deltas.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.indexing import (
    INDEXED_COLUMNS,
    NUM_PEAK_SCORES,
    SearchIndex,
    analyse,
)
from sitecorpus.operators.pages import dedupe_plain_text_pages
from sitecorpus.runtime.bloom import semi_join, build_bloom_filter
from sitecorpus.runtime.skew import (
    broadcast_if_small,
    estimate_input_bytes,
    is_broadcastable,
)
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals
from sitecorpus.sources.commits import Commit, count_parts_to_keep
from sitecorpus.sources.segments import (
    Segment,
    repartition_by_page,
    build_deletion_vectors,
    create_segment,
    read_segments,
    segment_paths,
    write_segment,
)

INDEX_FORMAT_VERSION = 2
MAX_SEGMENTS = 8

_STORED_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class StoredIndex(SearchIndex):
    """One version of an index folder."""

    commit: Commit

    @property
    def segments(self) -> list[Segment]:
        return self.commit.record["segments"]

    @property
    def origin(self) -> Mapping[str, str] | None:
        """The provenance of the indexed pages, as recorded by the last writer."""
        return self.commit.record["origin"]

    def table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        if name == "pages":
            return self.latest_rows(self.segments, keys).filter(
                "fingerprint IS NOT NULL"
            )
        if name == "postings":
            return self._live_postings(keys).drop("segment", "page_no")
        return self._merged_terms(keys).drop(
            *(("ceiling", "peaks") if name == "terms" else ())
        )

    def latest_rows(
        self, segments: Sequence[Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each page in ``segments``, including tombstones."""
        pages_df = read_segments(self.commit, "pages", segments, keys)
        if not segment_paths(self.commit, "pages", segments[1:], keys):
            return pages_df
        updates_df = read_segments(self.commit, "pages", segments[1:], keys).select(
            "page_id", "segment"
        )
        return _exclude_deleted_rows(
            pages_df, updates_df, "page_id", "kept.segment < gone.segment", keys
        )

    def _live_postings(self, keys: DataFrame | None) -> DataFrame:
        postings_df = read_segments(self.commit, "postings", self.segments, keys)
        if not segment_paths(self.commit, "deletions", self.segments, keys):
            return postings_df
        if keys is None:
            # For a full scan, the changed page ids identify the same deletions in far fewer rows.
            updates_df = read_segments(self.commit, "pages", self.segments[1:]).select(
                "page_id", "segment"
            )
            return _exclude_deleted_rows(
                postings_df, updates_df, "page_id", "kept.segment < gone.segment"
            )
        is_deleted = "kept.segment = gone.segment AND page_no >> 6 = word AND bit_get(bits, int(page_no & 63)) = 1"
        return _exclude_deleted_rows(
            postings_df,
            read_segments(self.commit, "deletions", self.segments, keys),
            "term",
            is_deleted,
            keys,
        )

    def _merged_terms(self, keys: DataFrame | None) -> DataFrame:
        """Sum each term's deltas and adjust its stored score bounds so they hold for the current index.

        A score changes by at most the same factor as the average document length. Any deleted posting may have had a
        peak score, so the highest remaining peak is discarded for each deletion.
        """
        deltas_df = read_segments(self.commit, "terms", self.segments, keys)
        if len(self.segments) == 1:
            return deltas_df.selectExpr(
                "term", "df", "total_tf", "peaks", "peaks[0] AS ceiling"
            )
        avg_len_ratio = f"{self.avg_len}D / avg_len"
        return (
            deltas_df.selectExpr(
                "*",
                f"transform(peaks, peak -> peak * least({avg_len_ratio}, 1)) AS lowered",
            )
            .groupBy("term")
            .agg(
                *(
                    F.expr(f"sum({name}) AS {name}")
                    for name in ("df", "total_tf", "deleted")
                ),
                F.expr("sort_array(flatten(collect_list(lowered)), false) AS peaks"),
                F.expr(f"max(peaks[0] * greatest({avg_len_ratio}, 1)) AS ceiling"),
            )
            .filter("df > 0")
            .withColumn(
                "peaks",
                F.expr(
                    f"slice(peaks, int(least(deleted, size(peaks))) + 1, {NUM_PEAK_SCORES})"
                ),
            )
            .drop("deleted")
        )


def has_index(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a committed index in the supported format."""
    return Commit.read(spark, folder).record.get("format") == INDEX_FORMAT_VERSION


def open_index(spark: SparkSession, folder: str) -> StoredIndex:
    commit = Commit.read(spark, folder)
    if not commit.version:
        raise FileNotFoundError(f"No index at {folder}")
    if commit.record.get("format") != INDEX_FORMAT_VERSION:
        raise ValueError(
            f"The index at {folder} has another format; load the dataset into it again"
        )
    return _index_from_commit(commit)


def write_index(
    pages: DataFrame, folder: str, origin: Mapping[str, str] | None = None
) -> StoredIndex:
    """Build an index of ``pages``, replacing any complete or partially written index in the folder."""
    spark = pages.sparkSession
    commit = Commit.read(spark, folder)
    segment = create_segment(spark, estimate_input_bytes(pages))
    with scratch_scope(spark):
        totals = write_segment(
            commit,
            segment,
            analyse(repartition_by_page(fingerprint_pages(pages), segment)),
        )
    return _index_from_commit(
        commit.advance(
            {
                "format": INDEX_FORMAT_VERSION,
                "origin": origin,
                **totals,
                "segments": [segment],
            }
        )
    )


def update_index(
    pages: DataFrame,
    folder: str,
    only: DataFrame | None = None,
    origin: Mapping[str, str] | None = None,
) -> StoredIndex:
    """Incrementally update a stored index to match ``pages``, analysing only new or changed pages.

    ``only``, a materialized table of page ids, restricts the update to those ids; ``pages`` then holds just their rows.
    """
    spark = pages.sparkSession
    if only is None and not has_index(spark, folder):
        return write_index(pages, folder, origin)
    index = open_index(spark, folder)
    commit = index.commit
    record = index.commit.record | {"origin": origin}
    with scratch_scope(spark):
        indexed_df = index.pages if only is None else _read_pages_by_id(index, only)
        previous_df = indexed_df.selectExpr(
            "page_id", "fingerprint AS old_fingerprint", "doc_len AS old_len"
        )
        changed_df, removed_totals = stage_with_totals(
            fingerprint_pages(pages)
            .join(previous_df, "page_id", "full")
            .filter("NOT fingerprint <=> old_fingerprint"),
            rows="count(*)",
            n_docs="count(old_len)",
            total_len="coalesce(sum(old_len), 0)",
        )
        if not removed_totals["rows"]:
            return (
                index
                if origin == index.origin
                else _index_from_commit(commit.advance(record))
            )
        segment = create_segment(
            spark,
            max(
                estimate_input_bytes(changed_df),
                _STORED_BYTES_PER_TOKEN * removed_totals["total_len"],
            ),
        )
        analysed_df = analyse(
            repartition_by_page(changed_df.drop("old_fingerprint", "old_len"), segment)
        )
        deletions_df = (
            build_deletion_vectors(
                _read_pages_by_id(index, changed_df.select("page_id"))
            )
            if removed_totals["total_len"]
            else None
        )
        added_totals = write_segment(
            commit, segment, analysed_df, deletions_df, index.avg_len
        )
    totals = {
        name: record[name] + added_totals[name] - removed_totals[name]
        for name in added_totals
    }
    index = _index_from_commit(
        commit.advance(record | totals | {"segments": [*index.segments, segment]})
    )
    return (
        _merge_segments(index, count_parts_to_keep(index.segments))
        if len(index.segments) > MAX_SEGMENTS
        else index
    )


def compact_index(
    spark: SparkSession, folder: str, min_dead_share: float = 0.0
) -> StoredIndex:
    """Rewrite an index as one segment, purging deleted postings and tightening score bounds. No text is analysed.

    This is a no-op if `deleted_postings_ratio` is below ``min_dead_share``, so it can run after every update.
    """
    if not 0 <= min_dead_share <= 1:
        raise ValueError(
            f"The share of dead postings must be from 0 to 1: {min_dead_share}"
        )
    index = open_index(spark, folder)
    return (
        _merge_segments(index, kept=0)
        if len(index.segments) > 1 and deleted_postings_ratio(index) >= min_dead_share
        else index
    )


def dead_postings(index: StoredIndex) -> DataFrame:
    """Count ``dead_postings`` and total ``stored_postings`` for each ``term`` that has deleted postings.

    Searches still read and discard deleted postings. Both counts come from the segments' signed deltas, so no
    postings are scanned here.
    """
    deltas_df = read_segments(index.commit, "terms", index.segments)
    counts = F.expr("sum(df + deleted) AS stored_postings"), F.expr(
        "sum(deleted) AS dead_postings"
    )
    return deltas_df.groupBy("term").agg(*counts).filter("dead_postings > 0")


def deleted_postings_ratio(index: StoredIndex) -> float:
    """Return the fraction of stored postings that compaction would remove, or 0 if there are none."""
    deltas_df = read_segments(index.commit, "terms", index.segments)
    return (
        deltas_df.selectExpr("try_divide(sum(deleted), sum(df + deleted))").first()[0]
        or 0.0
    )


def get_latest_term_changes(index: StoredIndex) -> DataFrame:
    """Return ``df_change`` and ``tf_change`` for each ``term`` where the latest segment changed either statistic.

    The result is empty if the index has only one segment.
    """
    deltas_df = read_segments(index.commit, "terms", index.segments[1:][-1:]).filter(
        "df != 0 OR total_tf != 0"
    )
    return deltas_df.selectExpr("term", "df AS df_change", "total_tf AS tf_change")


def fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by page id and return the indexed columns with a ``fingerprint`` hash of their values."""
    fingerprint_sql = (
        f"sha2(to_json(struct({', '.join(INDEXED_COLUMNS)})), 256) AS fingerprint"
    )
    return dedupe_plain_text_pages(pages).selectExpr(*INDEXED_COLUMNS, fingerprint_sql)


def _merge_segments(index: StoredIndex, kept: int) -> StoredIndex:
    """Merge all but the ``kept`` oldest segments into one, preserving deletions that apply to the older segments."""
    commit = index.commit
    older_segments = index.segments[:kept]
    segments_to_merge = index.segments[kept:]
    latest_df = index.latest_rows(segments_to_merge)
    deletions_df = None
    if older_segments:
        deletions_df = read_segments(commit, "deletions", segments_to_merge).filter(
            f"segment <= {older_segments[-1]['number']}"
        )
    else:
        latest_df = latest_df.filter("fingerprint IS NOT NULL")
    segment = create_segment(index.spark, estimate_input_bytes(latest_df))
    write_segment(
        commit,
        segment,
        repartition_by_page(latest_df, segment),
        deletions_df,
        index.avg_len,
    )
    return _index_from_commit(
        commit.advance(commit.record | {"segments": [*older_segments, segment]})
    )


def _exclude_deleted_rows(
    rows: DataFrame,
    deletions_df: DataFrame,
    key: str,
    condition: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Anti-join to ``deletions_df`` on ``key`` and ``condition``. A Bloom filter on ``keys`` limits the shuffle."""
    if keys is not None and not is_broadcastable(deletions_df):
        apply_bloom_filter = build_bloom_filter(keys, key)
        rows = apply_bloom_filter(rows)
        deletions_df = stage(apply_bloom_filter(deletions_df))
    join_condition = F.expr(f"kept.{key} = gone.{key} AND {condition}")
    return rows.alias("kept").join(
        broadcast_if_small(deletions_df).alias("gone"), join_condition, "left_anti"
    )


def _read_pages_by_id(index: SearchIndex, ids: DataFrame) -> DataFrame:
    return semi_join(index.table("pages", ids), ids, "page_id")


def _index_from_commit(commit: Commit) -> StoredIndex:
    return StoredIndex(
        commit.spark,
        commit.record["n_docs"],
        commit.record["total_len"],
        stemmed=True,
        commit=commit,
    )
