"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A window is a fixed-length substring, and its anchor (minimizer) is the minimum hash of its shorter n-grams. Identical
windows have the same anchor, so the corpus's suffixes can be partitioned by anchor and sorted in shards of bounded
size. Consecutive windows usually share an anchor and are shuffled together as one fragment. A first pass over only the
anchors finds fragments that cannot have duplicates, so their text is never shuffled to a shard.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.binding import let
from sitecorpus.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    keep_low_bytes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from sitecorpus.llm.inputs import deduplicate_by_key
from sitecorpus.llm.suffix_array import first_occurrences
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join, compute_task_count
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

register_module_by_value(__name__)

SHARD_BYTES = 1 << 18
"""Target bytes of text per suffix array, and the maximum that a single anchor may contribute."""

PIECE_WINDOWS = 1 << 16
"""Windows per chunk. Anchors are computed on overlapping chunks to bound memory use for long texts."""

_SHARDS_PER_TASK = 32
_CACHED_BYTES = 1 << 15
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]
_END_SENTINEL = (1 << 31) - 1


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset. Substrings never cross documents, may overlap, and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets
    ``start`` and ``end``, and the ``kept`` bytes, which are binary because a span may end inside a character.

    Null text is treated as empty, text shorter than ``length`` is unchanged, and long text is searched in full.
    Rows with a null ``doc_id`` are dropped, duplicate IDs keep the text that sorts first, and other columns are
    ignored. Empty input returns no rows.
    """
    if length < 2:
        raise ValueError(f"A repeat must be at least two bytes long: {length}")
    docs = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id", "text"
    )
    texts = docs.selectExpr("doc_id", "binary(coalesce(text, '')) AS bytes")
    full_range = F.expr(f"array(0, {_END_SENTINEL})")
    with scratch_scope(docs.sparkSession) as stage_result:
        candidates = stage(
            _find_candidate_windows(
                _split_texts(texts.withColumn("edges", full_range), length), length
            )
        )
        joined = texts.join(candidates, "doc_id", "left")
        first_windows = _find_first_windows(
            _split_texts(
                joined.withColumn("edges", F.coalesce("edges", full_range)), length
            ),
            length,
        )
        first_windows = first_windows.groupBy("doc_id").agg(
            F.collect_list("edge").alias("fresh")
        )
        edges = _merge_toggle_points(
            F.concat(F.coalesce("edges", full_range), F.coalesce("fresh", F.array()))
        )
        repeated = stage_result(
            candidates.join(first_windows, "doc_id", "full").select(
                "doc_id", edges.alias("edges")
            )
        )
    joined = texts.join(repeated, "doc_id", "left")
    spans = let(
        _runs(F.coalesce("edges", full_range), length),
        lambda runs: _covered_spans(runs, length),
    )
    return joined.select("doc_id", "bytes", spans.alias("spans")).select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        let("bytes", lambda text: _remove_spans(text, F.col("spans"))).alias("kept"),
    )


def _find_candidate_windows(chunks: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id`` and the boundaries (``edges``) of runs of windows whose anchor occurs more than once.

    Documents in which every window is a candidate are omitted.
    """
    fragments = chunks.mapInArrow(
        partial(_extract_anchors, length=length, gram=_gram_sizes(length)[0]),
        "anchor long, doc_id long, start int, windows int, occurrences int",
    )
    return (
        fragments.groupBy("anchor")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "start", "windows")),
            F.sum("occurrences").alias("total"),
        )
        .filter("total = 1")
        .groupBy("doc_id")
        .agg(
            F.expr(
                f"concat(array(0, {_END_SENTINEL}), collect_list(start), collect_list(start + windows)) AS edges"
            )
        )
        .withColumn("edges", _merge_toggle_points(F.col("edges")))
    )


def _find_first_windows(chunks: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id`` and ``edge`` for both boundaries of each run of first-occurrence windows in ``chunks``.

    A hot anchor with too many distinct fragments, as in a common line, is split using longer n-grams. The longest
    n-gram is the window itself, and fragments are deduplicated before each shuffle, so shard size stays bounded.
    """
    chunks = _deduplicate_fragments(
        chunks.selectExpr("xxhash64(bytes) AS digest", "*"), "digest"
    )
    fragment_dfs = []
    total_bytes = 0
    for gram in _gram_sizes(length):
        fragments = chunks.mapInArrow(
            partial(_extract_fragments, length=length, gram=gram),
            "anchor long, recurs boolean, doc_id long, start int, bytes binary",
        )
        fragments, totals = stage_with_totals(
            _deduplicate_fragments(fragments, "anchor", "recurs").selectExpr(
                "*", "length(bytes) AS size"
            ),
            size="coalesce(sum(size), 0)",
        )
        total_bytes += totals["size"]
        hot_anchors = (
            fragments.groupBy("anchor")
            .agg(F.expr(f"sum(size) > {SHARD_BYTES} AS crowded"))
            .filter("crowded")
        )
        hot_anchors, totals = stage_with_totals(hot_anchors, anchors="count(*)")
        if gram == length or not totals["anchors"]:
            fragment_dfs.append(fragments)
            break
        fragments = lookup_join(
            fragments, hot_anchors, ["anchor"], "left", split_by="doc_id, start"
        )
        fragment_dfs.append(fragments.filter("crowded IS NULL").drop("crowded"))
        chunks = fragments.filter("crowded")
    num_shards = total_bytes // SHARD_BYTES + 1
    return (
        reduce(DataFrame.unionByName, fragment_dfs)
        .selectExpr(f"pmod(xxhash64(anchor), {num_shards}) AS shard", "* EXCEPT (size)")
        .repartition(
            compute_task_count(chunks.sparkSession, num_shards, _SHARDS_PER_TASK),
            "shard",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, length), "doc_id long, edge int"
        )
    )


def _gram_sizes(length: int) -> tuple[int, int, int]:
    return max(length // 4, 1), 3 * length // 4, length


def _deduplicate_fragments(fragments: DataFrame, *derived_cols: str) -> DataFrame:
    """Keep the earliest copy of each fragment, since later copies cannot contain a first occurrence.

    ``derived_cols`` must be determined by the fragment's bytes.
    """
    earliest = fragments.groupBy(*derived_cols, "bytes").agg(
        F.expr("min(struct(doc_id, start)) AS first")
    )
    return earliest.select(*derived_cols, "first.*", "bytes")


def _split_texts(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into chunks (``doc_id``, ``start``, ``bytes``) covering each window within ``edges`` exactly once."""

    def split_run(text: Column, run: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            size = F.least(run["end"] - start, F.lit(PIECE_WINDOWS)) + (length - 1)
            return F.struct(
                start.alias("start"), F.substring(text, start + 1, size).alias("bytes")
            )

        return F.transform(
            F.sequence(run["start"], run["end"] - 1, F.lit(PIECE_WINDOWS)), build_chunk
        )

    runs = _runs(F.col("edges"), length)
    return texts.select(
        "doc_id",
        F.inline(
            let(
                "bytes",
                lambda text: F.flatten(F.transform(runs, partial(split_run, text))),
            )
        ),
    )


def _merge_toggle_points(edges: Column) -> Column:
    """Sort on/off toggle offsets and drop equal pairs, which cancel out. Assumes no offset occurs more than twice."""
    return let(
        F.sort_array(edges),
        lambda edges: F.filter(
            edges,
            lambda edge, i: ~edge.eqNullSafe(F.get(edges, i - 1))
            & ~edge.eqNullSafe(F.get(edges, i + 1)),
        ),
    )


def _runs(edges: Column, length: int) -> Column:
    """Pair sorted edges into (``start``, ``end``) runs, clamped to the number of windows in the ``bytes`` column."""

    def pair_edges(bindings: Column) -> Column:
        def build_run(i: Column) -> Column:
            end = F.least(F.get(bindings["edges"], i + 1), bindings["windows"])
            return F.struct(
                F.get(bindings["edges"], i).alias("start"), end.alias("end")
            )

        runs = F.transform(
            F.sequence(F.lit(0), F.size(bindings["edges"]), F.lit(2)), build_run
        )
        return F.filter(runs, lambda run: run["start"] < run["end"])

    return let(
        F.struct(
            edges.alias("edges"), (F.length("bytes") - (length - 1)).alias("windows")
        ),
        pair_edges,
    )


def _covered_spans(runs: Column, length: int) -> Column:
    """Merge runs of windows into the maximal byte spans they cover."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(later["start"] >= earlier["end"] + length, F.lit(True))

    start_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
    end_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
    return F.zip_with(
        start_runs,
        end_runs,
        lambda first, last: F.struct(
            first["start"].alias("start"), (last["end"] + (length - 1)).alias("end")
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Spark joins strings without decoding, so partial characters are preserved."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def _window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a byte mask over concatenated texts marking the start of each window that fits within a single text."""
    sizes = np.diff(offsets)
    counts = np.stack(
        [sizes - (length - 1), np.full_like(sizes, length - 1)], axis=1
    ).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), counts)


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor, text index, start offset, window count and whether it may repeat a window."""
    width = min(gram, 8)
    hashes = mix64(keep_low_bytes(uint64_windows(data), width))
    while step := min(width, gram - width):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width = width + step
    anchors, width = hashes, 1
    while step := min(width, length - gram + 1 - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_start = _window_start_mask(offsets, length)[: len(anchors)]
    run_starts = np.flatnonzero(run_start_mask(anchors, is_start))
    # Duplicate windows contain the anchor at different offsets, so one copy slides out without the anchor changing.
    may_repeat = np.logical_or.reduceat(
        np.append(hashes[: len(anchors) - 1] == anchors[1:], False), run_starts
    )
    window_counts = np.diff(run_starts, append=len(anchors))
    is_valid = is_start[run_starts]
    starts = run_starts[is_valid]
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        anchors[starts].view(np.int64),
        chunk_indices,
        starts,
        window_counts[is_valid],
        may_repeat[is_valid],
    )


def _to_document_positions(
    chunks: pa.RecordBatch,
    offsets: np.ndarray,
    chunk_indices: np.ndarray,
    positions: np.ndarray,
) -> dict[str, np.ndarray]:
    """Map byte positions in the concatenated chunks to document IDs and offsets within those documents."""
    start = (
        chunks["start"].to_numpy()[chunk_indices] + positions - offsets[chunk_indices]
    )
    return {
        "doc_id": chunks["doc_id"].to_numpy()[chunk_indices],
        "start": start.astype(np.int32),
    }


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        anchor_batches = []
        for chunks in split_batches([batch], "bytes", _CACHED_BYTES):
            data, offsets = flatten_bytes(chunks["bytes"])
            anchors, chunk_indices, starts, window_counts, may_repeat = (
                _split_into_fragments(data, offsets, length, gram)
            )
            counts = {
                "windows": window_counts.astype(np.int32),
                "occurrences": 1 + may_repeat.astype(np.int32),
            }
            anchor_batches.append(
                pa.record_batch(
                    {"anchor": anchors}
                    | _to_document_positions(chunks, offsets, chunk_indices, starts)
                    | counts
                )
            )
        yield pa.concat_batches(anchor_batches)


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunks in split_batches(batches, "bytes", 4 * _CACHED_BYTES):
        data, offsets = flatten_bytes(chunks["bytes"])
        anchors, chunk_indices, starts, window_counts, may_repeat = (
            _split_into_fragments(data, offsets, length, gram)
        )
        # When the n-gram spans the whole window, a fragment's later windows are duplicates of its first.
        sizes = (
            np.full_like(window_counts, length)
            if gram == length
            else window_counts + length - 1
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
            pa.py_buffer(data[concat_ranges(starts, sizes)]),
        ]
        text = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
        positions = _to_document_positions(chunks, offsets, chunk_indices, starts)
        fragments = pa.record_batch(
            {"anchor": anchors, "recurs": may_repeat} | positions | {"bytes": text}
        ).sort_by(_CORPUS_ORDER)
        # Deduplicate within the batch: text that repeats one word yields many fragments but few distinct ones.
        yield fragments.take(
            np.unique(
                fragments["bytes"].dictionary_encode().indices, return_index=True
            )[1]
        )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the boundaries of runs of first-occurrence windows in one shard.

    Fragments are sorted in corpus order, so a window's first occurrence in the shard is also its first in the corpus.
    """
    fragments = shard.sort_by(_CORPUS_ORDER).combine_chunks().to_batches()[0]
    data, offsets = flatten_bytes(fragments["bytes"])
    # A fragment whose anchor is unique after deduplication has nothing to match, so it skips the suffix sort.
    _, anchor_indices = np.unique(fragments["anchor"].to_numpy(), return_inverse=True)
    occurrences = np.bincount(
        anchor_indices, 1 + fragments["recurs"].to_numpy(zero_copy_only=False)
    )
    is_candidate = np.repeat(occurrences[anchor_indices] > 1, np.diff(offsets))
    is_first = _window_start_mask(offsets, length)
    is_first[is_candidate] = first_occurrences(
        data[is_candidate], is_first[is_candidate], length
    )
    edges = np.flatnonzero(np.diff(is_first, prepend=False))
    positions = _to_document_positions(
        fragments, offsets, np.searchsorted(offsets, edges, "right") - 1, edges
    )
    return pa.table(positions).rename_columns(["doc_id", "edge"])
