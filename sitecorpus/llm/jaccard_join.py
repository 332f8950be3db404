"""Exact Jaccard similarity self-join on word shingles, using parity sketches and the pigeonhole principle.

Each shingle flips the bit at its hash in the document's sketch. Shared shingles cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference, which is small for similar sets. Sketches are
split into more blocks than that distance allows to differ, so similar documents match on at least one block. The number
of blocks depends on set size, so the join runs in size bands, each twice as wide as the previous one.

The sketch has one bit per 64-bit hash so that unrelated blocks differ, but is never materialized: a block's join key is
the XOR of the indices of its set bits. `SimilarSets` folds the sketch for the Hamming filter, then verifies exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import (
    distinct_within,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    shingle_hashes,
    split_batches,
    tokenize_whitespace,
)
from sitecorpus.llm.inputs import deduplicate_by_key
from sitecorpus.llm.similar_sets import SimilarSets
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import broadcast_if_small, lookup_join
from sitecorpus.runtime.staging import scratch_scope, stage

register_module_by_value(__name__)

_SET_KEY = ["n_shingles", "digest", "checksum"]


@dataclass(frozen=True)
class _Sets:
    """Sorted, distinct shingle hashes for a batch of documents, and the size bands used to join them."""

    doc_ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    percent: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int, percent: int) -> "_Sets":
        words = tokenize_whitespace(batch["text"])
        lengths = np.diff(words.offsets)
        # Zero-pad between documents so that one shorter than the shingle width yields a single shingle.
        starts = lengths_to_offsets(lengths + width)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], lengths)] = words.hashes
        shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        hashes = shingle_hashes(padded_hashes, width)[
            concat_ranges(starts[:-1], shingle_counts)
        ]
        return cls(
            batch["doc_id"].to_numpy(),
            *distinct_within(hashes, shingle_counts),
            percent
        )

    def bands(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band, block count and maximum number of mismatched blocks for each set and band.

        A set's primary band is the smallest ``b`` with size at most ``2 ** b``. Each pair is joined in the primary
        band of its smaller set.
        """
        sizes = np.maximum(self.sizes, 1)
        percent = self.percent
        min_band, primary_band = (
            np.frexp(size - 1)[1].astype(np.int64)
            for size in (-(-sizes * percent // 100), sizes)
        )
        set_idx = parent_indices(primary_band - min_band + 1)
        band = concat_ranges(min_band, primary_band - min_band + 1)
        max_match_size = np.where(
            band == primary_band[set_idx], sizes[set_idx] * 100 // percent, 1 << band
        )
        max_mismatches = (
            (sizes[set_idx] + max_match_size) * (100 - percent) // (100 + percent)
        )
        # Use a third more blocks than the band requires, so each set can skip its most frequent blocks.
        return (
            set_idx,
            band,
            (4 << band) * (100 - percent) // (3 * percent) + 1,
            max_mismatches,
        )

    def profiles(self) -> pa.RecordBatch:
        """Return one row per set and band, with two checksums for detecting identical sets."""
        set_idx, band, _, max_mismatches = self.bands()
        columns = {"doc_id": self.doc_ids[set_idx], "n_shingles": self.sizes[set_idx]}
        for name, values in (("digest", self.hashes), ("checksum", mix64(self.hashes))):
            columns[name] = np.diff(
                lengths_to_offsets(values.view(np.int64))[
                    lengths_to_offsets(self.sizes)
                ]
            )[set_idx]
        return pa.record_batch(
            columns
            | {
                "band": band,
                "spoiled": max_mismatches,
                "first": run_start_mask(set_idx),
            }
        )

    def blocks(self) -> pa.RecordBatch:
        """Return one row per set, band and block. ``spare`` is the number of additional blocks the set can skip.

        Empty blocks are the most frequent, so they are skipped first.
        """
        set_idx, band, block_counts, max_mismatches = self.bands()
        sizes = self.sizes[set_idx]
        block_offsets = lengths_to_offsets(block_counts)
        hashes = self.hashes[
            concat_ranges(lengths_to_offsets(self.sizes)[set_idx], sizes)
        ]
        block_idx = (hashes >> 32).view(np.int64) * np.repeat(block_counts, sizes) >> 32
        parities = np.zeros(block_offsets[-1], np.uint64)
        np.bitwise_xor.at(
            parities, np.repeat(block_offsets[:-1], sizes) + block_idx, hashes
        )
        buckets = (
            parities + mix64(concat_ranges(band << 40, block_counts).view(np.uint64))
        ).view(np.int64)

        row_idx = parent_indices(block_counts)
        cumulative_empty = lengths_to_offsets(parities == 0)
        num_skippable = block_counts - max_mismatches - 1
        keep_mask = (parities != 0) | (
            cumulative_empty[:-1] - cumulative_empty[block_offsets[row_idx]]
            >= num_skippable[row_idx]
        )
        num_skippable = np.maximum(
            num_skippable - np.diff(cumulative_empty[block_offsets]), 0
        )
        per_set = pa.record_batch(
            {"doc_id": self.doc_ids[set_idx], "band": band, "spare": num_skippable}
        )
        return per_set.take(row_idx[keep_mask]).add_column(
            0, "bucket", pa.array(buckets[keep_mask])
        )

    def contents(self) -> pa.RecordBatch:
        """Return one row per set, with its shingle hashes."""
        hashes = to_list_array(
            self.hashes.view(np.int64), lengths_to_offsets(self.sizes)
        )
        return pa.record_batch({"node": self.doc_ids, "value": hashes})


_SCHEMAS = {
    "profiles": "doc_id long, n_shingles long, digest long, checksum long, band long, spoiled long, first boolean",
    "blocks": "bucket long, doc_id long, band long, spare long",
    "contents": "node long, value array<long>",
}


def cluster_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each document.

    Each document is represented as its set of ``width``-word shingles, compared by 64-bit hash. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Two documents are linked if their Jaccard similarity, as a
    percentage, is at least ``percent``. A text shorter than ``width`` words yields one shingle; a null or blank text
    yields none and has no links. Texts are never truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids
    keep the text that sorts first. Other columns are ignored. Empty input produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage between 1 and 100"
        )
    docs = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id", "text"
    )
    map_sets = partial(_map_shingle_sets, width=width, percent=percent)
    with scratch_scope(docs.sparkSession) as persist_result:
        profiles = stage(map_sets(docs, "profiles"))
        distinct_sets = stage(
            profiles.filter("n_shingles > 0")
            .groupBy(*_SET_KEY, "band", "spoiled", "first")
            .agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies"))
        )
        candidates = broadcast_if_small(
            stage(_filter_candidates(distinct_sets, map_sets(docs, "blocks")))
        )
        candidate_docs = stage(docs.join(candidates, "doc_id", "left_semi"))
        bucket_members = _select_rarest_blocks(
            map_sets(candidate_docs, "blocks"), candidates
        )
        nodes = stage(map_sets(candidate_docs, "contents"))
        components = SimilarSets(
            nodes, percent, lambda df: df.withColumnRenamed("value", "items")
        ).components(bucket_members)
        duplicate_groups = (
            distinct_sets.filter("first")
            .join(
                broadcast_if_small(components.toDF("doc_id", "component")),
                "doc_id",
                "left",
            )
            .filter("copies > 1 OR component != doc_id")
            .selectExpr(*_SET_KEY, "coalesce(component, doc_id) AS component")
        )
        clustered_docs = lookup_join(
            profiles.filter("first"),
            stage(duplicate_groups),
            _SET_KEY,
            "left",
            split_by="doc_id",
        )
        return persist_result(
            clustered_docs.selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
        )


def _map_shingle_sets(
    docs: DataFrame, name: str, width: int, percent: int
) -> DataFrame:
    """Shingle each batch of ``docs`` and return the rows produced by the `_Sets` method ``name``."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield getattr(_Sets.of(batch, width, percent), name)()

    return docs.mapInArrow(transform_batches, _SCHEMAS[name])


def _filter_candidates(distinct_sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the sets that may have a match, pruning those with more unique blocks than the allowed mismatches."""
    unique_block_counts = (
        blocks.groupBy("bucket")
        .agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("min(band) AS band"),
            F.expr("count(*) AS holders"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "band")
        .agg(F.expr("count(*) AS owned"))
    )
    candidates = distinct_sets.join(
        unique_block_counts, ["doc_id", "band"], "left"
    ).filter("coalesce(owned, 0) <= spoiled")
    return candidates.select("doc_id", "copies").distinct()


def _select_rarest_blocks(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``copies`` for shared blocks, skipping each set's ``spare`` most frequent ones.

    All sets rank blocks in the same order, so two similar sets both keep their rarest shared block.
    """
    with scratch_scope(blocks.sparkSession) as persist_result:
        blocks = stage(blocks)
        # Materialize both sides so adaptive query execution can split partitions skewed by a frequent block.
        shared_buckets = stage(
            blocks.groupBy("bucket")
            .agg(F.expr("count(*) AS holders"))
            .filter("holders > 1")
        )
        return persist_result(
            blocks.join(shared_buckets, "bucket")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY doc_id, band ORDER BY holders DESC, bucket) AS rank",
            )
            .filter("rank > spare")
            .join(candidates, "doc_id")
            .selectExpr("bucket", "doc_id AS node", "copies")
        )
