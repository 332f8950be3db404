"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

Benchmark items are indexed in chunks, padded with margins to include every n-gram that overlaps a chunk's own words.
Documents are split into passages that overlap by one chunk length, so a copied chunk is fully contained in at least one
passage. Each passage is a query. A leak can consist of scattered n-grams, so a chunk's retrieval threshold is the score
of its lowest-weight n-gram. Candidates are then checked for matching n-grams to get the exact overlap with the item.

Index terms are word bigrams. Any long passage contains five of a chunk's more frequent words, but few contain four of
its bigrams, so the lossless threshold stays high enough for WAND to skip most of the index.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    tokenize_alphanumeric,
    concat_ranges,
    shingle_hashes,
    split_batches,
)
from sitecorpus.llm.inputs import deduplicate_by_key, exclude_documents
from sitecorpus.llm.wand import BlockMaxIndex
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

register_module_by_value(__name__)

logger = logging.getLogger(__name__)

CHUNK_WORDS = 32
PASSAGE_WORDS = 128
SHARD_WORDS = 1_000_000
"""Approximate maximum number of words per broadcast index shard. Larger benchmarks require multiple passes."""

K1, B = 1.2, 0.75

_SINGLE_NGRAM_THRESHOLD = 0.999
"""Retrieval threshold relative to a chunk's lowest-weight n-gram, with a tolerance for rounding error."""

_PAIRS_PER_BATCH = 1 << 17
_CHUNKS_SCHEMA = """item_id long, chunk long, words array<long>, terms array<long>, margin long, own_words long,
    question_mask long, question_words long, answer_words long"""
_HITS_SCHEMA = "doc_id long, item_id long, chunk long, score double, covered long"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item's word is covered if it is part of an ``ngram`` that appears anywhere in the document. A document leaks an
    item if it covers at least ``min_overlap`` of the question or answer, and at least ``min_words`` in total (or the
    whole item, if shorter). Covering at least ``sure_words`` is always a leak, regardless of item length.
    """

    ngram: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    sure_words: int = 40

    @property
    def term_words(self) -> int:
        return min(self.ngram, 2)


def split_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. If there are multiple sentences, the last is the answer."""
    question = F.regexp_extract("text", r"(?s)^(.*(?:[.?!]\s|\n)(?=\s*+\S)|.*)", 1)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr("text", F.length(question) + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, the best ``score``, ``question_overlap`` and ``answer_overlap`` for each leak.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Words are case-insensitive alphanumeric tokens, and
    texts are never truncated. A null text, question or answer is treated as empty, and items shorter than one n-gram
    never match. Rows with a null id are dropped. Documents with the same id have their matches combined; items are
    deduplicated by id, keeping the first in sort order. Identical items with different ids are all reported. Other
    columns are ignored. The result is empty if either input is empty. ``score`` is the fraction of a chunk's maximum
    BM25 score that a passage reaches.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    items = deduplicate_by_key(
        items.selectExpr("bigint(item_id) AS item_id", "question", "answer"),
        "item_id",
        "question",
    )
    with scratch_scope(spark) as persist_result:
        chunks = items.mapInArrow(
            partial(_chunk_items, rule=rule), _CHUNKS_SCHEMA
        ).filter(f"size(words) >= {rule.ngram}")
        chunks, totals = stage_with_totals(
            chunks, chunks="count(*)", terms="coalesce(sum(size(terms)), 0)"
        )
        num_shards = -(-totals["terms"] // SHARD_WORDS)
        hits = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
        postings = _build_postings(chunks, totals["chunks"], totals["terms"])
        postings = stage(
            _with_min_scores(postings, chunks, rule.ngram - rule.term_words + 1)
        )
        for shard in range(num_shards):
            shard_filter, query_count = (
                f"pmod(xxhash64(item_id, chunk), {num_shards}) = {shard}",
                spark.sparkContext.accumulator(0),
            )
            if len(shard_chunks := chunks.filter(shard_filter).toArrow()):
                index = spark.sparkContext.broadcast(
                    (shard_chunks, postings.filter(shard_filter).toArrow())
                )
                hits.append(
                    stage(
                        docs.mapInArrow(
                            partial(
                                _search_passages,
                                index=index,
                                rule=rule,
                                asked=query_count,
                            ),
                            _HITS_SCHEMA,
                        )
                    )
                )
                index.destroy()
                logger.info(
                    "Searched %d chunks with %d passages",
                    len(shard_chunks),
                    query_count.value,
                )
        return persist_result(
            _aggregate_leaks(
                reduce(DataFrame.unionByName, hits), chunks.drop("words", "terms"), rule
            )
        )


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Remove the documents flagged by `find_leaks` from ``docs``, leaving all other rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, items, rule))


def _chunk_items(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    """Split each item's concatenated question and answer into evenly sized chunks.

    A chunk's ``own_words`` start at offset ``margin`` in ``terms``. ``question_mask`` has a bit set for each of those
    words that belongs to the question.
    """
    for batch in batches:
        interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
        words = tokenize_alphanumeric(
            pa.concat_arrays([batch["question"], batch["answer"]]).take(
                interleaved_indices
            )
        )
        question_lengths, answer_lengths = np.diff(words.offsets).reshape(-1, 2).T
        chunk_counts = -(-(question_lengths + answer_lengths) // CHUNK_WORDS)
        item_idx, chunk_idx = parent_indices(chunk_counts), concat_ranges(
            0, chunk_counts
        )
        start, end = (
            (chunk_idx + step)
            * (question_lengths + answer_lengths)[item_idx]
            // chunk_counts[item_idx]
            for step in (0, 1)
        )
        padded_start = np.maximum(start - rule.ngram + 1, 0)
        padded_end = np.minimum(
            end + rule.ngram - 1, (question_lengths + answer_lengths)[item_idx]
        )
        word_offsets = words.offsets[2 * item_idx] + padded_start
        term_counts = np.maximum(padded_end - padded_start - rule.term_words + 1, 0)
        terms = shingle_hashes(words.hashes, rule.term_words)[
            concat_ranges(word_offsets, term_counts)
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx),
                "chunk": chunk_idx,
                "words": to_list_array(
                    words.hashes[
                        concat_ranges(word_offsets, padded_end - padded_start)
                    ].view(np.int64),
                    lengths_to_offsets(padded_end - padded_start),
                ),
                "terms": to_list_array(
                    terms.view(np.int64), lengths_to_offsets(term_counts)
                ),
                "margin": start - padded_start,
                "own_words": end - start,
                "question_mask": (
                    1 << np.clip(question_lengths[item_idx] - start, 0, CHUNK_WORDS)
                )
                - 1,
                "question_words": question_lengths[item_idx],
                "answer_words": answer_lengths[item_idx],
            }
        )


def _build_postings(chunks: DataFrame, count: int, words: int) -> DataFrame:
    """Return ``item_id``, ``chunk``, ``term`` and its BM25 ``weight``, normalized to sum to 1 per chunk."""
    term_freqs = (
        chunks.selectExpr(
            "item_id", "chunk", "size(terms) AS length", "explode(terms) AS term"
        )
        .groupBy("item_id", "chunk", "length", "term")
        .agg(F.expr("count(*) AS tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.expr("count(*) AS df"))
    mean_length = max(words, 1) / max(count, 1)
    idf = f"ln(1 + ({count} - df + 0.5D) / (df + 0.5D))"
    saturation = (
        f"tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * length / {mean_length}D))"
    )
    return (
        lookup_join(term_freqs, doc_freqs, ["term"], "inner", split_by="item_id, chunk")
        .selectExpr("item_id", "chunk", "term", f"{idf} * {saturation} AS weight")
        .withColumn(
            "weight", F.expr("weight / sum(weight) OVER (PARTITION BY item_id, chunk)")
        )
    )


def _with_min_scores(postings: DataFrame, chunks: DataFrame, run: int) -> DataFrame:
    """Add ``floor``, the minimum score of a passage that shares ``run`` consecutive terms with the chunk."""
    score_expr = f"aggregate(array_distinct(slice(terms, start, {run})), 0D, (total, term) -> total + weights[term])"
    min_score_expr = f"array_min(transform(sequence(1, size(terms) - {run - 1}), start -> {score_expr}))"
    return (
        postings.groupBy("item_id", "chunk")
        .agg(F.expr("map_from_entries(collect_list(struct(term, weight))) AS weights"))
        .join(chunks, ["item_id", "chunk"])
        .withColumn("floor", F.expr(min_score_expr))
        .selectExpr("item_id", "chunk", "floor", "explode(weights) AS (term, weight)")
    )


@dataclass(frozen=True)
class _BenchmarkShard:
    """A task-local view of one benchmark shard."""

    chunks: pa.Table
    postings: pa.Table
    rule: LeakRule

    @cached_property
    def index(self) -> tuple[BlockMaxIndex, np.ndarray]:
        """The index and each chunk's minimum score. Weights are divided by it so all chunks share one threshold."""
        join_keys = ["item_id", "chunk"]
        chunk_lookup = self.chunks.select(join_keys).append_column(
            "number", pa.array(np.arange(len(self.chunks)))
        )
        postings = self.postings.join(chunk_lookup, join_keys, use_threads=False)
        term, chunk_idx, weight, min_score = (
            postings[name].to_numpy() for name in ("term", "number", "weight", "floor")
        )
        chunk_min_scores = np.empty(len(self.chunks))
        chunk_min_scores[chunk_idx] = min_score
        return BlockMaxIndex(term, chunk_idx, weight / min_score), chunk_min_scores

    @cached_property
    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The n-gram hash at each word position in the chunks, and each chunk's offset."""
        words = self.chunks["words"].combine_chunks()
        hashes = shingle_hashes(
            words.flatten().to_numpy().view(np.uint64), self.rule.ngram
        )
        return hashes, lengths_to_offsets(words.value_lengths().to_numpy())

    def retrieve(
        self, terms: np.ndarray, term_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage, chunk and score of each pair that reaches the chunk's minimum score.

        ``terms`` holds the concatenated terms of all passages, and ``term_counts`` the number per passage.
        """
        index, chunk_min_scores = self.index
        term_ids = index.vocabulary.get_indexer(terms.view(np.int64))
        passages, chunks, scores = index.search(
            parent_indices(term_counts), term_ids, _SINGLE_NGRAM_THRESHOLD
        )
        return passages, chunks, scores * chunk_min_scores[chunks]

    def covered(
        self,
        passages: np.ndarray,
        chunks: np.ndarray,
        passage_ngrams: np.ndarray,
        ngram_counts: np.ndarray,
    ) -> np.ndarray:
        """Return a bitmask per (passage, chunk) pair marking the chunk's own words that are in a shared n-gram.

        ``passage_ngrams`` holds the concatenated n-grams of all passages, and ``ngram_counts`` the number per passage.
        """
        (ngrams, offsets), ngram_size = self.ngrams, self.rule.ngram
        salts = mix64(np.arange(len(ngram_counts), dtype=np.uint64))
        passage_ngrams = np.sort(passage_ngrams + np.repeat(salts, ngram_counts))
        ngram_counts = np.maximum(np.diff(offsets)[chunks] - ngram_size + 1, 0)
        chunk_ngrams = ngrams[concat_ranges(offsets[chunks], ngram_counts)] + np.repeat(
            salts[passages], ngram_counts
        )
        is_shared = np.searchsorted(
            passage_ngrams, chunk_ngrams, "right"
        ) > np.searchsorted(passage_ngrams, chunk_ngrams)
        pair_idx = parent_indices(ngram_counts)[is_shared]
        margin, own_words = (
            self.chunks[name].take(chunks[pair_idx]).to_numpy()
            for name in ("margin", "own_words")
        )
        match_starts = concat_ranges(0, ngram_counts)[is_shared] - margin
        masks = np.zeros(len(chunks), np.int64)
        np.bitwise_or.at(
            masks,
            pair_idx,
            (1 << np.minimum(match_starts + ngram_size, own_words))
            - (1 << np.maximum(match_starts, 0)),
        )
        return masks


def _search_passages(
    batches: Iterator[pa.RecordBatch],
    index: Broadcast,
    rule: LeakRule,
    asked: Accumulator,
) -> Iterator[pa.RecordBatch]:
    shard = _BenchmarkShard(*index.value, rule)
    stride = PASSAGE_WORDS - CHUNK_WORDS
    margins = 2 * (rule.ngram - 1)
    passages_per_batch = max(_PAIRS_PER_BATCH // max(len(shard.chunks), 1), 1)
    for batch in split_batches(batches, "text"):
        words = tokenize_alphanumeric(batch["text"])
        passage_counts = np.maximum(
            -(-(np.diff(words.offsets) - CHUNK_WORDS - margins) // stride), 1
        )
        doc_idx = parent_indices(passage_counts)
        starts = words.offsets[doc_idx] + stride * concat_ranges(0, passage_counts)
        sizes = np.minimum(words.offsets[doc_idx + 1] - starts, PASSAGE_WORDS + margins)
        terms, ngrams = (
            shingle_hashes(words.hashes, width)
            for width in (rule.term_words, rule.ngram)
        )
        term_counts, ngram_counts = (
            np.maximum(sizes - width + 1, 0) for width in (rule.term_words, rule.ngram)
        )
        for query_idx in np.array_split(
            np.arange(len(doc_idx)), -(-len(doc_idx) // passages_per_batch)
        ):
            passages, chunks, scores = shard.retrieve(
                terms[concat_ranges(starts[query_idx], term_counts[query_idx])],
                term_counts[query_idx],
            )
            asked.add(len(query_idx))
            candidate_ngram_counts = ngram_counts[query_idx] * np.isin(
                query_idx, query_idx[passages]
            )
            coverage_masks = shard.covered(
                passages,
                chunks,
                ngrams[concat_ranges(starts[query_idx], candidate_ngram_counts)],
                candidate_ngram_counts,
            )
            chunk_keys = {
                name: shard.chunks[name].take(chunks).combine_chunks()
                for name in ("item_id", "chunk")
            }
            hits = (
                {"doc_id": batch["doc_id"].take(doc_idx[query_idx][passages])}
                | chunk_keys
                | {"score": scores, "covered": coverage_masks}
            )
            yield pa.record_batch(hits).filter(coverage_masks != 0)


def _aggregate_leaks(hits: DataFrame, chunks: DataFrame, rule: LeakRule) -> DataFrame:
    chunk_hits = hits.groupBy("doc_id", "item_id", "chunk").agg(
        F.expr("max(score) AS score"), F.expr("bit_or(covered) AS bits")
    )
    return (
        lookup_join(
            chunk_hits, chunks, ["item_id", "chunk"], "inner", split_by="doc_id"
        )
        .groupBy("doc_id", "item_id", "question_words", "answer_words")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("sum(bit_count(bits)) AS words"),
            F.expr(
                "sum(bit_count(bits & question_mask)) / greatest(question_words, 1) AS question_overlap"
            ),
            F.expr(
                "sum(bit_count(bits & ~question_mask)) / greatest(answer_words, 1) AS answer_overlap"
            ),
        )
        .filter(
            f"""words >= {rule.sure_words} OR greatest(question_overlap, answer_overlap) >= {rule.min_overlap}
                AND words >= least({rule.min_words}, question_words + answer_words)"""
        )
        .select("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
    )
