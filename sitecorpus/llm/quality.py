"""Document quality scoring with a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and each feature pair contributes the dot product of its vectors.
The pairwise term equals half the difference between the squared sum and the sum of squares, so scoring time is linear
in the text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    tokenize_whitespace,
    iter_text_slices,
)
from sitecorpus.llm.inputs import unique_column_name
from sitecorpus.llm.training import (
    MAX_BYTES,
    MAX_ROWS,
    Adagrad,
    collect_labelled_sample,
    minibatches,
    sigmoid,
)
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

BUCKET_BITS = 18
RANK = 8

_BUCKETS = 1 << BUCKET_BITS
_LEVELS = 16
_NUM_STATISTICS = 12
_LOWER, _UPPER, _DIGIT, _BLANK, _LINE_FEED, _PUNCTUATION, _SYMBOL = _KINDS = range(7)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    class_matches = {
        _LOWER: character.islower() or byte > 0x7F,
        _UPPER: character.isupper(),
        _DIGIT: character.isdigit(),
        _LINE_FEED: character == b"\n",
        _BLANK: character.isspace(),
        _PUNCTUATION: character in b".,;:?'\"()-",
    }
    return next(
        (byte_class for byte_class, is_match in class_matches.items() if is_match),
        _SYMBOL,
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class SparseFeatures(NamedTuple):
    """Concatenated sparse rows: document ``i`` has ``lengths[i] >= 1`` feature indices (``numbers``) and ``values``."""

    numbers: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def _compute_text_statistics(
    texts: pa.Array,
    words: TokenizedTexts,
    num_distinct: np.ndarray,
    max_freq: np.ndarray,
) -> np.ndarray:
    """Compute per-text statistics in [0, 1]. Square-root and log scaling spread out the informative small values."""
    data, offsets = flatten_bytes(texts)
    bin_indices = np.repeat(len(_KINDS) * np.arange(len(texts)), np.diff(offsets))
    bin_indices += _BYTE_CLASSES[data]
    class_counts = (
        np.bincount(bin_indices, minlength=len(_KINDS) * len(texts))
        .reshape(len(texts), -1)
        .T
    )
    doc_indices = parent_indices(np.diff(words.offsets))
    adjacent_repeats = np.bincount(
        doc_indices[~run_start_mask(doc_indices, words.hashes)], minlength=len(texts)
    )
    num_bytes = np.maximum(np.diff(offsets), 1)
    num_words = np.maximum(np.diff(words.offsets), 1)
    ratios = [
        *(class_counts[_UPPER:] / num_bytes),
        adjacent_repeats / num_words,
        np.maximum(max_freq - 1, 0) / num_words,
    ]
    log_lengths = [
        np.log2(num_words) / 16,
        np.log2(num_bytes / num_words + 1) / 6,
        np.log2(num_bytes / (class_counts[_LINE_FEED] + 1) + 1) / 16,
    ]
    return np.clip(
        np.stack([*np.sqrt(ratios), num_distinct / num_words, *log_lengths], axis=1),
        0,
        1,
    )


def featurize(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Build sparse features: an L2-normalised bag of words, continuous and binned statistics, and hashed metadata."""
    words = tokenize_whitespace(texts)
    rows = np.arange(len(texts))
    lengths = np.diff(words.offsets)
    keys = np.sort(
        parent_indices(lengths) << BUCKET_BITS
        | (words.hashes & (_BUCKETS - 1)).view(np.int64)
    )
    starts = np.flatnonzero(run_start_mask(keys))
    doc_indices = keys[starts] >> BUCKET_BITS
    buckets = keys[starts] & (_BUCKETS - 1)
    counts = np.diff(starts, append=len(keys))
    num_distinct = np.bincount(doc_indices, minlength=len(rows))
    max_freq = np.zeros(len(rows), np.int64)
    np.maximum.at(max_freq, doc_indices, counts)

    statistics = _compute_text_statistics(texts, words, num_distinct, max_freq)
    stat_indices = (
        _BUCKETS
        + (_LEVELS + 2) * np.arange(_NUM_STATISTICS)
        + np.zeros((len(rows), 1), np.int64)
    )
    metadata_buckets = metadata.flatten().to_numpy().reshape(len(rows), -1) & (
        _BUCKETS - 1
    )
    fixed_indices = np.hstack(
        [
            stat_indices,
            stat_indices + 1 + (statistics * _LEVELS).astype(np.int64),
            metadata_buckets,
        ]
    )
    fixed_values = np.hstack(
        [
            statistics,
            np.full((len(rows), _NUM_STATISTICS + metadata_buckets.shape[1]), 0.3),
        ]
    )
    insert_positions = np.repeat(
        lengths_to_offsets(num_distinct)[:-1], fixed_indices.shape[1]
    )
    return SparseFeatures(
        np.insert(buckets, insert_positions, fixed_indices.ravel()).astype(np.int32),
        np.insert(
            np.sqrt(counts / lengths[doc_indices]),
            insert_positions,
            fixed_values.ravel(),
        ).astype(np.float32),
        num_distinct + fixed_indices.shape[1],
    )


def forward(
    weights: np.ndarray, bias: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predicted probabilities, each feature's weights scaled by its value, and their per-document sums.

    Each row of ``weights`` is a feature's linear weight followed by its latent vector.
    """
    starts = lengths_to_offsets(features.lengths)[:-1]
    terms = weights.take(features.numbers, axis=0) * features.values[:, None]
    sums = np.add.reduceat(terms, starts)
    sum_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
    )
    return (
        sigmoid(
            bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares)
        ),
        terms,
        sums,
    )


def fit_weights(
    examples: list[SparseFeatures], labels: np.ndarray, epochs: int = 3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and bias by minimising logistic loss. Features unseen in training keep zero weights."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        (_BUCKETS + (_LEVELS + 2) * _NUM_STATISTICS, 1 + RANK), np.float32
    )
    seen = np.zeros(len(weights), bool)
    for example in examples:
        seen[example.numbers] = True
    weights[seen, 1:] = 0.02 * rng.standard_normal((seen.sum(), RANK), np.float32)
    bias = np.zeros(1, np.float32)
    weight_optimiser = Adagrad(weights, rate=0.2, damping=1.0)
    bias_optimiser = Adagrad(bias, rate=0.2, damping=1.0)
    for batch in minibatches(len(labels), 32, epochs, 300, rng):
        features = SparseFeatures(
            *map(np.concatenate, zip(*(examples[i] for i in batch)))
        )
        doc_indices = parent_indices(features.lengths)
        probabilities, terms, sums = forward(weights, bias, features)
        errors = probabilities - labels[batch]
        term_grads = sums[doc_indices] - terms
        term_grads[:, 0] = 1
        weight_optimiser.step_rows(
            features.numbers,
            term_grads * (errors[doc_indices] * features.values)[:, None],
        )
        bias_optimiser.step(errors.sum(keepdims=True))
    return weights, bias


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray
    bias: np.ndarray
    metadata: Sequence[str]
    """SQL expressions over a document's columns, used as categorical features."""

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that a row is high quality, given its ``text`` and metadata."""
        broadcast_params = spark.sparkContext.broadcast((self.weights, self.bias))

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_text_slices(texts):
                scores[chunk] = forward(
                    *broadcast_params.value, featurize(texts[chunk], metadata[chunk])
                )[0]
            return pa.array(scores)

        return quality("text", _hashed(self.metadata))


def _hashed(metadata: Sequence[str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in metadata)
    ).cast("array<bigint>")


def _featurize_each(batch: pa.RecordBatch) -> Iterator[SparseFeatures]:
    indices, values, lengths = featurize(batch["text"], batch["metadata"])
    split_points = np.cumsum(lengths[:-1])
    return map(
        SparseFeatures,
        np.split(indices, split_points),
        np.split(values, split_points),
        lengths[:, None],
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> FactorisationMachine:
    """Train on ``labels`` (``doc_id``, ``label``), sampling at most ``max_rows`` texts and ``max_bytes`` in total."""
    inputs = docs.select("doc_id", "text", _hashed(metadata).alias("metadata"))
    sample = collect_labelled_sample(
        inputs, labels, _featurize_each, max_rows, max_bytes
    )
    return FactorisationMachine(*fit_weights(*sample), tuple(metadata))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability of high quality, based on the full text and metadata.

    Every row is scored, including duplicates and rows with a null id, and all other columns pass through. A null text
    is scored as an empty string, null metadata is its own category, and a model trained on no rows predicts 0.5. Empty
    input gives empty output.
    """
    return docs.withColumn(output_col, model.score(docs.sparkSession))


def filter_by_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
