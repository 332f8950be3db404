"""Toxicity classification using a CNN over hashed word embeddings (Kim, 2014), with per-language thresholds.

Max pooling lets a single toxic phrase determine the score, regardless of its position or the length of the text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import (
    keep_low_bytes,
    mix64,
    lengths_to_offsets,
    tokenize_alphanumeric,
    concat_ranges,
    iter_text_slices,
)
from sitecorpus.llm.training import (
    MAX_BYTES,
    MAX_ROWS,
    Adagrad,
    clean_labels,
    collect_labelled_sample,
    minibatches,
    sigmoid,
)
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage

register_module_by_value(__name__)

BUCKETS = 1 << 19
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 12

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PREFIX_BYTES = 4
_DROPOUT = 0.25
_WINDOWS_PER_BATCH = 1 << 12
_THRESHOLD_STEPS = 1000


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three embedding IDs per word and the offset of each text. ID 0 pads both ends of each text.

    Two hashes of the full word reduce false positives from collisions with toxic words. A third hash of the word's
    prefix generalises to unseen forms of known words.
    """
    words = tokenize_alphanumeric(texts)
    hashes = np.stack(
        [
            words.hashes,
            words.hashes >> 32,
            mix64(keep_low_bytes(words.heads, _PREFIX_BYTES)),
        ],
        axis=1,
    )
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(lengths + 2 * (_MAX_FILTER_WIDTH - 1))
    input_ids = np.zeros((offsets[-1], hashes.shape[1]), np.int32)
    input_ids[concat_ranges(offsets[:-1] + _MAX_FILTER_WIDTH - 1, lengths)] = (
        np.maximum(hashes & (BUCKETS - 1), 1)
    )
    return input_ids, offsets


@dataclass(frozen=True)
class ConvolutionalClassifier:
    """CNN text classifier. Narrower filters are right-padded with zeros to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def windows(self, input_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of the sliding window starting at each word."""
        vectors = np.zeros(
            (len(input_ids) + _MAX_FILTER_WIDTH - 1, DIMENSIONS), np.float32
        )
        for column in input_ids.T:
            vectors[: len(input_ids)] += self.embeddings.take(column, axis=0)
        return np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
        )[::DIMENSIONS].copy()

    def features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        for text_slice in iter_text_slices(texts):
            input_ids, offsets = _encode(texts[text_slice])
            for start in range(0, len(input_ids), _WINDOWS_PER_BATCH):
                windows = self.windows(
                    input_ids[start : start + _WINDOWS_PER_BATCH + _MAX_FILTER_WIDTH]
                )[:_WINDOWS_PER_BATCH]
                first, end = np.searchsorted(
                    offsets, [start + 1, start + len(windows)]
                ) - (1, 0)
                batch_max = np.maximum.reduceat(
                    self.filters @ windows.T,
                    np.maximum(offsets[first:end] - start, 0),
                    axis=1,
                )
                running_max = pooled[text_slice][first:end]
                np.maximum(running_max, batch_max.T, out=running_max)
        return sigmoid(
            (self.features(pooled) * self.output).sum(axis=1) + self.output_bias
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        broadcast_weights = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                ConvolutionalClassifier(**broadcast_weights.value).scores(texts)
            )

        return toxicity(text)


def encode_each(texts: pa.Array) -> list[np.ndarray]:
    input_ids, offsets = _encode(texts)
    return np.split(input_ids, offsets[1:-1])


def fit_network(
    documents: list[np.ndarray], labels: np.ndarray, epochs: int = 4, seed: int = 0
) -> ConvolutionalClassifier:
    """Train all layers by backpropagating the logistic loss, with dropout on the embedding lookups."""
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
        < DIMENSIONS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )
    model = _init_network(documents, labels, filter_mask, rng)
    embedding_opt = Adagrad(model.embeddings, rate=0.2, damping=1.0)
    filter_opt, filter_bias_opt, output_opt, output_bias_opt = (
        Adagrad(weights, rate=0.1, damping=1.0)
        for weights in (
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        )
    )
    for batch in minibatches(len(documents), 32, epochs, 300, rng):
        input_ids = np.concatenate([documents[i] for i in batch])
        input_ids *= rng.random(input_ids.shape) >= _DROPOUT
        windows = model.windows(input_ids)
        conv_output = model.filters @ windows.T
        bounds = pairwise(lengths_to_offsets([len(documents[i]) for i in batch]))
        argmax_indices = np.stack(
            [start + conv_output[:, start:end].argmax(axis=1) for start, end in bounds]
        )
        features = model.features(
            np.take_along_axis(conv_output.T, argmax_indices, axis=0)
        )

        errors = (
            sigmoid(features @ model.output + model.output_bias) - labels[batch]
        ).astype(np.float32)
        # Max pooling propagates gradients only through each filter's argmax window.
        pooled_grads = errors[:, None] * model.output * (features > 0)
        argmax_input_ids = input_ids.take(
            argmax_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
            axis=0,
            mode="clip",
        )
        word_grads = (pooled_grads[:, :, None] * model.filters).reshape(-1, DIMENSIONS)
        embedding_opt.step_rows(
            argmax_input_ids.ravel(), np.repeat(word_grads, input_ids.shape[1], axis=0)
        )
        model.embeddings[0] = 0
        filter_opt.step(
            (pooled_grads[:, :, None] * windows[argmax_indices]).sum(axis=0)
            * filter_mask
        )
        filter_bias_opt.step(pooled_grads.sum(axis=0))
        output_opt.step(errors @ features)
        output_bias_opt.step(errors.sum(keepdims=True))
    return model


def _init_network(
    documents: list[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> ConvolutionalClassifier:
    """Initialise random weights, with embedding dimension 0 based on each bucket's toxic-to-non-toxic log ratio.

    The ratio is discounted for uncertainty. Gradients only reach the windows selected by max pooling, so rare words
    would seldom be learned without this warm start. Half of the filters are initialised to detect toxic words; the
    others are free to learn phrases.
    """
    counts = np.zeros((2, BUCKETS))
    for input_ids, label in zip(documents, labels):
        counts[label, input_ids.ravel()] += 1
    class_sizes = np.bincount(labels, minlength=2) + 1
    counts += 4 * class_sizes[:, None] / class_sizes.sum()
    log_ratio = np.log(counts[1] / class_sizes[1]) - np.log(counts[0] / class_sizes[0])

    embeddings = 0.01 * rng.standard_normal((BUCKETS, DIMENSIONS), np.float32)
    embeddings[:, 0] = np.maximum(log_ratio - np.sqrt((1 / counts).sum(axis=0)), 0) / 3
    embeddings[0] = 0
    filters = 0.1 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask
    is_warm_started = np.arange(len(filter_mask)) % 2 == 0
    filters[is_warm_started, 0] += 1
    filter_bias = (
        -rng.uniform(0, 2, len(filter_mask)).astype(np.float32) * is_warm_started
    )
    prior = np.log(class_sizes[1:] / class_sizes[0]).astype(np.float32)
    return ConvolutionalClassifier(
        embeddings, filters, filter_bias, np.zeros_like(filter_bias), prior
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> ConvolutionalClassifier:
    """Train on ``labels`` (``doc_id``, ``label``), sampling at most ``max_rows`` texts and ``max_bytes`` in total."""
    texts = docs.select("doc_id", "text")
    return fit_network(
        *collect_labelled_sample(
            texts, labels, lambda batch: encode_each(batch["text"]), max_rows, max_bytes
        )
    )


def score_toxicity(
    docs: DataFrame,
    model: ConvolutionalClassifier,
    labels: DataFrame,
    threshold: float = 0.7,
    min_examples: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the per-language ``threshold`` and ``flagged`` (score >= threshold).

    The score depends only on the text, which is never truncated. Each language's threshold maximises F1 over all its
    documents in ``labels``. It is the midpoint between two adjacent scores, and ties go to the highest threshold. Null
    languages and those with fewer than ``min_examples`` of either label fall back to the ``threshold`` argument.

    Every row is scored, including duplicates and rows with a null ID, and empty input produces no rows. Null text is
    treated as empty, a model trained on no rows returns 0.5, and other columns are ignored.
    """
    scored = stage(
        docs.select(
            "doc_id", "lang", model.score(docs.sparkSession, "text").alias("score")
        )
    )
    thresholds = stage(
        _tune_thresholds(scored.join(clean_labels(labels), "doc_id"), min_examples)
    )
    return (
        lookup_join(scored, thresholds, ["lang"], "left", split_by="doc_id")
        .select(
            "doc_id",
            "lang",
            "score",
            F.coalesce("threshold", F.lit(float(threshold))).alias("threshold"),
        )
        .selectExpr("*", "score >= threshold AS flagged")
    )


def _tune_thresholds(labelled: DataFrame, min_examples: int) -> DataFrame:
    """Find the F1-optimal threshold per language. Scores are binned first to bound window partition size under skew."""
    histogram = labelled.groupBy(
        "lang", F.expr(f"floor(score * {_THRESHOLD_STEPS}) AS step")
    ).agg(F.expr("sum(label) AS toxic"), F.expr("count(*) AS total"))
    lang_window = "(PARTITION BY lang)"
    desc_window = "(PARTITION BY lang ORDER BY step DESC)"
    return (
        histogram.selectExpr(
            "lang",
            f"2 * sum(toxic) OVER {desc_window} / (sum(total) OVER {desc_window} + sum(toxic) OVER {lang_window}) AS f1",
            f"least(sum(toxic) OVER {lang_window}, sum(total - toxic) OVER {lang_window}) AS examples",
            f"(step + lead(step + 1, 1, 0) OVER {desc_window}) / {2 * _THRESHOLD_STEPS} AS threshold",
        )
        .filter(f"examples >= {min_examples}")
        .groupBy("lang")
        .agg(F.expr("max(struct(f1, threshold)).threshold AS threshold"))
    )
