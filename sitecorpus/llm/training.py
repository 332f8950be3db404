"""Shared classifier training utilities: label cleaning, bounded sampling and a gradient optimiser."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitecorpus.llm.inputs import deduplicate_by_key
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.staging import scratch_scope, stage

register_module_by_value(__name__)

MAX_ROWS = 12_000
MAX_BYTES = 48 << 20

_ROWS_PER_BATCH = 100


def in_fold(folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``. Assignment depends only on ``doc_id``, so it is stable as data grows."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls and other values. Conflicts resolve to 1."""
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.expr("int(max(label)) AS label"))


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    encode: Callable[[pa.RecordBatch], Iterable],
    max_rows: int,
    max_bytes: int,
) -> tuple[list, np.ndarray]:
    """Collect encoded examples and their labels, limited to ``max_rows`` rows and ``max_bytes`` of untruncated text.

    Rows are sampled and ordered by a hash of ``doc_id``, so partitioning does not affect the trained model.
    """
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    with scratch_scope(docs.sparkSession):
        matched_labels = clean_labels(labels).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        labelled = stage(
            docs.join(
                F.broadcast(matched_labels.orderBy(*sort_keys).limit(max_rows)),
                "doc_id",
            )
        )
        labelled = deduplicate_by_key(labelled, "doc_id", "text")
        remaining_bytes, skipped_ids = max_bytes, []
        for doc_id, size in (
            labelled.orderBy(*sort_keys)
            .selectExpr("doc_id", "coalesce(octet_length(text), 0)")
            .collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                skipped_ids.append(doc_id)
        sample = (
            labelled.where(~F.col("doc_id").isin(skipped_ids))
            .orderBy(*sort_keys)
            .limit(max_rows)
            .toLocalIterator()
        )
        examples, targets, schema = [], [], to_arrow_schema(labelled.schema)
        while batch := [row.asDict() for row in islice(sample, _ROWS_PER_BATCH)]:
            examples += encode(pa.RecordBatch.from_pylist(batch, schema))
            targets += [row["label"] for row in batch]
    return examples, np.array(targets, np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


def minibatches(
    num_rows: int,
    batch_size: int,
    epochs: int,
    min_steps: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield batches of shuffled row indices for ``epochs`` epochs, or more if needed to reach ``min_steps``."""
    if steps_per_epoch := -(-num_rows // batch_size):
        for _ in range(max(epochs, -(-min_steps // steps_per_epoch))):
            yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


class Adagrad:
    """In-place Adagrad optimiser. Each weight's learning rate decays with its accumulated squared gradients."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float):
        self._weights, self._rate = weights, rate
        self._squares = np.full_like(weights, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])

    def step_rows(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update with one gradient per entry of ``rows``, summing the gradients of duplicate rows."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        sums = [
            np.bincount(inverse, column, len(unique_rows)) for column in gradients.T
        ]
        self.step(np.stack(sums, axis=1).astype(self._weights.dtype), unique_rows)
