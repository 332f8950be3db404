"""Apply row-wise Python functions to Arrow batches, with memory overhead independent of batch size."""

from collections.abc import Callable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 128 << 10
"""Approximate bytes of text held in Python objects at once. Parsed text takes dozens of times its raw size."""

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
"""Spark config for jobs that send full response bodies to Python workers."""


def map_texts(
    func: Callable[..., Any],
    kind: pa.DataType,
    texts: pa.Array,
    *extra_columns: pa.Array
) -> pa.Array:
    """Apply ``func(text, *extra_columns)`` per row, converting to Arrow in slices. Long texts are still read whole."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths) // SLICE_BYTES
    results = []
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        columns = (column[start:stop].to_pylist() for column in (texts, *extra_columns))
        results.append(pa.array(list(map(func, *columns)), kind))
    return pa.concat_arrays(results)
