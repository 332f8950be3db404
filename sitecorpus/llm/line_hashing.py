"""Character shingles and MinHash signatures for lines, with a native Spark implementation and a faster NumPy one.

Each signature slot takes the minimum over all shingles under its own ordering, so bands are not redundant even for
very short lines. Band ``b`` consists of every ``bands``-th slot, starting at ``b``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.arrays import (
    distinct_within,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    shingle_hashes,
    iter_text_slices,
)
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

_CHARACTER_BYTES = 4
"""Shingles are sliced from UTF-32, whose fixed width allows constant-time character indexing."""

_WRAPPING_ARITHMETIC = {"spark.sql.ansi.enabled": "false"}
"""Expressions capture this setting when they are built, and skip overflow checks."""

_CACHED_BYTES = 1 << 15
_SENTINEL_CHAR = "\ud800"

Reduction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps flattened shingle hashes and their per-line counts to reduced hashes and counts."""


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH over shingles of ``shingle`` characters, with a Jaccard similarity threshold of ``percent``.

    A line shorter than the shingle size is a single shingle. A pair with similarity ``s`` is compared with probability
    ``1 - (1 - s ** rows) ** bands``: by default 98.5% at 0.8 and 99.98% at 0.9. The product of ``bands`` and ``rows``
    must be a power of two, from 2 to 64. This class runs no Python on the executors.
    """

    shingle: int = 8
    percent: int = 80
    bands: int = 8
    rows: int = 4

    def __post_init__(self):
        if (
            self.slots not in (2, 4, 8, 16, 32, 64)
            or self.shingle < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Unusable settings: {self}")

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    @property
    def slot_shift(self) -> int:
        return 65 - self.slots.bit_length()

    def shuffled_form(self, line: Column) -> Column:
        """Return the representation of a line that is shuffled and passed to `with_buckets`."""
        return line

    def with_buckets(self, df: DataFrame) -> DataFrame:
        """Replace ``value``, the output of `shuffled_form`, with one LSH bucket column per band."""
        shingled, key_cols, hash_cols = self._hashed(df, per_row=32)

        def min_hash(slot: int) -> Column:
            # Multiplying by an odd number permutes the hashes and is much cheaper than rehashing.
            multiplier = Random(slot).getrandbits(63) | 1
            return F.expr(
                f"min(least({', '.join(f'{name} * {multiplier}L' for name in hash_cols)}))"
            )

        slot_cols = [f"minimum_{slot}" for slot in range(self.slots)]
        with session_settings(df.sparkSession, _WRAPPING_ARITHMETIC):
            signatures = shingled.groupBy(key_cols).agg(
                *(min_hash(i).alias(name) for i, name in enumerate(slot_cols))
            )
        bands = (", ".join(slot_cols[band :: self.bands]) for band in range(self.bands))
        return signatures.selectExpr(
            *key_cols,
            *(f"xxhash64({i}, {cols}) AS band_{i}" for i, cols in enumerate(bands)),
        )

    def with_shingle_sets(self, df: DataFrame) -> DataFrame:
        """Replace the line in ``value`` with ``items``, an array of its distinct shingle hashes."""
        shingled, key_cols, hash_cols = self._hashed(df, per_row=48)
        # Build the array in a projection, which uses codegen. The collect_list argument is interpreted and boxes each hash.
        packed = shingled.select(*key_cols, F.array(*hash_cols).alias("hashes"))
        return packed.groupBy(key_cols).agg(
            F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("items")
        )

    def _hashed(
        self, df: DataFrame, per_row: int
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Hash every shingle of ``value`` and return the DataFrame, its key column names and its hash column names.

        Each row packs ``per_row`` hashes because aggregation cost is per row; the last row is padded with the last
        hash. The keys are all columns other than ``value``. Rows stay co-located, so grouping by them needs no shuffle.
        """
        width = self.shingle * _CHARACTER_BYTES
        stride = per_row * _CHARACTER_BYTES
        key_cols = [column for column in df.columns if column != "value"]
        hash_exprs = {
            f"hash_{offset}": f"xxhash64(substring(characters, least(start + {offset}, last), {width}))"
            for offset in range(0, stride, _CHARACTER_BYTES)
        }
        chunks = (
            df.select(*key_cols, F.encode("value", "UTF-32").alias("characters"))
            .selectExpr("*", f"greatest(length(characters) - {width} + 1, 1) AS last")
            .selectExpr("*", f"explode(sequence(1, last, {stride})) AS start")
        )
        with session_settings(df.sparkSession, _WRAPPING_ARITHMETIC):
            shingled = chunks.selectExpr(
                *key_cols, *(f"{sql} AS {name}" for name, sql in hash_exprs.items())
            )
        return shingled, key_cols, list(hash_exprs)


class VectorisedLineSimilarity(LineSimilarity):
    """NumPy version of `LineSimilarity`. Signatures are cheap enough to compute first, so line text is not shuffled.

    Uses one permutation hashing (Shrivastava and Li, 2014): a hash's top bits select its slot, and each slot keeps its
    minimum. An empty slot is filled by rehashing all of the line's shingles with a per-slot salt and taking the minimum.
    The hashes differ from those of the base class, and so do the few false negatives near the threshold.
    """

    def shuffled_form(self, line: Column) -> Column:
        return self._applied(self._buckets, line)

    def with_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"band_{band}": F.col("value")[band] for band in range(self.bands)}
        ).drop("value")

    def with_shingle_sets(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "items", self._applied(distinct_within, F.col("value"))
        ).drop("value")

    def _applied(self, reduce_hashes: Reduction, line: Column) -> Column:
        @F.arrow_udf("array<long>")
        def hash_lines(lines: pa.Array) -> pa.Array:
            reduced = (
                reduce_hashes(*self._shingles(lines[chunk]))
                for chunk in iter_text_slices(lines, _CACHED_BYTES)
            )
            return pa.concat_arrays(
                [
                    to_list_array(hashes.view(np.int64), lengths_to_offsets(counts))
                    for hashes, counts in reduced
                ]
            )

        return hash_lines(line)

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padding = _SENTINEL_CHAR * self.shingle
        padded = [
            line.decode(errors="replace") + padding
            for line in lines.cast(pa.binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
        ).astype(np.uint64)
        lengths = np.fromiter(map(len, padded), np.int64)
        counts = np.maximum(lengths - 2 * self.shingle + 1, 1)
        return (
            shingle_hashes(code_points, self.shingle)[
                concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
            ],
            counts,
        )

    def _buckets(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        empty_sentinel = np.iinfo(np.uint64).max
        signatures = np.full((len(counts), self.slots), empty_sentinel, np.uint64)
        row_offsets = np.repeat(self.slots * np.arange(len(counts)), counts)
        np.minimum.at(
            signatures.ravel(),
            row_offsets + (hashes >> self.slot_shift).view(np.int64),
            hashes,
        )
        line_indices, empty_slots = np.nonzero(signatures == empty_sentinel)
        sizes = counts[line_indices]
        salts = mix64(empty_slots.astype(np.uint64))
        salted = mix64(
            hashes[concat_ranges(lengths_to_offsets(counts)[line_indices], sizes)]
            + np.repeat(salts, sizes)
        )
        signatures[line_indices, empty_slots] = np.minimum.reduceat(
            salted, lengths_to_offsets(sizes)[:-1]
        )
        signatures += np.arange(self.slots, dtype=np.uint64)
        return mix64(signatures).reshape(-1, self.rows, self.bands).sum(
            axis=1
        ).ravel(), np.full_like(counts, self.bands)
