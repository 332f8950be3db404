"""Semi-joins that drop unwanted rows where they are read, also when the wanted keys are too many to broadcast.

Such keys travel as a split-block Bloom filter (Putze et al., 2007), which takes two bytes for a key of any length. A
key sets one bit in each word of one block. The filter is a table with a row per block, so one aggregation builds it and
one broadcast join applies it, in generated code.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecorpus.runtime.skew import is_broadcastable, prefilter
from sitecorpus.runtime.staging import stage

logger = logging.getLogger(__name__)

BITS_PER_KEY = 16
"""This lets about one unwanted key in 1,000 pass."""

FILTER_BYTES = 64 << 20
"""The largest filter. More keys than it has `BITS_PER_KEY` for share it, and more unwanted ones then pass."""

_MIN_BITS_PER_KEY = 4
"""Here a third of the unwanted keys pass. A fuller filter is not worth sending."""

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """The ``blocks``, out of ``size``, in which some keys of the columns ``key`` have set bits."""

    blocks: DataFrame
    size: int
    key: StructType

    @classmethod
    def of(cls, keys: DataFrame, size: int) -> "BloomFilter":
        block, bits = _hash_key(keys, keys.schema, size)
        words = (
            F.expr(
                f"bit_or(shiftleft(1L, {_bit_position_sql('bits', word)})) AS _word_{word}"
            )
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks = (
            keys.select(block.alias("_block"), bits.alias("bits"))
            .groupBy("_block")
            .agg(*words)
        )
        return cls(stage(blocks), size, keys.schema)

    def passing(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is in the filter, or seems to be."""
        block, bits = _hash_key(rows, self.key, self.size)
        all_set = F.expr(
            " AND ".join(
                f"bit_get(_word_{word}, {_bit_position_sql('_bits', word)}) = 1"
                for word in range(_WORDS_PER_BLOCK)
            )
        )
        passes = (block == F.col("_block")) & all_set
        return (
            rows.withColumn("_bits", bits)
            .join(F.broadcast(self.blocks), passes, "left_semi")
            .drop("_bits")
        )


def _hash_key(rows: DataFrame, key: StructType, size: int) -> tuple[Column, Column]:
    """A row's block and the choice of its bits. Equal numbers of different types hash differently, hence the cast."""
    values = [rows[field.name].try_cast(field.dataType) for field in key]
    return F.pmod(F.xxhash64(*values), F.lit(size)), F.xxhash64(F.lit(1), *values)


def _bit_position_sql(bits: str, word: int) -> str:
    return f"int(({bits} >> {6 * word}) & 63)"


def build_bloom_filter(wanted: DataFrame, *on: str) -> Callable[[DataFrame], DataFrame]:
    """A function that does `sift` to any number of tables. A key that passes for one passes for all."""
    if is_broadcastable(wanted):
        return lambda rows: prefilter(rows, wanted, *on).select(rows.columns)
    keys = wanted.select(*on)
    count = keys.select(F.approx_count_distinct(F.xxhash64(*on))).first()[0]
    if count * _MIN_BITS_PER_KEY > 8 * FILTER_BYTES:
        logger.info("About %d keys are too many for a Bloom filter", count)
        return lambda rows: rows
    return BloomFilter.of(
        keys, max(min(count * BITS_PER_KEY, 8 * FILTER_BYTES) // _BLOCK_BITS, 1)
    ).passing


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """The rows with a match in the stored table ``wanted``, and perhaps some others. None of them is shuffled."""
    return build_bloom_filter(wanted, *on)(rows)


def semi_join(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """Exactly the rows with a match in the stored table ``wanted``. At most those that `sift` keeps are shuffled."""
    sifted = apply_bloom_filter(rows, wanted, *on)
    return (
        sifted
        if is_broadcastable(wanted)
        else sifted.join(wanted.select(*on).distinct(), list(on), "left_semi")
    )
