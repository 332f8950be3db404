"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for text that fits in a single task."""

import numpy as np

from sitecorpus.llm.arrays import uint64_windows, keep_low_bytes, run_start_mask
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

GRAM_BYTES = 5

_WAVES = 8


class _SuffixBuckets:
    """Suffixes bucketed by common prefix, where each bucket is a contiguous range of ``order``.

    A suffix's pointer is the 1-based start index of its bucket, so pointer order matches prefix order. ``shared`` holds
    the known common prefix length of each suffix's bucket in bytes, or ``depth`` once the bucket is fully sorted.
    """

    def __init__(self, size: int, depth: int):
        self.depth, self.bits = depth, size.bit_length()
        self.order = np.arange(size)
        self.pointers = np.zeros(size + depth, np.int64)
        self.shared = np.full(size + depth, depth, np.int32)

    def sort(
        self, indices: np.ndarray, keys: np.ndarray, key_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``indices`` by key and return them with a mask of bucket starts."""
        if key_bits + self.bits < 64:
            packed = np.sort(keys << self.bits | self.order[indices])
            suffixes = packed & ((1 << self.bits) - 1)
            keys = packed >> self.bits
        else:
            key_order = np.argsort(keys)
            suffixes = self.order[indices][key_order]
            keys = keys[key_order]
        self.order[indices] = suffixes
        return suffixes, run_start_mask(keys)

    def update(
        self,
        indices: np.ndarray,
        suffixes: np.ndarray,
        is_start: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> np.ndarray:
        """Update the bucket pointers of sorted suffixes and return the indices that need further refinement."""
        self.pointers[suffixes] = np.maximum.accumulate(indices * is_start) + 1
        needs_refinement = ~(is_start & np.append(is_start[1:], True)) & (
            prefix_lengths < self.depth
        )
        self.shared[suffixes] = np.where(needs_refinement, prefix_lengths, self.depth)
        return indices[needs_refinement]

    def refine(self, indices: np.ndarray) -> None:
        """Fully sort complete buckets, keyed by the pointers of the suffixes that follow each common prefix."""
        while len(indices):
            suffixes = self.order[indices]
            keys = (
                self.pointers[suffixes] << self.bits
                | self.pointers[suffixes + self.shared[suffixes]]
            )
            suffixes, is_start = self.sort(indices, keys, 2 * self.bits)
            offsets = self.shared[suffixes]
            indices = self.update(
                indices, suffixes, is_start, offsets + self.shared[suffixes + offsets]
            )


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by q-gram, then the buckets are refined in batches. Each batch uses the pointers updated
    by earlier ones, so a bucket whose sort keys refer to fully sorted buckets needs only one pass.
    """
    buckets = _SuffixBuckets(len(data), depth)
    indices = np.arange(len(data))
    qgrams = (uint64_windows(data).copy().byteswap() >> 8 * (8 - GRAM_BYTES)).view(
        np.int64
    )
    indices = buckets.update(
        indices, *buckets.sort(indices, qgrams, 8 * GRAM_BYTES), np.int32(GRAM_BYTES)
    )
    split_points = np.searchsorted(
        buckets.pointers[buckets.order[indices]],
        np.arange(1, _WAVES) * len(data) // _WAVES,
    )
    for batch in np.split(indices, split_points):
        buckets.refine(batch)
    return buckets.order


def first_occurrences(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the first occurrence of each ``length``-byte substring among the ``is_start`` positions."""
    order = sort_suffixes(data, length)
    starts = order[is_start[order]]
    windows = uint64_windows(data)
    duplicate_indices = np.arange(1, len(starts))
    for offset in range(0, length, 8):
        difference = (
            windows[starts[duplicate_indices] + offset]
            ^ windows[starts[duplicate_indices - 1] + offset]
        )
        duplicate_indices = duplicate_indices[
            keep_low_bytes(difference, length - offset) == 0
        ]
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(
            starts, np.delete(np.arange(len(starts)), duplicate_indices)
        )
    ] = True
    return is_first
