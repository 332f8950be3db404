"""NumPy views of Arrow string arrays, used to hash tokens and shingles without looping over them in Python."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 19
"""Approximate number of text bytes processed at a time. A longer text gets its own slice."""

# Odd multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    """The first eight bytes of each token, as a little-endian uint64."""
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``limit`` bytes."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    starts = np.flatnonzero(run_start_mask(ends // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column], limit)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Mask values from `uint64_windows` to their lowest ``byte_counts`` bytes, capped at eight."""
    return values & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return _tokenize(texts, _WHITESPACE_TO_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "),
        _NON_ALNUM_TO_SPACE,
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = uint64_windows(data)
    prefixes = keep_low_bytes(windows[starts], lengths)
    hashes = mix64(prefixes) + lengths.astype(np.uint64)

    long_tokens = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, extra_chunk_counts)
    pos = 8 * concat_ranges(1, extra_chunk_counts)
    chunk_hashes = mix64(
        mix64(
            keep_low_bytes(windows[starts[token_idx] + pos], lengths[token_idx] - pos)
        )
        + pos.astype(np.uint64)
    )
    hashes[long_tokens] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return TokenizedTexts(mix64(hashes), prefixes, np.searchsorted(starts, offsets))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of ``width`` tokens starting at each position, zero-padded at the end."""
    combined, current_width = hashes, 1
    while current_width < width:
        step, suffix_hashes = (
            (current_width, combined) if 2 * current_width <= width else (1, hashes)
        )
        combined = combined * np.uint64(pow(int(GOLDEN_RATIO_64), step, 1 << 64))
        combined[:-current_width] += suffix_hashes[current_width:]
        current_width += step
    return mix64(combined)


def distinct_within(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each flattened list, returning the distinct values and per-list counts. Sorts each list in place."""
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    list_indices = parent_indices(lengths)
    distinct_mask = run_start_mask(list_indices, values)
    return values[distinct_mask], np.bincount(
        list_indices[distinct_mask], minlength=len(lengths)
    )
