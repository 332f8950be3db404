"""A task-local bidirectional FM-index (Lam et al., 2009) with vectorized search over batches of words.

Words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented by two equally sized
suffix array intervals: one for the pattern in the text, and one for the reversed pattern in the reversed text.
Extending the pattern by a symbol at either end narrows both intervals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sitecorpus.llm.arrays import lengths_to_offsets, run_start_mask
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

DELIMITER = 0
LEFTWARDS, RIGHTWARDS = -1, 1


def encode_delimited(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the delimited words encoded as dense integers in code point order, and the delimiter positions."""
    texts = words.to_pylist()
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
    return np.insert(symbols, offsets, DELIMITER), offsets + np.arange(len(offsets))


def _sort_rotations(text: np.ndarray) -> np.ndarray:
    """Sort the rotations of a cyclic text of distinct words by prefix doubling, and return their start positions."""
    keys, prefix_length = text.astype(np.int64), 1
    while True:
        while (radix := int(keys.max()) + 1) < 1 << 31 and prefix_length < len(text):
            keys = keys * radix + np.roll(keys, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all() or prefix_length >= len(text):
            return order
        keys[order] = np.cumsum(is_run_start)


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, so alphabet size has little effect on memory use."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        symbols = text[_sort_rotations(text) - 1]
        self._levels = []
        for bit in (
            1 << shift for shift in reversed(range((alphabet_size - 1).bit_length()))
        ):
            is_clear = symbols & bit == 0
            self._levels.append((bit, lengths_to_offsets(is_clear).astype(np.int32)))
            symbols = np.concatenate([symbols[is_clear], symbols[~is_clear]])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._to_rank = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._to_rank[symbols[run_starts]] -= run_starts

    def prepend(
        self, symbols: np.ndarray, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending a symbol to each pattern.

        Return each new interval's start and size, and the number of smaller BWT symbols in the original interval.
        """
        high, num_smaller = low + size, np.zeros_like(low)
        for bit, rank0 in self._levels:
            is_set = symbols & bit != 0
            low_rank = rank0[low]
            high_rank = rank0[high]
            num_smaller += is_set * (high_rank - low_rank)
            low = np.where(is_set, low - low_rank + rank0[-1], low_rank)
            high = np.where(is_set, high - high_rank + rank0[-1], high_rank)
        return low + self._to_rank[symbols], high - low, num_smaller

    def preceding(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval index and symbol for each distinct symbol that precedes a suffix in an interval."""
        nodes = np.stack([np.arange(len(low)), np.zeros_like(low), low, low + size])
        for bit, rank0 in self._levels:
            interval_idx, symbol, low, high = nodes
            right_children = [
                interval_idx,
                symbol | bit,
                low - rank0[low] + rank0[-1],
                high - rank0[high] + rank0[-1],
            ]
            nodes = np.hstack(
                [
                    np.stack([interval_idx, symbol, rank0[low], rank0[high]]),
                    np.stack(right_children),
                ]
            )
            nodes = nodes.compress(nodes[2] < nodes[3], axis=1)
        return nodes[0], nodes[1]


class BidirectionalIndex:
    """An FM-index over a cyclic text of distinct words, each identified by its rank in sort order.

    All symbols must be less than ``alphabet_size``.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int):
        self._length = len(text)
        self._transforms = {
            LEFTWARDS: _BurrowsWheelerTransform(text, alphabet_size),
            RIGHTWARDS: _BurrowsWheelerTransform(text[::-1], alphabet_size),
        }

    def everything(self, count: int) -> np.ndarray:
        """Return intervals for ``count`` empty patterns, as rows of forward starts, reverse starts and sizes."""
        return np.repeat([[0], [0], [self._length]], count, axis=1)

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the intervals after extending each pattern by one symbol to the left or right."""
        start_row = int(direction == RIGHTWARDS)
        extended = np.empty_like(intervals)
        extended[start_row], extended[2], num_smaller = self._transforms[
            direction
        ].prepend(symbols, intervals[start_row], intervals[2])
        extended[1 - start_row] = intervals[1 - start_row] + num_smaller
        return extended

    def one_error_matches(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        edit_windows: np.ndarray,
        is_deletion: np.ndarray,
        direction: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, indexed word) pairs that differ by exactly one edit, without duplicates.

        Each query scans a word of the delimited ``text`` in ``direction``, from its start delimiter to the next one.
        The edit must fall within the query's inclusive bounds in ``edit_windows``. It is a deletion if ``is_deletion``
        is set, and a substitution otherwise. Only the last symbol in a run of equal symbols can be deleted. For
        substitutions, the query word itself must be in the index.
        """
        # Each column holds a query index, its position in the text and its intervals.
        exact = np.vstack(
            [np.arange(len(starts)), starts, self.everything(len(starts))]
        )
        exact = self._advance(exact, text[starts], direction)
        edited = exact[:, :0]
        last_edit_pos = edit_windows[int(direction == RIGHTWARDS)]
        while exact.size or edited.size:
            query_idx, pos = exact[:2]
            can_edit = (edit_windows[0, query_idx] <= pos) & (
                pos <= edit_windows[1, query_idx]
            )
            deletions = exact.compress(
                can_edit & is_deletion[query_idx] & (text[pos] != text[pos + 1]), axis=1
            )
            deletions[1] += direction
            edited = np.hstack([edited, deletions])
            edited = self._advance(edited, text[edited[1]], direction)
            done = text[edited[1] - direction] == DELIMITER
            if done.any():
                yield edited[0, done], edited[2, done]

            substitutions = self._replace(
                text,
                exact.compress(can_edit & ~is_deletion[query_idx], axis=1),
                direction,
            )
            edited = np.hstack([edited.compress(~done, axis=1), substitutions])
            # An interval of size 1 contains only the query word, so no substitution can match.
            exact = exact.compress(
                (pos != last_edit_pos[query_idx])
                & (is_deletion[query_idx] | (exact[4] > 1)),
                axis=1,
            )
            exact = self._advance(exact, text[exact[1]], direction)

    def _replace(
        self, text: np.ndarray, states: np.ndarray, direction: int
    ) -> np.ndarray:
        """Branch each state on every substitution of the current symbol that continues an indexed word."""
        if not states.size:
            return states
        state_idx, symbols = self._transforms[direction].preceding(
            states[2 + (direction == RIGHTWARDS)], states[4]
        )
        is_substitution = (symbols != DELIMITER) & (
            symbols != text[states[1, state_idx]]
        )
        return self._advance(
            states.take(state_idx[is_substitution], axis=1),
            symbols[is_substitution],
            direction,
        )

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        if not states.size:
            return states
        next_states = np.vstack(
            [
                states[0],
                states[1] + direction,
                self.extend(states[2:], symbols, direction),
            ]
        )
        return next_states.compress(next_states[4] > 0, axis=1)
