"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorised over a batch of queries.

Blocks are aligned on item IDs, so a block has an initial pivot if and only if the block maxima of a query's terms sum
to at least the threshold. This prunes most blocks without reading postings. The rest are traversed by WAND pivoting.
"""

import numpy as np
import pandas as pd

from sitecorpus.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_ITEMS = 8

_CELLS_PER_BATCH = 1 << 16
_WEAK_SHARE = 0.1
_ROUNDING_TOLERANCE = 1e-9


def _segmented_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums of positive values, resetting at the start of each run in ``groups``."""
    sums = np.cumsum(values)
    return sums - np.maximum.accumulate((sums - values) * run_start_mask(groups))


class BlockMaxIndex:
    """An inverted index of ``(term hash, item ID, weight)`` postings that stores the maximum weight of each block."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        # Assign term IDs by ascending maximum weight, so a sorted query starts with its lowest-impact terms.
        max_weights = pd.Series(weights).groupby(terms).max().sort_values(kind="stable")
        self.vocabulary = max_weights.index
        self.ceilings = max_weights.to_numpy()
        self.blocks = int(items.max()) // BLOCK_ITEMS + 1
        self.stride = self.blocks * BLOCK_ITEMS
        keys = self.vocabulary.get_indexer(terms) * self.stride + items
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order]
        self.weights = weights[order]

        block_starts = np.flatnonzero(run_start_mask(self.keys // BLOCK_ITEMS))
        self.block_keys = self.keys[block_starts] // BLOCK_ITEMS
        self.block_numbers = self.block_keys % self.blocks
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_postings = np.append(block_starts, len(keys))
        self.term_blocks = lengths_to_offsets(
            np.bincount(self.block_keys // self.blocks)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return query, item and score arrays for all matches that score at least ``threshold``.

        A score is the sum of the item's weights for the query's distinct terms. ``queries`` and ``terms`` are parallel
        arrays of query IDs and ``vocabulary`` indices, with -1 for out-of-vocabulary terms.
        """
        pairs = np.sort((queries << 32 | terms)[terms >= 0])
        pairs = pairs[run_start_mask(pairs)]
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        batch_ids = (pairs >> 32) // max(_CELLS_PER_BATCH // self.blocks, 1)
        for batch in np.split(pairs, np.flatnonzero(run_start_mask(batch_ids)))[1:]:
            query_offset = batch[0] >> 32
            queries = (batch >> 32) - query_offset
            terms = batch & 0xFFFFFFFF
            candidate_queries, candidate_blocks = self._live_blocks(
                queries, terms, threshold - _ROUNDING_TOLERANCE
            )
            cells, blocks = self._open_cursors(
                queries, terms, candidate_queries, candidate_blocks
            )
            for cell, item, score in self._walk(
                cells, blocks, threshold - _ROUNDING_TOLERANCE
            ):
                results.append((candidate_queries[cell] + query_offset, item, score))
        return tuple(map(np.concatenate, zip(*results)))

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, block) pairs whose score upper bound reaches the threshold.

        A query's lowest-weight terms have the longest posting lists. Using their global maxima avoids scanning them.
        """
        num_queries = queries[-1] + 1
        is_non_essential = (
            _segmented_cumsum(self.ceilings[terms], queries) < _WEAK_SHARE * threshold
        )
        non_essential_bounds = np.bincount(
            queries, self.ceilings[terms] * is_non_essential, num_queries
        )
        lengths = (
            self.term_blocks[terms + 1] - self.term_blocks[terms]
        ) * ~is_non_essential
        blocks = concat_ranges(self.term_blocks[terms], lengths)
        cells = np.repeat(queries * self.blocks, lengths) + self.block_numbers[blocks]
        bounds = np.bincount(
            cells, self.block_maxima[blocks], num_queries * self.blocks
        ).reshape(num_queries, self.blocks)
        return np.nonzero(bounds + non_essential_bounds[:, None] >= threshold)

    def _open_cursors(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        candidate_queries: np.ndarray,
        candidate_blocks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the posting blocks of the query's terms for each cell, i.e. each candidate (query, block) pair."""
        sizes = np.bincount(queries)
        cells = parent_indices(sizes[candidate_queries])
        lookup_keys = (
            terms[
                concat_ranges(
                    lengths_to_offsets(sizes)[candidate_queries],
                    sizes[candidate_queries],
                )
            ]
            * self.blocks
            + candidate_blocks[cells]
        )
        blocks = np.searchsorted(self.block_keys[:-1], lookup_keys)
        is_present = self.block_keys[blocks] == lookup_keys
        return cells[is_present], blocks[is_present]

    def _walk(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> list[tuple[np.ndarray, ...]]:
        """Return batches of (cell, item, score) matches. Each iteration runs one WAND step for every cell."""
        cursors, results = self.block_postings[blocks], []
        while len(cells):
            order = np.argsort(cells * self.stride + self.items[cursors], kind="stable")
            cursors, blocks = cursors[order], blocks[order]
            items = self.items[cursors]
            is_cell_start = run_start_mask(cells)
            cell_starts = np.flatnonzero(is_cell_start)
            cell_indices = np.cumsum(is_cell_start) - 1

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            reaches_threshold = (
                _segmented_cumsum(self.block_maxima[blocks], cells) >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, items, self.stride), cell_starts
            )
            at_pivot = items[cell_starts] == pivots
            scores = np.add.reduceat(
                self.weights[cursors] * (items == pivots[cell_indices]), cell_starts
            )
            is_match = at_pivot & (scores >= threshold)
            results.append(
                (cells[cell_starts[is_match]], pivots[is_match], scores[is_match])
            )

            targets = (pivots + at_pivot)[cell_indices]
            lagging = np.flatnonzero((items < targets) & (targets < self.stride))
            cursors[lagging] = np.searchsorted(
                self.keys, self.keys[cursors[lagging]] + (targets - items)[lagging]
            )
            is_active = (targets < self.stride) & (
                cursors < self.block_postings[blocks + 1]
            )
            cells = cells[is_active]
            cursors = cursors[is_active]
            blocks = blocks[is_active]
        return results
