"""Connected components of a graph that fits in one task."""

import numpy as np

from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        # Union-find: attach each edge's larger root to its smaller root, then apply path compression.
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged_mask = roots[src] != roots[dst]
        src = roots[src[unmerged_mask]]
        dst = roots[dst[unmerged_mask]]
    return roots
