"""Breadth-first search over one link graph per source, using far fewer iterations than the graph has levels.

Nodes are partitioned into cells, and a task traverses a whole cell in one iteration, so the iteration count depends on
how often a path crosses a cell boundary. Each site is one cell, unless it is too large for a task, in which case each
of its nodes starts in its own cell. In long-running searches, adjacent cells in the unexplored part of the graph are
merged before every iteration, which shortens any chain of cells by a constant factor each time. Cell assignment affects
only performance, never the result.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.graph import EDGES_PER_BLOCK
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join, prefilter
from sitecorpus.runtime.staging import release, stage, stage_with_totals

register_module_by_value(__name__)
logger = logging.getLogger(__name__)

WALK_LANES = 16
"""Maximum number of tasks that one block's walks are split across. Each task needs a copy of the block's edges."""

_VISIT_KEY = ["source_name", "node", "walk"]
_CELL_KEY = ["source_name", "cell"]
_VISIT_SCHEMA = (
    "source_name string, node bigint, walk int, cell bigint, depth int, pending boolean"
)
_UNREACHED = np.iinfo(np.int32).max
_STEPS_BEFORE_MERGING = 3
_MAX_UNION_PARTS = 8


def compute_shortest_depths(
    edges: DataFrame, start_nodes: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Compute the shortest path length from a start node to every reachable node, with no depth limit.

    ``edges`` has ``source_name``, ``src``, ``dst``, ``src_site`` and ``dst_site``; a site is a numeric ID shared by the
    pages of one host. ``start_nodes`` has ``source_name``, ``walk``, ``node`` and ``site``; nodes with the same ``walk``
    ID seed one independent multi-source search. Returns ``source_name``, ``walk``, ``node`` and ``depth``.
    """
    edges = edges.selectExpr(
        "source_name", "src AS node", "src_site AS cell", "dst", "dst_site AS dst_cell"
    )
    edges, totals = stage_with_totals(edges, edges="count(*)")
    num_blocks = totals["edges"] // block_edges + 1
    frontier = start_nodes.selectExpr(*_VISIT_KEY, "site AS cell", "0 AS depth")
    edges, frontier = _assign_initial_cells(edges, frontier, num_blocks, block_edges)
    parts = []
    for step in count(1):
        visits = _expand_frontier(edges, frontier, num_blocks)
        if parts:
            visits = _filter_improved_depths(
                stage(visits), reduce(DataFrame.unionByName, parts)
            )
        visits, totals = stage_with_totals(
            visits, nodes="count(*)", pending="count_if(pending)"
        )
        logger.info(
            "Step %d reached %d nodes, and %d are still pending",
            step,
            totals["nodes"],
            totals["pending"],
        )
        parts.append(visits.select(*_VISIT_KEY, "depth"))
        if not totals["pending"]:
            return (stage(_get_min_depths(parts)) if step > 1 else visits).select(
                "source_name", "walk", "node", "depth"
            )
        if len(parts) > _MAX_UNION_PARTS:
            parts = _compact_parts(parts)
        frontier = visits.filter("pending").drop("pending")
        if step >= _STEPS_BEFORE_MERGING:
            edges, frontier = _merge_cells(
                edges, frontier, reduce(DataFrame.unionByName, parts), block_edges, step
            )


def _assign_initial_cells(
    edges: DataFrame, start_nodes: DataFrame, num_blocks: int, block_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Map sites to cells, using a single cell if all edges fit in one task."""
    if num_blocks == 1:
        single_cell = F.lit(0).cast("bigint")
        return edges.withColumns(
            {"cell": single_cell, "dst_cell": single_cell}
        ), start_nodes.withColumn("cell", single_cell)
    large_sites = stage(
        edges.groupBy(_CELL_KEY)
        .agg(F.expr(f"count(*) > {block_edges} AS large"))
        .filter("large")
    )

    def split_large_sites(
        df: DataFrame, cell_col: str, node_col: str, split_by: str
    ) -> DataFrame:
        sites = large_sites.withColumnRenamed("cell", cell_col)
        joined = lookup_join(
            df, sites, ["source_name", cell_col], "left", split_by=split_by
        )
        return joined.withColumn(
            cell_col, F.expr(f"xxhash64({cell_col}, IF(large, {node_col}, NULL))")
        ).drop("large")

    assigned_edges = stage(
        split_large_sites(
            split_large_sites(edges, "cell", "node", "node, dst"),
            "dst_cell",
            "dst",
            "node, dst",
        )
    )
    release(edges)
    return assigned_edges, split_large_sites(start_nodes, "cell", "node", "node")


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, num_blocks: int
) -> DataFrame:
    """Traverse the cells that contain frontier nodes. Edges of other cells are not shuffled."""
    frontier = frontier.selectExpr("*", f"walk % {WALK_LANES} AS lane")
    active_edges = lookup_join(
        edges,
        frontier.select(*_CELL_KEY, "lane").distinct(),
        _CELL_KEY,
        "inner",
        split_by="node, dst",
    )
    return (
        active_edges.unionByName(frontier, allowMissingColumns=True)
        .selectExpr("*", f"pmod(cell, {num_blocks}) AS block")
        .groupBy("source_name", "block", "lane")
        .applyInArrow(_run_block_bfs, _VISIT_SCHEMA)
        .groupBy(*_VISIT_KEY, "cell")
        # Keep the minimum depth; on a tie, prefer the visit that is already expanded.
        .agg(F.expr("min(2L * depth + int(pending)) AS best"))
        .selectExpr(
            *_VISIT_KEY, "cell", "int(best DIV 2) AS depth", "best % 2 = 1 AS pending"
        )
    )


def _filter_improved_depths(visits: DataFrame, known_depths: DataFrame) -> DataFrame:
    previous_depths = (
        prefilter(known_depths, visits, *_VISIT_KEY)
        .groupBy(_VISIT_KEY)
        .agg(F.expr("min(depth) AS earlier"))
    )
    return (
        visits.join(previous_depths, _VISIT_KEY, "left")
        .filter("earlier IS NULL OR depth < earlier")
        .drop("earlier")
    )


def _get_min_depths(parts: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy(_VISIT_KEY)
        .agg(F.expr("min(depth) AS depth"))
    )


def _compact_parts(parts: list[DataFrame]) -> list[DataFrame]:
    """Compact later iterations' results to keep the query plan small. Early results are the largest, so skip them."""
    return [
        *parts[: _MAX_UNION_PARTS // 2],
        stage(_get_min_depths(parts[_MAX_UNION_PARTS // 2 :])),
    ]


def _merge_cells(
    edges: DataFrame,
    frontier: DataFrame,
    known_depths: DataFrame,
    block_edges: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Merge small cells by random-mate contraction along edges that lead to unreached nodes.

    A seeded hash labels each cell a winner or a loser, and each loser merges into an adjacent winner. Oversized groups
    are hash-partitioned into several new cells.
    """
    cross_edges = edges.filter("cell != dst_cell").selectExpr(
        "source_name", "dst AS node", "cell", "dst_cell AS other"
    )
    reached = known_depths.selectExpr(
        "source_name", "node", "true AS reached"
    ).distinct()
    merge_candidates = (
        lookup_join(
            cross_edges, reached, ["source_name", "node"], "left", split_by="cell"
        )
        .filter("reached IS NULL")
        .selectExpr(
            "source_name",
            "stack(2, cell, other, other, cell) AS (cell, winner)",
            "0 AS size",
        )
        .filter(f"xxhash64({seed}, cell) < 0 AND xxhash64({seed}, winner) >= 0")
        .unionByName(
            edges.selectExpr(*_CELL_KEY, "bigint(NULL) AS winner", "1 AS size")
        )
        .groupBy(_CELL_KEY)
        .agg(F.expr("min(winner) AS winner"), F.expr("sum(size) AS size"))
    )
    small_cells, totals = stage_with_totals(
        merge_candidates.filter(f"size <= {block_edges // 2}"), losers="count(winner)"
    )
    if not totals["losers"]:
        return edges, frontier
    merge_groups = small_cells.withColumn("winner", F.coalesce("winner", "cell"))
    split_counts = merge_groups.groupBy("source_name", "winner").agg(
        F.expr(f"sum(size) DIV {block_edges} + 1 AS pieces")
    )
    cell_mapping = stage(
        lookup_join(
            merge_groups,
            split_counts,
            ["source_name", "winner"],
            "inner",
            split_by="cell",
        ).selectExpr(
            *_CELL_KEY, "xxhash64(winner, pmod(xxhash64(cell), pieces)) AS merged"
        )
    )

    def remap_cells(df: DataFrame, cell_col: str) -> DataFrame:
        targets = cell_mapping.withColumnRenamed("cell", cell_col)
        joined = lookup_join(
            df, targets, ["source_name", cell_col], "left", split_by="node"
        )
        return joined.withColumn(cell_col, F.coalesce("merged", cell_col)).drop(
            "merged"
        )

    merged = stage(remap_cells(remap_cells(edges, "cell"), "dst_cell")), stage(
        remap_cells(frontier, "cell")
    )
    for table in (edges, small_cells, cell_mapping):
        release(table)
    return merged


def _run_block_bfs(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run BFS on one block from each walk's frontier. Nodes outside the frontier's cells are returned as pending."""
    source_name = key[0]
    table = pa.Table.from_batches(batches)
    edges = table.filter(table["walk"].is_null())
    entries = table.filter(table["walk"].is_valid())
    if not entries.num_rows:
        return
    node_columns = [
        edges["node"].to_numpy(),
        edges["dst"].to_numpy(),
        entries["node"].to_numpy(),
    ]
    nodes, node_indices = np.unique(np.concatenate(node_columns), return_inverse=True)
    src_indices, dst_indices, entry_indices = np.split(
        node_indices, [edges.num_rows, 2 * edges.num_rows]
    )
    cells = np.empty(len(nodes), np.int64)
    for indices, cell_ids in (
        (src_indices, edges["cell"]),
        (dst_indices, edges["dst_cell"]),
        (entry_indices, entries["cell"]),
    ):
        cells[indices] = cell_ids.to_numpy()
    is_external = ~np.isin(cells, cells[entry_indices])
    out_degrees = np.bincount(src_indices, minlength=len(nodes))
    end_offsets = np.cumsum(out_degrees)
    dst_indices = dst_indices[np.argsort(src_indices)]

    walks = entries["walk"].to_numpy()
    entry_depths = entries["depth"].to_numpy()
    for walk in np.unique(walks):
        depths = np.full(len(nodes), _UNREACHED, np.int32)
        frontier = entry_indices[walks == walk]
        depths[frontier] = entry_depths[walks == walk]
        while len(frontier):
            # Gather the destinations of the frontier's outgoing edges; each node's edges are contiguous (CSR layout).
            fanout = out_degrees[frontier]
            targets = dst_indices[
                np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
                + np.arange(fanout.sum())
            ]
            candidate_depths = np.repeat(depths[frontier] + 1, fanout)
            is_shorter = candidate_depths < depths[targets]
            np.minimum.at(depths, targets[is_shorter], candidate_depths[is_shorter])
            frontier = np.unique(targets[is_shorter])
        reached = np.flatnonzero(depths < _UNREACHED)
        yield pa.record_batch(
            {
                "source_name": pa.repeat(source_name, len(reached)),
                "node": nodes[reached],
                "walk": np.full(len(reached), walk, np.int32),
                "cell": cells[reached],
                "depth": depths[reached],
                "pending": is_external[reached],
            }
        )
