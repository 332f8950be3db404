"""Connected components and PageRank over one link graph per source.

Edges have the columns ``source_name``, ``src``, ``dst`` and, where required, ``src_site`` and ``dst_site``, which
are numeric host ids. Most links stay within a host, so edges are partitioned by host into blocks of bounded size,
and only oversized hosts are split. A task traverses its entire block in one step, so the number of shuffles depends
on how often paths cross block boundaries rather than on path length.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sitecorpus.functions.forests import find_component_roots
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import broadcast_if_small, lookup_join
from sitecorpus.runtime.staging import stage, stage_with_totals

register_module_by_value(__name__)

EDGES_PER_BLOCK = 500_000
"""Approximate number of edges a task holds in memory at a time."""

_NODE_KEY = ["source_name", "node"]
_ITERATIONS_PER_PLAN = 5


class _EdgePartitioner:
    """Partitions edges into ``count`` blocks by ``cell``, a hash of the site that is salted for oversized sites."""

    def __init__(self, edges: DataFrame, edge_count: int, block_edges: int):
        self.count = max(ceil(edge_count / block_edges), 1)
        self._large_sites = None
        if self.count > 1:
            site_sizes = edges.groupBy("source_name", "src_site").agg(
                F.expr(f"ceil(count(*) / {block_edges}) AS blocks")
            )
            large_sites, totals = stage_with_totals(
                site_sizes.filter("blocks > 1"), sites="count(*)"
            )
            self._large_sites = large_sites if totals["sites"] else None

    def with_cell(self, df: DataFrame, site_column: str, salt_sql: str) -> DataFrame:
        """Add the ``cell`` partition key. ``salt_sql`` splits sites whose edges would fill multiple ``blocks``."""
        if self._large_sites is None:
            return df.selectExpr(
                "*", f"{f'xxhash64({site_column})' if self.count > 1 else '0L'} AS cell"
            )
        large_sites = broadcast_if_small(
            self._large_sites.withColumnRenamed("src_site", site_column)
        )
        cell_sql = (
            f"xxhash64({site_column}, IF(blocks IS NULL, NULL, {salt_sql})) AS cell"
        )
        return df.join(large_sites, ["source_name", site_column], "left").selectExpr(
            *df.columns, cell_sql
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.selectExpr("*", f"pmod(cell, {self.count}) AS block").groupBy(
            "source_name", "block"
        )


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``source_name``, ``node`` and a ``label`` identifying the node's weakly connected component.

    Each level finds the components within every block, contracts each node into its local root with the lowest hash,
    and repeats on the edges between roots. The hash is reseeded at each level, which shrinks any graph by a roughly
    constant factor (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    edges, totals = stage_with_totals(edges, edges="count(*)")
    incident_edges = edges
    edge_count = totals["edges"]
    levels = []
    while edge_count or not levels:
        partitioner = _EdgePartitioner(incident_edges, edge_count, block_edges)
        seed = len(levels)
        hashed_edges = partitioner.with_cell(
            incident_edges, "src_site", "pmod(xxhash64(src, dst), 4 * blocks)"
        ).selectExpr(
            "*",
            f"xxhash64({seed}, src) AS src_place",
            f"xxhash64({seed}, dst) AS dst_place",
        )
        local_labels = partitioner.grouped(hashed_edges).applyInArrow(
            _label_block_components,
            "source_name string, node bigint, label bigint, place bigint",
        )
        roots = stage(
            local_labels.groupBy(_NODE_KEY).agg(F.expr("min_by(label, place) AS label"))
        )
        levels.append(roots)
        if partitioner.count == 1:
            break
        dst_contracted = lookup_join(
            edges.withColumnRenamed("dst", "node"),
            roots,
            _NODE_KEY,
            "inner",
            split_by="src",
        )
        dst_contracted = stage(
            dst_contracted.selectExpr(
                "source_name", "src AS node", "label AS other"
            ).distinct()
        )
        contracted_edges = (
            lookup_join(dst_contracted, roots, _NODE_KEY, "inner", split_by="other")
            .filter("label != other")
            .selectExpr(
                "source_name",
                "least(label, other) AS src",
                "greatest(label, other) AS dst",
            )
        )
        edges, totals = stage_with_totals(contracted_edges.distinct(), edges="count(*)")
        symmetric_edges = edges.selectExpr(
            "source_name", "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        incident_edges = symmetric_edges.selectExpr("*", "src AS src_site")
        edge_count = 2 * totals["edges"]

    labels = levels.pop()
    for child_labels in reversed(levels):
        parent_labels = labels.selectExpr(
            "source_name", "node AS label", "label AS top"
        )
        relabelled = lookup_join(
            child_labels,
            parent_labels,
            ["source_name", "label"],
            "left",
            split_by="node",
        )
        labels = stage(
            relabelled.selectExpr(*_NODE_KEY, "coalesce(top, label) AS label")
        )
    return labels


def _label_block_components(edges: pa.Table) -> pa.Table:
    """Label each node in a block with the lowest-hash node of its connected component within that block."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hashes = np.concatenate(
        [edges["src_place"].to_numpy(), edges["dst_place"].to_numpy()]
    )[first_indices]
    hash_order = np.argsort(hashes, kind="stable")
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    roots = find_component_roots(
        len(nodes), *np.split(np.argsort(hash_order)[inverse_indices], 2)
    )
    source_names = pa.repeat(edges["source_name"][0], len(nodes))
    return pa.table(
        {
            "source_name": source_names,
            "node": nodes,
            "label": nodes[roots],
            "place": hashes[roots],
        }
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``in_degree``, ``out_degree`` and ``pagerank`` for every ``node`` in ``edges``, which must be distinct.

    Teleportation and dangling-node mass is distributed uniformly within a source. PageRank is therefore a weighted
    sum of the flows from propagating one unit of mass per node for 0, 1, 2, ... steps. The flows need no per-source
    aggregate between steps, so several steps run in one query plan with one shuffle each. The weights are derived
    from the flow totals at the end, using the fact that the ranks sum to 1 after every iteration.
    """
    endpoints = edges.selectExpr(
        "source_name", "stack(2, src, dst, dst, NULL) AS (node, target)"
    )
    # Each adjacency list is bounded by the number of links on a single page.
    nodes = stage(
        endpoints.groupBy(_NODE_KEY).agg(
            F.expr("collect_list(target) AS targets"),
            F.expr("count_if(target IS NULL) AS in_degree"),
        )
    )
    flow_batches = [
        nodes.selectExpr(*_NODE_KEY, "0 AS first_step", "array(1D) AS flows")
    ]
    for completed in range(0, iterations, _ITERATIONS_PER_PLAN):
        batch = _run_pagerank_iterations(
            flow_batches[-1],
            nodes,
            min(_ITERATIONS_PER_PLAN, iterations - completed),
            damping,
        )
        flow_batches.append(
            stage(batch).selectExpr("*", f"{completed + 1} AS first_step")
        )
    flows_by_step = (
        reduce(DataFrame.unionByName, flow_batches)
        .selectExpr(*_NODE_KEY, "first_step", "posexplode(flows) AS (i, flow)")
        .selectExpr(*_NODE_KEY, "first_step + i AS step", "flow")
    )
    # Each iteration shifts the existing weights by one step and redistributes the unpropagated mass uniformly.
    propagated_mass_sql = "aggregate(transform(weights, (weight, i) -> weight * totals[i + 1]), 0D, (sum, part) -> sum + part)"
    weights = (
        flows_by_step.groupBy("source_name", "step")
        .agg(F.expr("sum(flow) AS total"))
        .groupBy("source_name")
        .agg(F.expr("sort_array(collect_list(struct(step, total))).total AS totals"))
        .selectExpr(
            "source_name",
            f"""aggregate(totals, CAST(array() AS array<double>),
                (weights, ignored) -> array_prepend(weights, (1 - {propagated_mass_sql}) / totals[0])) AS weights""",
        )
    )
    ranks = (
        lookup_join(
            flows_by_step, stage(weights), ["source_name"], "inner", split_by="node"
        )
        .groupBy(_NODE_KEY)
        .agg(F.expr("sum(flow * weights[step]) AS pagerank"))
    )
    return nodes.selectExpr(
        *_NODE_KEY, "in_degree", "bigint(size(targets)) AS out_degree"
    ).join(ranks, _NODE_KEY)


def _run_pagerank_iterations(
    previous_flows: DataFrame, nodes: DataFrame, num_steps: int, damping: float
) -> DataFrame:
    """Compute each node's next ``num_steps`` flows. Nodes message themselves as well as their targets to retain prior flows."""
    adjacency = broadcast_if_small(nodes.select(*_NODE_KEY, "targets"))
    current_flows = previous_flows.selectExpr(
        *_NODE_KEY, "element_at(flows, -1) AS flow_0"
    )
    for step in range(1, num_steps + 1):
        prior_columns = [f"flow_{prior_step}" for prior_step in range(1, step)]
        messages = current_flows.join(adjacency, _NODE_KEY).selectExpr(
            "source_name",
            *prior_columns,
            f"{damping}D * flow_{step - 1} / greatest(size(targets), 1) AS share",
            "posexplode(array_prepend(targets, node)) AS (link_no, node)",
        )
        current_flows = messages.groupBy(_NODE_KEY).agg(
            *(
                F.expr(f"sum(IF(link_no = 0, {column}, 0)) AS {column}")
                for column in prior_columns
            ),
            F.expr(f"sum(IF(link_no = 0, 0, share)) AS flow_{step}"),
        )
    return current_flows.selectExpr(
        *_NODE_KEY,
        f"array({', '.join(f'flow_{step + 1}' for step in range(num_steps))}) AS flows",
    )
