"""Tests for graph jobs, using blocks small enough that paths often cross blocks and one site must be split."""

import logging
import random
from itertools import pairwise

import pytest

from sitecorpus.operators import graph, reachability
from tests.brute_force.crawl import compute_bfs_depths, components, page_rank
from tests.support import assert_same_rows, collect_rows

EDGES_SCHEMA = "source_name string, src long, src_site long, dst long, dst_site long"


def site(node):
    return 0 if node < 150 else node // 10


@pytest.fixture(scope="module")
def graphs():
    rng = random.Random(7)
    random_edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(260)}
    hub_edges = {(0, node) for node in range(1, 100)} | {
        (node, 0) for node in range(1, 150)
    }
    chain_edges = {(node, node + 1) for node in range(200, 240)}
    return {
        "a": [edge for edge in sorted(random_edges | hub_edges) if edge[0] != edge[1]],
        "b": sorted(chain_edges | {(0, 1), (1, 0)}),
    }


@pytest.fixture(scope="module")
def edges(spark, graphs):
    rows = [
        (name, src, site(src), dst, site(dst))
        for name, pairs in graphs.items()
        for src, dst in pairs
    ]
    return spark.createDataFrame(rows, EDGES_SCHEMA)


@pytest.mark.parametrize("block_edges", [60, graph.EDGES_PER_BLOCK])
def test_shortest_depths_match_bfs(spark, graphs, edges, block_edges):
    start_nodes = {("a", 0): [120], ("a", 1): [250, 251, 999], ("b", 0): [200, 0]}
    rows = [
        (*walk, node, site(node))
        for walk, nodes in start_nodes.items()
        for node in nodes
    ]
    seeds = spark.createDataFrame(
        rows, "source_name string, walk int, node long, site long"
    )
    expected = [
        (*walk, *node_depth)
        for walk, nodes in start_nodes.items()
        for node_depth in compute_bfs_depths(graphs[walk[0]], nodes).items()
    ]
    assert_same_rows(
        reachability.compute_shortest_depths(edges, seeds, block_edges), expected
    )


def test_long_chain_of_random_ids_in_oversized_site_converges_in_few_iterations(
    spark, caplog
):
    nodes = random.Random(1).sample(range(10**9), 7001)
    root = nodes[0]
    chain = nodes[:1001]
    spokes = nodes[1001:]
    links = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        *((root, node) for node in spokes),
    ]
    links += [(node, root) for node in nodes[2:]]
    edges = spark.createDataFrame(
        [("a", src, 7, dst, 7) for src, dst in links], EDGES_SCHEMA
    )
    seeds = spark.createDataFrame(
        [("a", 0, root, 7)], "source_name string, walk int, node long, site long"
    )
    with caplog.at_level(logging.INFO, reachability.__name__):
        depths = reachability.compute_shortest_depths(edges, seeds, block_edges=10_000)
    assert_same_rows(
        depths,
        [
            ("a", 0, *node_depth)
            for node_depth in compute_bfs_depths(links, [root]).items()
        ],
    )
    assert (
        1 < sum(record.name == reachability.__name__ for record in caplog.records) <= 30
    )


@pytest.mark.parametrize("block_edges", [12, graph.EDGES_PER_BLOCK])
def test_connected_components(graphs, edges, block_edges):
    nodes_by_component = {}
    for name, node, label in collect_rows(
        graph.connected_components(edges, block_edges)
    ):
        nodes_by_component.setdefault((name, label), []).append(node)
    expected = [
        (name, sorted(component))
        for name, pairs in graphs.items()
        for component in components(pairs)
    ]
    assert sorted(
        (name, sorted(nodes)) for (name, _), nodes in nodes_by_component.items()
    ) == sorted(expected)


def test_page_rank(graphs, edges):
    expected = [
        (name, node, *values)
        for name, pairs in graphs.items()
        for node, values in page_rank(pairs).items()
    ]
    assert_same_rows(graph.page_rank(edges), expected)
