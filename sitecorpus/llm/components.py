"""Distributed union-find implemented with DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.runtime.skew import is_broadcastable, lookup_join
from sitecorpus.runtime.staging import stage, stage_with_totals

_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, labeled by the component's minimum node. Self-loops are ignored.

    ``edges`` has two columns of any orderable type. Each iteration hooks every node to its minimum neighbor and
    replaces edge endpoints with their ancestors, until every tree is a star (Liu and Tarjan, 2019).
    """
    while True:
        canonical_edges = (
            edges.toDF("a", "b")
            .filter("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        edges = stage(canonical_edges.distinct())
        parents, totals = stage_with_totals(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
            .groupBy("node")
            .agg(
                F.expr("least(min(other), node) AS parent"),
                F.expr("min(other) < node AND count(*) > 1 AS inner"),
            ),
            inner="count_if(inner)",
        )
        parents = parents.drop("inner")
        if not totals["inner"]:
            return parents.toDF("node", "component")
        edges = _replace_with_ancestor(
            _replace_with_ancestor(edges, "high", parents).union(parents),
            "low",
            parents,
        )


def _replace_with_ancestor(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with an ancestor by following parent pointers."""
    for _ in range(_POINTER_JUMPS):
        joined = lookup_join(
            edges,
            parents.toDF(endpoint_col, "parent"),
            [endpoint_col],
            "inner",
            split_by="high, low",
        )
        edges = joined.withColumn(endpoint_col, F.col("parent")).select("high", "low")
        # A non-broadcast join reads its left side twice and cannot spread duplicate edges across partitions.
        edges = edges if is_broadcastable(parents) else stage(edges.distinct())
    return edges
