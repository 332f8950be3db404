"""Compute connected components of similar sets from candidate buckets, without enumerating all pairs in a bucket.

Each member is first compared with its bucket's leader, which resolves a group of near duplicates in one comparison per
member. If the other members still span several components, those outside the largest are checked against the rest using
parity sketches, and the few pairs that pass are verified exactly. No edge that would merge two components is missed.

Texts from the same template form oversized groups without meeting the similarity threshold. When comparing their
sketches would cost more than ranking their items, these groups are first split by prefix filtering on their members'
rarest items (Xiao et al., 2008). This is also exact, and leaves most members with no candidates to compare.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.components import connected_components
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import (
    broadcast_if_small,
    estimate_input_bytes,
    lookup_join,
    compute_task_count,
)
from sitecorpus.runtime.staging import stage, stage_with_totals

logger = logging.getLogger(__name__)

LANE_MEMBERS = 128
"""Target members per lane, a salted partition of a group that one task compares with the group's pivots."""

GROUP_TESTS = 1 << 20
"""Sketch comparison budget per group for the first step. It grows by a factor of 32 with each further step."""

CROWD = 256
"""Pivot count above which a group is considered oversized (``crowded``)."""

TESTS_PER_ITEM = 16
"""Approximate cost of counting and ranking one set item, measured in sketch comparisons."""

SKETCH_WORDS = 32

_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
"""The JVM does not JIT-compile larger methods, and a join fused with a full sketch comparison can exceed this limit."""

_SKETCH_COLUMNS = [f"word_{i}" for i in range(SKETCH_WORDS)]
_LANE_KEY = ["leader", "lane"]
_MEMBER_COLUMNS = ["leader", "node", "is_open"]
"""Columns of a group member. Two members can share an edge only if at least one has ``is_open`` set."""


@dataclass(frozen=True)
class SimilarSets:
    """A graph that connects nodes whose sets have a Jaccard similarity of at least ``percent`` percent.

    ``nodes`` is a materialised table of ``node`` and ``value``. ``with_items`` maps ``value`` to distinct ``items``.
    """

    nodes: DataFrame
    percent: int
    with_items: Callable[[DataFrame], DataFrame]

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for connected nodes, equivalent to comparing all pairs in each bucket.

        ``members`` is a materialised table of ``bucket``, ``node`` and the node's number of ``copies``.
        """
        # Use the most duplicated node as the leader, since the others are most likely edits of it.
        non_leaders = stage(
            _group_by_leader(
                members.selectExpr("*", "-copies AS rank", "true AS is_open"),
                "node != leader",
            )
        )
        labels = connected_components(
            self._verified(
                non_leaders.selectExpr(*_LANE_KEY, "node", "array(leader) AS pivots")
            )
        )
        unresolved, totals = _find_unresolved_members(non_leaders, labels, step=0)
        if not totals["groups"]:
            return labels
        sketches = self._sketches(unresolved.select("node").distinct())
        large_group_nodes = (
            unresolved.filter("crowded").select("node", "component").distinct()
        )
        if totals["crowd_tests"] and totals[
            "crowd_tests"
        ] > TESTS_PER_ITEM * _count_items(sketches, large_group_nodes):
            regrouped = (
                self._by_rarest_items(large_group_nodes)
                .select(_MEMBER_COLUMNS)
                .union(unresolved.filter("NOT crowded").select(_MEMBER_COLUMNS))
            )
            unresolved, totals = _find_unresolved_members(
                stage(regrouped), labels, step=0
            )
        for step in count(1):
            if not totals["groups"]:
                return labels
            logger.info(
                "Testing about %(tests)d pairs of sketches in %(groups)d groups", totals
            )
            labels = connected_components(
                self._verified(self._plausible(unresolved, sketches)).union(labels)
            )
            if not totals["unfinished"]:
                return labels
            unresolved, totals = _find_unresolved_members(
                unresolved.filter("NOT is_pivot"), labels, step
            )

    def _by_rarest_items(self, large_group_nodes: DataFrame) -> DataFrame:
        """Regroup (``node``, ``component``) rows by prefix filtering, preserving every edge between components.

        With items sorted rarest first, all items before two sets' first shared item are in their symmetric difference.
        ``rank`` measures how far their count exceeds a set's share of the allowed difference, so the ranks of a
        matching pair must sum to at most 0.
        """
        items = self._with_sets(stage(large_group_nodes), "node", "node")
        items = stage(
            items.selectExpr(
                "node",
                "component",
                "size(items) AS size",
                "explode_outer(items) AS item",
            )
        )
        item_aggs = F.expr("count(*) AS holders"), F.expr(
            "min(component) != max(component) AS bridges"
        )
        shared_items = stage(items.groupBy("item").agg(*item_aggs).filter("bridges"))
        ranked = stage(
            lookup_join(items, shared_items, ["item"], "inner", split_by="node")
            .selectExpr(
                "*",
                "size - row_number() OVER (PARTITION BY node ORDER BY holders DESC, item) AS before",
            )
            .filter(f"100L * before <= {100 - self.percent}L * size")
            .selectExpr(
                "item AS bucket",
                "node",
                f"{100 + self.percent}L * before - {100 - self.percent}L * size rank",
            )
        )
        return _group_by_leader(
            ranked.selectExpr("*", "rank <= 0 AS is_open"), "rank + leading_rank <= 0"
        )

    def _with_sets(self, rows: DataFrame, node: str, *partition_keys: str) -> DataFrame:
        """Add ``items`` for the ``node`` column. Sets are larger than values, so they are built after the shuffle."""
        with_values = self.nodes.toDF(node, "value").join(
            broadcast_if_small(rows), node
        )
        num_partitions = compute_task_count(
            rows.sparkSession, estimate_input_bytes(self.nodes), 4 << 20
        )
        return self.with_items(with_values.repartition(num_partitions, *partition_keys))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the edges between each ``node`` and its ``pivots`` that pass the exact Jaccard check.

        ``candidates`` must be materialised. Each set is built once per `_LANE_KEY`, however many pairs use it.
        """
        pivots = candidates.selectExpr(
            *_LANE_KEY, "explode(pivots) AS pivot"
        ).distinct()
        pivots = self._with_sets(pivots, "pivot", *_LANE_KEY).withColumnRenamed(
            "items", "others"
        )
        is_similar = f"100L * (size(items) + size(others)) >= {100 + self.percent}L * size(array_union(items, others))"
        pairs = self._with_sets(candidates, "node", *_LANE_KEY).join(pivots, _LANE_KEY)
        return pairs.filter(f"array_contains(pivots, pivot) AND {is_similar}").select(
            "pivot", "node"
        )

    def _sketches(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` with its set ``size`` and parity sketch, in which each item flips one bit."""
        xor_exprs = (
            f"bit_xor(IF(word = {i}, flip, 0L)) AS {name}"
            for i, name in enumerate(_SKETCH_COLUMNS)
        )
        return stage(
            self._with_sets(nodes, "node", "node")
            .selectExpr("node", "explode_outer(items) AS item")
            .selectExpr(
                "*",
                f"(item >> 6) & {SKETCH_WORDS - 1} AS word",
                "shiftleft(1L, int(item & 63)) AS flip",
            )
            .groupBy("node")
            .agg(F.expr("count(*) AS size"), *map(F.expr, xor_exprs))
        )

    def _plausible(self, unresolved: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return each member with the ``pivots`` from other components of its group that pass the sketch filter.

        The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
        """
        # Make the sketch columns non-nullable to avoid null checks in the comparison.
        with_sketches = sketches.fillna(0, _SKETCH_COLUMNS).join(
            broadcast_if_small(unresolved), "node"
        )
        pivots = with_sketches.filter("is_pivot").drop("lane")
        pivots = lookup_join(
            pivots,
            unresolved.select(_LANE_KEY).distinct(),
            ["leader"],
            "inner",
            split_by="node",
        )
        hamming_distance = " + ".join(
            f"bit_count(a.{word} ^ b.{word})" for word in _SKETCH_COLUMNS
        )
        candidates = (
            with_sketches.alias("a")
            .join(pivots.alias("b").hint("merge"), _LANE_KEY)
            .filter(
                "a.component != b.component AND NOT (a.is_pivot AND a.node < b.node)"
            )
            .filter(
                f"{100 + self.percent} * ({hamming_distance}) <= {100 - self.percent} * (a.size + b.size)"
            )
            .groupBy(*_LANE_KEY, "a.node")
            .agg(F.expr("collect_list(b.node) AS pivots"))
        )
        with session_settings(unresolved.sparkSession, _CODEGEN_CONF):
            return stage(candidates)


def _count_items(sketches: DataFrame, nodes: DataFrame) -> int:
    return (
        sketches.join(broadcast_if_small(nodes), "node", "left_semi")
        .selectExpr("sum(size)")
        .first()[0]
    )


def _group_by_leader(members: DataFrame, condition: str = "true") -> DataFrame:
    """Return `_MEMBER_COLUMNS` rows matching ``condition``, with the lowest ``rank`` in each ``bucket`` as its leader.

    Buckets with the same leader are merged into one group, since near duplicates share many buckets. ``lane`` salts the
    join with the leader; the number of lanes is based on the combined size of those buckets.
    """
    leaders = (
        members.groupBy("bucket")
        .agg(F.expr("min(struct(rank, node)) AS first"), F.expr("count(*) AS size"))
        .filter("size > 1")
        .selectExpr(
            "bucket", "first.node AS leader", "first.rank AS leading_rank", "size"
        )
        .withColumn("size", F.expr("sum(size) OVER (PARTITION BY leader)"))
    )
    return (
        lookup_join(members, leaders, ["bucket"], "inner", split_by="node")
        .filter(condition)
        .groupBy("leader", "node")
        .agg(F.expr("bool_or(is_open) AS is_open"), F.expr(_lane("max(size)")))
    )


def _lane(group_size_expr: str) -> str:
    return f"pmod(xxhash64(node), ceil({group_size_expr} / {LANE_MEMBERS})) AS lane"


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, step: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the members of groups spanning multiple components, with ``component`` and ``is_pivot``, plus totals.

    Every missing edge has an endpoint outside the largest component and an endpoint with ``is_open`` set. Pivots come
    from the smaller of these two sets, and one in ``every`` is sampled at this step. Each pivot is replicated to every
    ``lane`` of its group, so the lane count is recomputed from the remaining members.
    """
    labelled = members.select(_MEMBER_COLUMNS).join(
        broadcast_if_small(labels), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    unresolved_groups, totals = stage_with_totals(
        labelled.groupBy("leader", "component")
        .agg(F.expr("count(*) AS size"), F.expr("count_if(is_open) AS open"))
        .groupBy("leader")
        .agg(
            F.expr("max(struct(size, component)).component AS core"),
            F.expr("sum(open) < sum(size) - max(size) AS by_openness"),
            F.expr("least(sum(open), sum(size) - max(size)) AS pivots"),
            F.expr("sum(size) AS size"),
        )
        .filter("pivots > 0")
        .selectExpr(
            "*",
            f"ceil(pivots / pow(32, {step}) / greatest({GROUP_TESTS} / size, 8)) AS every",
        ),
        groups="count(*)",
        unfinished="count_if(every > 1)",
        crowd_tests=f"sum(IF(pivots > {CROWD}, double(size) * pivots, 0))",
        tests="sum(size * pivots DIV every)",
    )
    is_pivot = f"IF(by_openness, is_open, component != core) AND pmod(xxhash64({step}, node), every) = 0 AS is_pivot"
    unresolved = lookup_join(
        labelled, unresolved_groups, ["leader"], "inner", split_by="node"
    )
    unresolved = unresolved.selectExpr(
        *_MEMBER_COLUMNS,
        _lane("size"),
        "component",
        is_pivot,
        f"pivots > {CROWD} AS crowded",
    )
    return stage(unresolved) if totals["groups"] else unresolved, totals
