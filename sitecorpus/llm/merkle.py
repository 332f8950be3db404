"""Merkle tree manifests: a root hash that commits to a whole dataset, and a short inclusion proof for each row.

::

    manifest.json    the layout, the number of levels and the root; written last
    leaves/          each row's key, digest and position
    level-<n>/       one row per run (the children of one parent), with a column for each child slot

Each level is one aggregation that pivots every parent's children into the slot columns. Concatenated, these columns are
the input to the parent's hash, and a node's siblings are the other slots in its row. Each group of rows has its own
tree, whose root (the subroot) is a leaf of the top-level tree. Proofs are built top-down, once per run, so per-row
proofs are never shuffled.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.ordering import with_global_position
from sitecorpus.runtime import files
from sitecorpus.runtime.bloom import semi_join
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals, store

_LEAVES_SCHEMA = "key bigint, leaf string, tree bigint, place bigint"
_EMPTY_PROOF = "CAST(array() AS array<struct<before string, after string>>)"


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree layout: one tree per ``group`` value, with leaves that hash ``fields`` and sort by integer ``key``."""

    key: str = "doc_id"
    group: str = "lang"
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 8

    def __post_init__(self):
        if self.fanout < 2 or not {self.key, self.group} <= set(self.fields):
            raise ValueError(
                "The fanout must be 2 or more, and the key and the group must be among the fields"
            )

    @property
    def slots(self) -> list[str]:
        return [f"slot_{i}" for i in range(self.fanout)]

    def leaf(self) -> Column:
        """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        return F.sha2(F.concat(*map(_length_prefixed, self.fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle manifest. ``root`` is ``None`` for an empty dataset."""

    spark: SparkSession
    folder: str
    layout: TreeLayout
    group_levels: int
    levels: int
    root: str | None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        files.require_exists(spark, f"{folder}/manifest.json", "manifest")
        metadata = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
        layout = metadata.pop("layout")
        return cls(
            spark,
            str(folder),
            TreeLayout(**layout | {"fields": tuple(layout["fields"])}),
            **metadata,
        )

    def proofs(self) -> DataFrame:
        """Return the key, ``leaf``, ``subroot`` and inclusion ``proof`` of every leaf.

        A proof has one step per hash on the path to the root, with the sibling hex digests ``before`` and ``after``.
        """
        proofs_df = self._with_proofs(self._leaves(), split_by="place")
        return proofs_df.select(
            F.col("key").alias(self.layout.key), "leaf", "subroot", "proof"
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify each row of ``df``, returning the `proofs` columns, ``folded_root`` and a ``verified`` flag.

        Each row is matched to the first leaf with the same hash, falling back to the first with the same key.
        ``folded_root`` is the root recomputed from the row's current hash and that leaf's proof. Unmatched rows get
        nulls and fail verification. Duplicate rows each get a result, other columns are ignored, and empty input gives
        empty output.
        """
        leaves = self._leaves()
        first_leaf_sql = "min(struct(tree, place, leaf))"
        hashed = df.select(
            F.col(self.layout.key).cast("bigint").alias("key"),
            self.layout.leaf().alias("found"),
        )
        hashed = stage(hashed.withColumn("row_no", F.monotonically_increasing_id()))
        leaves_by_hash = leaves.groupBy(F.col("leaf").alias("found")).agg(
            F.expr(f"{first_leaf_sql} AS equal")
        )
        leaves_by_key = leaves.groupBy("key").agg(
            F.expr(f"{first_leaf_sql} AS namesake")
        )
        for lookup, join_key in ((leaves_by_hash, "found"), (leaves_by_key, "key")):
            hashed = lookup_join(hashed, lookup, [join_key], "left", split_by="row_no")
        matched = hashed.withColumn("own", F.coalesce("equal", "namesake")).select(
            "key", "found", "row_no", "own.*"
        )
        return (
            self._with_proofs(stage(matched), split_by="row_no")
            .withColumn("folded_root", root_from_proof("found", "proof"))
            .select(
                F.col("key").alias(self.layout.key),
                "leaf",
                "subroot",
                "proof",
                "folded_root",
            )
            .withColumn(
                "verified",
                F.coalesce(F.col("folded_root") == F.lit(self.root), F.lit(False)),
            )
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff against ``previous``, returning ``n_added``, ``n_removed`` and ``change`` for each key that differs.

        ``change`` is ``added``, ``removed`` or, if both, ``changed``. Unlike `audit`, this detects missing and
        duplicated rows, and it reads neither dataset. Runs with matching hashes are pruned first, so only the remaining
        leaves are shuffled. Null is treated as a regular key, and either manifest may be empty.
        """
        if (self.layout.key, self.layout.fields) != (
            previous.layout.key,
            previous.layout.fields,
        ):
            raise ValueError(
                "Only manifests with the same key and fields can be compared"
            )
        changed_runs = _diff_row_counts(
            self._runs(0).select("digest"), previous._runs(0).select("digest")
        )
        changed_digests = stage(changed_runs.select("digest"))
        return (
            _diff_row_counts(
                self._leaves_under(changed_digests),
                previous._leaves_under(changed_digests),
            )
            .groupBy(F.col("key").alias(self.layout.key))
            .agg(
                F.expr("sum(greatest(surplus, 0)) AS n_added"),
                F.expr("sum(greatest(-surplus, 0)) AS n_removed"),
            )
            .selectExpr(
                "*",
                "IF(n_removed = 0, 'added', IF(n_added = 0, 'removed', 'changed')) AS change",
            )
        )

    def _leaves_under(self, digests: DataFrame) -> DataFrame:
        """Return ``key`` and ``leaf`` for the level-0 runs whose ``digest`` is in the stored table ``digests``."""
        runs = lookup_join(
            self._runs(0), digests, ["digest"], "inner", split_by="tree, run"
        ).select("tree", "run")
        leaves = self._leaves().withColumn(
            "run", F.expr(f"place DIV {self.layout.fanout}")
        )
        return semi_join(leaves, stage(runs), "tree", "run").select("key", "leaf")

    def _leaves(self) -> DataFrame:
        return self.spark.read.schema(_LEAVES_SCHEMA).parquet(f"{self.folder}/leaves")

    def _runs(self, level: int) -> DataFrame:
        slots_ddl = ", ".join(f"{slot} string" for slot in self.layout.slots)
        schema = f"tree bigint, run bigint, nodes bigint, {slots_ddl}, digest string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/level-{level}")

    def _with_proofs(self, leaves: DataFrame, split_by: str) -> DataFrame:
        """Add ``subroot`` and ``proof`` to rows that identify a leaf by ``tree`` and ``place``."""
        fanout = self.layout.fanout
        slots = self.layout.slots

        def siblings_sql(op: str) -> str:
            sibling_exprs = (
                f"IF({i} {op} place % {fanout}, above.{slot}, NULL)"
                for i, slot in enumerate(slots)
            )
            return f"concat_ws('', {', '.join(sibling_exprs)})"

        def as_parents(runs: DataFrame) -> DataFrame:
            return runs.select(
                "tree", "run", F.struct("nodes", *slots, "subroot", "proof")
            ).toDF(*join_keys, "above")

        def as_children(nodes: DataFrame, tree_sql: str, index_sql: str) -> DataFrame:
            column_exprs = {
                "parent_tree": tree_sql,
                "parent_run": f"{index_sql} DIV {fanout}",
                "place": index_sql,
            }
            return nodes.withColumns(
                {name: F.expr(sql) for name, sql in column_exprs.items()}
            )

        join_keys = ["parent_tree", "parent_run"]
        step = f"struct({siblings_sql('<')} AS before, {siblings_sql('>')} AS after)"
        proof = F.expr(
            f"IF(above.nodes = 1, above.proof, concat(array({step}), above.proof))"
        )
        runs = self._runs(self.levels - 1).selectExpr(
            "*", "string(NULL) AS subroot", f"{_EMPTY_PROOF} AS proof"
        )
        for level in reversed(range(self.levels - 1)):
            is_subroot_level = level == self.group_levels - 1
            children = as_children(
                self._runs(level),
                *(("0L", "tree") if is_subroot_level else ("tree", "run")),
            )
            subroot = F.col("digest" if is_subroot_level else "above.subroot")
            runs = children.join(as_parents(runs), join_keys).withColumns(
                {"subroot": subroot, "proof": proof}
            )
        joined = lookup_join(
            as_children(leaves, "tree", "place"),
            as_parents(runs),
            join_keys,
            "left",
            split_by=split_by,
        )
        return joined.select(*leaves.columns, "above.subroot", proof.alias("proof"))


def write_manifest(
    df: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Build the manifest of ``df`` and write it to a new folder.

    Within a group, leaves are sorted by key, nulls first, and then by digest. Each run of ``fanout`` nodes, including a
    shorter final run, is replaced with the hash of its hex digests until only the subroot remains. Subroots are sorted
    by group, nulls first, and reduced to the root in the same way.

    Every row becomes a leaf, including duplicates. Null and empty values hash differently, texts are hashed without
    truncation, other columns are ignored, and empty input gives a manifest with no leaves or root.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        leaves, num_groups, max_group_size = _index_leaves(df, layout)
        nodes = store(leaves, f"{folder}/leaves").withColumnRenamed("leaf", "digest")
        subroots, group_levels = _write_levels(
            nodes, max_group_size, layout, folder, first=0
        )
        nodes = subroots.selectExpr(
            "0L AS tree", "tree AS place", f"{num_groups}L AS nodes", "digest"
        )
        root_df, levels = _write_levels(
            nodes, num_groups, layout, folder, first=group_levels
        )
    root = root_df.first().digest if num_groups else None
    metadata = {
        "layout": asdict(layout),
        "group_levels": group_levels,
        "levels": levels,
        "root": root,
    }
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(metadata, indent=2))
    return Manifest.open(spark, folder)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its inclusion proof, so a row can be verified without the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _length_prefixed(field: str) -> Column:
    text = F.col(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the inputs, with ``surplus`` as the left count minus the right."""
    signed = left.withColumn("sign", F.lit(1)).union(
        right.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.expr("sum(sign) AS surplus"))
        .filter("surplus != 0")
    )


def _index_leaves(df: DataFrame, layout: TreeLayout) -> tuple[DataFrame, int, int]:
    """Return the indexed leaves, the number of trees and the size of the largest tree.

    Each leaf gets its ``tree``, that tree's size (``nodes``) and its index in the tree (``place``). All leaves are
    numbered in one range-partitioned sort, so large groups and heavily duplicated rows do not cause skew.
    """
    hashed = df.select(
        F.col(layout.key).cast("bigint"),
        layout.group,
        layout.leaf(),
        F.monotonically_increasing_id(),
    )
    ordered = with_global_position(
        stage(hashed.toDF("key", "owner", "leaf", "row_no")),
        "owner",
        "key",
        "leaf",
        "row_no",
    )
    ordered = ordered.withColumn("owner", _length_prefixed("owner"))
    group_ranges, totals = stage_with_totals(
        ordered.groupBy("owner").agg(
            F.expr("min(position) AS start"), F.expr("count(*) AS nodes")
        ),
        groups="count(*)",
        largest="coalesce(max(nodes), 0)",
    )
    trees = with_global_position(group_ranges, "start").withColumnRenamed(
        "position", "tree"
    )
    joined = lookup_join(ordered, trees, ["owner"], "inner", split_by="position")
    leaves = joined.selectExpr(
        "key", "leaf", "tree", "nodes", "position - start AS place"
    )
    return leaves, totals["groups"], totals["largest"]


def _write_levels(
    nodes: DataFrame, max_width: int, layout: TreeLayout, folder: str, first: int
) -> tuple[DataFrame, int]:
    """Write each tree's levels and return the roots and the next level number. Single-node trees are not rehashed."""
    fanout = layout.fanout
    slots = layout.slots
    level = first
    pivot_exprs = [
        F.expr(f"max(IF(place % {fanout} = {i}, digest, NULL)) AS {slot}")
        for i, slot in enumerate(slots)
    ]
    parent_digest = F.expr(
        f"IF(nodes = 1, slot_0, sha2(concat_ws('', {', '.join(slots)}), 256))"
    )
    while max_width > 1 or level == first:
        runs = nodes.groupBy("tree", F.expr(f"place DIV {fanout} AS run"), "nodes").agg(
            *pivot_exprs
        )
        runs = store(
            runs.withColumn("digest", parent_digest), f"{folder}/level-{level}"
        )
        nodes = runs.selectExpr(
            "tree",
            "run AS place",
            f"(nodes + {fanout - 1}) DIV {fanout} AS nodes",
            "digest",
        )
        max_width = -(-max_width // fanout)
        level = level + 1
    return nodes, level
