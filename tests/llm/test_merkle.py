from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from sitecorpus.llm.inputs import TABLE_SCHEMAS
from sitecorpus.llm.merkle import TreeLayout, Manifest, root_from_proof, write_manifest
from sitecorpus.runtime.session import session_settings
from tests.llm.support import by_id, random_text, with_conflicting_columns


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each input node's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fanout
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + fanout]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[node_index : node_index + fanout])
            for node_index in range(0, len(nodes), fanout)
        ], leaves_per_node * fanout
    return nodes[0], proofs


def brute_force(rows: list[tuple], fanout: int = 8) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (doc_id, leaf hash, subtree root, proof) tuple for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_hash(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree([leaf_hash(*row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return root, [
        (row[0], leaf_hash(*row), subroot, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def collect_proofs(proofs) -> list[tuple]:
    return sorted(
        ((*row[:3], list(map(tuple, row.proof))) for row in proofs.collect()), key=repr
    )


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, TABLE_SCHEMAS["documents"]),
        "key",
        "leaf",
        "place",
        "position",
        "proof",
    )


@pytest.mark.parametrize("fanout", [3, 8])
def test_edge_case_rows_across_group_sizes(spark, tmp_path, fanout):
    group_sizes = {
        None: 2,
        "": 1,
        "-": 8,
        "en": 65,
        "Z": 9,
        "é": 64,
        "\uffff": 1,
        "😀": 3,
        "sv": 7,
    }
    rows = [
        (i * 37 % 101 - 50, f"text {i}", lang, "web", i)
        for lang, size in group_sizes.items()
        for i in range(size)
    ]
    rows += [
        (7, text, "sv", None, None) for text in (None, "", "-", random_text(1, 100_000))
    ]
    rows += [rows[0]] * 2 + [(None,) * 5]
    write_manifest(table(spark, rows), tmp_path, TreeLayout(fanout=fanout))
    manifest, (root, expected) = Manifest.open(spark, tmp_path), brute_force(
        rows, fanout
    )
    proofs = manifest.proofs()
    assert manifest.root == root and collect_proofs(proofs) == sorted(
        expected, key=repr
    )
    assert proofs.select(root_from_proof("leaf", "proof")).distinct().collect() == [
        (root,)
    ]


def test_audit_detects_modified_and_unknown_rows_among_duplicates(
    spark, tmp_path, nothing_is_small
):
    rows = [
        (doc_id, f"text {doc_id}", "sv" if doc_id % 9 else "en", "web", 6)
        for doc_id in range(300)
    ]
    rows += [rows[5]] * 150 + [(8, "a namesake", "sv", "web", 6)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_manifest(table(spark, rows), tmp_path)
    assert manifest.root == brute_force(rows)[0]
    # Synthetic rows that simulate tampering.
    tampered_rows = [
        (1, "TEXT 1", "sv", "web", 6),
        (2, "text 2", "en", "web", 6),
        (999, "", "sv", "web", 0),
        (None,) * 5,
    ]
    audited = manifest.audit(table(spark, rows + tampered_rows)).collect()
    failed = {row.doc_id: row for row in audited if not row.verified}
    assert len(audited) == len(rows + tampered_rows) and sum(
        row.verified for row in audited
    ) == len(rows)
    assert {doc_id: row.leaf for doc_id, row in failed.items()} == {
        1: leaf_hash(*rows[1]),
        2: leaf_hash(*rows[2]),
        999: None,
        None: None,
    }


def expected_changes(new_rows: list[tuple], old_rows: list[tuple]) -> set[tuple]:
    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((new_rows, old_rows), (old_rows, new_rows))
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return {
        (key, added[key], removed[key], change_types[key in added, key in removed])
        for key in added | removed
    }


def test_manifest_diff_reports_deleted_duplicated_and_updated_rows(
    spark, tmp_path, request
):
    old_rows = [
        (doc_id, f"text {doc_id}", "sv" if doc_id % 5 else "en", "web", 6)
        for doc_id in range(40)
    ]
    old_rows += [old_rows[11]] * 24 + [(None,) * 5]
    # Simulate deletes and updates. Deleting eight duplicates removes one full group of sibling leaves.
    new_rows = [
        *old_rows[:2],
        (2, None, "sv", "web", 6),
        *old_rows[3:38],
        (38, "text 38", "de", "web", 6),
        *old_rows[40:56],
        old_rows[35],
    ]
    old_manifest, new_manifest, empty_manifest = (
        write_manifest(table(spark, rows), tmp_path / str(i))
        for i, rows in enumerate((old_rows, new_rows, []))
    )
    assert new_manifest.changes_since(new_manifest).collect() == []
    assert set(
        empty_manifest.changes_since(old_manifest).collect()
    ) == expected_changes([], old_rows)
    request.getfixturevalue("nothing_is_small")
    assert set(new_manifest.changes_since(old_manifest).collect()) == expected_changes(
        new_rows, old_rows
    )


def test_manifest_diff_rejects_mismatched_fields():
    left, right = (
        Manifest(None, "", layout, 1, 2, None)
        for layout in (TreeLayout(), TreeLayout(fields=("doc_id", "lang")))
    )
    with pytest.raises(ValueError, match="same key and fields"):
        left.changes_since(right)


def test_single_leaf_is_root(spark, tmp_path):
    row = (1, "text", "sv", "web", 4)
    audited = write_manifest(table(spark, [row]), tmp_path).audit(table(spark, [row]))
    assert by_id(audited)[1] == (
        1,
        leaf_hash(*row),
        leaf_hash(*row),
        [],
        leaf_hash(*row),
        True,
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = write_manifest(table(spark, []), tmp_path)
    assert (
        manifest.root is None
        and manifest.proofs().collect()
        == manifest.audit(table(spark, [])).collect()
        == []
    )
    assert (
        not manifest.audit(table(spark, [(1, "text", "sv", "web", 4)])).first().verified
    )


@pytest.mark.parametrize("settings", [{"fanout": 1}, {"fields": ("text",)}])
def test_rejects_invalid_layouts(settings):
    with pytest.raises(ValueError):
        TreeLayout(**settings)
