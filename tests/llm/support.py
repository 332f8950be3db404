"""Synthetic text generators and plain Python helpers for this package's tests."""

import random
from collections.abc import Iterable

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de fi go hu ja ke li mo nu på ré si tö vu xa ye zi".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for word in random_words(seed, num_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in names))


def make_documents(spark, texts: dict, *conflicting_columns: str):
    """Build documents from ``texts`` (keyed by ID), adding a null ID, a duplicate row, a null-text duplicate and conflicting columns."""
    first_id = next(iter(texts))
    edge_case_rows = [
        (None, texts[first_id]),
        (first_id, texts[first_id]),
        (first_id, None),
    ]
    return with_conflicting_columns(
        spark.createDataFrame([*texts.items(), *edge_case_rows], DOCUMENTS_SCHEMA),
        *conflicting_columns,
    )


def count_sketch_comparisons(caplog) -> int:
    """Return the number of pairwise sketch comparisons reported in the captured logs."""
    return sum(
        record.args["tests"]
        for record in caplog.records
        if record.name == "sitecorpus.llm.similar_sets"
    )
