import re
from itertools import combinations

import pytest

from sitecorpus.llm import queries, similar_sets
from sitecorpus.llm.inputs import read
from sitecorpus.llm.jaccard_join import cluster_similar_documents
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    components,
    make_documents,
    apply_random_edits,
    random_text,
    count_sketch_comparisons,
    random_words,
)


def brute_force(texts: dict, width: int = 5, percent: int = 80) -> dict:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            b" ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    component_ids = components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def test_edge_case_documents(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = random_text(1, 150_000)
    texts = {
        3: " ".join(words),
        2: " ".join(words[:84]),
        1: " ".join(words[21:]),
        4: None,
        5: "",
        6: " \t\n",
        7: "Two  WORDS",
        -8: "two\x0bwords\n",
        9: "two words",
        10: "Å",
        11: "å",
        12: "a\0",
        13: "a",
        14: "ha " * 900,
        15: "ha " * 5,
        16: "ha " * 4,
        17: long_text,
        1 << 60: apply_random_edits(long_text, 2, 900),
        19: "x" * 1_000_000,
    }
    result = by_id(
        cluster_similar_documents(
            make_documents(spark, texts, "band", "node", "component_id", "digest")
        )
    )
    assert result == brute_force(texts)
    assert (
        result[3].component_id,
        result[1].component_id,
        result[1 << 60].component_id,
    ) == (2, 1, 17)


@pytest.mark.parametrize(
    ("width", "percent", "crowd"),
    [(5, 80, 1000), (1, 45, 1000), (5, 80, 3), (1, 45, 3)],
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, width, percent, crowd
):
    monkeypatch.setattr(similar_sets, "CROWD", crowd)
    monkeypatch.setattr(similar_sets, "GROUP_TESTS", 1)
    chain_words = random_words(1, 400)
    shared_passage = random_text(2, 70)
    corpus = [" ".join(chain_words[start : start + 70]) for start in range(0, 300, 7)]
    corpus += [
        apply_random_edits(random_text(3, 130), seed, seed % 6) for seed in range(200)
    ]
    corpus += [
        f"{shared_passage} {random_text(seed, 5 + seed % 25)}"
        for seed in range(300, 360)
    ]
    corpus += [
        apply_random_edits(random_text(size, size), seed, 1)
        for size in range(5, 70, 3)
        for seed in (1, 2)
    ]
    texts = {i * 7919 % 1009: text for i, text in enumerate(corpus)}
    assert by_id(
        cluster_similar_documents(make_documents(spark, texts), width, percent)
    ) == brute_force(texts, width, percent)


def test_templated_documents_avoid_all_pairs_comparison(spark, caplog):
    texts = {
        doc_id: f"{random_text(0, 200)} {random_text(doc_id + 1, 35)}"
        for doc_id in range(4000)
    }
    texts[4000] = (
        f"{random_text(0, 200)} {random_text(3000, 25)} {random_text(4001, 10)}"
    )
    with caplog.at_level("INFO", similar_sets.__name__):
        result = cluster_similar_documents(
            spark.createDataFrame(list(texts.items()), DOCUMENTS_SCHEMA)
        )
    assert [row[::2] for row in result.filter("doc_id != component_id").collect()] == [
        (4000, 2999)
    ]
    assert count_sketch_comparisons(caplog) < 20 * len(texts)


def test_empty_input(spark):
    assert (
        cluster_similar_documents(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_near_copies_query_on_sample_data(spark, sample):
    texts = dict(
        read(spark, sample.folder, "documents").select("doc_id", "text").collect()
    )
    assert by_id(queries.near_copies(spark, sample.folder)) == brute_force(texts)
