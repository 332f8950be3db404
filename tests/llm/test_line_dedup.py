import random
from itertools import combinations
from string import ascii_lowercase

import pytest

from sitecorpus.llm import queries, similar_sets
from sitecorpus.llm.line_dedup import dedupe_lines, with_lines_restored
from sitecorpus.llm.line_hashing import LineSimilarity, VectorisedLineSimilarity
from sitecorpus.runtime import staging
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    components,
    make_documents,
    apply_random_edits,
    random_text,
    count_sketch_comparisons,
)
from tests.support import collect_shuffle_metrics, write_tables

parametrize_implementations = pytest.mark.parametrize(
    "form", [LineSimilarity, VectorisedLineSimilarity]
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def similarity(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap)


def brute_force(texts: dict) -> dict:
    lines = {
        doc_id: text.split("\n") for doc_id, text in texts.items() if text is not None
    }
    shingle_sets = {
        (doc_id, i): shingles(line)
        for doc_id in lines
        for i, line in enumerate(lines[doc_id])
        if line.strip()
    }
    component_ids = components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ),
    )
    result = {doc_id: (None, 0, 0) for doc_id in texts}
    for doc_id, doc_lines in lines.items():
        retained_lines = [
            line
            for i, line in enumerate(doc_lines)
            if component_ids.get((doc_id, i), (doc_id, i)) == (doc_id, i)
        ]
        result[doc_id] = (
            "\n".join(retained_lines),
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
        )
    return result


def found(df) -> dict:
    return {
        doc_id: (row.text, row.n_lines, row.n_removed)
        for doc_id, row in by_id(df).items()
    }


@parametrize_implementations
def test_edge_case_documents(spark, form):
    line = random_text(1, 60)
    long_line = random_text(2, 30_000)
    texts = {
        4: f"{line}\n\n{random_text(3, 20)}\n \nHome",
        -2: f"Home\n{apply_random_edits(line, 1, 1)}\nHome",
        5: f"{apply_random_edits(line, 2, 20)}\n\n",
        6: None,
        7: "",
        8: "Home",
        9: "Hem\n😀😀\n😀😀\r",
        10: "ha " * 500,
        11: "ha " * 5,
        12: long_line,
        1 << 60: f"{apply_random_edits(long_line, 3, 50)}\nlast words",
    }
    result = dedupe_lines(
        make_documents(spark, texts, "kept", "lines", "line", "n_removed"), form()
    )
    assert found(result) == brute_force(texts)
    assert {(row.kept, row.lines, row.line) for row in result.collect()} == {
        ("mine", "mine", "mine")
    }
    assert found(result)[1 << 60][0] == "last words"


def test_chains_and_frequent_line_variants_match_brute_force(spark, nothing_is_small):
    chain_text = random_text(1, 300)
    corpus = [chain_text[start : start + 400] for start in range(0, 900, 25)]
    corpus += [
        f"All rights reserved\n{apply_random_edits(random_text(2, 50), seed, seed % 5)}\n{random_text(seed, 9)}"
        for seed in range(3, 260)
    ]
    texts = {i * 7919 % 1009: text for i, text in enumerate(corpus)}
    assert found(
        dedupe_lines(make_documents(spark, texts), LineSimilarity(bands=16, rows=2))
    ) == brute_force(texts)


@parametrize_implementations
def test_default_lsh_bands_have_high_recall_and_no_false_positives(spark, form):
    pairs = [
        (
            random_text(seed, 15 + seed % 40),
            apply_random_edits(random_text(seed, 15 + seed % 40), -seed - 999, 2),
        )
        for seed in range(900)
    ]
    result = found(
        dedupe_lines(
            spark.createDataFrame(
                list(enumerate(map("\n".join, pairs))), DOCUMENTS_SCHEMA
            ),
            form(),
        )
    )
    similar_ids = {
        doc_id
        for doc_id, (a, b) in enumerate(pairs)
        if similarity(shingles(a), shingles(b)) >= 0.8
    }
    detected_ids = {doc_id for doc_id, (_, _, n_removed) in result.items() if n_removed}
    assert (
        len(similar_ids) > 200
        and detected_ids <= similar_ids
        and len(detected_ids) >= 0.98 * len(similar_ids)
    )


@parametrize_implementations
def test_short_lines_meet_expected_lsh_recall(spark, form):
    # Synthetic lines of 10 to 40 characters, each paired with a copy that appends a character or replaces the last one.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(ascii_lowercase, k=10 + i % 31)) for i in range(12_400)
    ]
    pairs = [(line, line[: len(line) - i % 2] + "!") for i, line in enumerate(lines)]
    result = found(
        dedupe_lines(
            spark.createDataFrame(
                list(enumerate(map("\n".join, pairs))), DOCUMENTS_SCHEMA
            ),
            form(),
        )
    )
    detected_ids = {doc_id for doc_id, (_, _, n_removed) in result.items() if n_removed}
    scores = [similarity(shingles(a), shingles(b)) for a, b in pairs]
    similar_ids = {doc_id for doc_id, score in enumerate(scores) if score >= 0.8}
    borderline_ids = {doc_id for doc_id in similar_ids if scores[doc_id] < 0.85}
    assert detected_ids <= similar_ids and len(borderline_ids) > 1000
    recall = len(detected_ids) / len(similar_ids), len(
        detected_ids & borderline_ids
    ) / len(borderline_ids)
    assert recall[0] >= 0.995 and recall[1] >= 0.98, recall


def test_templated_lines_avoid_all_pairs_comparison(spark, caplog):
    rng = random.Random(0)
    names = ["".join(rng.choices(ascii_lowercase, k=14)) for _ in range(4000)]
    docs = spark.createDataFrame(
        list(
            enumerate(
                f"{random_text(1, 8)} {name} {random_text(2, 8)}" for name in names
            )
        ),
        DOCUMENTS_SCHEMA,
    )
    with caplog.at_level("INFO", similar_sets.__name__):
        assert dedupe_lines(docs).filter("n_removed > 0").count() == 0
    assert count_sketch_comparisons(caplog) < 100 * len(names)


def test_unique_lines_query_on_sample_data(spark, sample, tmp_path):
    texts = {row.doc_id: row.text for row in sample["documents"][:120]}
    result = found(
        queries.unique_lines(
            spark, write_tables(tmp_path, documents=texts.items()).folder
        )
    )
    assert result == brute_force(texts) and any(
        n_removed for *_, n_removed in result.values()
    )


def test_restores_lines_only_from_matching_original_text(spark):
    originals = {
        1: "a\nb\nc",
        2: "a\nb",
        3: "other\nlines",
        4: "a\n\nb",
        5: "a",
        6: None,
    }
    deduped_texts = {1: "a\nc", 2: "a\nb", 3: "a", 4: "", 5: None, 6: "a", 7: "a"}
    docs = spark.createDataFrame(list(deduped_texts.items()), DOCUMENTS_SCHEMA)
    expected = {
        doc_id: (doc_id, text, False) for doc_id, text in deduped_texts.items()
    } | {1: (1, "a\nb\nc", True)}
    assert (
        by_id(
            with_lines_restored(
                docs, make_documents(spark, originals, "original", "restored")
            )
        )
        == expected
    )


def test_shingle_hashes_are_packed_before_collect_list(spark, capsys):
    line = random_text(1, 60)
    shingle_sets = LineSimilarity().with_shingle_sets(
        spark.createDataFrame([(1, line)], "node bigint, value string")
    )
    shingle_sets.explain()
    assert "collect_list(array(" not in capsys.readouterr().out
    assert len(shingle_sets.first()["items"]) == len(shingles(line))


def test_retained_line_numbers_are_shuffled_as_scalars_not_arrays(spark, monkeypatch):
    shuffle_metrics = []
    original_store = staging.store

    def store_spy(df, *args):
        if df.columns == ["doc_id", "kept"]:
            shuffle_metrics.extend(collect_shuffle_metrics(df.select("*")))
        return original_store(df, *args)

    monkeypatch.setattr(staging, "store", store_spy)
    texts = {1: "one\ntwo", 2: "two\nthree"}
    assert found(dedupe_lines(make_documents(spark, texts))) == brute_force(texts)
    assert shuffle_metrics == [(["doc_id", "line_no"], 3)]


def test_empty_input(spark):
    assert dedupe_lines(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
