import numpy as np
import pytest

from sitecorpus.llm import decontamination, queries
from sitecorpus.llm.decontamination import (
    LeakRule,
    decontaminate,
    find_leaks,
    split_answers,
)
from sitecorpus.llm.inputs import read
from sitecorpus.llm.wand import BlockMaxIndex
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def overlaps_if_contaminated(
    text: list[str], question: list[str], answer: list[str], ngram: int
) -> tuple | None:
    item = question + answer
    doc_ngrams = {tuple(text[i : i + ngram]) for i in range(len(text))}
    match_starts = [
        i
        for i in range(len(item) - ngram + 1)
        if tuple(item[i : i + ngram]) in doc_ngrams
    ]
    covered = {i + offset for i in match_starts for offset in range(ngram)}
    question_matches = sum(i < len(question) for i in covered)
    overlaps = question_matches / max(len(question), 1), (
        len(covered) - question_matches
    ) / max(len(answer), 1)
    return (
        overlaps
        if len(covered) >= 40
        or max(overlaps) >= 0.5
        and len(covered) >= min(10, len(item))
        else None
    )


@pytest.mark.parametrize(("items", "threshold"), [(1, 0.2), (70, 0.3), (3000, 0.6)])
def test_block_max_wand_matches_exhaustive_scoring(items, threshold):
    rng = np.random.default_rng(items)
    term_probs = 2 / np.arange(2, 202)
    weights = (
        (rng.random((items, 200)) < term_probs)
        * rng.random((items, 200))
        * np.log(1.1 / term_probs)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = rng.random((300, 200)) < 4 * term_probs
    item_ids, term_ids = np.nonzero(weights)
    index = BlockMaxIndex(term_ids, item_ids, weights[item_ids, term_ids])
    query_ids, term_ids = np.nonzero(query_matrix)
    hits = index.search(
        np.tile(query_ids, 2),
        np.tile(index.vocabulary.get_indexer(term_ids), 2),
        threshold,
    )
    scores = query_matrix @ weights.T
    assert sorted(zip(*hits[:2])) == list(zip(*np.nonzero(scores >= threshold)))
    assert len(hits[2]) and np.allclose(hits[2], scores[hits[:2]])


@pytest.mark.parametrize("shard_words", [10**6, 500])
def test_finds_leaks_in_edge_case_rows(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    question = random_text(1, 30)
    answer = random_text(2, 14)
    essay = random_text(3, 900)
    items = [
        (1, question, answer),
        (2, essay, None),
        (3, "yes", "no"),
        (4, None, None),
        (None, random_text(9, 20), ""),
    ]
    items += [
        items[0],
        *((item_id, random_text(item_id, 20), "seven") for item_id in range(10, 30)),
    ]
    texts = {
        1: f"{random_text(100, 90)} {question} {answer} {random_text(101, 50)}",
        2: f"“{question.upper().replace(' ', ', ')}”",
        3: f"{random_text(102, 200_000)} {apply_random_edits(question, 4, 1)}\n{answer}",
        4: " ".join(essay.split()[400:480]),
        5: " ".join(sorted(f"{question} {answer}".split())),
        6: f"yes no {random_text(9, 20)} {' '.join(question.split()[:7])}",
        7: None,
        8: "",
    }
    docs = make_documents(spark, texts, "score", "item_id")
    items = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "chunk"
    )
    leaks = by_id(find_leaks(docs, items))
    assert {doc_id: leak.item_id for doc_id, leak in leaks.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 2,
    }
    assert leaks[1][2:] == pytest.approx((1, 1, 1)) and leaks[2].answer_overlap == 0
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and set(by_id(clean_docs)) == {
        None,
        5,
        6,
        7,
        8,
    }


def test_finds_item_at_every_offset(spark):
    texts = [
        (
            offset,
            f"{random_text(offset + 9, offset)} {random_text(1, 32)} {random_text(5, offset % 3)}",
        )
        for offset in range(260)
    ]
    leaks = find_leaks(
        spark.createDataFrame(texts, DOCUMENTS_SCHEMA),
        spark.createDataFrame([(1, random_text(1, 32), "")], ITEMS_SCHEMA),
    )
    assert [leak.question_overlap for leak in leaks.collect()] == [1] * 260


@pytest.mark.parametrize(("ngram", "shard_words"), [(5, 10**6), (5, 200), (20, 10**6)])
def test_partial_and_fragmented_overlaps_match_brute_force(
    spark, monkeypatch, ngram, shard_words
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    # Generate synthetic benchmark items and documents containing excerpts of them.
    lengths = [(20, 0), (40, 12), (33, 20), (58, 1), (4, 3), (150, 8)]
    items = [
        (random_words(seed, question_len), random_words(seed + 50, answer_len))
        for seed, (question_len, answer_len) in enumerate(lengths)
    ]
    items.append((["ha"] * 12 + random_words(70, 10), items[1][1]))
    excerpts = []
    for item in (question + answer for question, answer in items):
        for start in range(len(item)):
            excerpts += [item[start : start + length] for length in (9, 10, 20, 30, 40)]
            excerpts.append(
                [
                    word
                    for i in range(start, len(item), 9)
                    for word in item[i : i + 5] + random_words(80, 140)
                ]
            )
    texts = [
        random_words(90, i % 150) + excerpt + random_words(91, i % 3)
        for i, excerpt in enumerate(excerpts)
    ]
    expected = {
        (doc_id, item_id): overlaps
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlaps := overlaps_if_contaminated(text, *item, ngram))
    }
    leaks = find_leaks(
        spark.createDataFrame(list(enumerate(map(" ".join, texts))), DOCUMENTS_SCHEMA),
        spark.createDataFrame(
            [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
            ITEMS_SCHEMA,
        ),
        LeakRule(ngram=ngram),
    ).collect()
    assert len(leaks) == len(expected) > 200
    assert {leak[:2]: leak[3:] for leak in leaks} == expected
    assert all(0 < leak.score < 1 + 1e-9 for leak in leaks)


def test_queries_every_passage_even_without_leaks(spark, caplog):
    docs = spark.createDataFrame(
        [(count, random_text(count, 40 + 96 * count)) for count in (1, 2, 50)],
        DOCUMENTS_SCHEMA,
    )
    with caplog.at_level("INFO", decontamination.__name__):
        assert (
            find_leaks(
                docs,
                spark.createDataFrame([(1, random_text(99, 64), "")], ITEMS_SCHEMA),
            ).collect()
            == []
        )
    assert "Searched 2 chunks with 53 passages" in caplog.text


def test_empty_input(spark):
    docs = spark.createDataFrame([(1, random_text(1, 20))], DOCUMENTS_SCHEMA)
    items = spark.createDataFrame([(1, "a b", "c")], ITEMS_SCHEMA)
    assert (
        find_leaks(docs, items.limit(0)).collect()
        == find_leaks(docs.limit(0), items).collect()
        == []
    )


def test_split_answers_uses_last_sentence_as_answer(spark):
    items = spark.createDataFrame(
        [(1, "One. Two? Three. "), (2, "Just one."), (3, None)], ["item_id", "text"]
    )
    assert split_answers(items).collect() == [
        (1, "One. Two? ", "Three. "),
        (2, "Just one.", ""),
        (3, None, None),
    ]


def test_benchmark_leaks_query_on_sample_data(spark, sample):
    items = [item.text for item in read(spark, sample.folder, "benchmark").collect()]
    docs = read(spark, sample.folder, "documents").collect()
    expected = {doc.doc_id: any(item in doc.text for item in items) for doc in docs}
    result = by_id(queries.benchmark_leaks(spark, sample.folder))
    assert (
        any(expected.values())
        and {doc_id: row.contaminated for doc_id, row in result.items()} == expected
    )
