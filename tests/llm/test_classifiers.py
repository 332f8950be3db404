import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitecorpus.llm import quality, queries, toxicity
from sitecorpus.llm.inputs import TABLE_SCHEMAS, read
from sitecorpus.llm.training import collect_labelled_sample, sigmoid
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
DOCUMENTS_WITH_LANG_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
EDGE_CASE_ROWS = [(-1, None, None), (-2, "", "sv"), (-2, "", "sv"), (None, "!!", "xx")]

# Synthetic insult for testing. The words are toxic only in this order.
INSULT, HARMLESS = "you turnip", "turnip you"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.98),
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.99),
    ],
)
def test_held_out_accuracy(
    spark, large_sample, query, label, folds, fold, threshold, accuracy
):
    rows = by_id(query(spark, large_sample.folder))
    assert len(rows) == read(spark, large_sample.folder, "documents").count()
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = [
        row
        for row in read(spark, large_sample.folder, "labels").collect()
        if rows[row.doc_id].held_out
    ]
    assert (
        np.mean([rows[row.doc_id].predicted == row[label] for row in labels])
        >= accuracy
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path, query
):
    def compute_scores(name, flipped_ids):
        docs = [
            (
                n,
                f"{random_text(n, 9)} {INSULT * (n % 2)}",
                f"{name}{n % 2}",
                f"{name}{n % 3}",
                60,
            )
            for n in range(90)
        ]
        labels = [(n, *[n % 2 ^ (n in flipped_ids)] * 2) for n in range(90)]
        for table, rows in (("documents", docs), ("labels", labels)):
            spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        return by_id(
            query(spark, f"{tmp_path}/{name}").select("doc_id", "held_out", "score")
        )

    baseline = compute_scores("first", flipped_ids=())
    perturbed = compute_scores(
        "second", flipped_ids={key for key, row in baseline.items() if row.held_out}
    )
    assert [perturbed[key].score for key in baseline] == pytest.approx(
        [row.score for row in baseline.values()], abs=1e-6
    )


def test_cnn_matches_naive_convolution():
    texts = pa.array([random_text(seed, seed * 7 % 40) for seed in range(30)])
    encoded_docs = toxicity.encode_each(texts)
    model = toxicity.fit_network(encoded_docs, np.arange(30) % 2)
    expected = []
    for indices in encoded_docs:
        vectors = np.vstack(
            [model.embeddings[indices].sum(axis=1), np.zeros((2, toxicity.DIMENSIONS))]
        )
        max_pooled = [
            max(weights @ vectors[i : i + 3].ravel() for i in range(len(indices)))
            for weights in model.filters
        ]
        expected += list(
            sigmoid(
                np.maximum(max_pooled + model.filter_bias, 0) @ model.output
                + model.output_bias
            )
        )
    assert model.scores(texts) == pytest.approx(expected, abs=1e-5)


def test_threshold_tuning_breaks_ties_by_highest_threshold(spark):
    rows = [("sv", 0.9005, 1), ("sv", 0.7005, 0), ("sv", 0.5005, 0), ("sv", 0.3005, 1)]
    labelled_df = spark.createDataFrame(rows, "lang string, score double, label int")
    assert toxicity._tune_thresholds(labelled_df, 1).first().threshold == pytest.approx(
        0.8005
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.createDataFrame(
        [(n, "x" * 10 * n) for n in range(50)] * 2, DOCUMENTS_SCHEMA
    )
    labels = spark.createDataFrame(
        [(n, n % 3) for n in range(99)] + [(0, 1), (None, 1), (1, None)], LABELS_SCHEMA
    )

    def draw_sample(df, max_rows, max_bytes):
        ids, targets = collect_labelled_sample(
            df, labels, lambda batch: batch["doc_id"].to_pylist(), max_rows, max_bytes
        )
        return list(zip(ids, targets))

    sample = draw_sample(docs, 20, 3000)
    assert 5 < len(sample) < 20 and sum(10 * doc_id for doc_id, _ in sample) <= 3000
    assert sample == draw_sample(docs.repartition(5), 20, 3000)
    assert dict(draw_sample(docs, 99, 10**6)) == {
        n: n % 3 for n in range(50) if n % 3 < 2
    } | {0: 1}


def test_cnn_learns_word_order_and_does_not_truncate_text():
    labels = np.arange(600) % 2
    texts = [
        f"{random_text(n, n % 9)} {INSULT if n % 2 else HARMLESS} {random_text(n + 999, n % 7)}"
        for n in range(600)
    ]
    model = toxicity.fit_network(
        toxicity.encode_each(pa.array(texts[:500])), labels[:500]
    )
    assert np.mean((model.scores(pa.array(texts[500:])) > 0.5) == labels[500:]) > 0.95
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts[:40]]
    assert model.scores(pa.array(texts[:40])) == pytest.approx(
        unbatched_scores, abs=1e-5
    )
    prefix_lengths = [9, 4091, 4092, 4093, 4094, 4095, 4096, 200_000]
    scores = model.scores(
        pa.array([f"{'ba ' * length}{INSULT} ba ba ba" for length in prefix_lengths])
    )
    assert scores[0] > 0.5 and scores == pytest.approx(scores[0], abs=1e-5)


def test_thresholds_are_tuned_per_language(spark, nothing_is_small):
    # "mild" is toxic in only one language, so no single threshold works for both.
    examples = [
        ("calm", "sv", 0),
        ("mild", "sv", 1),
        ("calm", "fi", 0),
        ("mild", "fi", 0),
        ("harsh", "fi", 1),
    ] * 40
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(examples)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + EDGE_CASE_ROWS, DOCUMENTS_WITH_LANG_SCHEMA),
        "score",
        "label",
        "threshold",
    )
    labels = spark.createDataFrame(
        [(doc_id, example[2]) for doc_id, example in enumerate(examples)] + [(-1, 0)],
        LABELS_SCHEMA,
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels), labels
    ).collect()
    actual = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS)
    assert [actual[doc_id].flagged for doc_id in range(len(examples))] == [
        bool(example[2]) for example in examples
    ]
    assert (actual[1].score, actual[-1].score) == pytest.approx(
        (actual[3].score, actual[-2].score)
    )
    assert actual[-1].threshold == actual[None].threshold == 0.7


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, (7, 5))
    values = rng.random(7)
    pairwise_sum = sum(
        weights[i, 1:] @ weights[j, 1:] * values[i] * values[j]
        for i, j in combinations(range(7), 2)
    )
    actual = quality.forward(
        weights,
        np.array([0.2]),
        quality.SparseFeatures(np.arange(7), values, np.array([7])),
    )[0]
    assert actual == pytest.approx(sigmoid(0.2 + weights[:, 0] @ values + pairwise_sum))


def test_factorization_machine_learns_word_metadata_interaction(spark):
    examples = [
        ("hej", "sv", 1),
        ("hej", "fi", 0),
        ("moi", "sv", 0),
        ("moi", "fi", 1),
    ] * 30
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(examples)]
    rows += [*EDGE_CASE_ROWS, (-3, random_text(1, 200_000), "sv"), (-4, None, "sv")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_WITH_LANG_SCHEMA),
        "score",
        "label",
        "metadata",
    )
    labels = spark.createDataFrame(
        [(doc_id, example[2]) for doc_id, example in enumerate(examples)], LABELS_SCHEMA
    )
    model = quality.train_quality(docs, labels, metadata=["lang"])
    scored = quality.score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[doc_id]) for doc_id in range(4)] == [1, 0, 0, 1] and scores[
        -4
    ] == scores[-2]
    filtered_df = quality.filter_by_quality(docs, model, 0.5).filter(
        "doc_id BETWEEN 0 AND 3"
    )
    assert {key: row.score for key, row in by_id(filtered_df).items()} == {
        0: "mine",
        3: "mine",
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "sv")], DOCUMENTS_WITH_LANG_SCHEMA)
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    toxicity_model = toxicity.train_toxicity(docs, labels)
    quality_model = quality.train_quality(docs, labels)
    assert toxicity.score_toxicity(docs, toxicity_model, labels).first().score == 0.5
    assert quality.score_quality(docs, quality_model).first().score == 0.5
    assert (
        toxicity.score_toxicity(docs.limit(0), toxicity_model, labels).collect() == []
    )
    assert quality.score_quality(docs.limit(0), quality_model).collect() == []
