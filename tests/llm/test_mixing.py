from collections import Counter

import numpy as np
import pytest

from sitecorpus.llm import queries
from sitecorpus.llm.inputs import read
from sitecorpus.llm.mixing import compute_mixing_rates, resample
from tests.llm.support import DOCUMENTS_SCHEMA, by_id, make_documents

LABELLED_SCHEMA = "text string, domain string"
EXAMPLES = [
    ("law court act " * 9, "legal"),
    ("ball goal team " * 9, "sport"),
    ("law", None),
    (None, "sport"),
]


def expected_tokens(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row.rate * row.tokens * probability
                for domain, probability in row.posterior.items()
            }
        )
    return totals


@pytest.fixture
def labelled(spark):
    return spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA)


@pytest.fixture
def docs(spark):
    texts = {
        doc_id: "law court\nact " * (1 + doc_id % 4) + "goal " * (doc_id % 5)
        for doc_id in range(1500)
    }
    texts |= {doc_id: "ball  goal team law " * 2 for doc_id in range(1500, 2000)}
    return make_documents(
        spark,
        texts | {-1: None, -2: "", -3: " \n", -4: "unseen"},
        "rate",
        "copies",
        "tokens",
        "copy_no",
    )


def test_expected_token_counts_match_targets(docs, labelled, nothing_is_small):
    rates = compute_mixing_rates(
        docs, labelled, {"legal": 1, "sport": 3}, total_tokens=12_000, tolerance=1e-6
    )
    rows = by_id(rates)
    assert expected_tokens(rows.values()) == pytest.approx(
        {"legal": 3000, "sport": 9000}, rel=1e-3
    )
    assert sum(row.copies * row.tokens for row in rows.values()) == pytest.approx(
        12_000, rel=0.05
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows.values()
    )
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in rows.values())
    assert [(rows[doc_id].tokens, rows[doc_id].rate) for doc_id in (-1, -2, -3)] == [
        (0, 0)
    ] * 3
    assert rows[-4].posterior == pytest.approx({"legal": 1 / 3, "sport": 2 / 3})
    assert rows[3].posterior["legal"] > 0.9 > rows[4].posterior["legal"] > 0.05

    resampled = resample(docs, rates).collect()
    assert sorted((row.doc_id, row.copy_no) for row in resampled) == sorted(
        (doc_id, copy_index + 1)
        for doc_id, row in rows.items()
        for copy_index in range(row.copies)
    )
    assert {(row.rate, row.copies) for row in resampled} == {("mine", "mine")}


def test_infeasible_target_clamps_rates_to_bounds(spark, labelled):
    docs = spark.createDataFrame(
        [(1, "law " * 300_000), (2, "goal " * 100)], DOCUMENTS_SCHEMA
    )
    rows = by_id(compute_mixing_rates(docs, labelled, {"sport": 1}, max_rate=4))
    assert (rows[1].tokens, rows[1].rate, rows[2].rate) == pytest.approx(
        (300_000, 0, 4), abs=1e-6
    )


def test_logs_token_shortfall_when_capped_by_max_rate(spark, labelled, caplog):
    docs = spark.createDataFrame(
        [(1, "law " * 900), (2, "goal " * 100)], DOCUMENTS_SCHEMA
    )
    compute_mixing_rates(docs, labelled, {"legal": 7, "sport": 3}, max_rate=4)
    assert "max_rate" not in caplog.text
    compute_mixing_rates(docs, labelled, {"legal": 1, "sport": 1}, max_rate=4)
    assert "'sport' lacks 100 of 500" in caplog.text and "legal" not in caplog.text


def test_rare_languages_reach_their_targets(spark, tmp_path):
    languages = ["en"] * 97 + ["de", "es", "sv"]
    rows = [
        (doc_id, f"{language} " * 100, language)
        for doc_id, language in enumerate(languages)
    ]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, lang string")
    docs.select("doc_id").write.parquet(str(tmp_path / "labels.parquet"))
    totals = expected_tokens(
        queries.compute_language_rates(docs, str(tmp_path)).collect()
    )
    rare_target = 10_000 / (97**0.5 + 3)
    assert totals == pytest.approx(
        {
            "en": rare_target * 97**0.5,
            "de": rare_target,
            "es": rare_target,
            "sv": rare_target,
        },
        rel=1e-3,
    )


def test_many_domains_meet_targets_and_match_least_squares_solution(spark):
    domains = [f"topic{i} field{i}" for i in range(200)]
    labelled = spark.createDataFrame(
        [(f"{domain} " * 40, domain) for domain in domains], LABELLED_SCHEMA
    )
    texts = [
        f"{domains[doc_id % 200]} " * (3 + doc_id % 5)
        + f"{domains[doc_id * 7 % 199]} " * (doc_id % 3)
        for doc_id in range(700)
    ]
    weights = {domain: 10 + i % 4 for i, domain in enumerate(domains)}
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    rows = (
        compute_mixing_rates(docs, labelled, weights, tolerance=1e-6)
        .orderBy("doc_id")
        .collect()
    )
    tokens, rates = np.array([(row.tokens, row.rate) for row in rows]).T
    posteriors = np.array(
        [[row.posterior[domain] for domain in domains] for row in rows]
    )
    assert (
        rows[0].settled
        and np.mean(posteriors.argmax(axis=1) == np.arange(700) % 200) > 0.98
    )

    targets = tokens.sum() * np.array(list(weights.values())) / sum(weights.values())
    assert (tokens * rates) @ posteriors == pytest.approx(targets, rel=1e-3)
    # Among all rates that meet the targets, gradient descent converges to those closest to the initial rates.
    expected_rates = (
        1
        + posteriors
        @ np.linalg.lstsq(
            (posteriors.T * tokens) @ posteriors, targets - tokens @ posteriors
        )[0]
    )
    assert expected_rates.min() > 0 and rates == pytest.approx(expected_rates, abs=1e-3)


def test_reports_non_convergence_at_max_steps(docs, labelled):
    assert (
        not compute_mixing_rates(docs, labelled, {"legal": 1, "sport": 3}, max_steps=1)
        .first()
        .settled
    )


@pytest.mark.parametrize(
    "weights", [{"poetry": 1}, {"legal": -1, "sport": 2}, {"legal": 0}]
)
def test_rejects_invalid_weights(docs, labelled, weights):
    with pytest.raises(ValueError):
        compute_mixing_rates(docs, labelled, weights)


def test_empty_input(docs, labelled):
    assert compute_mixing_rates(docs.limit(0), labelled).collect() == []
    assert {
        row.rate
        for row in compute_mixing_rates(docs, labelled.limit(0))
        .filter("tokens > 0")
        .collect()
    } == {1}


def test_domain_mix_query_on_sample_data(spark, sample):
    rows = by_id(queries.domain_mix(spark, sample.folder))
    docs = by_id(read(spark, sample.folder, "documents"))
    unlabelled_ids = docs.keys() - by_id(read(spark, sample.folder, "labels")).keys()
    n_correct = sum(
        max(rows[doc_id].posterior, key=rows[doc_id].posterior.get) == docs[doc_id].lang
        for doc_id in unlabelled_ids
    )
    assert n_correct > 0.9 * len(unlabelled_ids)
    totals = expected_tokens(rows.values())
    sqrt_weights = {
        domain: sum(row.tokens * row.posterior[domain] for row in rows.values()) ** 0.5
        for domain in totals
    }
    scale = sum(row.tokens for row in rows.values()) / sum(sqrt_weights.values())
    assert totals == pytest.approx(
        {domain: scale * weight for domain, weight in sqrt_weights.items()}, rel=2e-3
    )
