import pytest

import corpus_pipeline
from sitecorpus.llm.inputs import TABLE_SCHEMAS, read
from sitecorpus.runtime.staging import stage
from tests.llm.support import by_id, random_text, with_conflicting_columns, random_words
from tests.support import write_tables

BENCHMARK_ITEM = f"{random_text(900, 25)}? {random_text(901, 12)}."
FOOTER = "All rights reserved by the agency"
CLEAN, JUNK = range(120), range(200, 260)
COPY, REWRAPPED, LEAK, WITH_FOOTER, REPORT, EDITED_REPORT = range(301, 307)
PARAGRAPHS = [random_text(seed, 10) for seed in range(400, 420)]


def make_document(doc_id, text, lang="sv"):
    return doc_id, text, lang, "web", None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [make_document(doc_id, random_text(doc_id, 80)) for doc_id in CLEAN[:90]]
    rows += [
        make_document(doc_id, " och ".join(random_words(doc_id, 40)), "fi")
        for doc_id in CLEAN[90:]
    ]
    rows[0] = make_document(0, f"{random_text(0, 80)}\n{FOOTER}")
    # Synthetic low-quality documents.
    rows += [
        make_document(doc_id, "$$$ ".join(random_words(doc_id, 80))) for doc_id in JUNK
    ]
    rows += [
        make_document(COPY, random_text(1, 80)),
        make_document(
            REWRAPPED,
            f"{' '.join(random_words(2, 80)[:40])}\n{' '.join(random_words(2, 80)[40:])}",
        ),
        make_document(LEAK, f"{random_text(303, 50)} {BENCHMARK_ITEM}"),
        make_document(WITH_FOOTER, f"{random_text(304, 80)}\n{FOOTER}."),
        make_document(REPORT, "\n".join(PARAGRAPHS)),
        make_document(
            EDITED_REPORT,
            "\n".join([*PARAGRAPHS[:9], random_text(306, 10), *PARAGRAPHS[10:]]),
        ),
    ]
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in (*CLEAN, *JUNK)]
    path = tmp_path_factory.mktemp("pipeline")
    for table_name, table_rows in {
        "documents": rows,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        spark.createDataFrame(table_rows, TABLE_SCHEMAS[table_name]).write.parquet(
            f"{path}/{table_name}.parquet"
        )
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = read(spark, folder, "documents")
    removed_ids_by_stage = [set(JUNK), {COPY}, {REWRAPPED, EDITED_REPORT}, {LEAK}]
    for (_, apply_stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        filtered_docs = stage(apply_stage(spark, docs, folder))
        assert (
            filtered_docs.dtypes == docs.dtypes
            and by_id(docs).keys() - by_id(filtered_docs).keys() == expected_removed_ids
        )
        docs = filtered_docs
    assert by_id(docs)[WITH_FOOTER] == make_document(WITH_FOOTER, random_text(304, 80))
    assert by_id(docs)[REPORT].text == "\n".join(PARAGRAPHS)

    resampled = corpus_pipeline.run(spark, folder).collect()
    assert {row[:5] for row in resampled} < set(docs.collect())
    assert sum(row.lang == "fi" for row in resampled) / len(resampled) == pytest.approx(
        0.36, abs=0.06
    )


def test_drops_near_duplicates_created_by_line_dedup(spark, tmp_path):
    deduped_texts = {
        1: random_text(1, 40),
        2: random_text(1, 40).replace(" ", "\n", 1),
        3: random_text(3, 40),
    }
    originals = [
        (doc_id, f"{text}\n{random_text(-doc_id - 10, 80)}")
        for doc_id, text in deduped_texts.items()
    ]
    docs = spark.createDataFrame(
        [make_document(*row) for row in deduped_texts.items()],
        TABLE_SCHEMAS["documents"],
    )
    result = corpus_pipeline.drop_near_copies(
        spark, docs, write_tables(tmp_path, documents=originals).folder
    )
    assert by_id(result) == {
        doc_id: make_document(doc_id, deduped_texts[doc_id]) for doc_id in (1, 3)
    }


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name, apply_stage):
    rows = [make_document(1, random_text(1, 80))] * 2 + [
        make_document(None, "no id"),
        (2, random_text(2, 80), None, None, None),
    ]
    rows += [
        make_document(3, None),
        make_document(4, ""),
        make_document(5, random_text(5, 100_000)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, TABLE_SCHEMAS["documents"]),
        "score",
        "n_removed",
        "node",
        "copies",
    )
    result = apply_stage(spark, docs, folder)
    expected = {
        "quality_classifier": [None, 1, 1, 2, 3, 4, 5],
        "line_dedup": [1, 2, 3, 4, 5],
        "jaccard_join": [1, 2, 3, 4, 5],
        "benchmark_decontamination": [None, 1, 1, 2, 3, 4, 5],
        "mixing": [1, 2, 5],
    }
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == expected[name]
    assert tuple(result.drop("copy_no").columns) == corpus_pipeline.COLUMNS
    assert apply_stage(spark, docs.limit(0), folder).collect() == []
