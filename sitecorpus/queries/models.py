"""Queries that train, save and reload a model, then apply it to unseen data.

Models are saved to ``model_folder`` for reuse. If it is omitted, they are deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.learning import reranker, selectors
from sitecorpus.learning.linear import LinearModel
from sitecorpus.learning.page_changes import ChangeModel, build_change_examples
from sitecorpus.operators.evaluation import get_relevant_pages, with_holdout_flag
from sitecorpus.queries.inputs import (
    build_corpus_index,
    read_crawl_tables,
    read_published_and_nightly,
    read_queries_and_labels,
)
from sitecorpus.runtime.staging import new_scratch_path, stage


def _save_and_reload(
    spark: SparkSession, model: LinearModel, folder: str | None
) -> LinearModel:
    folder = folder or new_scratch_path(spark, "model")
    model.save(spark, folder)
    return LinearModel.load(spark, folder)


def learn_reranker(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Rerank the top hits of the held-out queries with a model trained on the remaining queries."""
    queries, labels = read_queries_and_labels(spark, data_dir)
    index = build_corpus_index(spark, data_dir)
    hits = stage(
        with_holdout_flag(reranker.retrieve_candidates(index, queries), labels)
    )
    model = reranker.train_reranker(
        hits.filter("NOT held_out"), get_relevant_pages(labels, index)
    )
    return reranker.rerank(
        hits.filter("held_out"), _save_and_reload(spark, model, model_folder)
    )


def predict_page_changes(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train on earlier builds and return each page's change probability and label for its source's latest build."""
    examples = stage(
        build_change_examples(*read_published_and_nightly(spark, data_dir))
    )
    model = ChangeModel.train(
        examples.filter("NOT is_last"), model_folder or new_scratch_path(spark, "model")
    )
    predictions = ChangeModel.load(spark, model.folder).predict(
        examples.filter("is_last")
    )
    return predictions.select(
        "source_system", "page_id", "change_probability", "changed"
    )


def learn_content_selectors(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Propose a content selector for each HTML response that its source's rules do not match, or null if none fits."""
    candidates = selectors.extract_containers(*read_crawl_tables(spark, data_dir))
    model = _save_and_reload(
        spark, selectors.train_selector_model(candidates), model_folder
    )
    return selectors.propose_selectors(candidates.filter("NOT matched"), model)
