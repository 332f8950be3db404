"""Nightly pipelines that turn a fetch log or completed builds into a searchable dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.versions import count_source_changes
from sitecorpus.plans.build import build, compute_input_fingerprint
from sitecorpus.plans.export import export
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.plans.publish import publish, publish_pending_builds
from sitecorpus.sources.snapshot import Snapshot


def refresh(
    spark: SparkSession,
    sources_path: str,
    responses_path: str,
    build_folder: str,
    dataset: str,
    index_folder: str,
) -> DataFrame:
    """Build all sources, publish them to ``dataset``, update the index and report the changes per source.

    A rerun with the same inputs skips completed stages and returns the same report.
    Changed inputs trigger a rebuild, so ``build_folder`` can be reused across nightly runs.
    """
    build_snapshot = Snapshot.at(spark, build_folder)
    if build_snapshot.origin != compute_input_fingerprint(
        spark, sources_path, responses_path
    ):
        build_snapshot = build(spark, sources_path, responses_path, build_folder)
    rebuilt = list(build_snapshot.export_manifest().read_manifest()["sources"])
    published = publish(spark, build_folder, dataset, only=rebuilt)
    pages = published.pages()
    index = KnowledgeBase.update(spark, dataset, index_folder).index
    indexed = index.pages.groupBy("source_system").agg(
        F.expr("count(*) AS indexed_pages")
    )
    report = (
        count_source_changes(published.previous().pages(), pages)
        .join(indexed, "source_system", "left")
        .fillna(0)
    )
    return report.select(
        "source_system",
        report.source_system.isin(rebuilt).alias("rebuilt"),
        *report.columns[1:]
    )


def catch_up(
    spark: SparkSession,
    builds_path: str,
    dataset: str,
    export_folder: str,
    index_folder: str,
    until: datetime | None = None,
) -> KnowledgeBase:
    """Publish a table's pending builds up to and including ``until``, then update the export and the index.

    The dataset, export and index folders each record their own progress, so a new process can resume from the files
    alone. Rerunning completes an interrupted run, and a run with no pending work writes nothing.
    """
    publish_pending_builds(spark, builds_path, dataset, until)
    export(spark, dataset, export_folder)
    return KnowledgeBase.update(spark, dataset, index_folder)
