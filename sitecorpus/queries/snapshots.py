"""Queries that build, write, publish and validate snapshots."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators import pages, search, versions
from sitecorpus.plans.build import build
from sitecorpus.plans.export import export, read_export
from sitecorpus.plans.knowledge_base import KnowledgeBase
from sitecorpus.plans.publish import (
    open_latest_pages_table,
    publish_pending_builds,
    publish_latest_builds,
)
from sitecorpus.plans.refresh import catch_up, refresh
from sitecorpus.queries.inputs import (
    get_crawl_paths,
    read_published_and_nightly,
    source_names,
    write_scratch_snapshot,
)
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import new_scratch_path, store
from sitecorpus.sources import manifests, snapshot
from sitecorpus.sources.snapshot import Snapshot
from sitecorpus.sources.tables import read_table, table_path


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of all sources and return its pages."""
    return build(
        spark, *get_crawl_paths(data_dir), new_scratch_path(spark, "build")
    ).pages()


def build_selected_sources(
    spark: SparkSession, data_dir: str, kind: str = "seeded"
) -> DataFrame:
    """Rebuild sources of the given kind and return the updated corpus, with the new pages flagged as ``rebuilt``."""
    folder = write_scratch_snapshot(spark, data_dir)
    rebuilt_sources = []
    if names := source_names(read_table(spark, data_dir, "sources"), kind):
        rebuilt_sources = list(
            build(spark, *get_crawl_paths(data_dir), folder, names).read_manifest()[
                "sources"
            ]
        )
    corpus = (
        Snapshot.open(spark, folder)
        .pages()
        .drop("markdown_content", "plain_text_content", "content_hash")
    )
    return corpus.withColumn("rebuilt", corpus.source_system.isin(rebuilt_sources))


def publish_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's latest nightly build and return the updated corpus."""
    published = publish_latest_builds(
        spark,
        table_path(data_dir, "nightly_pages"),
        write_scratch_snapshot(spark, data_dir),
    )
    return published.pages(extra_columns="build_id bigint")


def export_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to one folder before and after publishing, then read the files back with manifest counts."""
    dataset_folder = write_scratch_snapshot(spark, data_dir)
    export_folder = new_scratch_path(spark, "export")
    export(spark, dataset_folder, export_folder)
    publish_latest_builds(spark, table_path(data_dir, "nightly_pages"), dataset_folder)
    export(spark, dataset_folder, export_folder)
    exported_pages = read_export(spark, export_folder)
    manifest_counts = manifests.explode_manifest_sources(
        manifests.read_manifest(spark, export_folder)
    )
    manifest_counts = manifest_counts.select(
        "source_system", "source_pages", "page_count"
    )
    joined = lookup_join(
        exported_pages, manifest_counts, ["source_system"], "left", split_by="page_id"
    )
    return joined.select(*exported_pages.columns, "source_pages", "page_count")


def restore_dataset(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 10, tzinfo=UTC),
    keep: int = 2,
) -> DataFrame:
    """Publish all nightly builds, roll back to ``as_of``, expire old versions and return the retained versions."""
    folder = write_scratch_snapshot(spark, data_dir)
    published = publish_pending_builds(
        spark, table_path(data_dir, "nightly_pages"), folder
    )
    published.restore(published.version_at(as_of)).discard_versions(keep)
    retained_versions = (
        version.pages(extra_columns="build_id bigint").select(
            F.lit(version_no).alias("version_no"), "*"
        )
        for version_no, version in Snapshot.open(spark, folder).kept_versions().items()
    )
    return reduce(DataFrame.union, retained_versions)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly build, publish and index cycle and return the corpus changes per source."""
    folders = (
        new_scratch_path(spark, "build"),
        write_scratch_snapshot(spark, data_dir),
        new_scratch_path(spark, "index"),
    )
    return refresh(spark, *get_crawl_paths(data_dir), *folders)


def nightly_catch_up(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime | None] = (
        datetime(2025, 3, 6, tzinfo=UTC),
        datetime(2025, 3, 11, tzinfo=UTC),
        None,
    ),
) -> DataFrame:
    """Publish pending builds up to each cutoff and return the saved queries' hits and full pages after each run."""
    requests = search.to_search_requests(read_table(spark, data_dir, "search_queries"))
    dataset_folder = write_scratch_snapshot(spark, data_dir)
    export_folder = new_scratch_path(spark, "export")
    index_folder = new_scratch_path(spark, "index")
    export(spark, dataset_folder, export_folder)
    KnowledgeBase.load(spark, dataset_folder, index_folder)
    results = []
    for run_no, cut_off in enumerate(cut_offs, 1):
        knowledge_base = catch_up(
            spark,
            table_path(data_dir, "nightly_pages"),
            dataset_folder,
            export_folder,
            index_folder,
            cut_off,
        )
        hits = knowledge_base.search_and_fetch(requests, "query_id")
        row_count = read_export(spark, export_folder).count()
        results.append(
            hits.selectExpr(
                f"{run_no} AS run_no", "*", f"{row_count}L AS exported_rows"
            )
        )
    return reduce(DataFrame.union, results)


def import_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as plain files and load them as a snapshot, as if an external tool had written them."""
    folder = new_scratch_path(spark, "export")
    export(spark, write_scratch_snapshot(spark, data_dir), folder)
    return Snapshot.open(spark, folder).pages()


def write_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus partitioned by source and read it back."""
    return Snapshot.open(spark, write_scratch_snapshot(spark, data_dir)).pages()


def write_manifest(
    spark: SparkSession, data_dir: str, built_at: str = "2025-03-01T02:00:00+00:00"
) -> DataFrame:
    """Write the corpus manifest and read it back as one row per source."""
    folder = new_scratch_path(spark, "manifest")
    counts = manifests.count_pages_by_source(read_table(spark, data_dir, "corpus"))
    manifests.write_manifest(spark, folder, manifests.create_manifest(counts, built_at))
    manifest_sources = manifests.explode_manifest_sources(
        manifests.read_manifest(spark, folder)
    )
    return manifest_sources.select(
        "source_system", "position", "source_pages", "page_count", "generated_at"
    )


def corpus_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest of each stored build."""
    return manifests.parse_manifests(read_table(spark, data_dir, "build_manifests"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manifest with the pages stored for its build."""
    return versions.audit_manifests(
        corpus_info(spark, data_dir), read_table(spark, data_dir, "nightly_pages")
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus and the nightly pages as separate snapshots and return their union."""
    published, nightly = (
        write_scratch_snapshot(spark, data_dir, table)
        for table in ("corpus", "nightly_pages")
    )
    return snapshot.union_snapshots(spark, {"published": published, "nightly": nightly})


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus pages per source and in total."""
    return pages.page_counts(read_table(spark, data_dir, "corpus"))


def unique_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by page ID, counting the rows, URLs and content variants that share each ID."""
    return pages.count_id_collisions(read_table(spark, data_dir, "corpus"))


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus rows with invalid derived columns."""
    return pages.find_invalid_pages(read_table(spark, data_dir, "corpus"))


def page_freshness(
    spark: SparkSession, data_dir: str, stale_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Count the pages that have a date and the pages that are stale, per source."""
    return pages.compute_page_freshness(
        read_table(spark, data_dir, "corpus"), stale_before
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages added, removed or changed by each source's latest build."""
    return versions.compute_snapshot_diff(*read_published_and_nightly(spark, data_dir))


def upsert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corpus and then the nightly builds into a table, and return the latest version of each page."""
    table = open_latest_pages_table(spark, new_scratch_path(spark, "known-pages"))
    for df in read_published_and_nightly(spark, data_dir):
        table.merge(df)
    return table.read()


def page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each page."""
    return store(
        versions.build_page_history(*read_published_and_nightly(spark, data_dir)),
        new_scratch_path(spark, "history"),
    )
