"""Streaming jobs over pages from nightly builds. ``published`` is a static table of pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.versions import PAGE_KEY
from sitecorpus.plans.publish import open_latest_pages_table
from sitecorpus.runtime.staging import scratch_scope, stage
from sitecorpus.sources.index_store import (
    has_index,
    open_index,
    update_index,
    write_index,
)
from sitecorpus.streaming.jobs import (
    StreamJob,
    append_to_files,
    deduplicate_within_batches,
)


def new_versions(builds: DataFrame, published: DataFrame, folder: str) -> StreamJob:
    """Append unpublished page versions, deduplicated by key and content hash. ``new_page`` flags unpublished ids."""
    version_key = [*PAGE_KEY, "content_hash"]
    published_versions = stage(published.select(version_key).distinct())
    published_ids = published_versions.groupBy(PAGE_KEY).agg(
        F.expr("count(*) AS known_versions")
    )
    change_feed = (
        deduplicate_within_batches(builds.select(version_key))
        .distinct()
        .join(published_versions, version_key, "left_anti")
        .join(published_ids, PAGE_KEY, "left")
        .selectExpr(*version_key, "known_versions IS NULL AS new_page")
    )
    return append_to_files(change_feed, folder)


def index_updates(builds: DataFrame, published: DataFrame, folder: str) -> StreamJob:
    """Maintain an index of each page's latest version in ``folder/index``. The job's result is its term statistics.

    Each micro-batch is upserted into the latest pages table, and the affected ids are reindexed from that table. Both
    steps are idempotent, so a batch can be replayed if the job stops between them.
    """
    spark = published.sparkSession
    index_folder = f"{folder}/index"
    latest_pages = open_latest_pages_table(spark, f"{folder}/pages")
    if not has_index(spark, index_folder):
        latest_pages.merge(published)
        write_index(published, index_folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_pages.merge(batch)
        with scratch_scope(spark):
            affected_ids = stage(batch.select("page_id").distinct())
            update_index(
                latest_pages.read(among=affected_ids), index_folder, only=affected_ids
            )

    def read_term_statistics() -> DataFrame:
        index = open_index(spark, index_folder)
        return index.with_statistics(index.terms)

    return StreamJob(
        spark,
        folder,
        builds.writeStream.foreachBatch(process_batch),
        read_term_statistics,
    )
