"""Queries that run the streaming jobs by replaying a stored table in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitecorpus.queries.inputs import write_scratch_index
from sitecorpus.runtime.skew import (
    TASK_BYTES,
    estimate_input_bytes,
    get_shuffle_partitions,
    compute_task_count,
)
from sitecorpus.runtime.staging import new_scratch_path
from sitecorpus.schemas import TABLE_SCHEMAS
from sitecorpus.sources.tables import read_table, table_path
from sitecorpus.streaming import builds, calls, responses
from sitecorpus.streaming.jobs import StreamJob, replay_as_stream


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., StreamJob],
    table: str,
    *static
) -> DataFrame:
    """Replay a table through a job and return its final output. The state partition count scales with input size."""
    stream = replay_as_stream(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
    job = make_job(stream, *static, new_scratch_path(spark, make_job.__name__))
    num_tasks = compute_task_count(
        spark, estimate_input_bytes(read_table(spark, data_dir, table)), TASK_BYTES
    )
    return job.catch_up(min(num_tasks, get_shuffle_partitions(spark)))


def stream_build_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page store incrementally as responses arrive."""
    return _run_streaming_job(
        spark,
        data_dir,
        responses.page_store,
        "responses",
        read_table(spark, data_dir, "sources"),
    )


def stream_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pages after applying all updates and deletes."""
    live_pages = _run_streaming_job(
        spark,
        data_dir,
        responses.live_pages,
        "responses",
        read_table(spark, data_dir, "sources"),
    )
    return live_pages.select(
        "source_system",
        "page_id",
        "fetch_id",
        "fetched_at",
        "source_url",
        "title",
        "updated_at",
    )


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed requests to build the crawler's visited set."""
    return _run_streaming_job(
        spark,
        data_dir,
        responses.visited_requests,
        "responses",
        read_table(spark, data_dir, "sources"),
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawl progress by host and hour."""
    return _run_streaming_job(spark, data_dir, responses.crawl_progress, "responses")


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of unpublished page content."""
    return _run_streaming_job(
        spark,
        data_dir,
        builds.new_versions,
        "nightly_pages",
        read_table(spark, data_dir, "corpus"),
    )


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update an index incrementally from the nightly pages and return its term statistics."""
    corpus = read_table(spark, data_dir, "corpus")
    return _run_streaming_job(
        spark, data_dir, builds.index_updates, "nightly_pages", corpus
    ).drop("avg_len")


def stream_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hits for each valid search call."""
    return _run_streaming_job(
        spark,
        data_dir,
        calls.answered_searches,
        "tool_calls",
        write_scratch_index(spark, data_dir),
    )


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tool calls made by the service's clients."""
    return _run_streaming_job(spark, data_dir, calls.visits, "tool_calls")
