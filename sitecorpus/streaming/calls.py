"""Streaming jobs over service calls, which arrive with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.calls import VALID_SEARCH, parse_calls
from sitecorpus.operators.indexing import SearchIndex
from sitecorpus.operators.search import search_many
from sitecorpus.runtime.staging import scratch_scope, stage
from sitecorpus.sources.keyed_table import KeyedTable
from sitecorpus.streaming.jobs import (
    StreamJob,
    merge_into_table,
    deduplicate_within_batches,
)

_CALL_COUNT_CONDITIONS = {
    "call_count": "true",
    "search_count": "tool = 'search_docs'",
    "fetch_count": "tool = 'fetch_doc'",
    "browse_count": "tool = 'browse_docs'",
}


def answered_searches(calls: DataFrame, index: SearchIndex, folder: str) -> StreamJob:
    """Run each valid search call and upsert its hits, storing one result set per ``call_id``."""
    schema = "call_id bigint, rank int, page_id string, score double, snippet string"
    hits = KeyedTable(
        calls.sparkSession, f"{folder}/table", schema, ["call_id", "rank"], ["page_id"]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            hits.merge(search_many(index, stage(batch), "call_id"))

    searches = parse_calls(
        deduplicate_within_batches(calls.filter("tool = 'search_docs'"))
    ).filter(VALID_SEARCH)
    return StreamJob(
        calls.sparkSession,
        folder,
        searches.writeStream.foreachBatch(process_batch),
        hits.read,
    )


def visits(calls: DataFrame, folder: str, gap_seconds: int = 1800) -> StreamJob:
    """Group each session's calls into visits, starting a new visit after more than ``gap_seconds`` of inactivity.

    The stream aggregates by session and slot, a tumbling window of ``gap_seconds``. All calls in a slot belong to the
    same visit, so visits can be derived from these aggregates. This spreads a high-volume client across many keys, and
    a late call that bridges two visits only updates its own slot.
    """
    slots = (
        deduplicate_within_batches(
            calls.filter("session_id IS NOT NULL").drop("arguments")
        )
        .dropDuplicates(["call_id"])
        .groupBy(
            "session_id",
            F.expr(f"floor(unix_seconds(called_at) / {gap_seconds}) AS slot"),
        )
        .agg(
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) AS ended_at"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _CALL_COUNT_CONDITIONS.items()
            ),
        )
    )

    def sessionize_slots(stored_slots: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY session_id ORDER BY slot"
        idle_micros = (
            f"unix_micros(started_at) - unix_micros(lag(ended_at) OVER ({window_spec}))"
        )
        return (
            stored_slots.selectExpr(
                "*", f"IF({idle_micros} <= {gap_seconds * 1_000_000}L, 0, 1) AS opens"
            )
            .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS visit")
            .groupBy("session_id", "visit")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                *(F.expr(f"sum({name}) AS {name}") for name in _CALL_COUNT_CONDITIONS),
            )
            .drop("visit")
        )

    return merge_into_table(
        slots,
        folder,
        ["session_id", "slot"],
        ["call_count DESC"],
        view=sessionize_slots,
    )
