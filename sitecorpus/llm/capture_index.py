"""Build a global index over many archives with an external merge sort of their captures.

Each task sorts its captures into runs and range-partitions them at splitters shared by all tasks. Run segments in the
same range are shuffled to one task, which merges them with a loser tree. Splitters use the full sort key, so the
history of a frequently captured URL is spread over as many tasks as needed.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from sitecorpus.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from sitecorpus.llm.ordering import concat_shards, with_global_position
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join, compute_task_count
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

register_module_by_value(__name__)

SHARD_CAPTURES = 200_000
"""Target number of captures per merge task."""

_SAMPLES_PER_SHARD = 64
_ADDED_COLUMNS = ("url_key", "position", "capture_no")

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs with a loser tree, which takes one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``example,agency)/about?a=1&b=2``.

    Reverses and lowercases the host, sorts query parameters, and drops the scheme, user, ``www.``, port and fragment.
    """
    pattern = r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(?::\d*)?(?![^/?#])([^?#]*)\??([^#]*)"
    host, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Add each capture's ``url_key``, its zero-based global ``position``, and its ``capture_no`` within that key.

    Positions are ordered by URL key, ``captured_at`` and ``page_id``, with nulls first. A null URL gets an empty key.
    Rows that tie on all three get consecutive positions. Input columns are preserved unless they share a name with an
    added column. Empty input produces no rows.
    """
    spark = captures.sparkSession
    captures = captures.drop(*_ADDED_COLUMNS)
    key = F.coalesce(url_key(F.col("url")), F.lit(""))
    tiebreakers = (
        _to_sortable_string(F.unix_micros("captured_at")),
        _to_sortable_string(F.col("page_id")),
    )
    keyed = captures.select(
        F.struct("*").alias("capture"),
        key.alias("url_key"),
        F.concat(*tiebreakers).alias("rest"),
    )
    with scratch_scope(spark) as stage_result:
        keyed, totals = stage_with_totals(
            keyed.selectExpr(
                "capture", "url_key", "concat(url_key, chr(0), rest) AS key"
            ),
            captures="count(*)",
        )
        splitters = spark.sparkContext.broadcast(
            _sample_shard_boundaries(keyed, totals["captures"])
        )
        run_schema = (
            StructType().add("shard", "integer").add("piece", ArrayType(keyed.schema))
        )
        merged_schema = (
            StructType(list(keyed.schema)).add("shard", "integer").add("place", "long")
        )
        runs = keyed.mapInArrow(
            partial(_iter_sorted_runs, splitters=splitters), run_schema
        )
        # Timestamps reach the task in the session time zone but must be returned in UTC.
        utc_schema = to_arrow_schema(merged_schema)
        index = concat_shards(
            stage(
                runs.groupBy("shard").applyInArrow(
                    lambda table: _merge_shard(table).cast(utc_schema), merged_schema
                )
            )
        )

        url_stats = index.groupBy("url_key").agg(
            F.expr("min(position) AS first"), F.expr("count(*) AS size")
        )
        joined = lookup_join(
            index,
            stage(url_stats.where("size > 1")),
            ["url_key"],
            "left",
            split_by="position",
        )
        capture_no_sql = "position - coalesce(first, position) + 1 AS capture_no"
        return stage_result(
            joined.selectExpr("capture.*", "url_key", "position", capture_no_sql)
        )


def _to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as a fixed-width string that preserves numeric order, with nulls first."""
    unsigned_hex = F.hex(number.cast("bigint").bitwiseXOR(F.lit(-(1 << 63))))
    return F.coalesce(F.lpad(unsigned_hex, 16, "0"), F.lit(" " * 16))


def _sample_shard_boundaries(keyed: DataFrame, captures: int) -> list[str]:
    """Sample boundary keys that split the index into even shards. Sampling affects load balance but not sort order."""
    sample_interval = max(
        captures
        // (
            _SAMPLES_PER_SHARD
            * compute_task_count(keyed.sparkSession, captures, SHARD_CAPTURES)
        ),
        1,
    )
    sample = with_global_position(
        keyed.select("key")
        .where(f"pmod(xxhash64(key), {sample_interval}) = 0")
        .distinct(),
        "key",
    )
    return sorted(
        row.key
        for row in sample.where(f"(position + 1) % {_SAMPLES_PER_SHARD} = 0").collect()
    )


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run = batch.sort_by("key")
        shards = np.array(
            [bisect_left(splitters.value, key) for key in run["key"].to_pylist()],
            np.int32,
        )
        starts = np.flatnonzero(run_start_mask(shards))
        yield pa.record_batch(
            {
                "shard": shards[starts],
                "piece": to_list_array(
                    run.to_struct_array(), np.append(starts, len(run))
                ),
            }
        )


def _merge_shard(segments: pa.Table) -> pa.Table:
    runs = segments["piece"].combine_chunks()
    rows = pa.Table.from_struct_array(runs.flatten())
    keys = rows["key"].to_pylist()
    bounds = pairwise(lengths_to_offsets(runs.value_lengths().to_numpy()).tolist())
    sort_indices = [
        idx
        for _, idx in merge_runs(
            [zip(keys[start:end], range(start, end)) for start, end in bounds]
        )
    ]
    merged = rows.take(sort_indices).append_column(
        "shard", pa.repeat(segments["shard"][0], len(sort_indices))
    )
    return merged.append_column("place", pa.array(np.arange(len(sort_indices))))
