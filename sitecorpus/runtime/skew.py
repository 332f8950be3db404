"""Load balancing: skew-tolerant joins, and repartitioning for expensive work on small inputs."""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.runtime.sizes import total_bytes_sql
from sitecorpus.runtime.staging import stage, get_staged_bytes

BROADCAST_BYTES = 10 << 20
"""The maximum size of a broadcast table, both on disk and decoded."""

TASK_BYTES = 64 << 20
"""The target on-disk input size per task."""

_SALT_BUCKETS_PER_TASK = 16
_SKETCH_ITEMS = range(10_000, 1_000_001)
_MAX_TASKS = 200_000

_measured_bytes: dict[tuple[int, int], int] = {}


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of the inputs to ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a table's input size, estimated size after joins and decoded size all fit the broadcast limit.

    Staged tables are measured on write. Any other table is scanned once to measure it.
    """
    estimated_bytes = max(
        estimate_input_bytes(rows),
        _estimate_plan_bytes(rows._jdf.queryExecution().analyzed()),
    )
    if estimated_bytes > BROADCAST_BYTES:
        return False
    staged_bytes = get_staged_bytes(rows)
    if staged_bytes is not None and staged_bytes <= BROADCAST_BYTES:
        return True
    cache_key = rows.semanticHash(), estimated_bytes
    if cache_key not in _measured_bytes:
        _measured_bytes[cache_key] = rows.selectExpr(
            total_bytes_sql(rows.schema)
        ).first()[0]
    return _measured_bytes[cache_key] <= BROADCAST_BYTES


def estimate_input_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for ``rows`` from its on-disk input size."""
    return max(ceil(estimate_input_bytes(rows) / max(TASK_BYTES, 1)), 1)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def prefilter(rows: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Semi-join to ``keys_df`` if it can be broadcast. This is only an optimization: otherwise all rows are kept."""
    return (
        rows.join(F.broadcast(keys_df.select(*on)), list(on), "left_semi")
        if is_broadcastable(keys_df)
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Return a task count that distributes a known amount of work evenly across the cores."""
    cores = spark.sparkContext.defaultParallelism
    return min(cores * (1 + work // (cores * work_per_task)), _MAX_TASKS)


def spread(
    rows: DataFrame, *unique_key: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition an input that is otherwise too small to use every core. Large inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_input_bytes(rows) > cores * task_bytes:
        return rows
    return rows.repartition(cores, *unique_key)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, *, split_by: str
) -> DataFrame:
    """Inner- or left-join ``rows``, which may be arbitrarily skewed, to a ``lookup`` with few rows per join key.

    The lookup is broadcast if it is small, either up front or once staged and measured. Otherwise hot keys are
    detected with a sketch, their rows are salted by the ``split_by`` columns, and only their lookup rows are
    replicated. The sketch scans the join keys of ``rows`` an extra time, so they should be cheap to compute.
    Inputs that fit in one task and streaming inputs are joined without salting.
    """
    on = list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    if rows.isStreaming or estimate_input_bytes(rows) <= TASK_BYTES:
        return rows.join(lookup, on, how)
    lookup = stage(lookup)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)

    key_hash = f"xxhash64({', '.join(on)})"
    salt_counts = _count_hot_key_salt_buckets(rows, key_hash)
    if not salt_counts:
        return rows.join(lookup, on, how)
    hot_keys_df = F.broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({"_key": list(salt_counts), "_lanes": list(salt_counts.values())})
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, F.expr(f"{key_hash} = _key"), "left")
        return joined_df.selectExpr("*", f"{salt_sql} AS _lane").drop("_key", "_lanes")

    salted_df = add_salt(rows, f"pmod(xxhash64({split_by}), coalesce(_lanes, 1))")
    replicated_lookup_df = add_salt(
        lookup, "explode(sequence(0L, coalesce(_lanes, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*on, "_lane"], how).drop("_lane")


def _count_hot_key_salt_buckets(rows: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the salt bucket count for each key too large for one bucket, a small fraction of one task's rows.

    There cannot be more hot keys than buckets, so the result size scales with the task count, not the data volume.
    """
    num_buckets = min(
        _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        _SKETCH_ITEMS[-1],
    )
    max_tracked = min(max(4 * num_buckets, _SKETCH_ITEMS[0]), _SKETCH_ITEMS[-1])
    top_keys, row_count = rows.selectExpr(
        f"approx_top_k({key_hash}, {num_buckets}, {max_tracked})", "count(*)"
    ).first()
    rows_per_bucket = ceil(row_count / num_buckets)
    return {
        key: ceil(count / rows_per_bucket)
        for key, count in top_keys
        if count > rows_per_bucket
    }
