"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A staged result outlives the executors that computed it, has no lineage, can be read column by column and has a
known size, from which Spark chooses how to join it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitecorpus.runtime import files
from sitecorpus.runtime.memory import trim_native_memory
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.sizes import total_bytes_sql

TEXT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
"""Compression for tables of text, URLs and page ids, which are much larger with Spark's default codec."""

# Shuffle files are never reread once a table is written, so clean them up without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_staged_tables: dict[str, "_Staged"] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class _Staged(NamedTuple):
    path: str
    decoded_bytes: int


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _current_scope.get():
        return folder
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = files.create_application_folder(
            spark, shared_folder
        )
    return _application_folders[shared_folder]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, valid until the application or the `scratch_scope` ends."""
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data staged inside the block on exit. Yields a function that stages a result in the parent scope."""
    parent_folder = _get_scratch_folder(spark)
    with files.temporary_folder(spark, parent_folder) as folder:
        token = _current_scope.set(folder)
        try:
            yield lambda rows: _stage_in(parent_folder, rows)[0]
        finally:
            _current_scope.reset(token)
            for name, table in list(_staged_tables.items()):
                if table.path.startswith(folder):
                    del _staged_tables[name]


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    trim_native_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_totals(
    rows: DataFrame, path: str, /, *partition_by: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `store`, but also evaluate the SQL ``aggregates`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return store(observed_df, path, *partition_by), observation.get


def _stage_in(
    folder: str, rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    name = f"stage-{uuid4().hex}"
    staged_df, metrics = store_with_totals(
        rows, f"{folder}/{name}", _decoded=total_bytes_sql(rows.schema), **aggregates
    )
    _staged_tables[name] = _Staged(f"{folder}/{name}", metrics.pop("_decoded"))
    return staged_df, metrics


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so it can be reused without recomputation."""
    return stage_with_totals(rows)[0]


def stage_with_totals(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also evaluate the SQL ``aggregates`` in the same pass."""
    return _stage_in(_get_scratch_folder(rows.sparkSession), rows, **aggregates)


def stage_in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `stage`, but bucket by ``key`` so a join on that key alone does not shuffle the result.

    The write does not shuffle either, so each task writes one file for every bucket its rows fall into.
    """
    spark = rows.sparkSession
    table_name = f"sitecorpus_{uuid4().hex}"
    path = files.get_absolute_path(spark, new_scratch_path(spark, "buckets"))
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.write.bucketBy(buckets, key).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table, but the plan's bucket metadata and the files both survive the drop.
        spark.sql(f"DROP TABLE {table_name}")


def _get_staged_inputs(rows: DataFrame) -> set[_Staged | None]:
    return {_staged_tables.get(path.split("/")[-2]) for path in rows.inputFiles()} or {
        None
    }


def get_staged_bytes(rows: DataFrame) -> int | None:
    """Return the decoded size of the staged inputs to ``rows``, or None if any input is not a staged table."""
    inputs = _get_staged_inputs(rows)
    return None if None in inputs else sum(table.decoded_bytes for table in inputs)


def release(staged_df: DataFrame) -> None:
    """Delete a result of `stage` that a loop no longer needs, without waiting for its scope to end."""
    for table in _get_staged_inputs(staged_df) - {None}:
        files.remove_if_owned(staged_df.sparkSession, table.path)
