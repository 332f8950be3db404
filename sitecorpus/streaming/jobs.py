"""Helpers for writing streams to storage and reading stored tables as streams."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.staging import new_scratch_path
from sitecorpus.sources.keyed_table import KeyedTable

# These streams have no watermark, so state never expires. Keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_ROWS_PER_FILE = 500


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. A job recreated with the same ``folder`` resumes from the checkpoint stored there."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, passing any ``trigger`` arguments to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the shuffle partition count and is fixed once the checkpoint is created.
        """
        conf = self.spark.conf
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        settings = {
            name: conf.get(name, value) for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication shuffles every row, so a heavily duplicated row would otherwise overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def append_to_files(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> StreamJob:
    """Append a stream to Parquet files with exactly-once semantics. The partition column is dropped on read."""
    spark = df.sparkSession
    path = f"{folder}/table"
    partition_columns = [partition_by] if partition_by else []
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(partition_columns)
    )
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: spark.read.schema(df.schema).parquet(path).drop(*partition_columns),
    )


def merge_into_table(
    df: DataFrame,
    folder: str,
    key_columns: list[str],
    order_by: list[str],
    view: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> StreamJob:
    """Upsert a stream's new and updated rows into a `KeyedTable`. ``view`` transforms the table on read."""
    table = KeyedTable(
        df.sparkSession,
        f"{folder}/table",
        df.schema.toNullable().toDDL(),
        key_columns,
        order_by,
    )
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.merge(batch)
    )
    return StreamJob(df.sparkSession, folder, writer, lambda: view(table.read()))


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches.

    A table with too few files is first split into smaller files in a scratch directory.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        rows_per_batch = ceil(df.count() / num_batches)
        num_tasks = min(
            max(rows_per_batch // _MIN_ROWS_PER_FILE, 1),
            spark.sparkContext.defaultParallelism,
        )
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", ceil(rows_per_batch / num_tasks)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, ceil(len(df.inputFiles()) / num_batches)
    )
