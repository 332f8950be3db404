"""Read externally written Parquet files whose schemas may differ.

An all-null column is often stored without a string type, and Spark cannot read such a file in the same scan as files
where the column is typed. The executors therefore read all footers first, then each schema is scanned and cast once.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.runtime import files
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)


def _stored_columns(uri: str) -> str | None:
    """Return the column names and types from a file's footer, or None if PyArrow cannot access or read it."""
    try:
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe="/:@%")
        )
        columns = pq.read_metadata(path, filesystem=file_system).schema
    except (OSError, pa.ArrowException):
        return None
    return ", ".join(
        f"{column.path} {column.physical_type} {column.logical_type}"
        for column in columns
    )


def _read_footers(uris: pa.Array) -> pa.Array:
    return pa.array(list(map(_stored_columns, uris.to_pylist())), pa.string())


def _list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(str, patterns)))
    )


def compute_listing_fingerprint(spark: SparkSession, patterns: Sequence[str]) -> str:
    """Fingerprint the path, size and modification time of all matching files without opening them."""
    listing = _list_files(spark, patterns).selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "{}:{}".format(*listing.first())


def group_files_by_schema(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Group the files matching a glob pattern by schema, including files inside matching directories.

    On file systems that only Spark can access, fall back to reading footers through Spark, one at a time.
    """
    listing = _list_files(spark, [pattern])
    groups = defaultdict(list)
    for path, columns in listing.select(
        "path", F.arrow_udf(_read_footers, "string")("_metadata.file_path")
    ).collect():
        groups[
            columns or spark.read.parquet(files.as_pattern(path)).schema.json()
        ].append(path)
    return sorted(map(sorted, groups.values()))


def read_as_strings(
    spark: SparkSession, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings from the files found by `group_files_by_schema`. Raise if any file lacks one."""
    dfs = []
    for paths in group_files_by_schema(spark, pattern):
        df = spark.read.parquet(*map(files.as_pattern, paths))
        if missing := [column for column in columns if column not in df.columns]:
            raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}")
        dfs.append(df.select(*(df[column].cast("string") for column in columns)))
    if not dfs:
        return spark.createDataFrame(
            [], ", ".join(f"{column} string" for column in columns)
        ).limit(0)
    return reduce(DataFrame.union, dfs)
