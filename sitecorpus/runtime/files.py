"""Helpers for small metadata files on any Hadoop-compatible file system.

A path is only ever deleted if this process created it and it did not exist before.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_made_here: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Like `get_qualified_uri`, but return a path without percent-encoding."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(status.getPath().getName() for status in statuses)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return _read_bytes(spark, path).decode()


def _write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def put_in_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the temp file ``draft`` to ``path``, overwriting if needed, so readers never see a partial write."""
    (fs, target_path), temp_path = _resolve(spark, path), _resolve(spark, draft)[1]
    if not fs.rename(temp_path, target_path):
        # Some file systems only support overwriting on rename through the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(temp_path, target_path, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a UTF-8 file, skipping the write if the content is unchanged."""
    if not exists(spark, path) or _read_bytes(spark, path) != text.encode():
        put_in_place(spark, _write_temp_file(spark, path, text), path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file, failing if the path already exists."""
    (fs, target_path), temp_path = (
        _resolve(spark, path),
        _resolve(spark, _write_temp_file(spark, path, text))[1],
    )
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was created by another writer")


def register_owned_path(spark: SparkSession, path: str) -> str:
    """Register ``path`` as owned by this process and return it. The path must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    _made_here.add(get_qualified_uri(spark, path))
    return path


def is_owned(spark: SparkSession, path: str) -> bool:
    """Return whether this process created ``path`` or its parent folder."""
    uri = get_qualified_uri(spark, path)
    return uri in _made_here or posixpath.dirname(uri) in _made_here


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process owns it, and return whether it was removed."""
    fs, hadoop_path = _resolve(spark, path)
    removed = is_owned(spark, path) and fs.delete(hadoop_path, True)
    _made_here.discard(get_qualified_uri(spark, path))
    return removed


def _create_folder(spark: SparkSession, parent: str):
    path = register_owned_path(spark, f"{parent.rstrip('/')}/sitecorpus-{uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is removed when the application exits."""
    path, fs, hadoop_path = _create_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is removed when the context exits."""
    path = _create_folder(spark, parent)[0]
    try:
        yield path
    finally:
        remove_if_owned(spark, path)
