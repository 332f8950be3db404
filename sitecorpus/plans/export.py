"""Export the current version of a dataset as plain files, for readers that do not support its commit protocol.

::

    build.json
    <source>_pages.parquet/part-00000.parquet    the eight page columns; the source name is percent-encoded as needed
    <source>_pages.parquet/_export.json          marker file: the exported file count and the source's fingerprint

The marker lets a later run export to the same folder. That run overwrites each exported file under the same name and
deletes none, so a source's file count never decreases.
"""

import json
import posixpath
import re
from hashlib import sha256
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.runtime import files
from sitecorpus.schemas import PAGE_SCHEMA
from sitecorpus.sources.manifests import create_manifest, write_manifest
from sitecorpus.sources.snapshot import Snapshot

EXPORT_MARKER_FILE = "_export.json"

_EXPORT_SUFFIX = "_pages.parquet"
_MAX_NAME_LENGTH = 200
_EMPTY_MARKER = {"files": 0, "holds": None}


def get_export_folder_name(source: str) -> str:
    """Return a source's folder name, escaping a leading dot or underscore because Parquet readers skip such names."""
    name = (
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(source, safe=""))
        or "%"
    )
    if len(name) > _MAX_NAME_LENGTH:
        name = f"{name[:_MAX_NAME_LENGTH]}%-{sha256(source.encode()).hexdigest()[:16]}"
    return name + _EXPORT_SUFFIX


def export(spark: SparkSession, dataset: str, folder: str) -> dict:
    """Sync ``folder`` to exactly the current pages of ``dataset``, then write and return their manifest.

    Up-to-date sources are skipped, so a rerun resumes an interrupted export. Stale sources are staged next to the
    folder and committed file by file, and ``build.json`` is written last. Files that are not tracked by a marker are
    never modified.

    Raises ``FileExistsError`` before writing anything if unrelated data occupies a source's path, or if an earlier run
    exported a source that is no longer in the dataset. This job does not own either, so it must not delete them.
    """
    snapshot, folder = Snapshot.open(spark, dataset), str(folder).rstrip("/")
    manifest = create_manifest(snapshot.page_counts()) | {
        "generated_at": snapshot.read_manifest()["generated_at"]
    }
    fingerprints = snapshot.source_marks()
    targets = {
        source: f"{folder}/{get_export_folder_name(source)}" for source in fingerprints
    }
    existing = (
        f"{folder}/{name}"
        for name in files.list_folder(spark, folder)
        if name.endswith(_EXPORT_SUFFIX)
    )
    markers = dict.fromkeys(targets.values(), _EMPTY_MARKER) | {
        path: _read_marker(spark, path) for path in existing
    }

    obsolete_paths = [
        path for path in markers.keys() - targets.values() if markers[path]
    ]
    conflicts = [path for path in targets.values() if not markers[path]]
    conflicts += [path for path in obsolete_paths if not files.is_owned(spark, path)]
    if conflicts:
        raise FileExistsError(
            f"Export to a new folder, or first remove these: {', '.join(sorted(conflicts))}"
        )

    if stale_sources := [
        source
        for source, path in targets.items()
        if markers[path]["holds"] != fingerprints[source]
    ]:
        with files.temporary_folder(
            spark, posixpath.dirname(folder) or "."
        ) as staging_folder:
            pages = snapshot.pages_of(stale_sources).withColumn(
                "source", F.sha2("source_system", 256)
            )
            pages.write.partitionBy("source").parquet(f"{staging_folder}/pages")
            for source in stale_sources:
                staged, target = (
                    f"{staging_folder}/pages/source={sha256(source.encode()).hexdigest()}",
                    targets[source],
                )
                _put_in_place(
                    spark,
                    _ensure_min_files(spark, staged, markers[target]["files"]),
                    target,
                    fingerprints[source],
                )
    for path in obsolete_paths:
        files.remove_if_owned(spark, path)
    write_manifest(spark, folder, manifest)
    return manifest


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all Parquet files under a folder, as an external reader would."""
    return (
        spark.read.schema(PAGE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .parquet(str(folder))
    )


def _read_marker(spark: SparkSession, target: str) -> dict[str, Any] | None:
    """Read the marker in a source's folder, or return None if the folder does not belong to an export."""
    names = files.list_folder(spark, target)
    if EXPORT_MARKER_FILE in names:
        return json.loads(files.read_text(spark, f"{target}/{EXPORT_MARKER_FILE}"))
    # An export interrupted while writing its first marker leaves at most a temporary marker file.
    return (
        _EMPTY_MARKER
        if all(name.startswith(EXPORT_MARKER_FILE) for name in names)
        else None
    )


def _parts(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in files.list_folder(spark, folder)
        if name.endswith(".parquet")
    ]


def _ensure_min_files(
    spark: SparkSession, staged_path: str, min_files: int
) -> list[str]:
    """Return a staged source's part files, repartitioning first if there are fewer than ``min_files``."""
    if len(parts := _parts(spark, staged_path)) >= min_files:
        return parts
    pages = spark.read.schema(PAGE_SCHEMA).parquet(staged_path)
    pages.repartition(min_files).write.parquet(f"{staged_path}-dealt")
    # Spark writes no file for an empty partition, so pad with empty files.
    for _ in range(min_files - len(_parts(spark, f"{staged_path}-dealt"))):
        pages.limit(0).write.parquet(f"{staged_path}-dealt", mode="append")
    return _parts(spark, f"{staged_path}-dealt")


def _put_in_place(
    spark: SparkSession, parts: list[str], target: str, fingerprint: str
) -> None:
    """Commit ``parts`` to a source's folder. The marker has no fingerprint until the last file is in place."""
    if not files.exists(spark, target):
        files.register_owned_path(spark, target)
    files.write_text(
        spark,
        f"{target}/{EXPORT_MARKER_FILE}",
        json.dumps({"files": len(parts), "holds": None}),
    )
    for part_number, part in enumerate(parts):
        files.put_in_place(spark, part, f"{target}/part-{part_number:05}.parquet")
    files.write_text(
        spark,
        f"{target}/{EXPORT_MARKER_FILE}",
        json.dumps({"files": len(parts), "holds": fingerprint}),
    )
