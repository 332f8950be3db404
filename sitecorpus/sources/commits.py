"""Commit log for stored folders: data is written to a new subfolder, then published by a small versioned record.

Readers follow the latest record, so commits are atomic and a job that fails before committing has no visible effect.
Writes never delete data; `unused_parts` lists what a retention job may remove.
"""

import json
import logging
import posixpath
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from sitecorpus.runtime import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A versioned snapshot of a folder. Version 0 is the state before the first commit."""

    spark: SparkSession
    folder: str
    version: int
    record: dict[str, Any]

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Commit":
        """Read the given version of a folder, defaulting to the latest."""
        folder = str(folder).rstrip("/")
        if version is None:
            latest_path = files.find_last_match(spark, f"{folder}/_commits/*.json")
            version = (
                int(posixpath.basename(latest_path).removesuffix(".json"))
                if latest_path
                else 0
            )
        elif version:
            files.require_exists(
                spark, _commit_record_path(folder, version), f"version {version}"
            )
        record = (
            json.loads(files.read_text(spark, _commit_record_path(folder, version)))
            if version
            else {}
        )
        return cls(spark, folder, version, record)

    def path(self, part: str) -> str:
        return f"{self.folder}/data/{part}"

    def advance(self, record: dict[str, Any]) -> "Commit":
        """Commit ``record`` as the next version. Fails if a concurrent writer has already committed that version."""
        record_json = json.dumps(record, ensure_ascii=False, indent=2)
        files.create_text(
            self.spark, _commit_record_path(self.folder, self.version + 1), record_json
        )
        logger.info("Committed version %d of %s", self.version + 1, self.folder)
        return Commit(self.spark, self.folder, self.version + 1, record)

    def unused_parts(self) -> list[str]:
        """List data folders no retained version references: superseded, left by a failed job, or still being written.

        The retained versions are this one and, if its record has a ``kept_from``, all versions from that one onward.
        """
        prior_versions = range(self.record.get("kept_from", self.version), self.version)
        retained_json = json.dumps(
            [
                self.record,
                *(
                    Commit.read(self.spark, self.folder, version).record
                    for version in prior_versions
                ),
            ]
        )
        return [
            self.path(name)
            for name in files.list_folder(self.spark, self.path(""))
            if name not in retained_json
        ]


def generate_part_name() -> str:
    """Generate a unique name for a data folder."""
    return uuid4().hex


def count_parts_to_keep(parts: list[dict[str, Any]]) -> int:
    """Return how many of the oldest parts to leave untouched when the rest (at least two) are compacted into one.

    A part is compacted only once the newer parts total at least half as many ``rows``. This limits write
    amplification: a row is rewritten only a few times, however many small parts follow it.
    """
    keep_count = len(parts) - 2
    while keep_count and parts[keep_count - 1]["rows"] <= 2 * sum(
        part["rows"] for part in parts[keep_count:]
    ):
        keep_count -= 1
    return keep_count


def _commit_record_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:010}.json"
