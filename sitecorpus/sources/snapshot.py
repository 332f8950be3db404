"""Versioned snapshots: pages stored as Parquet, partitioned by source, with a manifest.

::

    build.json                                              a copy of the latest manifest, for users and external tools
    _commits/0000000002.json                                the manifest and each source's data directory
    data/<part>/source=<label>/shard=<n>/part-*.parquet     all eight page columns, sharded by page id

Top-level ("loose") Parquet files, such as those written by a single-machine builder, are also part of the snapshot
until their source is replaced. Every write creates a version, which stays readable until it is discarded.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property, reduce
from hashlib import sha256
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions.text import plain_text
from sitecorpus.runtime import files
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.staging import TEXT_COMPRESSION_CONF, store_with_totals
from sitecorpus.schemas import PAGE_SCHEMA, PAGE_COLUMNS
from sitecorpus.sources.commits import Commit, generate_part_name
from sitecorpus.sources.manifests import (
    MANIFEST_FILE,
    count_pages_by_source,
    create_manifest,
    read_manifest,
    write_manifest,
)
from sitecorpus.sources.plain_files import compute_listing_fingerprint, read_as_strings

# Source names are free text. As directory names they could be empty, too long, or differ only by case.
SOURCE_LABEL = "concat(regexp_extract(source_system, '[A-Za-z0-9]{1,40}', 0), '-', left(md5(source_system), 16))"


SHARD_PAGES = 50_000
"""Approximate maximum number of pages per file, which limits how much a fetch has to read."""


class BuildStamp(NamedTuple):
    """The build a source's pages came from. A greater stamp means a later build, or more pages of the same build."""

    micros: int
    build_id: int
    pages: int

    @property
    def built_at(self) -> datetime:
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=self.micros)


@dataclass(frozen=True)
class Snapshot:
    """One version of a snapshot directory. Reads are isolated from later writes."""

    commit: Commit

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Return the latest snapshot in ``folder``, or an empty one if the directory does not exist yet."""
        return cls(Commit.read(spark, folder))

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Snapshot":
        """Open an existing snapshot at a retained ``version``, defaulting to the latest."""
        latest = cls.at(spark, folder)
        if not (
            latest.commit.version
            or latest._has_loose_files()
            or latest._is_declared_empty()
        ):
            raise FileNotFoundError(f"No snapshot at {folder}")
        snapshot = latest if version is None else latest.kept_versions().get(version)
        if snapshot is None:
            raise ValueError(f"Version {version} of {folder} is unknown or discarded")
        return snapshot

    @property
    def version(self) -> int:
        """The version number, starting at 0 for the first write."""
        return self.commit.record.get("version", self.commit.version - 1)

    @property
    def published_at(self) -> datetime:
        return datetime.fromisoformat(
            self.commit.record.get("published_at")
            or self.read_manifest()["generated_at"]
        )

    def kept_versions(self) -> dict[int, "Snapshot"]:
        """Return the retained versions up to and including this one, oldest first."""
        commit_versions = range(
            self.commit.record.get("kept_from", 1), self.commit.version + 1
        )
        retained = (
            Snapshot(Commit.read(self.commit.spark, self.commit.folder, version))
            for version in commit_versions
        )
        return {snapshot.version: snapshot for snapshot in retained}

    def read_manifest(self) -> dict[str, Any]:
        """Return this version's manifest. Raise if ``build.json`` is missing, as the snapshot is then incomplete."""
        spark = self.commit.spark
        folder = self.commit.folder
        files.require_exists(spark, f"{folder}/{MANIFEST_FILE}", "manifest")
        if self.commit.version:
            return self.commit.record["manifest"]
        parsed = read_manifest(spark, folder).first()
        if parsed is None or not parsed.readable:
            raise ValueError(f"The manifest of {folder} is unreadable")
        sources = dict(zip(parsed.source_names, parsed.source_counts))
        return {
            "generated_at": parsed.generated_at,
            "page_count": parsed.page_count,
            "sources": sources,
        }

    def info(self) -> dict[str, Any]:
        """Return the snapshot's path and manifest fields without scanning any pages."""
        return {"dataset_path": self.commit.folder, **self.read_manifest()}

    def identity(self) -> str:
        """Return a fingerprint that uniquely identifies this build."""
        return sha256(json.dumps([self.info(), self._sources()]).encode()).hexdigest()

    @property
    def origin(self) -> str | None:
        """An idempotency key identifying the last write's input, so a rerun can detect that it already completed."""
        return self.commit.record.get("origin")

    @property
    def is_sharded(self) -> bool:
        """Whether every file holds a single shard of a single source. Files from other builders may not."""
        return not self._has_loose_files()

    def previous(self) -> "Snapshot":
        """Return the snapshot as it was before this version was written."""
        parent = Snapshot(
            Commit.read(self.commit.spark, self.commit.folder, self.commit.version - 1)
        )
        return parent if parent.version < self.version else parent.previous()

    def pages(
        self, source: str | None = None, extra_columns: str | None = None
    ) -> DataFrame:
        """Read all pages, or only those of ``source``, pruning the other sources' partitions.

        ``extra_columns`` is a DDL string of additional stored columns, which are null for files that lack them.
        """
        return self.pages_of([source] if source else None, extra_columns)

    def pages_of(
        self, sources: Collection[str] | None, extra_columns: str | None = None
    ) -> DataFrame:
        """Like `pages`, for any number of sources. None means all."""
        parts = [
            entry["part"]
            for name, entry in self._sources().items()
            if sources is None or name in sources
        ]
        pages = self._read(parts, extra_columns)
        return (
            pages
            if sources is None
            else pages.filter(pages.source_system.isin(list(sources)))
        )

    def pages_holding(self, keys: DataFrame) -> DataFrame:
        """Read all pages from the files that may contain the (``source_system``, ``page_id``) pairs in ``keys``.

        Only one row of shard ids per source is collected to the driver, regardless of the number of keys.
        """
        sources = self._sources()
        shard = _shard_column(
            {name: entry.get("shards", 1) for name, entry in sources.items()},
            "source_system",
        )
        shards_by_source = (
            keys.filter(keys.source_system.isin(list(sources)))
            .groupBy("source_system")
            .agg(F.collect_set(shard))
        )
        return self._read(
            [
                part
                for name, shards in shards_by_source.collect()
                for part in _get_shard_parts(sources[name], shards)
            ]
        )

    def pages_with_id(self, page_id: str) -> DataFrame:
        """Look up rows by page id, reading one file per source."""
        names = F.lit(list(self._sources())).cast("array<string>")
        keys = (
            self.commit.spark.range(1)
            .select(F.explode(names), F.lit(page_id))
            .toDF("source_system", "page_id")
        )
        return self.pages_holding(keys).filter(F.col("page_id") == page_id)

    def replace_sources(
        self,
        pages: DataFrame,
        *,
        generated_at: str | None = None,
        count_kept: bool = False,
        origin: str | None = None,
        published_at: datetime | None = None,
        sharded: bool = False,
    ) -> "Snapshot":
        """Atomically overwrite the sources present in ``pages``, leaving other sources' files unchanged.

        The new manifest counts the input pages, or the whole snapshot if ``count_kept`` is set. If the plain text
        column is missing, it is derived after the shuffle, which halves the shuffle size. Set ``sharded`` for pages
        read from already sharded files to skip the shuffle entirely.
        """
        new_entries = {
            name: entry
            for (name, _), entry in self._write(pages, sharded=sharded).items()
        }
        sources = self._sources() | new_entries
        counts = (
            self._page_counts(sources)
            if count_kept
            else {name: entry["pages"] for name, entry in new_entries.items()}
        )
        return self._next_version(
            sources, create_manifest(counts, generated_at), origin, published_at
        )

    def applied_builds(self) -> dict[str, BuildStamp]:
        """Return the last build published by `apply_builds` for each source. A restore does not roll this back."""
        return {
            name: BuildStamp(*stamp)
            for name, stamp in self.commit.record.get("applied", {}).items()
        }

    def apply_builds(
        self, pages: DataFrame, stamps: Sequence[tuple[BuildStamp, str]]
    ) -> "Snapshot":
        """Commit one version per build, in order, replacing the sources paired with that build in ``stamps``.

        ``pages`` must have a ``build_id`` column. Rows that match no pair are skipped. One job writes all builds.
        """
        build_keys = [f"{stamp.build_id} {source}" for stamp, source in stamps]
        build_pages = pages.filter(
            pages.build_id.isin(list({stamp.build_id for stamp, _ in stamps}))
        )
        new_entries = self._write(
            build_pages.filter(
                F.concat_ws(" ", "build_id", "source_system").isin(build_keys)
            ),
            "build_id",
        )
        snapshot = self
        for (_, build_id), build_stamps in groupby(
            sorted(stamps), key=lambda pair: pair[0][:2]
        ):
            applied = {source: stamp for stamp, source in build_stamps}
            sources = snapshot._sources() | {
                source: new_entries[source, build_id] for source in applied
            }
            built_at = max(applied.values()).built_at
            manifest = create_manifest(self._page_counts(sources), built_at.isoformat())
            snapshot = snapshot._next_version(
                sources, manifest, published_at=built_at, applied=applied
            )
        return snapshot

    def restore(self, version: int) -> "Snapshot":
        """Restore an earlier version as a new version, without copying any data."""
        target = Snapshot.open(self.commit.spark, self.commit.folder, version)
        return self._next_version(target._sources(), target.read_manifest())

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest retained version published at or before ``timestamp``, or 0 if there is none."""
        return max(
            (
                version
                for version, snapshot in self.kept_versions().items()
                if snapshot.published_at <= timestamp
            ),
            default=0,
        )

    def discard_versions(self, keep: int) -> list[str]:
        """Discard all but the latest ``keep`` versions and clean up unreferenced data directories.

        Directories written by this process are deleted. Those from earlier runs are returned for a retention job to
        remove.
        """
        if keep < 1:
            raise ValueError(f"At least one version must be kept: {keep}")
        spark = self.commit.spark
        retained = list(self.kept_versions().values())
        if len(retained) > keep:
            self.commit.advance(
                self.commit.record
                | {"version": self.version, "kept_from": retained[-keep].commit.version}
            )
        live_parts = {
            entry["part"]
            for snapshot in retained[-keep:]
            for entry in snapshot._sources().values()
        }
        history = (
            Snapshot(Commit.read(spark, self.commit.folder, version))
            for version in range(self.commit.version)
        )
        expired_parts = {
            entry["part"]
            for snapshot in history
            for entry in snapshot._sources().values()
        } - live_parts
        paths = (self.commit.path(part) for part in sorted(expired_parts))
        return [
            path
            for path in paths
            if files.exists(spark, path) and not files.remove_if_owned(spark, path)
        ]

    def page_counts(self) -> dict[str, int]:
        """Return the row count of each source, including sources carried over from earlier writes."""
        return self._page_counts(self._sources())

    def source_marks(self) -> dict[str, str]:
        """Return a fingerprint for each source that changes whenever its pages are replaced."""
        fingerprints = {
            name: sha256(entry["part"].encode()).hexdigest()
            for name, entry in self._sources().items()
        }
        if self._loose_pages is None:
            return fingerprints
        return (
            dict.fromkeys(
                self._loose_counts,
                compute_listing_fingerprint(self.commit.spark, [self._loose_pattern]),
            )
            | fingerprints
        )

    def export_manifest(self) -> "Snapshot":
        """Copy the committed manifest to ``build.json``."""
        write_manifest(
            self.commit.spark, self.commit.folder, self.commit.record["manifest"]
        )
        return self

    def _next_version(
        self,
        sources: Mapping[str, Any],
        manifest: Mapping[str, Any],
        origin: str | None = None,
        published_at: datetime | None = None,
        applied: Mapping[str, BuildStamp] | None = None,
    ) -> "Snapshot":
        record = {
            "version": self.version + 1,
            "kept_from": self.commit.record.get("kept_from", 1),
            "published_at": (published_at or datetime.now(UTC)).isoformat(),
            "manifest": manifest,
            "origin": origin,
            "sources": sources,
            "applied": {**self.applied_builds(), **(applied or {})},
        }
        return Snapshot(self.commit.advance(record)).export_manifest()

    def _write(
        self, pages: DataFrame, batch_sql: str = "NULL", sharded: bool = False
    ) -> dict[tuple[str, Any], dict[str, Any]]:
        """Write one partition per source and ``batch_sql`` value, and return their commit entries."""
        part = generate_part_name()
        labelled = pages.selectExpr(
            "*", f"concat_ws('-', {SOURCE_LABEL}, {batch_sql}) AS source"
        )
        counts = (
            labelled.groupBy("source_system", F.expr(batch_sql), "source")
            .count()
            .collect()
        )
        shard_counts = {
            label: -(-count // SHARD_PAGES) for _, _, label, count in counts
        }
        sharded_pages = labelled.withColumn(
            "shard", _shard_column(shard_counts, "source")
        )
        # Rebalancing yields one file per shard, but splits shards skewed by a heavily duplicated id.
        sharded_pages = _with_plain_text(
            sharded_pages
            if sharded
            else sharded_pages.hint("rebalance", "source", "shard")
        )
        folder = files.register_owned_path(self.commit.spark, self.commit.path(part))
        sharded_pages = sharded_pages.sortWithinPartitions("source", "shard", "page_id")
        with session_settings(self.commit.spark, TEXT_COMPRESSION_CONF):
            _, totals = store_with_totals(
                sharded_pages,
                folder,
                "source",
                "shard",
                filled="collect_set(source || '/' || shard)",
            )
        non_empty_shards = set(totals["filled"])
        return {
            (name, batch_id): {
                "part": f"{part}/source={label}",
                "pages": count,
                "shards": shard_counts[label],
                "empty": [
                    shard
                    for shard in range(shard_counts[label])
                    if f"{label}/{shard}" not in non_empty_shards
                ],
            }
            for name, batch_id, label, count in counts
        }

    def _read(
        self, parts: Collection[str], extra_columns: str | None = None
    ) -> DataFrame:
        schema = f"{PAGE_SCHEMA}, {extra_columns}" if extra_columns else PAGE_SCHEMA
        reader = self.commit.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        pages = reader.parquet(*map(self.commit.path, parts))
        loose_pages = self._loose_pages
        if loose_pages is None:
            return pages
        live_loose_pages = loose_pages.filter(
            ~loose_pages.source_system.isin(list(self._sources()))
        )
        return (pages if parts else pages.limit(0)).unionByName(
            live_loose_pages, allowMissingColumns=True
        )

    def _page_counts(self, sources: Mapping[str, Any]) -> dict[str, int]:
        return self._loose_counts | {
            name: entry["pages"] for name, entry in sources.items()
        }

    def _sources(self) -> dict[str, dict[str, Any]]:
        return self.commit.record.get("sources", {})

    @property
    def _loose_pattern(self) -> str:
        return f"{files.as_pattern(self.commit.folder)}/*.parquet"

    def _has_loose_files(self) -> bool:
        return files.find_last_match(self.commit.spark, self._loose_pattern) is not None

    def _is_declared_empty(self) -> bool:
        """Return whether a manifest exists and reports no pages, as it does for an empty export."""
        has_manifest = files.exists(
            self.commit.spark, f"{self.commit.folder}/{MANIFEST_FILE}"
        )
        return has_manifest and not any(
            map(self.read_manifest().get, ("page_count", "sources"))
        )

    @cached_property
    def _loose_pages(self) -> DataFrame | None:
        spark = self.commit.spark
        return (
            read_as_strings(spark, self._loose_pattern, PAGE_COLUMNS)
            if self._has_loose_files()
            else None
        )

    @cached_property
    def _loose_counts(self) -> dict[str, int]:
        return (
            {}
            if self._loose_pages is None
            else count_pages_by_source(self._loose_pages)
        )


def _shard_column(shards: Mapping[str, int], source: str) -> Column:
    """Hash ``page_id`` to a shard id. ``shards`` maps each value of the ``source`` column to its shard count."""
    map_args = [
        F.lit(item) for entry in shards.items() if entry[1] > 1 for item in entry
    ]
    num_shards = F.try_element_at(
        F.create_map(*map_args).cast("map<string, int>"), source
    )
    return F.pmod(F.hash("page_id"), F.coalesce(num_shards, F.lit(1)))


def _get_shard_parts(entry: Mapping[str, Any], shards: Collection[int]) -> list[str]:
    """Return a source's directories for ``shards``. Its entry lists empty shards, which avoids existence checks.

    Return the source directory instead if all non-empty shards are requested or the entry has no such list.
    """
    non_empty_shards = set(shards).difference(entry.get("empty", ()))
    if (
        "empty" not in entry
        or len(non_empty_shards) + len(entry["empty"]) == entry["shards"]
    ):
        return [entry["part"]]
    return [f"{entry['part']}/shard={shard}" for shard in sorted(non_empty_shards)]


def _with_plain_text(pages: DataFrame) -> DataFrame:
    if "plain_text_content" in pages.columns:
        return pages
    extra_columns = (column for column in pages.columns if column not in PAGE_COLUMNS)
    return pages.withColumn(
        "plain_text_content", plain_text("markdown_content")
    ).select(*PAGE_COLUMNS, *extra_columns)


def write_snapshot(
    pages: DataFrame, folder: str, generated_at: str | None = None
) -> Snapshot:
    """Write the page columns to a new or existing snapshot, overwriting the sources present in ``pages``."""
    snapshot = Snapshot.at(pages.sparkSession, folder)
    return snapshot.replace_sources(
        pages.select(*PAGE_COLUMNS), generated_at=generated_at
    )


def union_snapshots(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Union the pages of the given snapshots without deduplicating, tagging each row with its ``snapshot_name``."""
    dfs = [
        Snapshot.open(spark, folder)
        .pages()
        .select(F.lit(name).alias("snapshot_name"), "*")
        for name, folder in folders.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], f"snapshot_name string, {PAGE_SCHEMA}")
    )
