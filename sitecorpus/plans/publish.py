"""Publish completed builds to the serving dataset and track the latest known version of each page."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.operators.pages import PAGE_DEDUP_ORDER
from sitecorpus.operators.versions import PAGE_KEY, get_latest_builds
from sitecorpus.runtime import files
from sitecorpus.schemas import PAGE_SCHEMA, TABLE_SCHEMAS
from sitecorpus.sources.keyed_table import KeyedTable
from sitecorpus.sources.snapshot import BuildStamp, Snapshot


def publish(
    spark: SparkSession,
    build_folder: str,
    target: str,
    only: Collection[str] | None = None,
) -> Snapshot:
    """Overwrite sources in the ``target`` dataset with those in a build folder, optionally limited to ``only``.

    Pages and manifest are updated atomically. A build without a manifest is incomplete and is rejected. Publishing the
    same build again is a no-op.
    """
    build = Snapshot.open(spark, build_folder)
    generated_at = build.read_manifest()["generated_at"]
    dataset = Snapshot.at(spark, target)
    origin = build.identity()
    if dataset.origin == origin:
        return dataset.export_manifest()
    return dataset.replace_sources(
        build.pages_of(only),
        generated_at=generated_at,
        count_kept=True,
        origin=origin,
        sharded=build.is_sharded,
    )


def _read_builds(spark: SparkSession, path: str) -> DataFrame:
    files.require_exists(spark, path, "builds")
    return spark.read.schema(TABLE_SCHEMAS["nightly_pages"]).parquet(path)


def publish_latest_builds(
    spark: SparkSession, builds_path: str, target: str
) -> Snapshot:
    """Publish each source's latest build, with its ``build_id``, from a table of builds. See `publish`."""
    return Snapshot.at(spark, target).replace_sources(
        get_latest_builds(_read_builds(spark, builds_path)), count_kept=True
    )


def publish_pending_builds(
    spark: SparkSession, builds_path: str, target: str, until: datetime | None = None
) -> Snapshot:
    """Publish each pending build in a table as a separate version, timestamped and ordered by its latest ``built_at``.

    Builds after ``until`` (timezone-aware) stay pending. The dataset tracks the last applied build per source, so no
    build is applied twice, and a late-arriving build replaces only sources that no newer build has replaced.
    """
    builds = _read_builds(spark, builds_path)
    dataset = Snapshot.at(spark, target)
    source_builds = (
        builds.groupBy("build_id", "source_system")
        .agg(
            F.expr("max(unix_micros(built_at)) AS micros"), F.expr("count(*) AS pages")
        )
        .selectExpr(
            "source_system",
            "max(micros) OVER (PARTITION BY build_id)",
            "build_id",
            "pages",
        )
    )
    applied = dataset.applied_builds()
    pending = [
        (stamp, source)
        for source, stamp in (
            (source, BuildStamp(*fields)) for source, *fields in source_builds.collect()
        )
        if (source not in applied or stamp > applied[source])
        and (until is None or stamp.built_at <= until)
    ]
    if pending:
        return dataset.apply_builds(builds.drop("built_at"), pending)
    return dataset.export_manifest() if dataset.commit.version else dataset


def open_latest_pages_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of each page's latest known version, into which snapshots and builds are upserted.

    The newest build takes precedence, rows without a build rank last, and pages are never deleted.
    """
    dedup_order = ("built_at DESC", "build_id DESC", *PAGE_DEDUP_ORDER)
    return KeyedTable(
        spark,
        folder,
        f"{PAGE_SCHEMA}, build_id bigint, built_at timestamp",
        PAGE_KEY,
        dedup_order,
    )
