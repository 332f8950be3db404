"""Read and write ``build.json``, the manifest of a dataset's build time and page count per source."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions.json_values import json_type_sql, parse_json_strict
from sitecorpus.runtime import files
from sitecorpus.sources.commits import Commit

MANIFEST_FILE = "build.json"


def create_manifest(
    page_counts: Mapping[str, int], generated_at: str | None = None
) -> dict[str, Any]:
    """Create a manifest from per-source page counts. ``generated_at`` defaults to the current UTC time."""
    return {
        "generated_at": generated_at or datetime.now(UTC).isoformat(),
        "page_count": sum(page_counts.values()),
        "sources": dict(sorted(page_counts.items())),
    }


def count_pages_by_source(pages: DataFrame) -> dict[str, int]:
    """Count pages per source, collecting one count for each manifest entry."""
    return dict(pages.groupBy("source_system").count().collect())


def write_manifest(
    spark: SparkSession, folder: str, manifest: Mapping[str, Any]
) -> None:
    files.write_text(
        spark,
        f"{folder}/{MANIFEST_FILE}",
        json.dumps(manifest, ensure_ascii=False, indent=2) + "\n",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest as a single `parse_manifests` row, without recounting pages.

    A manifest in the commit record takes precedence, because ``build.json`` is only a copy written afterwards.
    """
    path = f"{folder}/{MANIFEST_FILE}"
    files.require_exists(spark, path, "manifest")
    if committed_manifest := Commit.read(spark, folder).record.get("manifest"):
        text_df = spark.range(1).select(
            F.lit(json.dumps(committed_manifest)).alias("value")
        )
    else:
        text_df = spark.read.text(path, wholetext=True)
    return parse_manifests(
        text_df.select(
            F.lit(str(folder)).alias("dataset_path"),
            text_df.value.alias("manifest_text"),
        )
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Replace ``manifest_text`` with a ``readable`` flag and the parsed fields.

    Missing keys default to a null timestamp, 0 pages and no sources.
    """
    manifest_schema = (
        "struct<generated_at variant, page_count variant, sources map<string, variant>>"
    )
    passthrough_cols = [
        column for column in manifests.columns if column != "manifest_text"
    ]
    # For a duplicate key, map parsing returns the last object even if another value follows; string parsing returns
    # that later value.
    as_text, as_variant = (
        f"from_json(manifest_text, 'sources {data_type}').sources"
        for data_type in ("string", "variant")
    )
    is_string = (
        f"{json_type_sql(as_variant)} = 'STRING' AND string({as_variant}) = {as_text}"
    )
    parsed_df = manifests.withColumn(
        "manifest", parse_json_strict("manifest_text", manifest_schema)
    ).selectExpr(
        "*",
        "coalesce(map_entries(manifest.sources), array()) AS entries",
        f"manifest.sources IS NOT NULL AND startswith({as_text}, '{{') AND NOT ({is_string}) AS has_sources",
    )
    # The sort is stable, so deduplicating adjacent names keeps the last occurrence of each.
    sorted_entries_sql = "array_sort(entries, (a, b) -> CASE WHEN a.key < b.key THEN -1 WHEN a.key > b.key THEN 1 ELSE 0 END)"
    deduped_df = parsed_df.withColumn("entries", F.expr(sorted_entries_sql)).withColumn(
        "entries",
        F.expr(
            "filter(entries, (entry, i) -> NOT entry.key <=> get(entries, i + 1).key)"
        ),
    )
    is_readable = f"""
        manifest IS NOT NULL
        AND {json_type_sql("manifest.generated_at")} IN ('STRING', 'VOID', 'ABSENT')
        AND {json_type_sql("manifest.page_count")} IN ('BIGINT', 'ABSENT')
        AND (has_sources OR NOT array_contains(json_object_keys(manifest_text), 'sources'))
        AND forall(entries, entry -> {json_type_sql("entry.value")} = 'BIGINT')"""
    return deduped_df.withColumn("readable", F.expr(is_readable)).selectExpr(
        *passthrough_cols,
        "readable",
        "IF(readable, string(manifest.generated_at), NULL) AS generated_at",
        "IF(readable, coalesce(bigint(manifest.page_count), 0), NULL) AS page_count",
        "IF(readable, entries.key, NULL) AS source_names",
        "IF(readable, transform(entries, entry -> bigint(entry.value)), NULL) AS source_counts",
    )


def explode_manifest_sources(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed manifests into one row per source, with ``source_system``, ``position`` and ``source_pages``."""
    entry_sql = "struct(name AS source_system, i + 1 AS position, source_counts[i] AS source_pages)"
    return parsed_df.selectExpr(
        "*", f"inline(transform(source_names, (name, i) -> {entry_sql}))"
    )
