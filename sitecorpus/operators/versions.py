"""Page versioning across builds: latest builds, snapshot diffs, page history and manifest audits.

``published`` is a table of pages. ``builds`` contains pages from later builds, with a ``build_id`` and ``built_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.pages import PAGE_METADATA_SQL
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage
from sitecorpus.schemas import PAGE_COLUMNS
from sitecorpus.sources.manifests import explode_manifest_sources

PAGE_KEY = ["source_system", "page_id"]

_BEFORE_ALL_BUILDS_SENTINEL = f"{-(2**63) + 1}L"


def _get_latest_build_ids(builds: DataFrame) -> DataFrame:
    return builds.groupBy("source_system").agg(
        F.expr("max(struct(built_at, build_id)).build_id AS build_id")
    )


def get_latest_builds(builds: DataFrame) -> DataFrame:
    """Return the pages and ``build_id`` of each source's latest build by ``built_at``, breaking ties by id."""
    latest = lookup_join(
        builds,
        _get_latest_build_ids(builds),
        ["source_system", "build_id"],
        "inner",
        split_by="page_id",
    )
    return latest.select(*PAGE_COLUMNS, "build_id")


def _with_latest_build_id(published: DataFrame, builds: DataFrame) -> DataFrame:
    return lookup_join(
        published,
        _get_latest_build_ids(builds),
        ["source_system"],
        "left",
        split_by="page_id",
    )


def apply_latest_builds(published: DataFrame, builds: DataFrame) -> DataFrame:
    """Return the published pages with each rebuilt source replaced by its latest build."""
    return get_latest_builds(builds).unionByName(
        _with_latest_build_id(published, builds).filter("build_id IS NULL")
    )


def compute_snapshot_diff(published: DataFrame, builds: DataFrame) -> DataFrame:
    """Return the pages added, removed or changed (``content`` or ``metadata`` only) by each source's latest build."""
    replaced = _with_latest_build_id(published, builds).filter("build_id IS NOT NULL")
    old = replaced.selectExpr(*PAGE_KEY, f"{PAGE_METADATA_SQL} AS old")
    new = get_latest_builds(builds).selectExpr(*PAGE_KEY, f"{PAGE_METADATA_SQL} AS new")
    grouped_by_page = old.unionByName(new, allowMissingColumns=True).groupBy(PAGE_KEY)
    change_sql = """
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
             WHEN old.content_hash != new.content_hash THEN 'content' ELSE 'metadata' END"""
    return (
        grouped_by_page.agg(F.expr("min(old) AS old"), F.expr("min(new) AS new"))
        .filter("NOT old <=> new")
        .selectExpr(
            *PAGE_KEY,
            f"{change_sql} AS change",
            "old.content_hash AS old_hash",
            "new.content_hash AS new_hash",
        )
    )


def build_page_states(published: DataFrame, builds: DataFrame) -> DataFrame:
    """Return one row per page and source state containing it, with its ``source_url`` and ``content_hash`` at the time.

    State 0 is the published table, and each distinct ``built_at`` of the source adds a state. Each row also includes
    the timestamp of the source's next state (``next_at``) and the number of its final state (``last_state``).
    """
    columns = [*PAGE_KEY, "struct(source_url, content_hash) AS version"]
    page_versions = builds.selectExpr(
        *columns, "unix_micros(built_at) AS moment"
    ).unionByName(
        published.selectExpr(*columns, f"{_BEFORE_ALL_BUILDS_SENTINEL} AS moment")
    )
    window = "PARTITION BY source_system ORDER BY moment"
    states = (
        page_versions.select("source_system", "moment")
        .distinct()
        .selectExpr(
            "*",
            f"timestamp_micros(nullif(moment, {_BEFORE_ALL_BUILDS_SENTINEL})) AS built_at",
        )
        .selectExpr(
            "*",
            f"int(count(built_at) OVER ({window})) AS state",
            f"lead(built_at) OVER ({window}) AS next_at",
            "int(count(built_at) OVER (PARTITION BY source_system)) AS last_state",
        )
    )
    deduplicated = page_versions.groupBy(*PAGE_KEY, "moment").agg(
        F.expr("min(version) AS version")
    )
    return lookup_join(
        deduplicated,
        stage(states),
        ["source_system", "moment"],
        "inner",
        split_by="page_id",
    ).select(*PAGE_KEY, "state", "built_at", "next_at", "last_state", "version.*")


def build_page_history(published: DataFrame, builds: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per page and maximal run of consecutive states with one content hash."""
    window = "PARTITION BY source_system, page_id ORDER BY state"
    is_unchanged = f"lag(state) OVER ({window}) = state - 1 AND lag(content_hash) OVER ({window}) = content_hash"
    versioned_states = (
        build_page_states(published, builds)
        .selectExpr(
            "*",
            f"IF({is_unchanged}, 0, 1) AS opens",
            f"lead(state) OVER ({window}) = state + 1 AS stays",
        )
        .selectExpr("*", f"int(sum(opens) OVER ({window})) AS version_no")
    )
    return versioned_states.groupBy(*PAGE_KEY, "version_no", "content_hash").agg(
        F.expr("min_by(built_at, state) AS valid_from"),
        F.expr("max_by(next_at, state) AS valid_to"),
        F.expr(
            "max_by(CASE WHEN stays THEN 'changed' WHEN next_at IS NOT NULL THEN 'removed' END, state) AS ended_by"
        ),
        F.expr("int(count(*)) AS state_count"),
    )


def audit_manifests(manifests: DataFrame, builds: DataFrame) -> DataFrame:
    """Reconcile page counts in parsed manifests (``claimed``) with actual counts (``stored``) per build and source."""
    join_keys = ["build_id", "source_system"]
    manifest_counts = explode_manifest_sources(manifests).selectExpr(
        *join_keys, "source_pages AS claimed"
    )
    stored_counts = builds.groupBy(join_keys).agg(F.expr("count(*) AS stored"))
    verdict_sql = """
        CASE WHEN readable IS NOT TRUE THEN 'no_manifest' WHEN claimed IS NULL THEN 'unlisted'
             WHEN claimed = stored THEN 'ok' WHEN stored = 0 THEN 'no_pages' ELSE 'mismatch' END"""
    return (
        manifest_counts.join(stored_counts, join_keys, "full")
        .fillna(0, ["stored"])
        .join(manifests.select("build_id", "readable"), "build_id", "left")
        .selectExpr(*join_keys, "claimed", "stored", f"{verdict_sql} AS verdict")
    )


def count_source_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows before and after, and the page ids added and removed, for each source in either table."""
    combined = before.selectExpr(*PAGE_KEY, "true AS old").union(
        after.selectExpr(*PAGE_KEY, "false AS old")
    )
    per_page = combined.groupBy(PAGE_KEY).agg(
        F.expr("count_if(old) AS before"), F.expr("count_if(NOT old) AS after")
    )
    return per_page.groupBy("source_system").agg(
        F.expr("sum(before) AS rows_before"),
        F.expr("sum(after) AS rows_after"),
        F.expr("count_if(before = 0) AS added_ids"),
        F.expr("count_if(after = 0) AS removed_ids"),
    )
