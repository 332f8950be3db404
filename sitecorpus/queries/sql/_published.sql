-- The rows that are `published` once each source's latest build has replaced it.
latest AS (
    SELECT source_system, first(build_id ORDER BY built_at DESC, build_id DESC) AS build_id
    FROM nightly_pages
    GROUP BY source_system
), published AS (
    SELECT * FROM corpus ANTI JOIN latest USING (source_system)
    UNION ALL BY NAME
    SELECT * EXCLUDE (build_id, built_at) FROM nightly_pages SEMI JOIN latest USING (source_system, build_id)
)
