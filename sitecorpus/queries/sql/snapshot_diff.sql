WITH latest AS (
    SELECT source_system, first(build_id ORDER BY built_at DESC, build_id DESC) AS build_id
    FROM nightly_pages
    GROUP BY source_system
), old_side AS (
    SELECT DISTINCT ON (source_system, page_id) * FROM corpus SEMI JOIN latest USING (source_system)
    ORDER BY source_url, content_hash, title, updated_at NULLS LAST
), new_side AS (
    SELECT DISTINCT ON (source_system, page_id) * FROM nightly_pages SEMI JOIN latest USING (source_system, build_id)
    ORDER BY source_url, content_hash, title, updated_at NULLS LAST
)
SELECT source_system, page_id,
       CASE WHEN o.content_hash IS NULL THEN 'added'
            WHEN n.content_hash IS NULL THEN 'removed'
            WHEN o.content_hash != n.content_hash THEN 'content'
            WHEN o.title != n.title OR o.source_url != n.source_url OR o.updated_at IS DISTINCT FROM n.updated_at
            THEN 'metadata'
       END AS change,
       o.content_hash AS old_hash, n.content_hash AS new_hash
FROM old_side o FULL JOIN new_side n USING (source_system, page_id)
WHERE change IS NOT NULL
