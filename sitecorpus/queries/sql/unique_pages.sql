SELECT page_id, source_system, source_url, title, updated_at, content_hash,
       count(*) OVER same_id AS row_count,
       count(DISTINCT source_url) OVER same_id AS url_count,
       count(DISTINCT content_hash) OVER same_id AS hash_count
FROM corpus
WINDOW same_id AS (PARTITION BY page_id)
QUALIFY row_number() OVER (same_id ORDER BY source_url, source_system, content_hash, title, updated_at NULLS LAST) = 1
