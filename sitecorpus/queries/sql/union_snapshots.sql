SELECT 'published' AS snapshot_name, * FROM corpus
UNION ALL BY NAME
SELECT 'nightly' AS snapshot_name, * EXCLUDE (build_id, built_at) FROM nightly_pages
