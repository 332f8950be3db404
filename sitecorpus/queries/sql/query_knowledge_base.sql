WITH loaded AS (SELECT 1 AS edition, * FROM corpus),
asked AS (FROM search_queries),
@postings,
@hits
SELECT query_id, rank, score, page_id, title, markdown_content, source_system, source_url, updated_at, content_hash
FROM hits JOIN kept USING (edition, page_id)
