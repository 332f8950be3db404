-- Pruning loses nothing, so this is the exact top ten.
WITH loaded AS (SELECT 1 AS edition, * FROM corpus),
asked AS (SELECT query_id, query_text, 10 AS k, '' AS source_filter FROM search_queries),
@postings,
@hits
SELECT query_id, rank, page_id, score FROM hits
