WITH loaded AS (SELECT 1 AS edition, * FROM corpus),
asked AS (FROM search_queries),
@postings
SELECT term, page_id, source_system, tf, doc_len FROM postings
