WITH loaded AS (SELECT 1 AS edition, * FROM corpus),
asked AS (FROM search_queries),
@postings,
@hits
SELECT query_id, page_id, matched_terms, score FROM scores
