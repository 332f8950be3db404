WITH
@published,
loaded AS (SELECT 1 AS edition, * FROM published),
asked AS (FROM search_queries),
@postings
SELECT term, page_id, tf, doc_len, df, n_docs, avg_len FROM postings JOIN terms USING (edition, term)
