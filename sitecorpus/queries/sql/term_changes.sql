WITH
@published,
loaded AS (SELECT -1 AS edition, * FROM corpus UNION ALL BY NAME SELECT 1 AS edition, * FROM published),
asked AS (FROM search_queries),
@postings
SELECT term, sum(edition * df)::BIGINT AS df_change, sum(edition * total_tf)::BIGINT AS tf_change
FROM terms
GROUP BY term
HAVING df_change != 0 OR tf_change != 0
