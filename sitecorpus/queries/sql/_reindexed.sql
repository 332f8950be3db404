-- The index of the corpus (edition 0) and of the `published` rows (1), and the ids of the pages that are `changed`.
@published,
loaded AS (SELECT 0 AS edition, * FROM corpus UNION ALL BY NAME SELECT 1 AS edition, * FROM published),
asked AS (FROM search_queries),
@postings,
changed AS (
    SELECT page_id, bool_or(edition = 0) AS in_corpus, bool_or(edition = 1) AS is_published
    FROM kept
    GROUP BY page_id
    HAVING count(*) = 1 OR count(DISTINCT [title, source_system, source_url, updated_at, plain_text_content]) = 2
)
