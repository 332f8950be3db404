WITH
@reindexed
SELECT CASE WHEN NOT is_published THEN 'missing page' WHEN NOT in_corpus THEN 'withdrawn page' ELSE 'outdated page' END AS fault,
       page_id AS subject
FROM changed
