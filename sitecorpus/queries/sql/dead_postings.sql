WITH
@reindexed
SELECT term,
       count(*) FILTER (edition = 0 OR changed.page_id IS NOT NULL) AS stored_postings,
       count(*) FILTER (edition = 0 AND changed.page_id IS NOT NULL) AS dead_postings
FROM postings LEFT JOIN changed ON postings.page_id = changed.page_id
GROUP BY term
HAVING dead_postings > 0
