SELECT source_system,
       row_number() OVER (
           PARTITION BY source_system ORDER BY title, page_id, source_url, updated_at NULLS LAST
       )::INT AS position,
       page_id, title, source_url, updated_at
FROM corpus
QUALIFY position <= 50
