SELECT row_number() OVER (ORDER BY source_system, title, page_id, source_url, updated_at NULLS LAST)::INT AS position,
       page_id, title, source_system, source_url, updated_at
FROM corpus
QUALIFY position <= 50
