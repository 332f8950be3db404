SELECT source_system,
       row_number() OVER (ORDER BY source_system)::INT AS position,
       count(*) AS source_pages,
       (sum(count(*)) OVER ())::BIGINT AS page_count,
       '2025-03-01T02:00:00+00:00' AS generated_at
FROM corpus
GROUP BY source_system
