SELECT source_system, count(*) AS page_count FROM corpus GROUP BY ROLLUP (source_system)
