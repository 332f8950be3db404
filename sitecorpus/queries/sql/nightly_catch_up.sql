WITH runs(edition, cut_off) AS (
    VALUES (1, epoch_us(TIMESTAMP '2025-03-06')), (2, epoch_us(TIMESTAMP '2025-03-11')), (3, NULL)
), builds AS (
    SELECT DISTINCT build_id, source_system, max(epoch_us(built_at)) OVER (PARTITION BY build_id) AS micros
    FROM nightly_pages
), latest AS (
    SELECT edition, source_system, first(build_id ORDER BY micros DESC, build_id DESC) AS build_id
    FROM runs JOIN builds ON micros <= coalesce(cut_off, micros)
    GROUP BY edition, source_system
), loaded AS (
    SELECT * FROM (SELECT unnest([1, 2, 3]) AS edition, * FROM corpus) ANTI JOIN latest USING (edition, source_system)
    UNION ALL BY NAME
    SELECT * FROM nightly_pages JOIN latest USING (source_system, build_id)
), asked AS (FROM search_queries),
@postings,
@hits
SELECT edition AS run_no, query_id, rank, score,
       page_id, title, markdown_content, source_system, source_url, updated_at, content_hash, exported_rows
FROM hits
JOIN kept USING (edition, page_id)
JOIN (SELECT edition, count(*) AS exported_rows FROM loaded GROUP BY edition) USING (edition)
