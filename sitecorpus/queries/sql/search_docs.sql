WITH loaded AS (SELECT 1 AS edition, * FROM corpus),
asked AS (SELECT 1 AS query_id, 'Brålvarna och tvensk' AS query_text, 10 AS k, '' AS source_filter),
@postings,
@hits,
quoted AS (
    SELECT *, trim(regexp_replace(plain_text_content, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS text
    FROM hits JOIN kept USING (edition, page_id) JOIN asked USING (query_id)
), cut AS (
    SELECT *, list_min([nullif(instr(lower(text), word), 0) FOR word IN string_split(lower(query_text), ' ')]) AS found,
           greatest(found - 111, 0) AS skipped
    FROM quoted
)
SELECT rank, page_id, title, source_system, source_url, updated_at, score,
       IF(found IS NULL, left(text, 220),
          IF(skipped > 0, '...', '') || trim(substr(text, skipped + 1, 220)) || IF(length(text) > skipped + 220, '...', '')
       ) AS snippet
FROM cut
