-- The page that is `fetched`, or the error, for each valid fetch call.
requests AS (
    SELECT call_id, last(member.value ORDER BY member.id) AS wanted
    FROM tool_calls, json_each(IF(json_valid(arguments), arguments, '{}')) AS member
    WHERE tool = 'fetch_doc' AND member.key = 'page_id'
    GROUP BY call_id
), kept AS (
    SELECT * FROM corpus
    QUALIFY 1 = row_number() OVER (
        PARTITION BY page_id ORDER BY source_url, source_system, content_hash, title, updated_at NULLS LAST, markdown_content
    )
), fetched AS (
    SELECT call_id, page_id, title, markdown_content, source_system, source_url, updated_at, content_hash,
           IF(source_url IS NULL, 'Unknown page_id: ' || page_id, NULL) AS error
    FROM (SELECT call_id, wanted ->> '$' AS page_id FROM requests WHERE json_type(wanted) = 'VARCHAR')
    LEFT JOIN kept USING (page_id)
)
