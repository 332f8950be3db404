SELECT *, NOT EXISTS (FROM corpus c WHERE c.source_system = v.source_system AND c.page_id = v.page_id) AS new_page
FROM (
    SELECT source_system, page_id, content_hash FROM nightly_pages
    EXCEPT
    SELECT source_system, page_id, content_hash FROM corpus
) v
