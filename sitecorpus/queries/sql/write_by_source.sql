SELECT page_id, source_system, source_url, title, markdown_content, plain_text_content, updated_at, content_hash
FROM corpus
