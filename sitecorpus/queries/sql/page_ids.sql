SELECT fetch_id, replace(parts.authority || coalesce(nullif(rtrim(parts.path, '/'), ''), '/'), '/', '__') AS page_id
FROM (
    SELECT fetch_id, regexp_extract(url, '^(?:[^:/?#]+:)?(?://([^/?#]*))?([^?#]*)', ['authority', 'path']) AS parts
    FROM responses
)
