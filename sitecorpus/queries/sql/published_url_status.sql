WITH urls AS (
    SELECT url FROM responses UNION SELECT source_url FROM corpus
), keyed AS (
    SELECT url,
           list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda a: a != '') AS arguments,
           regexp_extract(url, '^[^?#]*')
               || CASE WHEN len(arguments) > 0 THEN '?' || array_to_string(list_sort(arguments), '&') ELSE '' END
               AS request_key
    FROM urls
), latest AS (
    SELECT DISTINCT ON (request_key) request_key, fetch_id, status
    FROM responses JOIN keyed USING (url)
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT DISTINCT source_system, source_url,
       CASE WHEN fetch_id IS NULL THEN 'unchecked'
            WHEN status BETWEEN 200 AND 299 OR status = 304 THEN 'live'
            WHEN status IN (301, 302, 303, 307, 308) THEN 'moved'
            WHEN status IN (404, 410) THEN 'gone'
            ELSE 'failing'
       END AS url_state,
       fetch_id, status
FROM corpus JOIN keyed ON source_url = url LEFT JOIN latest USING (request_key)
