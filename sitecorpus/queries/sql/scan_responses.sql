SELECT fetch_id, url, status, strlen(body) AS body_bytes,
       CASE WHEN NOT regexp_matches(url, '(?i)^https?://[^/?#]') THEN 'bad_url'
            WHEN status IS NULL OR status NOT BETWEEN 100 AND 599 THEN 'no_status'
            WHEN status IN (301, 302, 303, 307, 308) AND coalesce(location_header, '') = '' THEN 'no_location'
            WHEN status BETWEEN 200 AND 299 AND contains(content_type, 'text/html') AND coalesce(body, '') = ''
            THEN 'no_body'
       END AS problem
FROM responses
