WITH hosts AS (
    SELECT fetch_id, url, lower(regexp_extract(url, '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)', 1)) AS url_host
    FROM responses
), domains AS (
    SELECT source_name, kind, lower(unnest(allowed_domains)) AS domain FROM sources
)
SELECT DISTINCT source_name, fetch_id, kind, url
FROM hosts JOIN domains ON domain != '' AND ends_with('.' || url_host, '.' || domain)
