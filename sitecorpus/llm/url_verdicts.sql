-- What `queries.url_verdicts` returns, in DuckDB's SQL: every rule is tried on every URL.
WITH sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), keywords AS (
    SELECT unnest(string_split(
        'adult porn xxx escort casino poker bets betting pills viagra warez spam ads adserver', ' '
    )) AS keyword
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT first({'rule': site || prefix, 'verdict': verdict} ORDER BY length(site || prefix) DESC)
            FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS fit,
           (SELECT first('^' || keyword || '^' ORDER BY length(keyword) DESC, keyword)
            FROM keywords WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), keyword)) AS pattern
    FROM located
)
SELECT page_id, host, path, fit.rule AS rule,
       coalesce(fit.verdict, IF(pattern IS NULL, 'allow', 'block')) AS verdict,
       IF(fit.rule IS NULL, pattern, NULL) AS pattern
FROM judged
