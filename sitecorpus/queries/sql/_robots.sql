-- The `rules` of each origin's first robots file, and their `verdicts`, for which every rule is tried on every URL.
located AS (
    SELECT *, lower(regexp_extract(url, '^[^:/?#]+://[^/?#]+')) AS origin,
           '/' || regexp_extract(url, '^[^:/?#]+://[^/?#]+/?([^#]*)', 1) AS target
    FROM responses
), first_files AS (
    SELECT origin, regexp_split_to_array(IF(status BETWEEN 200 AND 299, body, NULL), '[\r\n]') AS lines
    FROM located
    WHERE target = '/robots.txt'
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY origin)
), directives AS (
    SELECT origin, line_no,
           lower(regexp_extract(line, '(?i)^[\s\pZ]*(user-agent|allow|disallow)[\s\pZ]*:', 1)) AS field,
           regexp_extract(line, '^[^:]*:[\s\pZ]*([^#]*?)[\s\pZ]*(#|$)', 1) AS pattern
    FROM (SELECT origin, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM first_files)
    WHERE field != ''
), grouped AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY origin ORDER BY line_no) AS group_no,
           IF(field = 'user-agent', CASE lower(pattern) WHEN 'sitebot' THEN 2 WHEN '*' THEN 1 END, NULL) AS fit
    FROM (
        SELECT *, field = 'user-agent' AND lag(field, 1, '') OVER (PARTITION BY origin ORDER BY line_no) != field AS opens
        FROM directives
    )
), rules AS (
    SELECT DISTINCT origin, field = 'allow' AS is_allow, pattern
    FROM grouped
    QUALIFY max(fit) OVER (PARTITION BY origin, group_no) = max(fit) OVER (PARTITION BY origin)
        AND field != 'user-agent' AND pattern != ''
), verdicts AS (
    SELECT fetch_id, located.origin, is_allow, pattern
    FROM located LEFT JOIN rules
        ON located.origin = rules.origin AND split_part(target, '?', 1) != '/robots.txt'
        AND target LIKE replace(regexp_replace(regexp_replace(pattern, '\$$', ''), '[%_\\]', '\\\0', 'g'), '*', '%')
                        || IF(ends_with(pattern, '$'), '', '%') ESCAPE '\'
    QUALIFY 1 = row_number() OVER (PARTITION BY fetch_id ORDER BY length(pattern) DESC, is_allow DESC, pattern)
)
